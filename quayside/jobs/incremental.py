"""Incrementally maintained tables that always match the result of a full rebuild."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.joins import fetch_matching, stack
from quayside.plans.changes import (
    ADDITIVE_SUMMARY_SCHEMA,
    aggregate_summary_deltas,
    compute_summary_deltas,
)
from quayside.plans.orders import ORDER_KEYS, build_labelled_orders
from quayside.plans.silver import (
    to_silver_rows,
    derive_dead_letters,
    deduplicate_events,
    to_dead_letter_rows,
    deduplicate_stored_events,
)
from quayside.plans.summaries import SUMMARY_KEYS
from quayside.sources.keyed import KeyedTable
from quayside.sources.lake import Lake
from quayside.sources.scratch import cached


def summary_table(path: str) -> KeyedTable:
    """Return a daily tenant summary table that `apply_summary_deltas` can update."""
    return KeyedTable(path, ADDITIVE_SUMMARY_SCHEMA, SUMMARY_KEYS)


def apply_summary_deltas(
    summary: KeyedTable, silver_changes_df: DataFrame, version: int
) -> None:
    """Apply signed silver changes to their summary groups, deleting groups that become empty."""
    totals_df = aggregate_summary_deltas(compute_summary_deltas(silver_changes_df))
    has_events = F.col("event_count") > 0
    if not summary.version(silver_changes_df.sparkSession):
        summary.upsert(totals_df.where(has_events), version=version)
        return
    with (
        cached(totals_df) as deltas_df,
        cached(summary.read_matching(deltas_df.select(*SUMMARY_KEYS))) as existing_df,
    ):
        summary.replace_rows(
            existing_df,
            aggregate_summary_deltas(existing_df.unionByName(deltas_df)).where(
                has_events
            ),
            version,
        )


@dataclass(frozen=True)
class IncrementalLake:
    """The silver, dead-letter and downstream tables, stored as keyed tables under `root`.

    A downstream table's version is the last silver version it processed. Every step is therefore
    idempotent and can be deferred, and a run that failed between two tables is recovered by a retry.
    """

    root: str

    @property
    def silver(self) -> KeyedTable:
        """Deduplicated valid events."""
        return Lake(self.root).live_silver

    @property
    def dead_letter(self) -> KeyedTable:
        """Events whose first occurrence, by event id, is invalid."""
        return Lake(self.root).live_dead_letter

    @property
    def summary(self) -> KeyedTable:
        """The daily tenant summary, including the sums needed to recompute its mean."""
        return summary_table(f"{self.root}/daily_tenant_summary")

    @property
    def orders(self) -> KeyedTable:
        """One labelled row per order event."""
        path = f"{self.root}/labelled_orders"
        return KeyedTable(
            path, schemas.LABELLED_ORDERS, ("event_id",), snapshot_every=None
        )

    def snapshot(self, spark: SparkSession) -> None:
        """Snapshot the large tables to speed up reads. Safe to run with concurrent writers."""
        for table in (self.silver, self.dead_letter, self.orders):
            table.snapshot(spark)

    def merge_events(self, events_df: DataFrame) -> None:
        """Merge bronze rows into the silver and dead-letter tables by event id.

        Only existing rows that match the incoming ids are fetched and compared, and only changes
        are written.
        """
        spark = events_df.sparkSession
        if not self.silver.version(spark):
            self.silver.upsert(to_silver_rows(deduplicate_stored_events(events_df)))
            self.dead_letter.upsert(
                derive_dead_letters(events_df, self.silver.read(spark))
            )
            return
        with cached(events_df) as incoming_df:
            ids_df = incoming_df.select("event_id")
            matched_df = stack(
                [self.silver.fetch(ids_df), self.dead_letter.read_matching(ids_df)]
            )
            with (
                cached(matched_df.select(*schemas.ENVELOPE_COLUMNS)) as existing_df,
                cached(
                    deduplicate_events(existing_df.unionByName(incoming_df))
                ) as deduped_df,
            ):
                self.dead_letter.replace_rows(
                    to_dead_letter_rows(existing_df), to_dead_letter_rows(deduped_df)
                )
                self.silver.replace_rows(
                    to_silver_rows(existing_df), to_silver_rows(deduped_df)
                )

    def update_summary(self, spark: SparkSession) -> None:
        """Apply unprocessed silver inserts and deletes to the summary."""
        last_applied = self.summary.version(spark)
        latest = self.silver.version(spark)
        if last_applied < latest:
            apply_summary_deltas(
                self.summary, self.silver.changes(spark, last_applied, latest), latest
            )

    def update_orders(self, spark: SparkSession) -> None:
        """Recompute labels for orders referenced by a changed order or shipment-delay event."""
        last_applied = self.orders.version(spark)
        latest = self.silver.version(spark)
        if last_applied == latest:
            return
        if not last_applied:
            self.orders.upsert(
                build_labelled_orders(self.silver.read(spark, latest)), version=latest
            )
            return
        changes_df = _with_order_id(self.silver.changes(spark, last_applied, latest))
        with cached(
            changes_df.select("tenant_id", "order_id").distinct()
        ) as changed_keys_df:
            events_df = self.silver.read_part(
                spark,
                lambda df: fetch_matching(_with_order_id(df), changed_keys_df),
                latest,
            )
            existing_df = self.orders.fetch(changed_keys_df.toDF(*ORDER_KEYS))
            # Cache the events because labelling reads them twice.
            with cached(events_df.drop("payload")) as affected_df:
                self.orders.replace_rows(
                    existing_df, build_labelled_orders(affected_df), latest
                )


def _with_order_id(events_df: DataFrame) -> DataFrame:
    """Filter to order and shipment-delay events, and add the `order_id` that each refers to."""
    is_order = F.col("event_type") == schemas.ORDER_CREATED
    filtered_df = events_df.where(
        is_order | (F.col("event_type") == schemas.SHIPMENT_DELAYED)
    )
    order_id = F.when(is_order, F.col("entity_id")).otherwise(F.col("po_entity_id"))
    return filtered_df.withColumn("order_id", order_id)
