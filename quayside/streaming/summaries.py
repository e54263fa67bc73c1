"""Incremental updates to the daily summary and online features from the bronze stream.

A late version of an event can supersede one that was already aggregated, which must then be
retracted. The state store holds the best version so far and the first aggregated version of each
event id. Only the rare superseding versions are also written to a table, in case they need to be
retracted in turn. As a result, a batch never reads the event history.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import schemas
from quayside.jobs.incremental import apply_summary_deltas, summary_table
from quayside.operators.joins import lookup
from quayside.operators.ranking import sort_key
from quayside.plans.envelope import is_valid
from quayside.plans.features import TENANT_TYPE_FEATURES
from quayside.plans.silver import (
    DEDUP_ORDER,
    NUMBER_PARSERS,
    with_payload_fields,
    with_payload_text,
)
from quayside.plans.summaries import cast_for_export
from quayside.sources.keyed import KeyedTable, build_change_set
from quayside.sources.scratch import cached
from quayside.sources.tables import column_names
from quayside.streaming.runner import StreamRun, current_batch_id

# The fields of an event version that the summary depends on.
_EVENT_VERSION_SCHEMA = """
    tenant_id string, event_type string, entity_id string, event_time timestamp,
    amount_usd decimal(12,2), delay_days int, quantity_remaining int"""


@dataclass(frozen=True)
class StreamedSummary:
    """The tables that `start_summary` maintains under `root`, all tied to one checkpoint."""

    root: str

    @property
    def summary(self) -> KeyedTable:
        """The daily tenant summary, including the sums used to compute its mean."""
        return summary_table(f"{self.root}/summary")

    @property
    def online_features(self) -> KeyedTable:
        """The latest unexpired features per tenant and event type."""
        path = f"{self.root}/online_features"
        return KeyedTable(path, schemas.ONLINE_FEATURES, TENANT_TYPE_FEATURES.entity)

    @property
    def replacements(self) -> KeyedTable:
        """The current version of each event whose original version was superseded."""
        schema = f"event_id string, replacement struct<{_EVENT_VERSION_SCHEMA}>"
        return KeyedTable(f"{self.root}/replacements", schema, ("event_id",))


def deduplicate_event_updates(events: DataFrame) -> DataFrame:
    """Return the event ids whose `best` version arrived in this batch.

    `original` is the version first aggregated in an earlier batch, or null for a new id.
    """

    def summary_fields(version_col: str) -> Column:
        return F.struct(
            *(f"{version_col}.{name}" for name in column_names(_EVENT_VERSION_SCHEMA))
        )

    latest_batch_id = F.col("last_arrived")
    event_versions = (
        with_payload_text(with_payload_fields(events, *NUMBER_PARSERS))
        .withColumn("arrived", current_batch_id(events.sparkSession))
        .withColumn("copy", sort_key(DEDUP_ORDER, *NUMBER_PARSERS, "arrived"))
        .groupBy("event_id")
        .agg(
            F.min("copy").alias("best"),
            F.min(F.struct("arrived", "copy"))["copy"].alias("original"),
            F.max("arrived").alias("last_arrived"),
        )
    )
    return event_versions.where(F.col("best.arrived") == latest_batch_id).select(
        "event_id",
        summary_fields("best").alias("best"),
        F.when(
            F.col("original.arrived") < latest_batch_id, summary_fields("original")
        ).alias("original"),
    )


def start_summary(
    events: DataFrame,
    tables: StreamedSummary,
    run: StreamRun,
    online_features: bool = False,
) -> StreamingQuery:
    """Start a query that maintains the daily tenant summary and, optionally, online features."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        table_version = batch_id + 1
        # Spark 4.1 cannot cache the batch directly: its sort order references a source column.
        with cached(
            batch_df.withColumn("displaces", F.col("original").isNotNull())
        ) as updates:
            superseding = updates.where("displaces")
            prior_replacements = tables.replacements.read(spark, table_version - 1)
            retractions = lookup(
                superseding, prior_replacements, ["event_id"], nulls_match=True
            ).select(F.coalesce("replacement", "original").alias("copy"))
            changes = build_change_set(
                updates.select("best.*"), retractions.select("copy.*")
            )
            apply_summary_deltas(
                tables.summary, changes.where(is_valid()), table_version
            )
            replacements = superseding.withColumnRenamed("best", "replacement")
            tables.replacements.upsert(replacements, version=table_version)
        if online_features:
            source = cast_for_export(tables.summary.read(spark))
            tables.online_features.sync(TENANT_TYPE_FEATURES.latest(source))

    writer = (
        deduplicate_event_updates(events)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return run.start(events.sparkSession, writer)
