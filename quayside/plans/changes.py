"""Incremental aggregates and change reports built from signed change sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import zero_if_null, total
from quayside.functions.rules import first_matching_rule
from quayside.operators.joins import lookup
from quayside.plans.silver import with_payload_text
from quayside.plans.summaries import SUMMARY_KEYS, with_event_date
from quayside.schemas import DAILY_TENANT_SUMMARY
from quayside.sources.keyed import SIGN_COLUMN

# Updating a mean incrementally requires its underlying sum and count.
ADDITIVE_SUMMARY_SCHEMA = (
    f"{DAILY_TENANT_SUMMARY}, quantity_total bigint, quantity_count bigint"
)


def compute_summary_deltas(silver_changes: DataFrame) -> DataFrame:
    """Compute the daily tenant summary delta for each added or removed silver row."""
    sign = F.col(SIGN_COLUMN).cast("bigint")
    amount = F.col("amount_usd")
    quantity = F.col("quantity_remaining")
    return with_event_date(silver_changes).select(
        *SUMMARY_KEYS,
        sign.alias("event_count"),
        F.when(sign > 0, amount).otherwise(-amount).alias("total_amount_usd"),
        (sign * F.col("delay_days")).alias("total_delay_days"),
        (sign * quantity).alias("quantity_total"),
        F.when(quantity.isNotNull(), sign).alias("quantity_count"),
    )


def aggregate_summary_deltas(deltas: DataFrame) -> DataFrame:
    """Sum `compute_summary_deltas` output or previous totals into `ADDITIVE_SUMMARY_SCHEMA` rows."""
    mean_quantity = F.try_divide(F.sum("quantity_total"), F.sum("quantity_count"))
    return deltas.groupBy(*SUMMARY_KEYS).agg(
        total("event_count").alias("event_count"),
        total("total_amount_usd").cast("decimal(22,2)").alias("total_amount_usd"),
        total("total_delay_days").alias("total_delay_days"),
        mean_quantity.alias("avg_quantity_remaining"),
        total("quantity_total").alias("quantity_total"),
        total("quantity_count").alias("quantity_count"),
    )


def to_published_summary(additive_summary: DataFrame) -> DataFrame:
    """Project `ADDITIVE_SUMMARY_SCHEMA` rows onto the daily tenant summary schema."""
    return additive_summary.drop("quantity_total", "quantity_count")


def diff_by_key(change_set: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with `old` and `new` structs that are null if absent."""
    values = F.struct(
        *(name for name in change_set.columns if name not in (*keys, SIGN_COLUMN))
    )
    diff = change_set.groupBy(*keys).agg(
        F.max(F.when(F.col(SIGN_COLUMN) < 0, values)).alias("old"),
        F.max(F.when(F.col(SIGN_COLUMN) > 0, values)).alias("new"),
    )
    return diff.where(~F.col("old").eqNullSafe(F.col("new")))


def _change_type() -> Column:
    rules = {"insert": F.isnull("old"), "delete": F.isnull("new")}
    return first_matching_rule(rules, otherwise="update").alias("change_type")


def list_silver_changes(change_set: DataFrame) -> DataFrame:
    """List changed events, with new values for inserts and updates and old values for deletes."""
    diff = diff_by_key(with_payload_text(change_set), ["event_id"])
    changes = diff.withColumn("row", F.coalesce("new", "old"))
    return changes.select(_change_type(), "event_id", "row.*")


def find_summary_corrections(
    change_set: DataFrame, last_published_day: Column
) -> DataFrame:
    """Return the old and new metrics of summary rows that changed for already published days."""
    metrics = {
        "event_count": "event_count",
        "amount_usd": "total_amount_usd",
        "delay_days": "total_delay_days",
    }
    published = change_set.where(F.col("event_date") <= last_published_day)
    diff = diff_by_key(
        published.select(*SUMMARY_KEYS, *metrics.values(), SIGN_COLUMN), SUMMARY_KEYS
    )
    metric_cols = [
        zero_if_null(F.col(version)[column]).alias(f"{version}_{name}")
        for name, column in metrics.items()
        for version in ("old", "new")
    ]
    return diff.select(*SUMMARY_KEYS, *metric_cols)


def annotate_order_changes(orders: DataFrame, change_set: DataFrame) -> DataFrame:
    """Add `change_type` and `previous_label` from the latest change set to each labelled order."""
    changes = diff_by_key(change_set, ["event_id"]).select(
        "event_id", _change_type(), F.col("old.was_delayed").alias("previous_label")
    )
    annotated = lookup(orders, changes, ["event_id"], nulls_match=True)
    return annotated.withColumns(
        {
            "change_type": F.coalesce("change_type", F.lit("unchanged")),
            "previous_label": F.when(
                F.isnull("change_type"), F.col("was_delayed")
            ).otherwise(F.col("previous_label")),
        }
    )
