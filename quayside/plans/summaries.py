"""Gold summary tables and their type conversions for export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import utc_day, utc_midnight
from quayside.functions.numbers import total
from quayside.operators.ranking import get_top_n
from quayside.plans.silver import filter_by_event_type
from quayside.schemas import ORDER_CREATED, SHIPMENT_DELAYED

SUMMARY_KEYS = ("tenant_id", "event_date", "event_type")
SUPPLIER_DAY_KEYS = ("tenant_id", "event_date", "supplier")


def with_event_date(events: DataFrame) -> DataFrame:
    """Add `event_date`, the UTC date of the event time, regardless of arrival time."""
    return events.withColumn("event_date", utc_day("event_time"))


def daily_tenant_summary(silver: DataFrame) -> DataFrame:
    """Aggregate event count, amount, delay days and mean stock per tenant, day and event type."""
    return (
        with_event_date(silver)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.count("*").alias("event_count"),
            total("amount_usd").alias("total_amount_usd"),
            total("delay_days").alias("total_delay_days"),
            F.avg("quantity_remaining").alias("avg_quantity_remaining"),
        )
    )


def supplier_spend_summary(silver: DataFrame) -> DataFrame:
    """Aggregate each tenant's spend across all suppliers. The mean ignores null amounts."""
    return (
        filter_by_event_type(silver, ORDER_CREATED)
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("order_count"),
            total("amount_usd").alias("total_spend_usd"),
            F.avg("amount_usd").alias("avg_order_value_usd"),
        )
    )


def _aggregate_by_supplier_day(
    silver: DataFrame, event_type: str, measure: str, count_name: str, total_name: str
) -> DataFrame:
    events = with_event_date(filter_by_event_type(silver, event_type, "supplier"))
    aggregates = F.count("*").alias(count_name), total(measure).alias(total_name)
    return events.groupBy(*SUPPLIER_DAY_KEYS).agg(*aggregates)


def daily_supplier_activity(silver: DataFrame) -> DataFrame:
    """Aggregate order count and value per tenant, day and non-null supplier."""
    return _aggregate_by_supplier_day(
        silver, ORDER_CREATED, "amount_usd", "order_count", "order_value_usd"
    )


def daily_supplier_delay(silver: DataFrame) -> DataFrame:
    """Aggregate delay count and days by each report's own tenant, day and non-null supplier."""
    return _aggregate_by_supplier_day(
        silver,
        SHIPMENT_DELAYED,
        "delay_days",
        "delay_event_count",
        "supplier_delay_days",
    )


def top_supplier_delays(supplier_delay: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` rows of the daily supplier delay table, ranked by delay days."""
    sort_order = [F.desc("supplier_delay_days"), *SUPPLIER_DAY_KEYS]
    ranked = get_top_n(supplier_delay, sort_order, limit, "delay_rank")
    return ranked.select("delay_rank", *supplier_delay.columns)


def compute_tenant_metrics(
    tenants: DataFrame,
    daily_tenant_summary: DataFrame,
    supplier_spend_summary: DataFrame,
    daily_supplier_activity: DataFrame,
    daily_supplier_delay: DataFrame,
    order_level: DataFrame,
) -> DataFrame:
    """Compute volume, spend, supplier count, worst supplier and delay rate per active tenant."""
    metrics = daily_tenant_summary.groupBy("tenant_id").agg(
        F.sum("event_count").alias("event_count"),
        F.max("event_date").alias("last_event_date"),
    )
    delay_totals = daily_supplier_delay.groupBy("tenant_id", "supplier").agg(
        F.sum("supplier_delay_days").alias("days")
    )
    worst_supplier = F.min(F.struct(-F.col("days"), "supplier"))["supplier"].alias(
        "worst_supplier"
    )
    supplier_count = F.count_distinct("supplier").alias("suppliers")
    for extra_metrics in (
        supplier_spend_summary.select("tenant_id", "order_count", "total_spend_usd"),
        daily_supplier_activity.groupBy("tenant_id").agg(supplier_count),
        delay_totals.groupBy("tenant_id").agg(
            worst_supplier, F.max("days").alias("worst_supplier_days")
        ),
        order_level.groupBy("tenant_id").agg(F.avg("was_delayed").alias("delay_rate")),
    ):
        metrics = metrics.join(extra_metrics, "tenant_id", "left")
    metrics = metrics.fillna(0, ["order_count", "total_spend_usd", "suppliers"])
    return tenants.select("tenant_id", "tenant_name").join(
        metrics, "tenant_id", "right"
    )


def cast_for_export(
    table: DataFrame,
    date_columns: Sequence[str] = ("event_date", "order_date"),
    amount_columns: Sequence[str] = ("total_amount_usd", "amount_usd"),
) -> DataFrame:
    """Cast dates to UTC midnight timestamps and amounts to doubles, skipping missing columns."""
    converted = {name: utc_midnight(name) for name in date_columns}
    converted |= {name: F.col(name).cast("double") for name in amount_columns}
    return table.select(
        *(converted.get(name, F.col(name)).alias(name) for name in table.columns)
    )
