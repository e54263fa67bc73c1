"""Purchase orders, labelled using their matching delay reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import utc_day
from quayside.functions.numbers import zero_if_null, total
from quayside.operators.joins import lookup, anti_join, skew_tolerant_join, stack
from quayside.operators.weights import WEIGHT_COLUMN
from quayside.plans.silver import filter_by_event_type
from quayside.schemas import ORDER_CREATED, SHIPMENT_DELAYED

# The payload keys that the order tables are built from.
ORDER_FIELDS = ("supplier", "amount_usd", "po_entity_id", "delay_days")
# Composite key that identifies an order within its tenant.
ORDER_KEYS = ("tenant_id", "po_entity_id")


def get_purchase_orders(silver: DataFrame) -> DataFrame:
    """Return order events, aliasing `entity_id` to `po_entity_id`, the delay report join key."""
    return filter_by_event_type(silver, ORDER_CREATED).select(
        "event_id",
        "tenant_id",
        F.col("entity_id").alias("po_entity_id"),
        "supplier",
        "amount_usd",
        utc_day("event_time").alias("order_date"),
    )


def _get_join_keys(tenant_scoped: bool) -> tuple[str, ...]:
    return ORDER_KEYS if tenant_scoped else ("po_entity_id",)


def _with_delay_label(orders: DataFrame) -> DataFrame:
    """Label an order as delayed if `delay_days` is non-null, even if it is zero or negative."""
    label = F.col("delay_days").isNotNull().cast("int").alias("was_delayed")
    other_columns = [name for name in orders.columns if name != "delay_days"]
    return orders.select(
        *other_columns, label, zero_if_null("delay_days").alias("delay_days")
    )


def order_level(silver: DataFrame, tenant_scoped: bool = False) -> DataFrame:
    """Build the training table: one row per (order, delay report) pair or unmatched order.

    The join key is the order id alone, unless `tenant_scoped`. The left join is built as the union
    of an inner join and an anti join because Spark can split a skewed key on the report side, such
    as a placeholder id, only in an inner join. Use `build_labelled_orders` for one row per order.
    """
    join_keys = _get_join_keys(tenant_scoped)
    orders = get_purchase_orders(silver).drop("event_id")
    reports = filter_by_event_type(silver, SHIPMENT_DELAYED).select(
        *join_keys, "delay_days"
    )
    matched_orders = skew_tolerant_join(orders, reports, join_keys, "inner")
    return _with_delay_label(
        stack([matched_orders, anti_join(orders, reports.select(*join_keys))])
    )


def build_weighted_order_level(
    silver: DataFrame, tenant_scoped: bool = False
) -> DataFrame:
    """Build the order-level table with one row per order and delay, weighted by `WEIGHT_COLUMN`.

    Reports are counted before the join, so repeated reports on a hot key add no rows.
    """
    join_keys = _get_join_keys(tenant_scoped)
    report_counts = (
        filter_by_event_type(silver, SHIPMENT_DELAYED)
        .groupBy(*join_keys, "delay_days")
        .count()
    )
    joined = skew_tolerant_join(
        get_purchase_orders(silver).drop("event_id"), report_counts, join_keys, "left"
    )
    return _with_delay_label(
        joined.withColumn(WEIGHT_COLUMN, F.coalesce("count", F.lit(1))).drop("count")
    )


def build_labelled_orders(silver: DataFrame) -> DataFrame:
    """Return one row per order event, labelled with its longest delay reported by its tenant."""
    delays = (
        filter_by_event_type(silver, SHIPMENT_DELAYED)
        .groupBy(*ORDER_KEYS)
        .agg(
            F.max("delay_days").alias("delay_days"),
            F.count("delay_days").alias("reports"),
        )
    )
    labelled = _with_delay_label(
        lookup(get_purchase_orders(silver), delays, ORDER_KEYS)
    )
    return labelled.withColumn("delay_reports", zero_if_null("reports")).drop("reports")


def with_first_delay_report(silver: DataFrame) -> DataFrame:
    """Return each order with `order_time` and `reported_at`, when it was first reported delayed."""
    first_reports = (
        filter_by_event_type(silver, SHIPMENT_DELAYED, "delay_days")
        .groupBy(*ORDER_KEYS)
        .agg(F.min("event_time").alias("reported_at"))
    )
    orders = filter_by_event_type(silver, ORDER_CREATED).select(
        "tenant_id",
        F.col("entity_id").alias("po_entity_id"),
        "supplier",
        F.col("event_time").alias("order_time"),
    )
    return lookup(orders, first_reports, ORDER_KEYS)


def compute_label_maturity(silver: DataFrame) -> DataFrame:
    """Count each tenant's delayed orders by days to first report, with the cumulative share.

    Recent orders appear on time until reported, so this shows how long labels are provisional.
    A report that precedes its order counts as day 0.
    """
    report_lag = F.greatest(
        F.datediff(utc_day("reported_at"), utc_day("order_time")), F.lit(0)
    )
    lag_counts = (
        with_first_delay_report(silver)
        .where(F.col("reported_at").isNotNull())
        .groupBy("tenant_id", report_lag.alias("days_to_report"))
        .agg(F.count("*").alias("delayed_orders"))
    )
    # One row per lag in days, so window partition size is bounded by the date range.
    cumulative_window = Window.partitionBy("tenant_id").orderBy("days_to_report")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    delayed_count = F.sum("delayed_orders")
    return lag_counts.withColumn(
        "known_share",
        delayed_count.over(cumulative_window) / delayed_count.over(unbounded_window),
    )


def compute_supplier_delay_totals(
    silver: DataFrame, tenant_scoped: bool = False
) -> DataFrame:
    """Compute order-level row count, delayed count, delay rate and delay days per supplier.

    Null suppliers form one group. Reports are pre-aggregated per order id to avoid join fan-out.
    """
    join_keys = _get_join_keys(tenant_scoped)
    report_totals = (
        filter_by_event_type(silver, SHIPMENT_DELAYED)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("reports"),
            F.count("delay_days").alias("reports_with_days"),
            F.sum("delay_days").alias("days"),
        )
    )
    order_rows = F.sum(F.coalesce("reports", F.lit(1)))
    delayed_rows = total("reports_with_days")
    return (
        lookup(get_purchase_orders(silver), report_totals, join_keys)
        .groupBy("supplier")
        .agg(
            order_rows.alias("order_rows"),
            delayed_rows.alias("delayed_rows"),
            (delayed_rows / order_rows).alias("delay_rate"),
            total("days").alias("total_delay_days"),
        )
    )


def compute_delay_rates_from_orders(
    order_table: DataFrame, overall_rate: float | None
) -> DataFrame:
    """Compute `delay_rate_by_supplier` from a stored order-level table and its `overall_rate`."""
    return order_table.groupBy("supplier").agg(
        F.count("*").alias("order_rows"),
        F.sum("was_delayed").alias("delayed_rows"),
        F.avg("was_delayed").alias("delay_rate"),
        F.lit(overall_rate).cast("double").alias("overall_delay_rate"),
    )


def delay_rate_by_supplier(silver: DataFrame, tenant_scoped: bool = False) -> DataFrame:
    """Compute each supplier's order-level delay rate alongside the overall rate."""
    rates = compute_supplier_delay_totals(silver, tenant_scoped).drop(
        "total_delay_days"
    )
    overall_rate = rates.agg(F.sum("delayed_rows") / F.sum("order_rows"))
    return rates.withColumn("overall_delay_rate", overall_rate.scalar())
