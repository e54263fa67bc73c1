"""Supplier reports: spend, delays, delay reasons and trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import SECONDS_PER_MINUTE, month_start, time_bucket
from quayside.functions.numbers import zero_if_null, parse_amount, total
from quayside.operators.joins import lookup, stack
from quayside.operators.ranking import get_top_n_per_group
from quayside.operators.running import (
    compute_exact_median,
    add_exclusive_running_totals,
    trailing_days_window,
)
from quayside.plans.orders import with_first_delay_report
from quayside.plans.silver import filter_by_event_type
from quayside.schemas import ORDER_CREATED, PRICE_CHANGE, SHIPMENT_DELAYED
from quayside.sources.scratch import materialize


def build_monthly_scorecard(activity: DataFrame, delays: DataFrame) -> DataFrame:
    """Roll up daily supplier activity and delays by month, adding the previous month's spend."""
    keys = ["tenant_id", "supplier"]
    metric_columns = [
        "order_count",
        "order_value_usd",
        "delay_event_count",
        "supplier_delay_days",
    ]
    monthly_totals = (
        stack([activity, delays])
        .groupBy(*keys, month_start("event_date").alias("month_start"))
        .agg(*(total(name).alias(name) for name in metric_columns))
        .withColumn("order_value_usd", F.col("order_value_usd").cast("decimal(22,2)"))
    )
    # One row per month, so window partition size is bounded by the number of months.
    month_number = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy(*keys).orderBy(month_number).rangeBetween(-1, -1)
    )
    return monthly_totals.select(
        "*",
        F.try_divide("delay_event_count", "order_count").alias("delays_per_order"),
        zero_if_null(F.max("order_value_usd").over(previous_month_window)).alias(
            "previous_value_usd"
        ),
    )


def compute_rolling_delay_rate(
    orders: DataFrame, window_days: Sequence[int] = (30, 90)
) -> DataFrame:
    """Compute order count and delay rate over trailing `window_days`, per supplier and day."""
    daily_counts = (
        orders.where(F.col("supplier").isNotNull())
        .groupBy("supplier", "order_date")
        .agg(F.count("*").alias("orders"), F.sum("was_delayed").alias("delayed"))
    )
    metrics = []
    for span in window_days:
        window = trailing_days_window(["supplier"], "order_date", span - 1, 0)
        order_count = F.sum("orders").over(window)
        metrics.append(order_count.alias(f"orders_{span}d"))
        metrics.append(
            (F.sum("delayed").over(window) / order_count).alias(f"delay_rate_{span}d")
        )
    return daily_counts.select("supplier", "order_date", *metrics)


def get_top_suppliers_by_spend(
    orders: DataFrame, tenants: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each tenant's top non-null suppliers by spend, with spend share and delay rate."""
    supplier_spend = materialize(
        orders.where(F.col("supplier").isNotNull())
        .groupBy("tenant_id", "supplier")
        .agg(
            F.count("*").alias("order_count"),
            total("amount_usd").alias("spend_usd"),
            F.avg("was_delayed").alias("delay_rate"),
        ),
        "supplier-spend",
    )
    tenant_totals = supplier_spend.groupBy("tenant_id").agg(
        F.sum("spend_usd").cast("double").alias("whole")
    )
    totals_with_names = tenant_totals.join(
        tenants.select("tenant_id", "tenant_name"), "tenant_id", "left"
    )
    sort_order = [F.desc("spend_usd"), "supplier"]
    top_suppliers = get_top_n_per_group(
        supplier_spend, ["tenant_id"], sort_order, limit, "spend_rank"
    )
    return top_suppliers.join(totals_with_names, "tenant_id").select(
        "tenant_id",
        "spend_rank",
        "tenant_name",
        "supplier",
        "order_count",
        "spend_usd",
        F.when(F.col("whole") > 0, F.col("spend_usd") / F.col("whole")).alias(
            "spend_share"
        ),
        "delay_rate",
    )


def summarize_delay_reasons(events: DataFrame) -> DataFrame:
    """Summarize delay frequency and duration per supplier and `reason`, including null keys."""
    keys = ["supplier", "reason"]
    delay_days = F.col("delay_days")
    report_count = F.col("reports")
    delay_histogram = materialize(
        filter_by_event_type(events, SHIPMENT_DELAYED)
        .groupBy(*keys, delay_days)
        .agg(F.count("*").alias("reports")),
        "delay-days",
    )
    reason_stats = delay_histogram.groupBy(*keys).agg(
        F.sum(report_count).alias("delay_events"),
        total(delay_days * report_count).alias("total_days"),
        F.max(delay_days).alias("max_days"),
        F.sum(F.when(delay_days.isNotNull(), report_count)).alias("timed"),
    )
    supplier_totals = delay_histogram.groupBy("supplier").agg(
        F.sum(report_count).alias("supplier_events")
    )
    non_null_delays = lookup(
        delay_histogram.where(delay_days.isNotNull()),
        reason_stats.select(*keys, "timed"),
        keys,
        nulls_match=True,
    )
    medians = compute_exact_median(
        non_null_delays, keys, "delay_days", "reports", "timed", "median_days"
    )
    with_medians = lookup(reason_stats, medians, keys, nulls_match=True)
    return lookup(with_medians, supplier_totals, ["supplier"], nulls_match=True).select(
        *keys,
        "delay_events",
        (F.col("delay_events") / F.col("supplier_events")).alias("reason_share"),
        "total_days",
        "max_days",
        "median_days",
    )


def compute_price_trends(events: DataFrame, price_history: DataFrame) -> DataFrame:
    """Return the first and latest unit price per tenant, supplier and SKU across both sources.

    Duplicate prices at the same timestamp count once, and incomplete or unparseable records are
    dropped. On timestamp ties, the lower price is treated as the earlier one.
    """
    item_keys = ("tenant_id", "supplier", "sku")
    price = parse_amount(F.col("unit_price_usd")).alias("price")
    event_prices = filter_by_event_type(events, PRICE_CHANGE).select(
        *item_keys, "event_time", price
    )
    historical_prices = price_history.select(*item_keys, "changed_at", "unit_price_usd")
    quote = F.struct("event_time", "price")
    first_price = F.min(quote)["price"]
    latest_price = F.max(quote)["price"]
    return (
        event_prices.union(historical_prices)
        .dropna()
        .distinct()
        .groupBy("tenant_id", "supplier", "sku")
        .agg(
            F.count("*").alias("announcements"),
            first_price.alias("first_price_usd"),
            latest_price.alias("latest_price_usd"),
            F.max("event_time").alias("latest_at"),
            F.when(
                first_price > 0, latest_price.cast("double") / first_price - 1
            ).alias("price_change"),
        )
    )


def find_frequently_delayed_suppliers(
    silver: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return suppliers with at least `min_percent` of the delay reports that have a supplier.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    counts = (
        filter_by_event_type(silver, SHIPMENT_DELAYED, "supplier")
        .groupBy("supplier")
        .agg(F.count("*").alias("delay_events"))
    )
    with_total = counts.withColumn(
        "total_delays", counts.agg(F.sum("delay_events")).scalar()
    )
    return with_total.where(
        F.col("delay_events") * 100 >= F.col("total_delays") * min_percent
    )


def compute_point_in_time_risk(silver: DataFrame) -> DataFrame:
    """Return each order with its supplier's delay rate as known just before the order time.

    An order adds to its supplier's count when it is placed, and to the delayed count once it is
    both placed and reported delayed. Running totals over those timestamps avoid a self-join.
    """
    reported_at = F.col("reported_at")
    delay_known_at = F.when(
        reported_at.isNotNull(), F.greatest("order_time", reported_at)
    )
    timeline = (
        with_first_delay_report(silver)
        .where(F.col("supplier").isNotNull())
        .select(
            "supplier",
            F.posexplode(F.array("order_time", delay_known_at)).alias("kind", "at"),
        )
        .where(F.col("at").isNotNull())
        .groupBy("supplier", "at")
        .agg(
            F.count_if(F.col("kind") == 0).alias("placed"),
            F.count_if(F.col("kind") == 1).alias("late"),
        )
    )
    running_total_columns = {"prior_orders": "placed", "prior_delayed": "late"}
    prior_totals = (
        add_exclusive_running_totals(
            timeline,
            ["supplier"],
            "at",
            time_bucket("at", SECONDS_PER_MINUTE),
            running_total_columns,
        )
        .where(F.col("placed") > 0)
        .select("supplier", F.col("at").alias("order_time"), *running_total_columns)
    )
    orders = filter_by_event_type(silver, ORDER_CREATED).withColumnRenamed(
        "event_time", "order_time"
    )
    return lookup(orders, prior_totals, ["supplier", "order_time"]).select(
        "event_id",
        "supplier",
        "order_time",
        *(zero_if_null(name).alias(name) for name in running_total_columns),
        F.try_divide("prior_delayed", "prior_orders").alias("risk_score"),
    )
