"""Tenant reports: stock levels, spend anomalies, order value quantiles and distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import month_start, utc_day
from quayside.functions.numbers import zero_if_null
from quayside.operators.running import trailing_days_window
from quayside.plans.silver import filter_by_event_type
from quayside.schemas import LOW_STOCK, ORDER_CREATED


def filter_by_tenant(df: DataFrame, tenant_id: str | None) -> DataFrame:
    """Return the rows for one tenant, or no rows if `tenant_id` is None."""
    return df.where(F.col("tenant_id") == F.lit(tenant_id).cast("string"))


def get_busiest_tenant(silver: DataFrame) -> str | None:
    """Return the tenant with the most events (smallest id on ties), or None for empty input."""
    top_tenant = (
        silver.groupBy("tenant_id")
        .count()
        .orderBy(F.desc("count"), "tenant_id")
        .first()
    )
    return top_tenant.tenant_id if top_tenant else None


def get_latest_stock_levels(events: DataFrame) -> DataFrame:
    """Return the latest quantity per tenant and `sku`, taking the smallest on timestamp ties."""
    recency = F.struct("event_time", -F.col("quantity_remaining").cast("bigint"))
    return (
        filter_by_event_type(events, LOW_STOCK, "sku", "quantity_remaining")
        .groupBy("tenant_id", "sku")
        .agg(
            F.max_by("quantity_remaining", recency).alias("quantity_remaining"),
            F.max("event_time").alias("reported_at"),
            F.count("*").alias("warnings"),
            F.min("quantity_remaining").alias("lowest_quantity"),
        )
    )


def detect_spend_anomalies(
    summary: DataFrame,
    baseline_days: int = 28,
    min_active_days: int = 14,
    z_threshold: float = 3,
) -> DataFrame:
    """Flag daily spend outliers against the tenant's trailing baseline; idle days count as 0."""
    baseline_window = trailing_days_window(
        ["tenant_id"], "event_date", baseline_days, 1
    )
    spend = F.col("total_amount_usd")
    active_days = F.count("*").over(baseline_window)
    baseline_spend = zero_if_null(F.sum(spend).over(baseline_window)).cast("double")
    # Idle days have no rows, so decompose the total sum of squares into a within-group term for
    # active days and a between-group term (active vs. idle). It is exactly 0 for a flat baseline.
    ss_within = active_days * F.var_pop(spend).over(baseline_window)
    ss_between = F.try_divide(
        baseline_spend * baseline_spend * (baseline_days - active_days),
        active_days * baseline_days,
    )
    daily_stats = filter_by_event_type(summary, ORDER_CREATED).select(
        "tenant_id",
        "event_date",
        spend.alias("spend_usd"),
        active_days.cast("int").alias("active_days"),
        (baseline_spend / baseline_days).alias("baseline_mean"),
        F.sqrt(zero_if_null(ss_within + ss_between) / (baseline_days - 1)).alias(
            "baseline_sd"
        ),
    )
    abs_deviation = F.abs(F.col("spend_usd") - F.col("baseline_mean"))
    return daily_stats.withColumn(
        "is_anomaly",
        (F.col("active_days") >= min_active_days)
        & (F.col("baseline_sd") > 0)
        & (abs_deviation > z_threshold * F.col("baseline_sd")),
    )


def estimate_order_value_quantiles(
    silver: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p90 and p99 order value per tenant, with relative rank error 1/`accuracy`."""
    quantiles = F.percentile_approx("amount_usd", [0.5, 0.9, 0.99], accuracy)
    return (
        filter_by_event_type(silver, ORDER_CREATED)
        .groupBy("tenant_id")
        .agg(
            F.count("amount_usd").alias("order_count"),
            quantiles[0].alias("p50_usd"),
            quantiles[1].alias("p90_usd"),
            quantiles[2].alias("p99_usd"),
        )
        .where(F.col("order_count") > 0)
    )


def estimate_distinct_counts(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct suppliers, SKUs and entities per tenant, by month and overall ('all').

    Monthly HyperLogLog sketches of 2^`precision` registers (standard error 0.8% at 14) are merged
    into the overall ones, so the events are aggregated once.
    """
    source_columns = {"suppliers": "supplier", "skus": "sku", "entities": "entity_id"}
    # Hash the values first because the sketches ignore empty strings.
    hashes = {
        name: F.when(F.isnotnull(column), F.xxhash64(column))
        for name, column in source_columns.items()
    }
    sketches = [
        F.hll_sketch_agg(value, precision).alias(name) for name, value in hashes.items()
    ]
    monthly_sketches = events.groupBy(
        "tenant_id", month_start(utc_day("event_time")).alias("month")
    ).agg(F.count("*").alias("events"), *sketches)
    year_month = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(year_month, F.lit("all")))
        )
        .groupBy("tenant_id", "period")
        .agg(
            F.sum("events").alias("event_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in source_columns
            ),
        )
    )
