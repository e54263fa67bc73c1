"""Reports on suppliers and tenants."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import executive, summaries, suppliers, tenants
from quayside.queries import common
from quayside.sources.inputs import read_input


def supplier_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly orders and delays per tenant and supplier, with prior-month spend."""
    events = common.load_clean_events(
        spark, data_dir, "supplier", "amount_usd", "delay_days"
    )
    activity = summaries.daily_supplier_activity(events)
    return suppliers.build_monthly_scorecard(
        activity, summaries.daily_supplier_delay(events)
    )


def supplier_rolling_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's delay rate over the trailing 30 and 90 days."""
    return suppliers.compute_rolling_delay_rate(
        common.load_labelled_orders(spark, data_dir)
    )


def top_suppliers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's top five suppliers by spend, with their spend share and delay rate."""
    orders = common.load_labelled_orders(spark, data_dir)
    return suppliers.get_top_suppliers_by_spend(
        orders, read_input(spark, data_dir, "tenants")
    )


def delay_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delay frequency and duration by supplier and reason."""
    events = common.load_clean_events(
        spark, data_dir, "supplier", "reason", "delay_days"
    )
    return suppliers.summarize_delay_reasons(events)


def supplier_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change from first to latest unit price per tenant, supplier and SKU."""
    events = common.load_clean_events(
        spark, data_dir, "supplier", "sku", "unit_price_usd"
    )
    return suppliers.compute_price_trends(
        events, read_input(spark, data_dir, "price_history")
    )


def approx_frequent_delay_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers that account for at least 1% of all delay events."""
    return suppliers.find_frequently_delayed_suppliers(
        common.load_clean_events(spark, data_dir, "supplier")
    )


def latest_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported quantity per tenant and SKU from low-stock events."""
    events = common.load_clean_events(spark, data_dir, "sku", "quantity_remaining")
    return tenants.get_latest_stock_levels(events)


def daily_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each tenant's daily spend against a baseline of the previous 28 days."""
    return tenants.detect_spend_anomalies(common.load_daily_summary(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each tenant's order values."""
    return tenants.estimate_order_value_quantiles(
        common.load_clean_events(spark, data_dir, "amount_usd")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tenant's distinct supplier, SKU and entity counts, per month and overall."""
    return tenants.estimate_distinct_counts(
        common.load_clean_events(spark, data_dir, "supplier", "sku")
    )


def tenant_executive_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a narrative report for each tenant covering spend, delays and prediction usage."""
    return executive.build_executive_reports(
        common.load_labelled_orders(spark, data_dir),
        read_input(spark, data_dir, "prediction_log"),
        read_input(spark, data_dir, "tenants"),
    )
