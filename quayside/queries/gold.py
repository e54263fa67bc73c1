"""Queries for building, exporting and correcting the gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.concurrency import map_concurrently
from quayside.jobs import lake as jobs
from quayside.jobs.incremental import IncrementalLake
from quayside.operators.joins import stack
from quayside.plans import changes, orders, summaries
from quayside.queries import common
from quayside.sources.inputs import read_input
from quayside.sources.lake import Lake
from quayside.sources.scratch import create_scratch_folder

# Map table-specific column names to a common schema so the tables can be unioned.
_SUMMARY_COLUMN_MAPPING = {
    "event_type": "group_value",
    "supplier": "group_value",
    "event_count": "row_count",
    "order_count": "row_count",
    "delay_event_count": "row_count",
    "total_amount_usd": "amount_usd",
    "total_spend_usd": "amount_usd",
    "order_value_usd": "amount_usd",
    "total_delay_days": "delay_days",
    "supplier_delay_days": "delay_days",
    "avg_quantity_remaining": "average",
    "avg_order_value_usd": "average",
}
_EXPORT_COLUMN_MAPPING = {
    "event_date": "day_start",
    "order_date": "day_start",
    "total_amount_usd": "amount_usd",
    "total_delay_days": "delay_days",
}


def _create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(create_scratch_folder(spark, "lake"))
    lake.silver.replace(common.load_full_silver(spark, data_dir))
    return lake


def _union_tables(
    tables: dict[str, DataFrame], label: str, column_mapping: dict[str, str]
) -> DataFrame:
    return stack(
        [
            df.withColumnsRenamed(column_mapping).withColumn(label, F.lit(name))
            for name, df in tables.items()
        ]
    )


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four summary tables from the silver table and return the daily tenant summary."""
    lake = _create_lake_with_silver(spark, data_dir)
    jobs.rebuild_gold(spark, lake)
    return lake.gold("daily_tenant_summary").read(spark)


def gold_order_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the order-level table, which joins orders to their delay reports."""
    lake = _create_lake_with_silver(spark, data_dir)
    jobs.rebuild_order_level(spark, lake)
    return lake.gold("order_level").read(spark)


def _union_exports(spark: SparkSession, lake: Lake) -> DataFrame:
    exports = {name: lake.export(name).read(spark) for name in jobs.EXPORTED_TABLES}
    return _union_tables(exports, "export_name", _EXPORT_COLUMN_MAPPING).select(
        "export_name",
        "tenant_id",
        "day_start",
        "amount_usd",
        "delay_days",
        "event_type",
        "event_count",
        "avg_quantity_remaining",
        "po_entity_id",
        "supplier",
        "was_delayed",
    )


def export_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily summary and order-level tables as plain Parquet and return their union."""
    lake = _create_lake_with_silver(spark, data_dir)
    rebuild_jobs = (jobs.rebuild_gold, jobs.rebuild_order_level)
    map_concurrently(spark, lambda rebuild: rebuild(spark, lake), rebuild_jobs)
    jobs.export_gold(spark, lake)
    return _union_exports(spark, lake)


def refresh_through_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all tables before and after ingesting pending messages; return both exports."""
    lake = Lake(create_scratch_folder(spark, "lake"))
    bronze = common.bronze(spark, data_dir)
    jobs.refresh_and_export(bronze, lake)
    lake.bronze.append(common.load_pending_events(spark, data_dir))
    jobs.refresh_and_export(bronze.unionByName(lake.bronze.read(spark)), lake)
    return _union_exports(spark, lake)


def stored_lake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending messages, rebuild the gold tables and return per-tenant metrics."""
    lake = Lake(create_scratch_folder(spark, "lake"))
    for events in (
        common.bronze(spark, data_dir),
        common.load_pending_events(spark, data_dir),
    ):
        IncrementalLake(lake.root).merge_events(events)
    jobs.rebuild_all_gold(spark, lake)
    return jobs.tenant_report(read_input(spark, data_dir, "tenants"), lake)


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lake before and after ingesting pending messages; return all four summaries."""
    lake = Lake(create_scratch_folder(spark, "lake"))
    bronze = common.bronze(spark, data_dir)
    jobs.refresh(bronze, lake)
    lake.bronze.append(common.load_pending_events(spark, data_dir))
    _, report = jobs.refresh(bronze.unionByName(lake.bronze.read(spark)), lake)
    tables = {name: lake.gold(name).read(spark) for name in report.rows_written}
    return _union_tables(tables, "table_name", _SUMMARY_COLUMN_MAPPING).select(
        "table_name",
        "tenant_id",
        "event_date",
        "group_value",
        "row_count",
        "amount_usd",
        "delay_days",
        "average",
    )


def supplier_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, total spend and average order value per tenant."""
    return summaries.supplier_spend_summary(
        common.load_clean_events(spark, data_dir, "amount_usd")
    )


def daily_supplier_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and total order value per tenant, day and supplier."""
    events = common.load_clean_events(spark, data_dir, "supplier", "amount_usd")
    return summaries.daily_supplier_activity(events)


def daily_supplier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay report count and total delay days per tenant, day and supplier."""
    events = common.load_clean_events(spark, data_dir, "supplier", "delay_days")
    return summaries.daily_supplier_delay(events)


def top_supplier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of the daily supplier delay summary by total delay days."""
    return summaries.top_supplier_delays(daily_supplier_delay(spark, data_dir))


def delay_rate_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's delay rate alongside the overall rate."""
    return orders.delay_rate_by_supplier(
        common.load_clean_events(spark, data_dir, *orders.ORDER_FIELDS)
    )


def order_level_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one labelled row per order event, using only same-tenant delay reports."""
    return common.load_labelled_orders(spark, data_dir)


def messages_to_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake from raw messages only and return its supplier delay rates."""
    lake = Lake(create_scratch_folder(spark, "lake"))
    jobs.backfill_orders(read_input(spark, data_dir, "erp_messages"), lake)
    return orders.compute_supplier_delay_totals(lake.silver.read(spark))


def late_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending messages to the summary table and return corrections to published metrics."""
    lake = IncrementalLake(create_scratch_folder(spark, "live"))
    lake.merge_events(common.bronze(spark, data_dir))
    lake.update_summary(spark)
    last_published_day = lake.summary.read(spark).agg(F.max("event_date")).scalar()
    lake.merge_events(common.load_pending_events(spark, data_dir))
    lake.update_summary(spark)
    return changes.find_summary_corrections(
        lake.summary.last_changes(spark), last_published_day
    )


def order_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert labelled orders from pending messages and return the table with changes annotated."""
    lake = IncrementalLake(create_scratch_folder(spark, "live"))
    for events in (
        common.bronze(spark, data_dir),
        common.load_pending_events(spark, data_dir),
    ):
        lake.merge_events(events)
        lake.update_orders(spark)
    return changes.annotate_order_changes(
        lake.orders.read(spark), lake.orders.last_changes(spark)
    )
