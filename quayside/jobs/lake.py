"""Full rebuilds of the silver, gold and exported tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside.concurrency import map_concurrently
from quayside.plans import orders, silver, summaries
from quayside.plans.envelope import decode_messages, envelope_rules
from quayside.schemas import EVENT_TYPES
from quayside.sources.lake import GOLD_SCHEMAS, Lake

log = logging.getLogger(__name__)

EXPORTED_TABLES = ("daily_tenant_summary", "order_level")


@dataclass(frozen=True)
class SilverReport:
    """Row counts for a silver rebuild: valid rows by event type, rejected rows by reason."""

    rows_read: int
    duplicates_removed: int
    valid_rows: int
    rejected_rows: int
    event_types: dict[str, int]
    rejections: dict[str, int]


@dataclass(frozen=True)
class GoldReport:
    """Silver rows read, rows written per table, and the top ten daily supplier delays."""

    rows_read: int
    rows_written: dict[str, int]
    top_supplier_delays: list[Row]


@dataclass(frozen=True)
class OrderLevelReport:
    """Row count and delay rates of the order table.

    Per-supplier rates are stored in a table rather than collected, as there can be many suppliers.
    """

    rows_written: int
    overall_delay_rate: float | None
    delay_rate_by_supplier: DataFrame


def rebuild_silver(
    bronze_df: DataFrame, lake: Lake, keep_null_ids: bool = False
) -> SilverReport:
    """Rebuild the silver and dead-letter tables from the full bronze table.

    The dead-letter table is overwritten even when no rows are rejected, to clear stale rows.
    """
    event_type_counts = lake.silver.replace_counting(
        silver.to_silver_rows(silver.deduplicate_bronze(bronze_df, keep_null_ids)),
        {name: F.col("event_type") == name for name in EVENT_TYPES},
    )
    rejection_counts = lake.dead_letter.replace_counting(
        silver.derive_dead_letters(
            bronze_df, lake.silver.read(bronze_df.sparkSession), keep_null_ids
        ),
        {name: F.col("validation_error") == name for name in envelope_rules()},
    )
    total = bronze_df.count()
    valid = sum(event_type_counts.values())
    rejected = sum(rejection_counts.values())
    report = SilverReport(
        total,
        total - valid - rejected,
        valid,
        rejected,
        event_type_counts,
        rejection_counts,
    )
    log.info("%s", report)
    return report


def rebuild_gold(spark: SparkSession, lake: Lake) -> GoldReport:
    """Rebuild the four summary tables from the stored silver table."""
    return _replace_summaries(lake.read_silver(spark), lake)


def _replace_summaries(events: DataFrame, lake: Lake) -> GoldReport:
    spark = events.sparkSession
    # Using tenant_id as the last sort key lets a high-volume day be split across several files.
    daily_df = summaries.daily_tenant_summary(events).orderBy(
        "event_date", "event_type", "tenant_id"
    )
    tables = {
        "daily_tenant_summary": daily_df,
        "supplier_spend_summary": summaries.supplier_spend_summary(events),
        "daily_supplier_activity": summaries.daily_supplier_activity(events),
        "daily_supplier_delay": summaries.daily_supplier_delay(events),
    }
    row_counts = map_concurrently(
        spark, lambda name: lake.gold(name).replace(tables[name]), tables
    )
    top_delays_df = summaries.top_supplier_delays(
        lake.gold("daily_supplier_delay").read(spark)
    )
    report = GoldReport(
        events.count(), dict(zip(tables, row_counts)), top_delays_df.collect()
    )
    log.info("%s", report)
    return report


def rebuild_order_level(
    spark: SparkSession, lake: Lake, tenant_scoped: bool = False
) -> OrderLevelReport:
    """Rebuild the labelled order table and supplier delay rates from the stored silver table."""
    return _replace_order_level(lake.read_silver(spark), lake, tenant_scoped)


def _replace_order_level(
    events: DataFrame, lake: Lake, tenant_scoped: bool = False
) -> OrderLevelReport:
    spark = events.sparkSession
    table = lake.gold("order_level")
    counts = table.replace_counting(
        orders.order_level(events, tenant_scoped),
        {"written": F.lit(True), "delayed": F.col("was_delayed") == 1},
    )
    delay_rate = counts["delayed"] / counts["written"] if counts["written"] else None
    log.info("order_level: %d rows, delay rate %s", counts["written"], delay_rate)
    lake.supplier_rates.replace(
        orders.compute_delay_rates_from_orders(table.read(spark), delay_rate)
    )
    return OrderLevelReport(
        counts["written"], delay_rate, lake.supplier_rates.read(spark)
    )


def rebuild_all_gold(
    spark: SparkSession, lake: Lake
) -> tuple[GoldReport, OrderLevelReport]:
    """Rebuild the summaries and the order table concurrently from the same silver DataFrame."""
    events = lake.read_silver(spark)
    rebuilds = (_replace_summaries, _replace_order_level)
    return tuple(
        map_concurrently(spark, lambda rebuild: rebuild(events, lake), rebuilds)
    )


def export_gold(
    spark: SparkSession, lake: Lake, table_names: tuple[str, ...] = EXPORTED_TABLES
) -> dict[str, int]:
    """Overwrite the plain Parquet exports of the gold tables and return their row counts."""

    def export_table(name: str) -> int:
        df = lake.gold(name).read_committed(spark)
        return lake.export(name).replace(summaries.cast_for_export(df))

    row_counts = dict(
        zip(table_names, map_concurrently(spark, export_table, table_names))
    )
    log.info("exported %s", row_counts)
    return row_counts


def refresh(bronze_df: DataFrame, lake: Lake) -> tuple[SilverReport, GoldReport]:
    """Rebuild silver, then the summaries. If silver fails, the summaries are left unchanged."""
    silver_report = rebuild_silver(bronze_df, lake)
    return silver_report, rebuild_gold(bronze_df.sparkSession, lake)


def refresh_and_export(bronze_df: DataFrame, lake: Lake) -> dict[str, int]:
    """Run `refresh`, rebuild the order table, then write both exports and return their row counts.

    If a stage fails, the tables of later stages are left unchanged and the run is safe to retry.
    """
    refresh(bronze_df, lake)
    rebuild_order_level(bronze_df.sparkSession, lake)
    return export_gold(bronze_df.sparkSession, lake)


def tenant_report(tenants_df: DataFrame, lake: Lake) -> DataFrame:
    """Compute per-tenant metrics using only the stored gold tables. Nothing is written."""
    gold_dfs = {
        name: lake.gold(name).read_committed(tenants_df.sparkSession)
        for name in GOLD_SCHEMAS
    }
    return summaries.compute_tenant_metrics(tenants_df, **gold_dfs)


def backfill_orders(messages_df: DataFrame, lake: Lake) -> OrderLevelReport:
    """Build a new lake's bronze, silver, dead-letter and order tables from raw messages."""
    spark = messages_df.sparkSession
    lake.bronze.create(decode_messages(messages_df))
    rebuild_silver(lake.bronze.read(spark), lake)
    return rebuild_order_level(spark, lake)
