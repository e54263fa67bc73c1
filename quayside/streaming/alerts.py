"""Streaming alerts on the bronze stream: frequent supplier delays and low-stock episodes.

Both count every distinct valid version of an event instead of picking one per id, so counts never
need to be retracted. They set no watermark, because events may arrive months late.
"""

from collections.abc import Iterator
from datetime import timedelta
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import micros_between, time_bucket, to_micros
from quayside.functions.numbers import total
from quayside.operators.joins import semi_join
from quayside.operators.running import preceding_rows_window
from quayside.plans.silver import (
    to_silver_rows,
    filter_by_event_type,
    with_payload_fields,
)
from quayside.schemas import LOW_STOCK, SHIPMENT_DELAYED
from quayside.sources.keyed import KeyedTable
from quayside.sources.scratch import cached
from quayside.sources.tables import column_names
from quayside.streaming.runner import StreamRun, upsert_writer

DELAY_WINDOWS_SCHEMA = """
    supplier string, window_start timestamp, delay_events bigint, total_delay_days bigint,
    max_delay_days int"""
EPISODES_SCHEMA = """
    tenant_id string, sku string, first_time timestamp, last_time timestamp, warnings bigint,
    lowest_quantity int"""

_ITEM_KEY = ("tenant_id", "sku")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows across the entire history of a stream.

    Unlike the batch version, Spark's streaming `distinct` shuffles every row. Deduplicating within
    each task first prevents a spike of redeliveries from overloading a single state partition.
    """
    columns = df.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique = pa.table(batch).group_by(columns, use_threads=False).aggregate([])
            yield from unique.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).distinct()


def delay_window_table(path: str) -> KeyedTable:
    """Return the target table for `start_delay_windows`."""
    return KeyedTable(path, DELAY_WINDOWS_SCHEMA, ("supplier", "window_start"))


def delay_windows(events: DataFrame, days: int = 7, min_reports: int = 3) -> DataFrame:
    """Aggregate supplier delays over sliding windows of `days` UTC days.

    Windows with fewer than `min_reports` delay reports are dropped.
    """
    delays = filter_by_event_type(
        to_silver_rows(events), SHIPMENT_DELAYED, "supplier"
    ).select("event_id", "tenant_id", "event_time", "supplier", "delay_days")
    return (
        deduplicate_stream(delays)
        .groupBy("supplier", F.window("event_time", f"{days} days", "1 day"))
        .agg(
            F.count("*").alias("delay_events"),
            total("delay_days").alias("total_delay_days"),
            F.max("delay_days").alias("max_delay_days"),
        )
        .where(F.col("delay_events") >= min_reports)
        .withColumn("window_start", F.col("window.start"))
        .select(*column_names(DELAY_WINDOWS_SCHEMA))
    )


def start_delay_windows(
    events: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that upserts `delay_windows` results, including open windows."""
    return run.start(events.sparkSession, upsert_writer(delay_windows(events), table))


def episode_table(path: str) -> KeyedTable:
    """The table that `start_low_stock_episodes` keeps: `EPISODES` and the slots that they span."""
    schema = f"{EPISODES_SCHEMA}, first_slot bigint, last_slot bigint"
    return KeyedTable(
        path, schema, (*_ITEM_KEY, "first_time"), cluster_by=("last_slot", *_ITEM_KEY)
    )


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Merge intervals into one row per item and `group_key`."""
    return (
        intervals.groupBy(*_ITEM_KEY, group_key.alias("part"))
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("warnings").alias("warnings"),
            F.min("lowest_quantity").alias("lowest_quantity"),
            F.min("first_slot").alias("first_slot"),
            F.max("last_slot").alias("last_slot"),
        )
        .drop("part")
    )


def aggregate_warning_bursts(warnings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate warnings into one interval per item and time slot.

    Slots are `max_gap` wide, so an item's warnings within a slot always belong to one episode.
    """
    event_time = F.col("event_time")
    slot = time_bucket("event_time", int(max_gap.total_seconds()))
    bounds = {
        "first_time": event_time,
        "last_time": event_time,
        "first_slot": slot,
        "last_slot": slot,
    }
    metrics = {"warnings": F.lit(1), "lowest_quantity": F.col("quantity_remaining")}
    return _merge_intervals(warnings.withColumns(bounds | metrics), slot)


def sessionize_intervals(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each item's bursts and existing episodes, splitting at gaps longer than `max_gap`."""
    # At most two rows start per slot, so the time range bounds the window size even for hot keys.
    previous_end = F.max("last_time").over(
        preceding_rows_window(_ITEM_KEY, "first_time")
    )
    gap = micros_between(previous_end, "first_time")
    item_window = Window.partitionBy(*_ITEM_KEY).orderBy("first_time")
    sessionized = intervals.withColumn(
        "starts_episode", gap > to_micros(max_gap)
    ).withColumn("episode", F.count_if("starts_episode").over(item_window))
    return _merge_intervals(sessionized, F.col("episode"))


def _adjacent_slots_filter(slots: list[int]) -> Column:
    """Match episodes overlapping `slots` or adjacent slots, using ranges for predicate pushdown."""
    predicate = F.lit(False)
    candidate_slots = sorted({slot + offset for slot in slots for offset in (-1, 0, 1)})
    for _, group in groupby(
        enumerate(candidate_slots), lambda entry: entry[1] - entry[0]
    ):
        slot_range = [slot for _, slot in group]
        predicate |= (F.col("last_slot") >= slot_range[0]) & (
            F.col("first_slot") <= slot_range[-1]
        )
    return predicate


def start_low_stock_episodes(
    events: DataFrame,
    table: KeyedTable,
    run: StreamRun,
    max_gap: timedelta = timedelta(hours=48),
) -> StreamingQuery:
    """Start a query that maintains low-stock episodes per item. A late warning may merge two.

    Spark's session windows would need a watermark, or would rewrite all episodes in every batch.
    Instead, each batch reads and extends only the episodes close in time to its new warnings.
    """

    def process_batch(new_warnings: DataFrame, batch_id: int) -> None:
        with cached(aggregate_warning_bursts(new_warnings, max_gap)) as bursts:
            # Safe to collect: the number of slots is bounded by the time range.
            slots = bursts.select("last_slot").distinct().collect()
            slot_filter = _adjacent_slots_filter([slot for (slot,) in slots])
            stored = table.read_part(
                bursts.sparkSession,
                lambda df: semi_join(df.where(slot_filter), bursts.select(*_ITEM_KEY)),
            )
            with cached(stored) as existing:
                episodes = sessionize_intervals(existing.unionByName(bursts), max_gap)
                table.replace_rows(existing, episodes, version=batch_id + 1)

    warnings = filter_by_event_type(
        with_payload_fields(to_silver_rows(events), "sku"), LOW_STOCK, "sku"
    ).select("event_id", *_ITEM_KEY, "event_time", "quantity_remaining")
    writer = deduplicate_stream(warnings).writeStream.foreachBatch(process_batch)
    return run.start(events.sparkSession, writer)
