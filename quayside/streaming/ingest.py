"""Streaming ingestion of messages into bronze, silver and hourly health metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import (
    SECONDS_PER_HOUR,
    micros_between,
    time_bucket,
    to_micros,
)
from quayside.plans.envelope import decode_messages, is_undecodable, is_valid
from quayside.plans.silver import (
    to_silver_rows,
    deduplicate_events,
    to_dead_letter_rows,
)
from quayside.sources.keyed import KeyedTable
from quayside.sources.lake import Lake
from quayside.sources.scratch import cached
from quayside.sources.tables import Table
from quayside.streaming.runner import StreamRun, upsert_writer

INGEST_HEALTH_SCHEMA = """
    hour_start timestamp, messages bigint, undecodable bigint, valid bigint, invalid bigint,
    late bigint"""


def start_bronze(messages: DataFrame, bronze: Table, run: StreamRun) -> StreamingQuery:
    """Append every message to bronze exactly once, including duplicate, late and malformed ones."""
    return run.start(
        messages.sparkSession, bronze.stream_writer(decode_messages(messages))
    )


def silver_tables(root: str) -> tuple[KeyedTable, KeyedTable]:
    """Return the lake's target tables for `start_silver`. No other job may write to them."""
    return Lake(root).live_silver, Lake(root).live_dead_letter


def start_silver(
    messages: DataFrame, silver: KeyedTable, dead_letter: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that upserts into the silver and dead-letter tables without table lookups.

    The state store holds the earliest version seen for each id, so a batch processes only its own
    rows. An id moves between the tables when an earlier version with the opposite validity arrives.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as updates:
            conflicts = updates.where("is_contested")
            silver.upsert(
                to_silver_rows(updates),
                removed=to_dead_letter_rows(conflicts).select("event_id"),
            )
            dead_letter.upsert(
                to_dead_letter_rows(updates),
                removed=to_silver_rows(conflicts).select("event_id"),
            )

    has_mixed_validity = (F.bool_or(is_valid()) & F.bool_or(~is_valid())).alias(
        "is_contested"
    )
    deduplicated = deduplicate_events(decode_messages(messages), has_mixed_validity)
    writer = deduplicated.writeStream.outputMode("update").foreachBatch(process_batch)
    return run.start(messages.sparkSession, writer)


def health_table(path: str) -> KeyedTable:
    """Return the target table for `start_ingest_health`."""
    return KeyedTable(path, INGEST_HEALTH_SCHEMA, ("hour_start",))


def ingest_health(
    messages: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count undecodable, valid, invalid and late messages per UTC hour of arrival."""
    hour = F.timestamp_seconds(
        time_bucket("received_at", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    is_late = micros_between("event_time", "received_at") > to_micros(late_after)
    return (
        decode_messages(messages, keep=["received_at"])
        .groupBy(hour.alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_undecodable()).alias("undecodable"),
            F.count_if(is_valid()).alias("valid"),
            F.count_if(~is_valid() & ~is_undecodable()).alias("invalid"),
            F.count_if(is_valid() & is_late).alias("late"),
        )
    )


def start_ingest_health(
    messages: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that upserts `ingest_health` results. It keeps one state row per hour."""
    return run.start(
        messages.sparkSession, upsert_writer(ingest_health(messages), table)
    )
