"""Test streams on edge-case data split randomly into three files, with a crash and restarts.

Each stream's final table must match the batch SQL result over the full input.
"""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside import cli, schemas
from quayside.jobs.serving import serve_predictions
from quayside.plans.changes import to_published_summary
from quayside.plans.silver import with_payload_text
from quayside.queries import common, gold_sql, scoring_sql, streams_sql
from quayside.queries import common_sql as base
from quayside.sources.inputs import INPUT_SCHEMAS, read_input
from quayside.sources.tables import Table, column_names
from quayside.streaming import alerts, ingest, matches, serving, summaries
from quayside.streaming.runner import STATE_SETTINGS, StreamRun
from tests.builders import (
    make_arrow_table,
    make_delay_event,
    make_low_stock_event,
    order,
)
from tests.comparison import assert_matches_sql, collect_records, rows
from tests.settings import measured


class FileStreamSource:
    """Manage the input directory and checkpoint for a file-based test stream."""

    def __init__(self, spark, root: Path, table_name: str):
        self.spark, self.table = spark, table_name
        self.folder = root / "input"
        self.checkpoint = root / "checkpoint"
        self.folder.mkdir()

    def deliver(self, arrow_table):
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(arrow_table, path)
        # Spark's file source processes files in modification time order.
        os.utime(path, (path.stat().st_mtime + file_index,) * 2)

    def catch_up(self, start_query):
        source = Table(str(self.folder), INPUT_SCHEMAS[self.table])
        stream_df = source.read_stream(self.spark, maxFilesPerTrigger=1)
        query = start_query(stream_df, StreamRun(str(self.checkpoint)))
        query.awaitTermination()
        return query

    def forget_commit(self, batch_id: int):
        """Delete a batch's commit marker to simulate a crash after its output was written."""
        for marker in (self.checkpoint / "commits").iterdir():
            if marker.name.strip(".").split(".")[0] == str(batch_id):
                marker.unlink()


@pytest.fixture
def play(spark, odd_dir, tmp_path):
    def replay_table(table_name, start_query):
        source = FileStreamSource(spark, tmp_path, table_name)
        input_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(input_table.num_rows), input_table.num_rows
        )
        source.deliver(input_table.take(shuffled_indices[0::3]))
        source.deliver(input_table.take(shuffled_indices[1::3]))
        source.catch_up(start_query)
        source.forget_commit(1)
        source.deliver(input_table.take(shuffled_indices[2::3]))
        source.catch_up(start_query)
        source.catch_up(start_query)

    return replay_table


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_bronze(spark, odd_dir, play, output):
    bronze = Table(output, schemas.BRONZE)
    play("erp_messages", lambda df, config: ingest.start_bronze(df, bronze, config))
    assert_matches_sql(
        with_payload_text(bronze.read(spark)), streams_sql.BRONZE_EVENTS, odd_dir
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
    with pytest.raises(RuntimeError, match="would hide added rows"):
        bronze.append(common.bronze(spark, odd_dir))


def test_silver_and_dead_letters(spark, odd_dir, play, output):
    silver, dead_letter = ingest.silver_tables(output)
    play(
        "erp_messages",
        lambda df, config: ingest.start_silver(df, silver, dead_letter, config),
    )
    assert_matches_sql(
        with_payload_text(silver.read(spark)), streams_sql.SILVER_EVENTS, odd_dir
    )
    for _ in range(2):
        cli.main(["snapshot-silver", "--lake-root", output])
    assert all("/snapshots/" in path for path in dead_letter.read(spark).inputFiles())
    dead_letter_sql = base.build_dead_letters(base.PENDING_EVENTS)
    assert_matches_sql(
        with_payload_text(dead_letter.read(spark)), dead_letter_sql, odd_dir
    )


def test_ingest_health(spark, odd_dir, play, output):
    table = ingest.health_table(output)
    play(
        "erp_messages", lambda df, config: ingest.start_ingest_health(df, table, config)
    )
    assert_matches_sql(table.read(spark), streams_sql.INGEST_HEALTH, odd_dir)


def test_summary_and_online_features(spark, odd_dir, play, output):
    tables = summaries.StreamedSummary(output)
    play(
        "erp_events",
        lambda df, config: summaries.start_summary(df, tables, config, True),
    )
    summary_df = to_published_summary(tables.summary.read(spark))
    assert_matches_sql(summary_df, gold_sql.DAILY_TENANT_SUMMARY, odd_dir)
    assert_matches_sql(
        tables.online_features.read(spark), streams_sql.ONLINE_FEATURES, odd_dir
    )


def test_earlier_duplicates_repeatedly_supersede_event(spark, tmp_path, output):
    tables = summaries.StreamedSummary(output)
    source = FileStreamSource(spark, tmp_path, "erp_events")
    # Event time decreases with each batch, except for one redelivery. The fourth batch is invalid.
    for order_id, day in (("P1", 9), ("P1", 8), ("P1", 8), (None, 7), ("P1", 6)):
        events = [
            order(event_id, order_id, f"2026-01-0{day}") for event_id in ("e1", None)
        ]
        source.deliver(make_arrow_table(schemas.BRONZE, events))
    source.catch_up(lambda df, config: summaries.start_summary(df, tables, config))
    counts_by_version = [
        rows(
            tables.summary.read(spark, version).selectExpr(
                "day(event_date)", "event_count"
            )
        )
        for version in range(1, 6)
    ]
    assert counts_by_version == [[(9, 2)], [(8, 2)], [(8, 2)], [], [(6, 2)]]


@pytest.mark.parametrize("batch_times", [(2000, 1000), (1000, 1000)])
def test_summary_handles_non_increasing_batch_timestamps(
    spark, tmp_path, output, batch_times
):
    tables = summaries.StreamedSummary(output)
    source = FileStreamSource(spark, tmp_path, "erp_events")
    (tmp_path / "file").touch()
    unwritable_tables = summaries.StreamedSummary(str(tmp_path / "file"))
    for batch_id, (timestamp_ms, day) in enumerate(
        zip(batch_times, ("2026-01-09", "2026-01-08"))
    ):
        events = [
            order("displaced", "P1", day),
            order("redelivered", "P2", "2026-01-01"),
        ]
        source.deliver(make_arrow_table(schemas.BRONZE, events))
        # A failed attempt leaves the batch timestamp in the offset log for the test to override.
        with pytest.raises(StreamingQueryException):
            source.catch_up(
                lambda df, config: summaries.start_summary(
                    df, unwritable_tables, config
                )
            )
        offset_file = source.checkpoint / "offsets" / str(batch_id)
        offset_file.write_text(
            re.sub(
                r'(?<="batchTimestampMs":)\d+',
                str(timestamp_ms),
                offset_file.read_text(),
            )
        )
        offset_file.with_name(f".{batch_id}.crc").unlink()
        source.catch_up(lambda df, config: summaries.start_summary(df, tables, config))
    counts_df = tables.summary.read(spark).selectExpr("day(event_date)", "event_count")
    assert rows(counts_df) == [(1, 1), (8, 1)]


def test_delay_matches(spark, odd_dir, play, output):
    tables = matches.DelayMatches(output)
    play(
        "erp_events", lambda df, config: matches.start_delay_matches(df, tables, config)
    )
    assert (
        assert_matches_sql(tables.pairs.read(spark), streams_sql.DELAY_MATCHES, odd_dir)
        > 0
    )


def test_delay_windows(spark, odd_dir, play, output):
    table = alerts.delay_window_table(output)
    play("erp_events", lambda df, config: alerts.start_delay_windows(df, table, config))
    assert assert_matches_sql(table.read(spark), streams_sql.DELAY_WINDOWS, odd_dir) > 0


def test_most_duplicates_are_dropped_before_stateful_deduplication(
    spark, tmp_path, output
):
    table = alerts.delay_window_table(output)
    source = FileStreamSource(spark, tmp_path, "erp_events")
    events = [
        make_delay_event(event_id, "P1", "2026-01-09", supplier="A")
        for event_id in ("e1", "e2", None)
    ]
    source.deliver(make_arrow_table(schemas.BRONZE, events * 10_000))
    query = source.catch_up(
        lambda df, config: alerts.start_delay_windows(df, table, config)
    )
    (dedup_operator,) = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 30
    assert any(name.startswith("rocksdb") for name in dedup_operator.customMetrics)
    assert rows(table.read(spark).select("delay_events")) == [(3,)] * 7


def test_low_stock_episodes(spark, odd_dir, play, output):
    table = alerts.episode_table(output)
    play(
        "erp_events",
        lambda df, config: alerts.start_low_stock_episodes(df, table, config),
    )
    episodes_df = table.read(spark).select(*column_names(alerts.EPISODES_SCHEMA))
    assert assert_matches_sql(episodes_df, streams_sql.LOW_STOCK_EPISODES, odd_dir) > 0


def test_late_warning_merges_episodes_at_48_hour_gap_boundary(spark, tmp_path, output):
    table = alerts.episode_table(output)
    source = FileStreamSource(spark, tmp_path, "erp_events")
    batches = [
        ["2026-01-01", "2026-01-05", "2026-01-07T00:00:00.000001"],
        ["2026-01-03"],
    ]
    warning_counts = []
    for event_times in batches:
        warnings = [make_low_stock_event(time, time, sku="a") for time in event_times]
        source.deliver(make_arrow_table(schemas.BRONZE, warnings))
        source.catch_up(
            lambda df, config: alerts.start_low_stock_episodes(df, table, config)
        )
        warning_counts.append(rows(table.read(spark).select("warnings")))
    assert warning_counts == [[(1,), (1,), (1,)], [(1,), (3,)]]


def test_streaming_and_batch_share_prediction_log(spark, odd_dir, play, output):
    users_df = read_input(spark, odd_dir, "app_users")
    model = common.load_serving_model(spark, odd_dir)
    stream_responses, batch_responses = (
        Table(f"{output}/{name}", schemas.SCORING_RESPONSES) for name in "ab"
    )
    log_table = Table(f"{output}/log", schemas.PREDICTION_LOG)
    existing_log_df = read_input(spark, odd_dir, "prediction_log")
    initial_count = log_table.append(existing_log_df)
    play(
        "scoring_requests",
        lambda df, config: serving.start_predictions(
            df, users_df, model, stream_responses, log_table, config
        ),
    )
    serve_predictions(
        read_input(spark, odd_dir, "scoring_requests"),
        users_df,
        model,
        batch_responses,
        log_table,
    )
    response_count = assert_matches_sql(
        stream_responses.read(spark), scoring_sql.SCORED_REQUESTS, odd_dir
    )
    assert log_table.read(spark).count() == initial_count + 2 * response_count
    new_records = collect_records(
        log_table.read(spark).join(existing_log_df, "prediction_id", "anti")
    )
    assert len({row["prediction_id"] for row in new_records}) == 2 * response_count > 0
    assert all(None not in row.values() for row in new_records)


@pytest.mark.parametrize(
    ("start", "tables", "event_type"),
    [
        (matches.start_delay_matches, matches.DelayMatches, schemas.ORDER_CREATED),
        (alerts.start_low_stock_episodes, alerts.episode_table, schemas.LOW_STOCK),
    ],
)
def test_rows_read_by_small_batch_do_not_grow_with_history(
    spark, tmp_path, start, tables, event_type
):
    def measure_rows_read(history_size: int) -> int:
        root = tmp_path / str(history_size)
        root.mkdir()
        source = FileStreamSource(spark, root, "erp_events")
        sink = tables(str(root / "output"))
        history_df = spark.range(history_size).selectExpr(
            *(
                f"md5(string(id)) AS {name}"
                for name in ("event_id", "tenant_id", "entity_id")
            ),
            f"'{event_type}' AS event_type",
            "map('sku', 'a') AS payload",
            "timestamp_seconds(id * 600) AS event_time",
        )
        source.deliver(history_df.toArrow())
        source.catch_up(lambda df, config: start(df, sink, config))
        batch = [
            make_delay_event("d", "P1", "1972-01-01"),
            make_low_stock_event("w", "1972-01-01", sku="a"),
        ]
        source.deliver(make_arrow_table(schemas.BRONZE, batch))
        with measured(spark) as metrics:
            source.catch_up(lambda df, config: start(df, sink, config))
        return metrics["rows_read"]

    assert 0 < measure_rows_read(10_000) == measure_rows_read(1_000) < 100
