"""Test that incremental merges match a full rebuild, including after replays and failures."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.jobs.features import materialize_online
from quayside.jobs.incremental import IncrementalLake
from quayside.operators import joins
from quayside.plans import changes, summaries
from quayside.plans.features import TENANT_FEATURES
from quayside.plans.silver import (
    deduplicate_events,
    deduplicate_stored_events,
    with_payload_text,
)
from quayside.queries import common
from quayside.queries import common_sql as base
from quayside.sources.keyed import KeyedTable
from quayside.sources.lake import Lake
from quayside.sources.tables import Table
from tests.builders import at, make_delay_event, make_df, order
from tests.comparison import assert_matches_sql, assert_same_rows, rows
from tests.settings import measured, session_settings


def ingest_events(lake, events):
    lake.merge_events(events)
    lake.update_summary(events.sparkSession)
    lake.update_orders(events.sparkSession)


def test_merge_matches_full_rebuild_and_is_idempotent(spark, odd_dir, tmp_path):
    lake = IncrementalLake(str(tmp_path))
    pending_events = common.load_pending_events(spark, odd_dir)
    for events in (pending_events, common.bronze(spark, odd_dir), pending_events):
        ingest_events(lake, events)
    for table in (lake.silver, lake.dead_letter, lake.summary, lake.orders):
        assert rows(table.last_changes(spark)) == []

    rebuild_sql = base.SILVER_AFTER_MESSAGES
    dead_letter_sql = base.build_dead_letters(base.ALL_EVENTS)
    silver_sql = f"SELECT {base.SILVER_COLUMNS} FROM ({rebuild_sql})"
    assert_matches_sql(with_payload_text(lake.silver.read(spark)), silver_sql, odd_dir)
    assert_matches_sql(
        with_payload_text(lake.dead_letter.read(spark)), dead_letter_sql, odd_dir
    )
    summary = changes.to_published_summary(lake.summary.read(spark))
    assert_matches_sql(summary, base.build_daily_summary(rebuild_sql), odd_dir)
    assert_matches_sql(
        lake.orders.read(spark), base.build_labelled_orders(rebuild_sql), odd_dir
    )


def test_retry_recovers_from_merge_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        order("stays", "P1", "2026-01-05"),
        order("leaves", "P2", "2026-01-06"),
        order("returns", None, "2026-01-07"),
        make_delay_event("moves", "P1", "2026-01-08", delay_days="3"),
    ]
    second_batch = [
        order("leaves", None, "2026-01-01"),
        order("returns", "P3", "2026-01-01"),
        make_delay_event("moves", "P3", "2026-01-02", delay_days="4"),
    ]
    lake = IncrementalLake(str(tmp_path))
    ingest_events(lake, make_df(spark, schemas.BRONZE, first_batch))
    original_replace_rows = KeyedTable.replace_rows

    def fail_on_silver(table, *args):
        if table == lake.silver:
            raise OSError("lost connection")
        return original_replace_rows(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "replace_rows", fail_on_silver)
        lake.merge_events(make_df(spark, schemas.BRONZE, second_batch))
    lake.merge_events(make_df(spark, schemas.BRONZE, second_batch))
    change_feed = changes.list_silver_changes(lake.silver.last_changes(spark))
    expected_changes = [
        ("delete", "leaves"),
        ("insert", "returns"),
        ("update", "moves"),
    ]
    assert rows(change_feed.select("change_type", "event_id")) == expected_changes
    assert rows(lake.dead_letter.read(spark).select("event_id")) == [("leaves",)]

    # Downstream tables now process two silver versions in a single update.
    ingest_events(
        lake, make_df(spark, schemas.BRONZE, [order("new", "P3", "2026-01-05")])
    )
    labels = lake.orders.read(spark).select("event_id", "delay_days")
    assert_same_rows(labels, [("stays", 0), ("returns", 4), ("new", 4)])
    daily_counts = lake.summary.read(spark).select(F.day("event_date"), "event_count")
    assert_same_rows(daily_counts, [(1, 1), (2, 1), (5, 2)])


def test_online_features_expire_and_match_point_in_time_lookups(spark, tmp_path):
    export = Table(str(tmp_path / "export"))
    online_path = str(tmp_path / "online")
    start_date = date(2025, 1, 1)

    def materialize(offset_days):
        days = {"quiet": start_date, "busy": start_date + timedelta(days=offset_days)}
        summary = [(tenant, day, schemas.LOW_STOCK, 1) for tenant, day in days.items()]
        export.replace(
            summaries.cast_for_export(
                make_df(spark, schemas.DAILY_TENANT_SUMMARY, summary)
            )
        )
        return materialize_online(spark, export, online_path)

    online_table = materialize(365)
    tenants = make_df(spark, "tenant_id string", [("quiet",), ("busy",)])
    expected = TENANT_FEATURES.as_of(
        tenants, export.read(spark), F.lit(at("2026-01-01"))
    )
    assert assert_same_rows(online_table.read(spark), expected) == 2
    assert rows(materialize(365).last_changes(spark)) == []
    assert rows(materialize(366).read(spark).select("tenant_id")) == [("busy",)]

    (tmp_path / "export" / "_SUCCESS").unlink()
    with pytest.raises(RuntimeError, match="incomplete"):
        materialize_online(spark, export, online_path)
    assert online_table.version(spark) == 3


def test_merge_does_not_shuffle_payloads_of_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    randbytes = random.Random(0).randbytes
    events = [
        order(f"e{n}", "P1", "2026-01-05", note=randbytes(5_000).hex())
        for n in range(500)
    ]
    lake = IncrementalLake(str(tmp_path))
    for initial_batch in (events[:250], events[250:]):
        lake.merge_events(make_df(spark, schemas.BRONZE, initial_batch))
    batch = [
        order(event_id, "P2", "2026-01-01") for event_id in ("e1", "e2", "e499", "new")
    ]
    monkeypatch.setattr(joins, "BROADCAST_HASHES", 2)
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_auto_broadcast), measured(spark) as metrics:
        lake.merge_events(make_df(spark, schemas.BRONZE, batch))
    assert 0 < metrics["shuffled"] < 500 * 5_000 / 10
    assert rows(lake.silver.read(spark).groupBy("entity_id").count()) == [
        ("P1", 497),
        ("P2", 4),
    ]


def test_silver_initial_load_and_read_do_not_shuffle_unchanged_rows(spark, tmp_path):
    randbytes = random.Random(0).randbytes
    events = [
        order(f"e{n}", "P1", "2026-01-05", note=randbytes(5_000).hex())
        for n in range(500)
    ]
    batch = [order(event_id, "P2", "2026-01-01") for event_id in ("e1", "new")]
    lake = IncrementalLake(str(tmp_path))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with measured(spark) as load_metrics:
            lake.merge_events(make_df(spark, schemas.BRONZE, events + events[:3]))
        lake.merge_events(make_df(spark, schemas.BRONZE, batch))
        with measured(spark) as read_metrics:
            merged = Lake(lake.root).read_silver(spark).toArrow()
    assert max(load_metrics["shuffled"], read_metrics["shuffled"]) < 500 * 5_000 / 10
    assert sorted(merged["entity_id"].to_pylist()) == ["P1"] * 499 + ["P2"] * 2


@pytest.mark.parametrize("hashes", [0, joins.BROADCAST_HASHES])
def test_hash_prefilter_does_not_change_results(
    spark, odd_dir, tmp_path, monkeypatch, hashes
):
    monkeypatch.setattr(joins, "BROADCAST_HASHES", hashes)
    bronze = common.bronze(spark, odd_dir)
    assert_same_rows(deduplicate_stored_events(bronze), deduplicate_events(bronze))

    table = KeyedTable(str(tmp_path), "key string, value int", ("key",))
    table.upsert(
        make_df(spark, table.schema, [("a", 1), ("b", 1), ("c", 1), (None, 1)])
    )
    for upserts, deletes in ([("a", 2), ("d", 2)], [("b", 1)]), (
        [("a", 3), (None, 3)],
        [("d", 2)],
    ):
        table.upsert(
            make_df(spark, table.schema, upserts), make_df(spark, table.schema, deletes)
        )
    assert_same_rows(table.read_resolved(spark), [("a", 3), ("c", 1), (None, 3)])
