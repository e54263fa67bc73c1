"""Test full lake rebuilds on fifteen messages with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.jobs import lake as jobs
from quayside.plans import silver, summaries
from quayside.plans.envelope import decode_messages
from quayside.queries import common, events_sql
from quayside.sources.lake import Lake
from tests.builders import (
    make_delay_event,
    make_event,
    make_df,
    make_low_stock_event,
    message_body,
    order,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    rows,
    run_sql,
)

DAY = "2026-01-03"
FIRST_ORDER = order("e1", "P1", "2026-01-01T10:00", supplier="A", amount_usd=100.005)
# The malformed messages are synthetic test data.
BODIES = [
    *map(
        message_body,
        [
            FIRST_ORDER,
            FIRST_ORDER,
            order("e2", "P2", None, supplier="A", amount_usd="abc")
            | {"event_time": "2026-01-01T23:30:00-02:00"},
            order("e3", "P3", "2026-01-02T08:00", amount_usd=50),
            make_delay_event("e4", "P1", DAY, supplier="A", delay_days=3.7),
            make_delay_event("e5", "P1", DAY, supplier="A", delay_days=0),
            make_delay_event("e6", "P2", DAY, supplier="A"),
            make_delay_event("e7", "P3", DAY, "t2", supplier="B", delay_days=9),
            make_low_stock_event("e8", DAY, quantity_remaining=4),
            make_event("e9", "bogus", "X", DAY, None),
            make_event("e10", schemas.LOW_STOCK, "X", DAY, None),
            make_event("e11", schemas.LOW_STOCK, None, DAY),
            make_low_stock_event("e12", None) | {"event_time": "nope"},
        ],
    ),
    "not json",
    "[1]",
]


@pytest.fixture(scope="module")
def bronze(spark):
    return decode_messages(
        make_df(spark, "msg_value string", [(body,) for body in BODIES])
    )


@pytest.fixture(scope="module")
def refreshed(bronze, tmp_path_factory):
    lake = Lake(str(tmp_path_factory.mktemp("lake")))
    return lake, *jobs.refresh(bronze, lake)


def test_silver_report_counts(refreshed):
    _, report, _ = refreshed
    assert (report.rows_read, report.duplicates_removed) == (15, 2)
    assert (report.valid_rows, report.rejected_rows) == (8, 5)
    assert list(report.event_types.values()) == [3, 4, 1, 0]
    assert list(report.rejections.values()) == [2, 1, 1, 1]


def test_gold_tables_contain_expected_rows(spark, refreshed):
    lake, _, report = refreshed
    jan_1, jan_2, jan_3 = (date(2026, 1, day) for day in (1, 2, 3))
    expected = {
        "supplier_spend_summary": [("t1", 3, Decimal("150.01"), Decimal("75.005"))],
        "daily_supplier_activity": [
            ("t1", jan_1, "A", 1, Decimal("100.01")),
            ("t1", jan_2, "A", 1, Decimal("0")),
        ],
        "daily_supplier_delay": [("t1", jan_3, "A", 3, 3), ("t2", jan_3, "B", 1, 9)],
    }
    for name, expected_rows in expected.items():
        assert_same_rows(lake.gold(name).read(spark), expected_rows)
        assert report.rows_written[name] == len(expected_rows)
    assert (report.rows_read, report.rows_written["daily_tenant_summary"]) == (8, 5)
    assert [row.supplier for row in report.top_supplier_delays] == ["B", "A"]


def test_daily_summary_is_stored_in_date_and_type_order(spark, refreshed):
    summary = refreshed[0].gold("daily_tenant_summary").read(spark)
    sort_keys = [
        (row["event_date"], row["event_type"])
        for path in sorted(summary.inputFiles())
        for row in collect_records(spark.read.parquet(path))
    ]
    assert len(sort_keys) == 5 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("tenant_scoped", "last_row", "rate"),
    [(False, ("P3", 1, 9), 0.75), (True, ("P3", 0, 0), 0.5)],
)
def test_order_level_delay_labels_and_rates(
    spark, refreshed, tenant_scoped, last_row, rate
):
    lake = refreshed[0]
    report = jobs.rebuild_order_level(spark, lake, tenant_scoped)
    table = lake.gold("order_level")
    stored = table.read(spark).select("po_entity_id", "was_delayed", "delay_days")
    assert_same_rows(stored, [("P1", 1, 3), ("P1", 1, 0), ("P2", 0, 0), last_row])
    assert (report.rows_written, report.overall_delay_rate) == (4, rate)
    assert ("A", 3, 2, 2 / 3, rate) in rows(report.delay_rate_by_supplier)


def test_export_casts_existing_date_and_decimal_columns(spark):
    df = make_df(
        spark, "order_date date, amount_usd decimal(12,2)", [(date(2026, 1, 2), None)]
    )
    exported = summaries.cast_for_export(df)
    assert exported.dtypes == [("order_date", "timestamp"), ("amount_usd", "double")]
    assert rows(exported) == [(datetime(2026, 1, 2), None)]


def test_silver_failure_preserves_gold_and_rerun_recovers(spark, bronze, tmp_path):
    lake = Lake(str(tmp_path), format="orc")
    jobs.refresh(bronze, lake)
    summary = lake.gold("daily_tenant_summary")
    before = rows(summary.read(spark))
    # Read from disk so the job fails during execution; in-memory rows would fail during planning.
    lake.bronze.create(bronze)
    failing_df = lake.bronze.read(spark).where(
        F.raise_error("unreadable block").isNull()
    )
    with pytest.raises(Exception, match="unreadable block"):
        jobs.refresh(failing_df, lake)
    # With no upstream shuffle, the write fails only after the existing table has been deleted.
    with pytest.raises(Exception, match="unreadable block"):
        lake.silver.replace(silver.to_silver_rows(failing_df))
    with pytest.raises(RuntimeError, match="incomplete"):
        jobs.rebuild_gold(spark, lake)
    assert rows(summary.read(spark)) == before

    report, _ = jobs.refresh(bronze.where("event_id = 'e1'"), lake)
    assert (report.valid_rows, summary.read(spark).count()) == (1, 1)
    assert rows(lake.dead_letter.read(spark)) == []


def test_keep_null_ids_excludes_null_ids_from_deduplication(spark, tmp_path):
    events = [
        order(None, "P1", DAY),
        order(None, "P2", DAY),
        {},
        {},
        order("e1", "P3", DAY),
    ]
    bronze = make_df(spark, schemas.BRONZE, events + events[-1:])
    report = jobs.rebuild_silver(bronze, Lake(str(tmp_path)), keep_null_ids=True)
    assert (report.duplicates_removed, report.valid_rows, report.rejected_rows) == (
        1,
        3,
        2,
    )


def test_stored_dead_letters_and_counts_match_sql(spark, odd_dir, tmp_path):
    lake = Lake(str(tmp_path))
    report = jobs.rebuild_silver(common.bronze(spark, odd_dir), lake)
    dead_letters = silver.with_payload_text(lake.dead_letter.read(spark))
    assert assert_matches_sql(dead_letters, events_sql.DEAD_LETTERS, odd_dir) > 0
    (expected,) = collect_records(run_sql(events_sql.RUN_COUNTS, odd_dir))
    assert expected.items() <= (vars(report) | report.rejections).items()
