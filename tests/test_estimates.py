"""Test sketch error bounds, spend anomaly detection and executive report content."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from quayside import schemas
from quayside.plans import executive, tenants
from quayside.queries import events, events_sql, reports, reports_sql
from tests.builders import make_df
from tests.comparison import assert_matches_sql, collect_records, run_sql

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])


def assert_is_quantile(estimate, values, quantile):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + 0.005) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - 0.005) * len(
        values
    )


def grouped_values(sql, data_dir):
    return dict(row.values() for row in collect_records(run_sql(sql, data_dir)))


@parametrize_datasets
def test_order_value_quantiles_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    amounts = grouped_values(reports_sql.ORDER_AMOUNTS, data_dir)
    actual = collect_records(reports.approx_order_value_quantiles(spark, data_dir))
    assert len(actual) == len(amounts)
    for row in actual:
        assert row["order_count"] == len(amounts[row["tenant_id"]])
        for percent in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percent}_usd"], amounts[row["tenant_id"]], percent / 100
            )


@parametrize_datasets
def test_ingest_lag_quantiles_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lags = grouped_values(events_sql.DAILY_LAGS, data_dir)
    actual = collect_records(events.approx_ingest_lag(spark, data_dir))
    assert len(actual) == len(lags)
    for row in actual:
        values = lags[row["received_date"]]
        assert (row["messages"], row["max_seconds"]) == (len(values), max(values))
        for percent in (50, 95, 99):
            assert_is_quantile(row[f"p{percent}_seconds"], values, percent / 100)


@parametrize_datasets
def test_distinct_counts_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = collect_records(run_sql(reports_sql.EXACT_DISTINCT_COUNTS, data_dir))
    exact_by_key = {(row["tenant_id"], row["period"]): row for row in exact_rows}
    actual = collect_records(reports.approx_distinct_counts(spark, data_dir))
    assert len(actual) == len(exact_by_key)
    for row in actual:
        exact = exact_by_key[row["tenant_id"], row["period"]]
        assert row["event_count"] == exact["event_count"]
        for name in ("suppliers", "skus", "entities"):
            assert abs(row[name] - exact[name]) <= (
                exact[name] and max(2, 0.05 * exact[name])
            )


def test_high_cardinality_distinct_counts_across_months(spark):
    events_df = spark.range(300_000).selectExpr(
        "'t1' AS tenant_id",
        "timestamp_seconds(id * 20) AS event_time",
        "string(id % 50000) AS supplier",
        "string(NULL) AS sku",
        "string(id) AS entity_id",
    )
    (total,) = collect_records(
        tenants.estimate_distinct_counts(events_df).where("period = 'all'")
    )
    estimates = [total[name] for name in ("suppliers", "skus", "entities")]
    assert estimates == pytest.approx([50_000, 0, 300_000], rel=0.05)


def test_spend_spike_is_flagged_only_with_nonzero_baseline_variance(spark):
    def make_rows(tenant, amounts):
        days = (
            date(2026, 1, 1) + timedelta(days=offset) for offset in range(len(amounts))
        )
        daily_spend = zip(days, map(Decimal, amounts))
        return [
            (tenant, day, schemas.ORDER_CREATED, 1, amount)
            for day, amount in daily_spend
        ]

    rows = make_rows("flat", ["0.10"] * 28 + ["900"]) + make_rows(
        "varying", ["9", "11"] * 14 + ["900"]
    )
    flagged = tenants.detect_spend_anomalies(
        make_df(spark, schemas.DAILY_TENANT_SUMMARY, rows)
    )
    spikes = {
        row["tenant_id"]: row
        for row in collect_records(flagged.where("spend_usd = 900"))
    }
    assert (spikes["flat"]["baseline_sd"], spikes["flat"]["is_anomaly"]) == (0, False)
    assert (spikes["varying"]["baseline_mean"], spikes["varying"]["is_anomaly"]) == (
        10,
        True,
    )


def test_executive_report_wording(spark):
    # Company names are fictional.
    orders = [
        ("e1", "t1", "P1", "Acme", Decimal("1000"), date(2026, 1, 1), 0, 0),
        ("e2", "t1", "P2", "Bolt", Decimal("900"), date(2026, 6, 1), 1, 5),
        ("e3", "t1", "P3", None, Decimal("350.50"), date(2026, 6, 1), 0, 0),
        ("e4", "t9", "P4", None, None, date(2026, 6, 1), 0, 0),
    ]
    result = executive.build_executive_reports(
        make_df(spark, schemas.LABELLED_ORDERS, orders),
        make_df(
            spark,
            "tenant_id string, is_high_risk boolean",
            [("t1", True), ("t1", False)],
        ),
        make_df(
            spark, schemas.TENANTS, [("t1", "Harbour Foods"), ("t2", "Idle Mills")]
        ),
    )
    assert {row["tenant_id"]: row["report"] for row in collect_records(result)} == {
        "t1": "Harbour Foods placed 3 orders worth USD 2,250.50 with 2 named suppliers. "
        "Spend in the last 90 days was USD 1,250.50, up 25.0% on the period before. "
        "The largest supplier is Acme at USD 1,000.00. "
        "Delays hit 1 order (33.3%), by 5.0 days on average. "
        "Bolt was late most often, on 1 of 1 order. "
        "Buyers asked for 2 delay predictions, and 50.0% warned of high risk.",
        "t2": "Idle Mills has placed no orders. No delay predictions were requested.",
        "t9": "Unregistered tenant 't9' placed 1 order worth USD 0.00 with 0 named suppliers. "
        "No order was reported late. No delay predictions were requested.",
    }


def test_executive_report_metrics_match_sql(spark, odd_dir):
    expected = reports_sql.HEADLINE_METRICS
    result = reports.tenant_executive_reports(spark, odd_dir)
    assert_matches_sql(
        result.select(*result.columns[:5], "predictions"), expected, odd_dir
    )
