"""Tests that weighted rows give the same results as the equivalent expanded rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.ml import dataset, metrics
from quayside.operators.splits import flag_earliest
from quayside.operators.weights import WEIGHT_COLUMN
from quayside.plans import orders, silver
from tests.builders import make_delay_event, make_df, order
from tests.comparison import assert_same_rows


def expand_weighted_rows(weighted_df):
    copy_index = F.explode(F.sequence(F.lit(1), WEIGHT_COLUMN))
    return weighted_df.withColumn(WEIGHT_COLUMN, copy_index).drop(WEIGHT_COLUMN)


@pytest.mark.parametrize("fraction", [0, 0.15, 0.5, 0.9, 1])
def test_flag_earliest_splits_weighted_row_at_cutoff(spark, fraction):
    day1, day2 = date(2026, 1, 1), date(2026, 1, 2)
    sorted_rows = [(day1, "b", 3), (day2, "a", 2), (day2, "a", 6), (day2, None, 4)]
    sorted_rows.append((None, "a", 5))
    df = make_df(
        spark, f"day date, name string, {WEIGHT_COLUMN} bigint", sorted_rows[::-1]
    )
    expanded_rows = [
        (day, name) for day, name, weight in sorted_rows for _ in range(weight)
    ]
    expected = [
        (*row, index < round(20 * fraction)) for index, row in enumerate(expanded_rows)
    ]
    flagged_df = flag_earliest(df, "day", ["name"], fraction, "early")
    assert_same_rows(expand_weighted_rows(flagged_df), expected)


def test_repeated_delay_events_increase_weight_not_row_count(spark):
    events = [order(f"o{n}", "hot", "2026-01-01", supplier="Acme") for n in range(10)]
    events += [
        make_delay_event(f"d{n}", "hot", "2026-01-03", delay_days=str(n % 2))
        for n in range(200)
    ]
    events += [
        make_delay_event("vague", "hot", "2026-01-03"),
        order("punctual", "other", "2026-01-02"),
    ]
    silver_df = silver.to_silver_rows(make_df(spark, schemas.BRONZE, events))
    weighted_df = orders.build_weighted_order_level(silver_df)
    assert weighted_df.count() == 31
    assert_same_rows(expand_weighted_rows(weighted_df), orders.order_level(silver_df))


@pytest.mark.parametrize(
    "figures",
    [
        dataset.fit_supplier_scores,
        dataset.split_profile,
        metrics.calibration_table,
        metrics.classification_metrics,
        metrics.threshold_sweep,
    ],
)
def test_metrics_match_for_weighted_and_expanded_rows(spark, figures):
    scored_df = spark.range(30).selectExpr(
        "cast(id % 4 as string) as supplier",
        "date'2026-01-01' as order_date",
        "id < 20 as is_train",
        "id % 9 / 8 as delay_probability",
        f"cast(id % 5 < 2 as int) as {dataset.LABEL}",
        f"1 + id % 7 as {WEIGHT_COLUMN}",
    )
    assert_same_rows(figures(scored_df), figures(expand_weighted_rows(scored_df)))
