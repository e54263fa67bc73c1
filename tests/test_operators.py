"""Test the generic DataFrame operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from quayside.operators import ranking
from quayside.operators.asof import join_as_of
from quayside.operators.joins import flag_matching, lookup, semi_join, anti_join
from quayside.operators.running import (
    compute_exact_median,
    add_exclusive_running_totals,
)
from quayside.operators.splits import flag_earliest
from tests.builders import at, make_df
from tests.comparison import assert_same_rows, collect_records
from tests.settings import session_settings


def nulls_last(row):
    return [(value is None, value) for value in row]


def test_null_safe_join_is_opt_in(spark):
    facts_df = make_df(spark, "key string", [("a",), ("",), (None,), ("b",)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    keys_df = lookup_df.select("key").union(lookup_df.select("key"))
    unmatched = [("", None), (None, None), ("b", None)]
    assert_same_rows(lookup(facts_df, lookup_df, ["key"]), [("a", 1), *unmatched])
    assert_same_rows(
        lookup(facts_df, lookup_df, ["key"], nulls_match=True).dropna(subset="value"),
        lookup_df,
    )
    assert_same_rows(semi_join(facts_df, keys_df), [("a",)])
    assert_same_rows(anti_join(facts_df, keys_df, nulls_match=True), [("",), ("b",)])
    assert_same_rows(
        flag_matching(facts_df, keys_df, "known").where("known"), [("a", True)]
    )


def test_get_first_per_key_sorts_nulls_last(spark):
    rows = [
        ("a", None, "x"),
        ("a", 2, "y"),
        ("a", 3, None),
        (None, None, "z"),
        (None, None, "w"),
    ]
    df = make_df(spark, "key string, rank int, note string", rows)
    result_df = ranking.get_first_per_key(df, ["key"], ["rank"])
    assert_same_rows(result_df, [("a", 2, "y"), (None, None, "w")])


@pytest.mark.parametrize("group_limit", ["1000", "1"])
def test_get_top_n_per_group(spark, group_limit):
    df = spark.range(100, numPartitions=4).withColumn("key", F.col("id") < 2)
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit}
    ):
        top_df = ranking.get_top_n_per_group(
            df, ["key"], [F.desc("id")], 3, "rank"
        ).drop("key")
        assert_same_rows(top_df, [(99, 1), (98, 2), (97, 3), (1, 1), (0, 2)])


def test_global_row_number_spans_range_partitions_with_many_ties(spark):
    rng = random.Random(1)
    values = [rng.choice([50, rng.randrange(100)]) for _ in range(2_000)]
    df = make_df(spark, "value int", [(value,) for value in values]).repartition(5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ranking.add_global_row_number(df, [F.desc("value")], "number")
        expected = [
            (value, n) for n, value in enumerate(sorted(values, reverse=True), start=1)
        ]
        assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize(
    ("fraction", "count"), [(0.8, 80), (0.29, 29), (0.99, 99), (0, 0), (1, 100)]
)
def test_flag_earliest_matches_global_sort(spark, fraction, count):
    choice = random.Random(2).choice
    days = [date(2026, 1, 1), date(2026, 1, 2), *[date(2026, 1, 5)] * 5, None]
    rows = [
        (choice(days), choice(["a", "b", None]), choice([1, 2, None]))
        for _ in range(100)
    ]
    df = make_df(spark, "day date, name string, size int", rows)
    expected = [
        (*row, index < count) for index, row in enumerate(sorted(rows, key=nulls_last))
    ]
    assert_same_rows(
        flag_earliest(df, "day", ["name", "size"], fraction, "early"), expected
    )


def test_exclusive_running_totals_span_blocks_and_reset_per_group(spark):
    rng = random.Random(3)
    rows = [
        (key, position, rng.randrange(-5, 9))
        for key in ("a", None)
        for position in rng.sample(range(-50, 50), 30)
    ]
    df = make_df(spark, "key string, position int, size bigint", rows)
    block = F.floor(F.col("position") / 10)
    expected = [
        (*row, sum(r[2] for r in rows if r[0] == row[0] and r[1] < row[1]))
        for row in rows
    ]
    assert_same_rows(
        add_exclusive_running_totals(
            df, ["key"], "position", block, {"before": "size"}
        ),
        expected,
    )


def test_compute_exact_median(spark):
    rng = random.Random(4)
    candidates = [-(2**31), -70_000, 0, 1, 1, 2, 70_000, 2**31 - 1]
    groups = {key: rng.choices(candidates, k=rng.randint(1, 8)) for key in range(40)}
    value_counts = [
        (key, value, count, len(values))
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    df = make_df(spark, "key int, value int, count bigint, size bigint", value_counts)
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(
        compute_exact_median(df, ["key"], "value", "count", "size", "median"), expected
    )


@pytest.mark.parametrize("min_age", [timedelta(0), timedelta(days=1)])
def test_join_as_of_matches_brute_force_search(spark, min_age):
    rng = random.Random(5)
    start = at("1969-12-01")
    max_age = timedelta(days=10)
    history = defaultdict(list)
    for key in ("a", "b", None):
        history[key] = [start + timedelta(days=day) for day in rng.sample(range(90), 9)]
    offsets = [timedelta(microseconds=step) for step in (-1, 0, 1)]
    left_rows = [
        (key, start + timedelta(days=day) + offset)
        for key in ("a", "b", "unknown", None)
        for day in range(-2, 105)
        for offset in offsets
    ] + [("a", None)]
    joined_df = join_as_of(
        make_df(spark, "key string, at timestamp", left_rows),
        make_df(
            spark,
            "key string, time timestamp",
            [(k, t) for k in history for t in history[k]],
        ),
        ["key"],
        F.col("at"),
        F.col("time"),
        max_age,
        min_age,
    )
    actual = collect_records(joined_df)
    assert len(actual) == len(left_rows)
    for row in actual:
        times = [time.replace(tzinfo=None) for time in history[row["key"]]]
        can_match = row["key"] and row["at"]
        candidates = [
            time
            for time in times
            if can_match and min_age <= row["at"] - time <= max_age
        ]
        assert row["time"] == max(candidates, default=None)
