import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions import dates, numbers, text
from quayside.functions.rules import first_matching_rule
from tests.builders import at, make_df
from tests.comparison import collect_records
from tests.settings import session_settings


def evaluate(spark, column_fn, inputs, input_type="string"):
    df = make_df(spark, f"place int, input {input_type}", list(enumerate(inputs)))
    results = df.select("place", column_fn(F.col("input")).alias("output")).orderBy(
        "place"
    )
    return [row["output"] for row in collect_records(results)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount(spark, ansi):
    valid = {
        "100.005": "100.01",
        "-100.005": "-100.01",
        " \t+7. \n": "7",
        ".5": "0.5",
        "1.119E3": "1119",
        "5e-3": "0.01",
        "9999999999.994": "9999999999.99",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid = [
        "9999999999.995",
        "1e999999999",
        "1,250.00",
        "$5",
        "NaN",
        "1e",
        "1d",
        "\u0664",
        "",
        None,
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(spark, numbers.parse_amount, [*valid, *invalid])
    assert actual == [*map(Decimal, valid.values()), *[None] * len(invalid)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_whole_number(spark, ansi):
    valid = {
        "3.7": 3,
        "-1.9": -1,
        " 4 ": 4,
        "\n+007.\t": 7,
        "-.5": 0,
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
        "0." + "9" * 50: 0,
    }
    invalid = ["2147483648", "1e2", "1.2.3", "1 2", ".", "-", "\u0664", "", None]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(spark, numbers.parse_whole_number, [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_iso_time_applies_offsets_and_defaults_to_utc(spark):
    valid = {
        "2026-07-01T10:00:00.000001Z": datetime(2026, 7, 1, 10, 0, 0, 1),
        "2026-07-01T10:00:00": datetime(2026, 7, 1, 10),
        "2026-07-01T23:30:00-02:00": datetime(2026, 7, 2, 1, 30),
        "2026-07-01 10:15+0530": datetime(2026, 7, 1, 4, 45),
        "2026-07-01": datetime(2026, 7, 1),
        "20260701T100000Z": datetime(2026, 7, 1, 10),
        "2026-07-01T10:00:00,5Z": datetime(2026, 7, 1, 10, 0, 0, 500_000),
        "2026-07-01T10Z": datetime(2026, 7, 1, 10),
        "20260701T10-02": datetime(2026, 7, 1, 12),
    }
    invalid = [
        "2026-02-30T00:00:00Z",
        "31/07/2026 10h15",
        "2026",
        "T10:00",
        "now",
        "",
        None,
    ]
    actual = evaluate(spark, dates.parse_iso_time, [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_utc_day_and_midnight_before_and_after_epoch(spark):
    timestamps = [
        at("2026-01-01T23:59:59.999999"),
        at("1969-12-31T23:59:59.999999"),
        None,
    ]
    days = evaluate(spark, dates.utc_day, timestamps, "timestamp")
    assert days == [date(2026, 1, 1), date(1969, 12, 31), None]
    midnights = evaluate(spark, dates.utc_midnight, days, "date")
    assert midnights == [datetime(2026, 1, 1), datetime(1969, 12, 31), None]


def test_payload_text_sorts_by_key_and_skips_nulls(spark):
    payloads = [{"a-b": "2", "a": "1", "c": None}, {"c": None}, {}, None]
    actual = evaluate(spark, text.payload_text, payloads, "map<string,string>")
    assert actual == ["a=1|a-b=2", "", "", ""]


def test_name_normalization_lowercases_and_collapses_whitespace(spark):
    names = [" CAF\u00c9 \t Sud\n", "a b", " ", None]
    assert evaluate(spark, text.normal_name, names) == [
        "caf\u00e9 sud",
        "a b",
        "",
        None,
    ]


def test_email_normalization_lowercases_only_after_first_at_sign(spark):
    # Email addresses are fictional.
    emails = [" Ann@SHOP.example ", "A@B@C", "NoAt", "A@", None]
    expected = ["Ann@shop.example", "A@b@c", "NoAt", "A@", None]
    assert evaluate(spark, text.normal_email, emails) == expected


def test_email_format_validation(spark):
    # Email addresses are fictional.
    valid = ["a@b.example", "a.b+c@x.y.example", "a@" + "b." * 20_000 + "example"]
    invalid = [
        "a@example",
        "a@.example",
        "a@b.",
        "a@b..c",
        "@b.example",
        "a@b@c.example",
    ]
    invalid += ["a b@c.example", "a@b.example\n", "", None]
    assert evaluate(spark, text.is_email, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_log_loss_stays_finite_at_extreme_margins(spark):
    margins = [0.0, 900.0, -900.0]
    losses = evaluate(
        spark, lambda margin: numbers.log_loss(margin, F.lit(1)), margins, "double"
    )
    assert losses == pytest.approx([math.log(2), 0, 900])


def test_first_matching_rule_respects_order_and_treats_null_as_false(spark):
    def classify(value):
        return first_matching_rule(
            {"large": value > 9, "positive": value > 0}, otherwise="fine"
        )

    actual = evaluate(spark, classify, [10, 1, 0, None], "int")
    assert actual == ["large", "positive", "fine", "fine"]
