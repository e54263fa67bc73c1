"""Test the auxiliary models against dense NumPy reference solutions or held-out data."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.ml import duration, effects, forecast, logistic, recalibration
from quayside.queries import (
    common,
    features_sql,
    gold_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
)
from tests.builders import make_df
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    run_sql,
    to_pandas,
)

EXAMPLES_SCHEMA = (
    "is_train boolean, was_delayed int, supplier_risk_score double, amount_usd double"
)
parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def assert_at_logistic_minimum(fit: dict, examples: pd.DataFrame):
    examples = examples[
        examples.supplier_risk_score.notna() & (examples.amount_usd > 0)
    ]
    design_matrix = np.column_stack(
        [
            np.ones(len(examples)),
            examples.supplier_risk_score,
            np.log(examples.amount_usd),
        ]
    )
    weights = np.array([fit["intercept"], fit["risk_weight"], fit["log_amount_weight"]])
    is_train = examples.is_train.to_numpy()
    labels = examples.was_delayed.to_numpy()
    probabilities = sigmoid(design_matrix @ weights)
    gradient = design_matrix[is_train].T @ (probabilities - labels)[
        is_train
    ] + weights * [0, 1, 1]
    assert np.abs(gradient).max() < 1e-6
    losses = -np.log(np.where(labels == 1, probabilities, 1 - probabilities))
    assert fit["train_rows"] == is_train.sum()
    assert fit["train_log_loss"] == pytest.approx(losses[is_train].mean())
    assert fit["test_log_loss"] == (
        None if is_train.all() else pytest.approx(losses[~is_train].mean())
    )


@parametrize_datasets
def test_logistic_baseline_converges(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    (fit,) = collect_records(training.logistic_delay_baseline(spark, data_dir))
    examples = run_sql(features_sql.TRAINING_SET, data_dir).to_pandas()
    assert_at_logistic_minimum(
        fit, examples.assign(is_train=examples.split_name == "train")
    )


def test_logistic_baseline_handles_separable_and_single_class_data(spark):
    rows = [(True, 0, 0.0, 0.01)] * 30 + [(True, 1, 1.0, 9e9), (True, 1, None, 5.0)]
    examples_df = make_df(spark, EXAMPLES_SCHEMA, rows)
    (fit,) = collect_records(logistic.fit_logistic_baseline(examples_df))
    assert_at_logistic_minimum(fit, to_pandas(examples_df))
    assert (
        collect_records(
            logistic.fit_logistic_baseline(examples_df.where("amount_usd < 9"))
        )
        == []
    )


def assert_offsets_balance(actual: list[dict], orders: pd.DataFrame):
    assert sorted(row["tenant_id"] for row in actual) == sorted(
        orders.tenant_id.unique()
    )
    for row in actual:
        tenant_orders = orders[orders.tenant_id == row["tenant_id"]]
        offset = np.log(row["odds_factor"])
        assert (row["order_count"], row["delayed_orders"]) == (
            len(tenant_orders),
            tenant_orders.was_delayed.sum(),
        )
        recalibrated = sigmoid(tenant_orders.margin + offset)
        assert recalibrated.sum() + offset == pytest.approx(
            row["delayed_orders"], abs=1e-9
        )
        assert row["mean_before"] == pytest.approx(sigmoid(tenant_orders.margin).mean())
        assert row["mean_after"] == pytest.approx(recalibrated.mean())


def test_tenant_offsets(spark, odd_dir):
    orders_sql = f"""
        SELECT o.tenant_id, was_delayed, margin FROM ({gold_sql.LABELLED_ORDERS}) o
        JOIN ({scoring_sql.ORDER_SCORES}) s ON s.event_id IS NOT DISTINCT FROM o.event_id"""
    actual = collect_records(training.tenant_recalibration(spark, odd_dir))
    assert_offsets_balance(actual, run_sql(orders_sql, odd_dir).to_pandas())


def test_tenant_offsets_converge_under_extreme_miscalibration(spark):
    rows = [("never", 30.0, 0)] * 500 + [("always", -30.0, 1)] * 500 + [("one", 0.0, 1)]
    orders_df = make_df(spark, "tenant_id string, margin double, was_delayed int", rows)
    assert_offsets_balance(
        collect_records(recalibration.fit_tenant_offsets(orders_df)),
        to_pandas(orders_df),
    )


def solve_effects_dense(orders: pd.DataFrame) -> list[tuple]:
    orders = orders[orders.supplier.notna()]
    factors = {"supplier": orders.supplier, "tenant": orders.tenant_id}
    levels = [
        (factor, name) for factor, names in factors.items() for name in names.unique()
    ]
    design_matrix = np.column_stack(
        [factors[factor] == name for factor, name in levels]
    ).astype(float)
    labels = orders.was_delayed.to_numpy()
    counts = design_matrix.sum(axis=0)
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(len(levels))
    adjusted_rates = labels.mean() + np.linalg.solve(
        normal_matrix, design_matrix.T @ (labels - labels.mean())
    )
    level_stats = zip(
        levels,
        counts.astype(int).tolist(),
        design_matrix.T @ labels / counts,
        adjusted_rates,
    )
    return [(*level, *stats) for level, *stats in level_stats]


@parametrize_datasets
def test_effects_match_dense_ridge_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = solve_effects_dense(
        run_sql(gold_sql.LABELLED_ORDERS, data_dir).to_pandas()
    )
    assert_same_rows(training.supplier_tenant_effects(spark, data_dir), expected)


def test_effects_handle_supplier_shared_by_many_tenants(spark, monkeypatch):
    monkeypatch.setattr(effects, "_LINKS_PER_LANE", 200)
    rows = (
        [("t1", "A", 1)] * 40 + [("t1", "B", 0)] * 25 + [("t2", None, 1), ("", "", 1)]
    )
    rows += [
        (f"t{n}", name, int(n % 3 == 0))
        for n in range(1_100)
        for name in "AB"[: 1 + n % 2]
    ]
    orders_df = make_df(
        spark, "tenant_id string, supplier string, was_delayed int", rows
    )
    assert_same_rows(
        effects.fit_supplier_tenant_effects(orders_df),
        solve_effects_dense(to_pandas(orders_df)),
    )


def test_predicted_delay_days_outperform_supplier_mean_baseline(spark, sample_dir):
    predictions = to_pandas(training.predict_delay_days(spark, sample_dir))
    mse = {
        name: ((predictions[name] - predictions.delay_days) ** 2).mean()
        for name in ("predicted_days", "baseline_days")
    }
    assert mse["predicted_days"] < mse["baseline_days"]


def test_predicted_delay_days_cover_all_rows_without_label_leakage(spark, odd_dir):
    split_df = common.load_split_orders(spark, odd_dir)
    result_df = duration.predict_delay_days(split_df)
    expected_sql = training_sql.DELAY_DAY_BASELINES
    assert (
        assert_matches_sql(result_df.drop("predicted_days"), expected_sql, odd_dir) > 0
    )
    assert np.isfinite(to_pandas(result_df).predicted_days).all()
    masked_df = split_df.withColumn(
        "delay_days", F.when(F.col("is_train"), F.col("delay_days"))
    )
    masked_result_df = duration.predict_delay_days(masked_df)
    assert_same_rows(masked_result_df.drop("delay_days"), result_df.drop("delay_days"))


@parametrize_datasets
def test_forecast_rows_match_sql_and_error_is_within_baseline_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result_df = training.forecast_daily_orders(spark, data_dir)
    expected_sql = training_sql.FORECAST_BASELINES
    assert (
        assert_matches_sql(result_df.drop("forecast_orders"), expected_sql, data_dir)
        > 0
    )
    forecasts = to_pandas(result_df)
    assert (
        np.isfinite(forecasts.forecast_orders).all()
        and (forecasts.forecast_orders >= 0).all()
    )
    forecast_error, baseline_error = (
        ((forecasts[name] - forecasts.actual_orders) ** 2).sum()
        for name in ("forecast_orders", "baseline_orders")
    )
    assert forecast_error <= 1.05 * baseline_error


def test_forecast_captures_weekly_seasonality_and_churn_without_holdout_leakage(spark):
    days = [date(2026, 1, 5) + timedelta(days=offset) for offset in range(140)]
    weekdays = [day for day in days if day.weekday() < 5]
    rows = [("steady", day, schemas.ORDER_CREATED, 100) for day in weekdays]
    rows += [("left", day, schemas.ORDER_CREATED, 100) for day in weekdays[:60]]
    rows.append(("steady", days[-1], schemas.ORDER_CREATED, 1))
    summary_df = make_df(spark, schemas.DAILY_TENANT_SUMMARY, rows)
    result_df = forecast.forecast_daily_orders(summary_df)
    for row in collect_records(result_df):
        assert row["forecast_orders"] == pytest.approx(row["actual_orders"], abs=4)

    perturbed_count = F.when(
        F.col("event_date") < days[-14], F.col("event_count")
    ).otherwise(9_999)
    perturbed_result_df = forecast.forecast_daily_orders(
        summary_df.withColumn("event_count", perturbed_count)
    )
    assert_same_rows(
        perturbed_result_df.drop("actual_orders"), result_df.drop("actual_orders")
    )
    forecasts = to_pandas(
        forecast.forecast_daily_orders(summary_df, horizon_days=3, hold_out=False)
    )
    assert forecasts.forecast_date.min() == days[-1] + timedelta(days=1)
    assert len(forecasts) == 6 and forecasts.actual_orders.isna().all()


def test_forecast_captures_trend_for_high_volume_tenant(spark):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(500)]
    rates = [
        (50_000 + 40 * n) * (1 if day.weekday() < 5 else 0.2)
        for n, day in enumerate(days)
    ]
    counts = np.random.default_rng(1).poisson(rates).tolist()
    rows = [
        ("busy", day, schemas.ORDER_CREATED, count) for day, count in zip(days, counts)
    ]
    summary_df = make_df(spark, schemas.DAILY_TENANT_SUMMARY, rows)
    totals = to_pandas(forecast.forecast_daily_orders(summary_df)).sum(
        numeric_only=True
    )
    assert totals.forecast_orders == pytest.approx(totals.actual_orders, rel=0.005)
    assert totals.baseline_orders < 0.99 * totals.actual_orders


def test_local_surrogates_match_weighted_least_squares(spark, odd_dir):
    actual = collect_records(scoring.local_surrogate_explanations(spark, odd_dir))
    scorable_sql = """
        SELECT request_id FROM scoring_requests
        WHERE supplier IS NOT NULL AND isfinite(amount_usd) AND amount_usd > 0 ORDER BY 1"""
    expected_ids = run_sql(scorable_sql, odd_dir)["request_id"].to_pylist()
    assert sorted(row["request_id"] for row in actual) == expected_ids

    ensemble = common.load_serving_model(spark, odd_dir).ensemble
    x, y = np.array(list(product([-1, -0.5, 0, 0.5, 1], repeat=2))).T
    weights = np.exp(-(x**2 + y**2) / (2 * 0.75**2))
    design_matrix = np.column_stack([np.ones(len(x)), x, y])
    for row in actual:
        perturbed_features = {
            "supplier_risk_score": row["supplier_risk_score"] + 0.2 * x,
            "amount_usd": row["amount_usd"] * 3**y,
        }
        margins = ensemble.margins(perturbed_features)["margin"]
        expected_coefs = np.linalg.solve(
            design_matrix.T * weights @ design_matrix,
            design_matrix.T * weights @ margins,
        )
        actual_coefs = [row["surrogate_margin"], row["risk_slope"], row["amount_slope"]]
        assert actual_coefs == pytest.approx(expected_coefs, abs=1e-9)
        ss_total = weights @ (margins - np.average(margins, weights=weights)) ** 2
        ss_residual = weights @ (margins - design_matrix @ expected_coefs) ** 2
        assert row["fidelity"] == pytest.approx(
            1 - ss_residual / max(ss_total, 1e-12), abs=1e-6
        )
        top_feature = (
            "amount_usd"
            if abs(actual_coefs[2]) > abs(actual_coefs[1])
            else "supplier_risk_score"
        )
        assert row["top_feature"] == (top_feature if any(actual_coefs[1:]) else None)
        assert row["agrees_with_shapley"] == (
            row["top_feature"] == row["shapley_top_feature"]
        )


def test_upcoming_orders_forecast_covers_two_weeks_and_matches_recent_volume(
    spark, sample_dir
):
    forecasts = to_pandas(training.forecast_upcoming_orders(spark, sample_dir))
    orders = run_sql(gold_sql.LABELLED_ORDERS, sample_dir).to_pandas()
    last_day = orders.order_date.max()
    days = [last_day + timedelta(days=offset) for offset in range(1, 15)]
    assert sorted(zip(forecasts.tenant_id, forecasts.forecast_date)) == sorted(
        product(orders.tenant_id.unique(), days)
    )
    recent_order_count = (orders.order_date > last_day - timedelta(days=56)).sum()
    assert forecasts.forecast_orders.sum() == pytest.approx(
        recent_order_count / 4, rel=0.1
    )
