"""Tests for training, the model registry and retraining: invariants and holdout accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quayside import schemas
from quayside.jobs.serving import serve_predictions
from quayside.jobs.training import train_and_promote, train_and_register
from quayside.ml import dataset, evaluation, selection
from quayside.ml.boosting import BoostingParams, fit_trees
from quayside.ml.registry import ModelRegistry, load_ensembles, iter_version_batches
from quayside.ml.scoring import with_probability
from quayside.plans.summaries import cast_for_export
from quayside.queries import (
    accounts_sql,
    common,
    features_sql,
    gold_sql,
    scoring_sql,
    training,
    training_sql,
)
from quayside.sources.inputs import read_input
from quayside.sources.scratch import materialize
from quayside.sources.tables import Table
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    run_sql,
    to_pandas,
)

SMALL_MODEL_PARAMS = BoostingParams(n_estimators=8, min_child_weight=1)


def reference_roc_auc(pdf: pd.DataFrame, score_col: str) -> float:
    positives, negatives = (
        pdf[score_col][pdf.was_delayed == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def reference_brier_score(pdf: pd.DataFrame, score_col: str) -> float:
    return ((pdf[score_col] - pdf.was_delayed) ** 2).mean()


@pytest.fixture(scope="module")
def odd_orders(spark, odd_dir):
    return materialize(common.order_level(spark, odd_dir), "test")


def flip_labels_from(orders, start_date):
    label = F.col("was_delayed")
    flipped = F.when(F.col("order_date") >= start_date, 1 - label).otherwise(label)
    return orders.withColumn("was_delayed", flipped)


def test_model_is_no_worse_than_supplier_baseline_within_tolerance(spark, sample_dir):
    result = training.train_delay_model(spark, sample_dir)
    inputs = result.drop("delay_probability", "predicted")
    assert_matches_sql(inputs, training_sql.HOLDOUT_EXAMPLES, sample_dir)
    pdf = to_pandas(result)
    assert pdf.delay_probability.between(0, 1).all()
    assert (pdf.predicted == (pdf.delay_probability > 0.5)).all()
    assert (
        reference_roc_auc(pdf, "delay_probability")
        >= reference_roc_auc(pdf, "supplier_risk_score") - 0.03
    )
    assert (
        reference_brier_score(pdf, "delay_probability")
        <= reference_brier_score(pdf, "supplier_risk_score") + 0.02
    )


def test_run_log_matches_holdout_metrics(spark, odd_dir):
    pdf = to_pandas(training.train_delay_model(spark, odd_dir))
    (record,) = collect_records(training.training_run_log(spark, odd_dir))
    true_positives = (pdf.predicted & pdf.was_delayed).sum()
    assert record.pop("run_id")
    assert record == pytest.approx(
        {
            "n_estimators": 150,
            "max_depth": 4,
            "learning_rate": 0.1,
            "features": "supplier_risk_score,amount_usd",
            "grain": "per_order",
            "supplier_encoding": "historical_target_encoding_train_only",
            "train_rows": run_sql(gold_sql.ORDER_LEVEL, odd_dir).num_rows * 4 // 5,
            "test_rows": len(pdf),
            "test_delayed": pdf.was_delayed.sum(),
            "true_positives": true_positives,
            "false_positives": pdf.predicted.sum() - true_positives,
            "accuracy": (pdf.predicted == pdf.was_delayed).mean(),
            "precision_score": true_positives / pdf.predicted.sum(),
            "recall_score": true_positives / pdf.was_delayed.sum(),
            "roc_auc": reference_roc_auc(pdf, "delay_probability"),
        }
    )


def test_versions_reload_exactly_and_ignore_holdout_labels(
    spark, odd_dir, odd_orders, tmp_path
):
    registry = ModelRegistry(str(tmp_path / "registry"))
    export = Table(str(tmp_path / "export"))
    with pytest.raises(LookupError):
        registry.load(spark)
    export.replace(cast_for_export(odd_orders))
    first_run = train_and_register(spark, export, registry, SMALL_MODEL_PARAMS)
    split_date = first_run.holdout.agg(F.min("order_date")).first()[0]
    export.replace(
        cast_for_export(flip_labels_from(odd_orders, F.date_add(F.lit(split_date), 1)))
    )
    second_run = train_and_register(spark, export, registry, SMALL_MODEL_PARAMS)

    assert (first_run.model_version, second_run.model_version) == (1, 2)
    assert first_run.metrics != second_run.metrics
    assert sum(first_run.importances.values()) == pytest.approx(1)
    runs = registry.runs.read(spark).select("run_id")
    assert_same_rows(runs, [(first_run.run_id,), (second_run.run_id,)])
    latest_model = registry.load(spark)
    assert load_ensembles(registry.trees(spark)) == {
        1: latest_model.ensemble,
        2: latest_model.ensemble,
    }
    features = first_run.holdout.select(*dataset.FEATURES)
    rescored = with_probability(features, registry.load(spark, 1).ensemble)
    assert_same_rows(rescored, first_run.holdout.select(*rescored.columns))
    ranking_sql = features_sql.RISK_RANKING
    expected_sql = (
        f"SELECT supplier, supplier_risk_score AS risk_score FROM ({ranking_sql})"
    )
    assert_matches_sql(latest_model.supplier_scores, expected_sql, odd_dir)


def test_retrained_model_serves_consistent_predictions(spark, sample_dir):
    pdf = to_pandas(training.retrain_and_serve(spark, sample_dir))
    request_ids = to_pandas(
        read_input(spark, sample_dir, "scoring_requests")
    ).request_id
    rejected_ids = (
        run_sql(accounts_sql.REJECTED_REQUESTS, sample_dir).to_pandas().request_id
    )
    assert sorted(pdf.request_id) == sorted(set(request_ids) - set(rejected_ids))
    assert pdf.notna().all(axis=None) and pdf.base_value.nunique() == 1

    ranking = run_sql(features_sql.RISK_RANKING, sample_dir).to_pandas()
    scores = ranking.set_index("supplier").supplier_risk_score
    assert np.allclose(
        pdf.supplier_risk_score, pdf.supplier.map(scores).fillna(scores.mean())
    )
    probability = 1 / (1 + np.exp(-pdf.margin))
    assert np.allclose(pdf.delay_probability, probability.round(4))
    assert (pdf.is_high_risk == (probability >= 0.35)).all()
    reconstructed_margin = (
        pdf.base_value + pdf.risk_contribution + pdf.amount_contribution
    )
    assert (reconstructed_margin - pdf.margin).abs().max() <= 0.0001
    assert pdf.delay_probability.corr(pdf.supplier_risk_score) > 0.5


def test_predictions_are_logged_exactly_once_across_failures_and_reruns(
    spark, odd_dir, tmp_path
):
    response_tables = [
        Table(str(tmp_path / name), schemas.SCORING_RESPONSES)
        for name in ("first", "second")
    ]
    log = Table(str(tmp_path / "log"), schemas.PREDICTION_LOG)
    inputs = [
        read_input(spark, odd_dir, name) for name in ("scoring_requests", "app_users")
    ]
    model = common.load_serving_model(spark, odd_dir)
    # The first attempt fails after writing its responses but before logging them.
    with pytest.raises(AnalysisException):
        serve_predictions(
            *inputs, model, response_tables[0], Table(log.path, "no_such_column int")
        )
    counts = [
        serve_predictions(*inputs, model, table, log) for table in response_tables
    ]
    assert serve_predictions(*inputs, model, response_tables[0], log) == 0
    logged = log.read(spark).where("model_name = 'shipment_delay_predictor'").dropna()
    assert logged.select("prediction_id").distinct().count() == sum(counts) > 0
    responses = (
        response_tables[0]
        .read(spark)
        .drop("request_id", "supplier_risk_score", "summary")
    )
    logged_responses = logged.select(
        *(
            "tenant_id",
            "user_id",
            "input_payload.*",
            "prediction_value",
            "is_high_risk",
        ),
        *(
            "explanation.supplier_risk_score",
            F.col("explanation.amount_usd").alias("contribution"),
        ),
    )
    assert_same_rows(logged_responses, responses.union(responses))


def test_backtest_folds(spark, sample_dir):
    result = training.backtest_delay_model(spark, sample_dir)
    assert_matches_sql(
        result.drop("delay_probability"), training_sql.BACKTEST_EXAMPLES, sample_dir
    )
    pdf = to_pandas(result)
    assert pdf.delay_probability.between(0, 1).all()
    assert (
        reference_roc_auc(pdf, "delay_probability")
        >= reference_roc_auc(pdf, "supplier_risk_score") - 0.03
    )


def test_backtest_does_not_leak_fold_labels_and_skips_first_month(odd_orders):
    last_month = date(2026, 3, 1)
    orders = odd_orders.where(F.col("order_date") >= date(2026, 2, 1))
    baseline, flipped = (
        selection.backtest(df, params=SMALL_MODEL_PARAMS).drop("was_delayed")
        for df in (orders, flip_labels_from(orders, last_month))
    )
    assert assert_same_rows(baseline, flipped) > 0
    assert set(to_pandas(baseline).fold_month) == {last_month}


def test_tuning_selects_lowest_brier_score(spark, sample_dir):
    pdf = to_pandas(training.tune_delay_model(spark, sample_dir))
    assert sorted(zip(pdf.max_depth, pdf.n_estimators)) == [
        (2, 50),
        (2, 150),
        (4, 50),
        (4, 150),
    ]
    train_count = run_sql(gold_sql.ORDER_LEVEL, sample_dir).num_rows * 4 // 5
    assert set(pdf.fit_rows) == {train_count * 4 // 5}
    assert set(pdf.fit_rows + pdf.validation_rows) == {train_count}
    (best,) = pdf[pdf.is_best].itertuples()
    assert best.brier_score == pdf.brier_score.min() <= best.baseline_brier + 0.01


def test_tuning_candidate_matches_independently_fitted_model(odd_orders):
    tuned = selection.tune_hyperparameters(
        odd_orders, depths=(2, 4), tree_counts=(8, 20), params=SMALL_MODEL_PARAMS
    )
    (candidate,) = collect_records(tuned.where("max_depth = 4 AND n_estimators = 8"))
    examples = materialize(
        dataset.with_features(dataset.split_by_time(odd_orders)), "test"
    )
    ensemble = fit_trees(
        dataset.train_rows(examples),
        dataset.FEATURES,
        dataset.LABEL,
        SMALL_MODEL_PARAMS,
    )
    pdf = to_pandas(with_probability(dataset.get_holdout_rows(examples), ensemble))
    assert candidate["brier_score"] == pytest.approx(
        reference_brier_score(pdf, "delay_probability")
    )
    assert candidate["baseline_brier"] == pytest.approx(
        reference_brier_score(pdf, "supplier_risk_score")
    )


def test_default_params_fit_small_separable_dataset(spark):
    examples = spark.range(70).selectExpr("id AS x", "int(id >= 35) AS was_delayed")
    ensemble = fit_trees(examples, ["x"], "was_delayed", BoostingParams())
    assert (
        reference_brier_score(
            to_pandas(with_probability(examples, ensemble)), "delay_probability"
        )
        < 0.01
    )


def test_version_comparison_is_independent_of_batch_size(spark, odd_dir, odd_orders):
    latest_model = common.load_serving_model(spark, odd_dir)
    examples = latest_model.with_features(
        dataset.get_holdout_rows(dataset.split_by_time(odd_orders))
    )
    batches = list(
        iter_version_batches(read_input(spark, odd_dir, "model_trees"), size=2)
    )
    assert [len(batch) for batch in batches] == [2, 1]
    comparison = evaluation.compare_versions(examples, batches, latest_model.ensemble)
    assert_matches_sql(comparison, scoring_sql.VERSION_COMPARISON, odd_dir)


def test_training_rejects_incomplete_export(spark, odd_orders, tmp_path):
    registry = ModelRegistry(str(tmp_path / "registry"))
    export = Table(str(tmp_path / "export"))
    export.replace(cast_for_export(odd_orders))
    (tmp_path / "export" / "_SUCCESS").unlink()
    with pytest.raises(RuntimeError, match="incomplete"):
        train_and_register(spark, export, registry, SMALL_MODEL_PARAMS)
    assert not (tmp_path / "registry").exists()


def test_candidate_is_promoted_only_if_better(spark, sample_dir, tmp_path):
    registry = ModelRegistry(str(tmp_path / "registry"))
    export = Table(str(tmp_path / "export"))
    export.replace(cast_for_export(common.order_level(spark, sample_dir)))
    weak_params = BoostingParams(n_estimators=1, max_bins=16)
    train_and_register(spark, export, registry, weak_params)
    better, worse = (
        train_and_promote(spark, export, registry, params)
        for params in (SMALL_MODEL_PARAMS, weak_params)
    )
    assert (better.model_version, worse.model_version) == (2, None)
    assert registry.versions(spark) == [1, 2]
    assert [
        len(registry.load(spark, version).ensemble.trees) for version in (1, None)
    ] == [1, 8]
    runs = registry.runs.read(spark).selectExpr(
        "model_version",
        "promoted",
        "log_loss < current_log_loss",
        "max_bins",
        "eval_metric",
    )
    expected = [(1, True, None, 16), (2, True, True, 256), (None, False, False, 16)]
    assert_same_rows(runs, [(*row, "logloss") for row in expected])


def test_promotion_decision_matches_log_loss_of_returned_scores(spark, sample_dir):
    result = training.promote_delay_model(spark, sample_dir)
    inputs = result.select(*result.columns[:7]).drop("supplier")
    assert_matches_sql(inputs, training_sql.HOLDOUT_EXAMPLES, sample_dir)
    scored = common.load_serving_model(spark, sample_dir).score(
        result.drop("supplier_risk_score")
    )
    pdf = to_pandas(scored)
    assert np.allclose(pdf.current_probability, pdf.delay_probability)
    current_loss, candidate_loss = (
        -np.log(np.where(pdf.was_delayed, pdf[name], 1 - pdf[name])).mean()
        for name in ("current_probability", "candidate_probability")
    )
    max_version = to_pandas(
        read_input(spark, sample_dir, "model_trees")
    ).model_version.max()
    assert set(pdf.promoted) == {candidate_loss < current_loss}
    assert set(pdf.latest_version) == {max_version + (candidate_loss < current_loss)}
