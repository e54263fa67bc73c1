"""Scoring and evaluation queries for the registered models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.rules import first_matching_rule
from quayside.jobs.serving import serve_predictions
from quayside.ml import dataset, evaluation, exposure, metrics, registry, surrogate
from quayside.plans import accounts, orders
from quayside.queries import common
from quayside.sources.inputs import read_input
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import Table


def _load_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.get_purchase_orders(
        common.load_clean_events(spark, data_dir, "supplier", "amount_usd")
    )


def _load_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.get_holdout_rows(common.load_weighted_split(spark, data_dir))


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.load_serving_model(spark, data_dir).score(
        _load_holdout(spark, data_dir)
    )


def predict_shipment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, explain and log valid scoring requests, and return the responses with risk flags."""
    root = create_scratch_folder(spark, "serving")
    responses = Table(f"{root}/responses", schemas.SCORING_RESPONSES)
    serve_predictions(
        read_input(spark, data_dir, "scoring_requests"),
        read_input(spark, data_dir, "app_users"),
        common.load_serving_model(spark, data_dir),
        responses,
        Table(f"{root}/prediction_log", schemas.PREDICTION_LOG),
    )
    return responses.read(spark)


def score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every purchase order with the latest model, and flag the high-risk ones."""
    scored = common.load_serving_model(spark, data_dir).score(
        _load_purchase_orders(spark, data_dir)
    )
    return scored.withColumn("amount_usd", F.col("amount_usd").cast("double")).drop(
        "order_date"
    )


def explain_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each order's margin (log-odds) into a base value and per-feature Shapley values."""
    explained = common.load_serving_model(spark, data_dir).explain(
        _load_purchase_orders(spark, data_dir)
    )
    return explained.select(
        "event_id", "base_value", "risk_contribution", "amount_contribution", "margin"
    )


def local_surrogate_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local linear surrogate per scorable request and include its Shapley explanation."""
    requests = read_input(spark, data_dir, "scoring_requests")
    scorable = requests.where(
        first_matching_rule(accounts.request_input_rules()).isNull()
    )
    return surrogate.fit_local_surrogates(
        scorable, common.load_serving_model(spark, data_dir)
    )


def spend_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected delayed spend for open orders from the last 30 days."""
    open_orders = exposure.get_open_orders(common.load_labelled_orders(spark, data_dir))
    return exposure.compute_spend_at_risk(
        open_orders, common.load_serving_model(spark, data_dir)
    )


def open_order_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's top ten high-risk open orders by expected delayed spend."""
    open_orders = exposure.get_open_orders(common.load_labelled_orders(spark, data_dir))
    return exposure.build_watchlist(
        open_orders, common.load_serving_model(spark, data_dir)
    )


def rescore_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all logged inputs with the latest model, and report which risk flags would change."""
    log = read_input(spark, data_dir, "prediction_log")
    return evaluation.rescore_log(log, common.load_serving_model(spark, data_dir))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for every registered model version."""
    return registry.compute_feature_importances(
        read_input(spark, data_dir, "model_trees")
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's holdout accuracy, precision, recall and exact ROC AUC."""
    return metrics.classification_metrics(_score_holdout(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout alert volume, precision and recall for thresholds from 5% to 95%."""
    return metrics.threshold_sweep(_score_holdout(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed delay rates on the holdout set across ten probability bins."""
    return metrics.calibration_table(_score_holdout(spark, data_dir))


def approx_monthly_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latest model's ROC AUC per order month to detect performance degradation."""
    model = common.load_serving_model(spark, data_dir)
    return metrics.compute_monthly_roc_auc(
        model.score(common.load_labelled_orders(spark, data_dir))
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all registered model versions on the same holdout set."""
    latest_model = common.load_serving_model(spark, data_dir)
    version_batches = registry.iter_version_batches(
        read_input(spark, data_dir, "model_trees")
    )
    holdout = latest_model.with_features(_load_holdout(spark, data_dir))
    return evaluation.compare_versions(holdout, version_batches, latest_model.ensemble)


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's holdout log loss per boosting round to tune the tree count."""
    model = common.load_serving_model(spark, data_dir)
    return evaluation.compute_loss_curve(
        model.with_features(_load_holdout(spark, data_dir)), model.ensemble
    )


def serving_score_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manually maintained and fitted supplier scores, and count the affected requests."""
    return evaluation.compute_training_serving_skew(
        read_input(spark, data_dir, "supplier_scores"),
        dataset.train_rows(common.load_weighted_split(spark, data_dir)),
        read_input(spark, data_dir, "scoring_requests"),
    )
