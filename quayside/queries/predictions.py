"""Reports on the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import predictions
from quayside.queries import common
from quayside.sources.inputs import read_input


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent predictions for each tenant."""
    return predictions.get_prediction_history(
        read_input(spark, data_dir, "prediction_log")
    )


def explanation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged prediction's top contributing feature in one sentence."""
    return predictions.summarize_explanations(
        read_input(spark, data_dir, "prediction_log")
    )


def prediction_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions, high-risk flags, users and suppliers per tenant, model and day."""
    return predictions.compute_daily_usage(
        read_input(spark, data_dir, "prediction_log")
    )


def tenant_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature contributions per tenant to identify the main risk drivers."""
    return predictions.summarize_feature_contributions(
        read_input(spark, data_dir, "prediction_log")
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly score drift (PSI), using each model's first month as the baseline."""
    return predictions.compute_score_drift(
        read_input(spark, data_dir, "prediction_log")
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to subsequent orders to compare high-risk flags with actual delays."""
    log = read_input(spark, data_dir, "prediction_log")
    return predictions.compute_prediction_outcomes(
        log, common.load_labelled_orders(spark, data_dir)
    )
