"""Model training queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.jobs.serving import serve_predictions
from quayside.jobs.training import TrainingReport, train_and_promote, train_and_register
from quayside.ml import (
    dataset,
    duration,
    effects,
    forecast,
    logistic,
    recalibration,
    selection,
)
from quayside.ml.registry import ModelRegistry
from quayside.plans import summaries
from quayside.queries import common
from quayside.sources.inputs import read_input
from quayside.sources.lake import Lake
from quayside.sources.scratch import materialize, create_scratch_folder
from quayside.sources.tables import Table


def _prepare(spark: SparkSession, data_dir: str) -> tuple[Table, ModelRegistry]:
    """Export the order-level table and return it with an empty model registry."""
    root = create_scratch_folder(spark, "training")
    export_table = Lake(root).export("order_level")
    export_table.replace(summaries.cast_for_export(common.order_level(spark, data_dir)))
    return export_table, ModelRegistry(f"{root}/registry")


def _run_training(
    spark: SparkSession, data_dir: str
) -> tuple[ModelRegistry, TrainingReport]:
    export_table, registry = _prepare(spark, data_dir)
    return registry, train_and_register(spark, export_table, registry)


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the delay model, and return its predictions on the holdout set."""
    _, report = _run_training(spark, data_dir)
    return report.holdout.select(
        "tenant_id",
        "po_entity_id",
        "order_date",
        *dataset.FEATURES,
        dataset.LABEL,
        "delay_probability",
        "predicted",
    )


def training_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training once and return the run's logged parameters and metrics."""
    registry, report = _run_training(spark, data_dir)
    run_df = registry.runs.read(spark).where(F.col("run_id") == report.run_id)
    return run_df.select(*run_df.columns[: run_df.columns.index("model_version")])


def promote_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a candidate, promote it only if it beats the current model, and return both scores."""
    export_table, registry = _prepare(spark, data_dir)
    trees_df = read_input(spark, data_dir, "model_trees")
    registry.adopt(trees_df, read_input(spark, data_dir, "supplier_scores"))
    report = train_and_promote(spark, export_table, registry)
    return report.holdout.select(
        "tenant_id",
        "po_entity_id",
        "order_date",
        "supplier",
        *dataset.FEATURES,
        dataset.LABEL,
        "current_probability",
        F.col("delay_probability").alias("candidate_probability"),
        F.lit(report.model_version is not None).alias("promoted"),
        F.lit(max(registry.versions(spark))).cast("bigint").alias("latest_version"),
    )


def retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a model, reload it from the registry, and score pending requests."""
    registry, _ = _run_training(spark, data_dir)
    root = create_scratch_folder(spark, "serving")
    responses_table = Table(f"{root}/responses")
    serve_predictions(
        read_input(spark, data_dir, "scoring_requests"),
        read_input(spark, data_dir, "app_users"),
        registry.load(spark),
        responses_table,
        Table(f"{root}/prediction_log", schemas.PREDICTION_LOG),
    )
    return responses_table.read(spark).select(
        "request_id",
        "supplier",
        "amount_usd",
        "supplier_risk_score",
        "margin",
        "delay_probability",
        "is_high_risk",
        "base_value",
        "risk_contribution",
        "amount_contribution",
    )


def backtest_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining over the last three months."""
    return selection.backtest(
        materialize(common.order_level(spark, data_dir), "order-level")
    )


def tune_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and tree count on a validation period within the training set."""
    train_df = dataset.train_rows(common.load_split_orders(spark, data_dir))
    return selection.tune_hyperparameters(materialize(train_df, "train"))


def logistic_delay_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable logistic regression baseline on the tree model's two features."""
    return logistic.fit_logistic_baseline(
        dataset.with_features(common.load_split_orders(spark, data_dir))
    )


def tenant_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the pooled model's odds to each tenant's delay history."""
    model = common.load_serving_model(spark, data_dir)
    return recalibration.fit_tenant_offsets(
        model.score(common.load_labelled_orders(spark, data_dir))
    )


def supplier_tenant_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate supplier and tenant effects on delays."""
    return effects.fit_supplier_tenant_effects(
        common.load_labelled_orders(spark, data_dir)
    )


def predict_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a duration model on delayed orders and predict delay days for the held-out ones."""
    return duration.predict_delay_days(common.load_split_orders(spark, data_dir))


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tenant's daily orders for the last two weeks, using only earlier data."""
    return forecast.forecast_daily_orders(common.load_daily_summary(spark, data_dir))


def forecast_upcoming_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tenant's daily orders for the two weeks after the latest order."""
    forecast_df = forecast.forecast_daily_orders(
        common.load_daily_summary(spark, data_dir), hold_out=False
    )
    return forecast_df.drop("actual_orders")
