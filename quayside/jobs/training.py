"""Training, evaluating and registering the delay model."""

import logging
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.dates import utc_day
from quayside.functions.numbers import log_loss
from quayside.ml import dataset
from quayside.ml.boosting import (
    BoostingParams,
    fit_from_histogram,
    build_label_histogram,
)
from quayside.ml.dataset import FEATURES, LABEL
from quayside.ml.metrics import classification_metrics, predicted_delayed
from quayside.ml.registry import (
    ModelRegistry,
    compute_feature_importances,
    ensemble_to_df,
)
from quayside.ml.scoring import DelayModel, with_probability
from quayside.sources.scratch import materialize
from quayside.sources.tables import Table, single_row_df

log = logging.getLogger(__name__)

# Training dataset and loss metadata, stored with every run record.
_RUN_METADATA = {
    "features": ",".join(FEATURES),
    "grain": "per_order",
    "supplier_encoding": "historical_target_encoding_train_only",
    "objective": "binary:logistic",
    "eval_metric": "logloss",
}


@dataclass(frozen=True)
class TrainingReport:
    """Training run results. `holdout` has the test rows with `delay_probability` and `predicted`.

    `model_version` is None if the model was not registered.
    """

    run_id: str
    model_version: int | None
    metrics: dict[str, float | None]
    importances: dict[str, float]
    holdout: DataFrame


@dataclass(frozen=True)
class _CandidateModel:
    """A fitted model that is not yet registered, with its scored holdout set."""

    model: DelayModel
    params: BoostingParams
    train_rows: int
    holdout: DataFrame


def _fit_candidate(
    spark: SparkSession, order_export: Table, params: BoostingParams
) -> _CandidateModel:
    orders = order_export.read_committed(spark).withColumn(
        "order_date", utc_day("order_date")
    )
    split_df = dataset.split_by_time(orders)
    supplier_scores = materialize(
        dataset.fit_supplier_scores(dataset.train_rows(split_df)), "scores"
    )
    examples = materialize(dataset.with_features(split_df, supplier_scores), "examples")
    histogram = build_label_histogram(
        dataset.train_rows(examples), FEATURES, LABEL, params.max_bins
    )
    ensemble = fit_from_histogram(histogram, params)
    holdout = with_probability(dataset.get_holdout_rows(examples), ensemble)
    return _CandidateModel(
        DelayModel(ensemble, supplier_scores),
        params,
        int(histogram.rows.sum()),
        holdout,
    )


def _finalize_run(
    candidate: _CandidateModel,
    registry: ModelRegistry,
    promoted: bool,
    losses: dict[str, float | None],
) -> TrainingReport:
    """Record the training run, registering the candidate only if it is `promoted`."""
    spark = candidate.holdout.sparkSession
    run_id = uuid.uuid4().hex
    metrics = classification_metrics(candidate.holdout).first().asDict() | losses
    version = registry.register(candidate.model) if promoted else None
    run_record = single_row_df(
        spark,
        schemas.TRAINING_RUNS,
        run_id=run_id,
        train_rows=candidate.train_rows,
        test_delayed=metrics["true_positives"] + metrics["false_negatives"],
        model_version=version,
        promoted=promoted,
        finished_at=F.current_timestamp(),
        **_RUN_METADATA,
        **asdict(candidate.params),
        **{"log_loss": None, "current_log_loss": None, **metrics},
    )
    registry.runs.append(run_record)

    importances_df = compute_feature_importances(
        ensemble_to_df(spark, candidate.model.ensemble, version)
    )
    importances = dict(importances_df.select("feature", "importance").collect())
    log.info(
        "run %s is version %s: %s, importances %s",
        run_id,
        version,
        metrics,
        importances,
    )
    predictions = candidate.holdout.withColumn(
        "predicted", predicted_delayed().cast("int")
    )
    return TrainingReport(run_id, version, metrics, importances, predictions)


def train_and_register(
    spark: SparkSession,
    order_export: Table,
    registry: ModelRegistry,
    params: BoostingParams = BoostingParams(),
) -> TrainingReport:
    """Train on earlier orders, evaluate on later ones, register the model and record the run."""
    return _finalize_run(
        _fit_candidate(spark, order_export, params), registry, True, {}
    )


def train_and_promote(
    spark: SparkSession,
    order_export: Table,
    registry: ModelRegistry,
    params: BoostingParams = BoostingParams(),
) -> TrainingReport:
    """Train a candidate and register it only if its holdout log loss is below the latest model's.

    The report's holdout set also includes the latest model's score as `current_probability`. A
    candidate with no training rows is neither compared nor registered.
    """
    current_model = registry.load(spark)
    candidate = _fit_candidate(spark, order_export, params)
    holdout = candidate.holdout if candidate.train_rows else candidate.holdout.limit(0)
    comparison_df = current_model.score(
        holdout.select("supplier", "amount_usd", F.struct("*").alias("own"))
    ).select(
        "own.*",
        F.col("margin").alias("current_margin"),
        F.col("delay_probability").alias("current_probability"),
    )
    losses = comparison_df.agg(
        F.avg(log_loss(F.col("margin"), F.col(LABEL))).alias("log_loss"),
        F.avg(log_loss(F.col("current_margin"), F.col(LABEL))).alias(
            "current_log_loss"
        ),
    ).first()
    is_better = (
        losses.log_loss is not None and losses.log_loss < losses.current_log_loss
    )
    return _finalize_run(
        replace(candidate, holdout=comparison_df), registry, is_better, losses.asDict()
    )
