"""Evaluation of registered models: version comparison, loss curves and training-serving skew."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import log_loss, sigmoid, total
from quayside.ml.dataset import LABEL, fit_supplier_scores, overall_delay_rate
from quayside.ml.grid import CELL_COLUMN, BinGrid, apply_trees
from quayside.ml.metrics import compute_roc_auc
from quayside.ml.scoring import (
    HIGH_RISK_THRESHOLD,
    DelayModel,
    round_for_serving,
    with_probability,
)
from quayside.ml.trees import Ensemble
from quayside.operators.joins import stack
from quayside.operators.weights import get_row_weight, weighted_count
from quayside.sources.scratch import materialize, create_scratch_folder
from quayside.sources.tables import Table


def with_margins(features: DataFrame, ensembles: Mapping[str, Ensemble]) -> DataFrame:
    """Add one margin column per ensemble, named by its key, in a single pass over the rows."""
    for name, ensemble in ensembles.items():
        scored = apply_trees(features, ensemble, Ensemble.margins)
        features = scored.withColumnRenamed("margin", name)
    return features


def compare_versions(
    examples: DataFrame,
    version_groups: Iterable[Mapping[int, Ensemble]],
    latest: Ensemble,
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Compute each version's log loss, ROC AUC, high-risk count and flag changes versus `latest`.

    Duplicate examples are aggregated once. Each version group scores one row per cell of its own
    threshold grid and is then released, so memory and plan size do not grow with the version count.
    """
    counts = examples.groupBy(*latest.features, LABEL).agg(
        weighted_count(examples).alias("rows")
    )
    latest_flag = (F.col("delay_probability") >= threshold).alias("latest_flag")
    flagged = with_probability(counts, latest).select(*counts.columns, latest_flag)
    weighted = materialize(flagged, "examples")
    metrics_table = Table(
        f"{create_scratch_folder(examples.sparkSession, 'versions')}/figures"
    )
    for versions in version_groups:
        metrics_table.append(_compare_group(weighted, versions, threshold))
    return metrics_table.read(examples.sparkSession)


def _aggregate_by_cell(
    weighted: DataFrame, ensembles: Iterable[Ensemble], *keys: str
) -> DataFrame:
    """Group examples by `keys` and by cell of the split-threshold grid, summing their `rows`."""
    edges = defaultdict(set)
    for ensemble in ensembles:
        for feature, thresholds in ensemble.thresholds().items():
            edges[feature].update(thresholds)
    binned = BinGrid(
        {feature: sorted(values) for feature, values in edges.items()}
    ).with_cell(weighted)
    feature_mins = (F.min(feature).alias(feature) for feature in edges)
    return (
        binned.groupBy(CELL_COLUMN, *keys)
        .agg(F.sum("rows").alias("rows"), *feature_mins)
        .drop(CELL_COLUMN)
    )


def _compare_group(
    examples: DataFrame, versions: Mapping[int, Ensemble], threshold: float
) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    margin_cols = {version: f"margin_{i}" for i, version in enumerate(versions)}
    cells = _aggregate_by_cell(examples, versions.values(), LABEL, "latest_flag")
    wide = with_margins(
        cells, {margin_cols[version]: model for version, model in versions.items()}
    )
    version_structs = [
        F.struct(
            F.lit(version).cast("bigint").alias("model_version"),
            F.col(name).alias("margin"),
        )
        for version, name in margin_cols.items()
    ]
    scored = wide.select(
        LABEL, "rows", "latest_flag", F.inline(F.array(*version_structs))
    )
    is_high_risk = F.col("delay_probability") >= threshold
    aggs = {
        "positives": count_rows_where(F.col(LABEL) == 1),
        "negatives": count_rows_where(F.col(LABEL) == 0),
        "test_rows": F.sum("rows"),
        "loss": F.sum(F.col("rows") * log_loss(F.col("margin"), F.col(LABEL))),
        "high_risk_rows": count_rows_where(is_high_risk),
        "flag_changes": count_rows_where(is_high_risk != F.col("latest_flag")),
    }
    scored = scored.withColumn("delay_probability", sigmoid(F.col("margin")))
    # Include every version in the output, even when there are no rows to score.
    all_versions = examples.sparkSession.range(1).select(
        F.explode(F.lit(list(versions)).cast("array<bigint>")).alias("model_version")
    )
    metrics = all_versions.join(
        compute_roc_auc(scored, ["model_version"], aggs), "model_version", "left"
    )
    return metrics.fillna(0, list(aggs)).select(
        "model_version",
        "test_rows",
        F.try_divide("loss", "test_rows").alias("log_loss"),
        "roc_auc",
        "high_risk_rows",
        "flag_changes",
    )


def compute_loss_curve(examples: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute the log loss after each tree. Rows in the same grid cell are scored only once."""
    cells = _aggregate_by_cell(
        examples.withColumn("rows", get_row_weight(examples)), [ensemble], LABEL
    )
    staged = apply_trees(cells, ensemble, Ensemble.staged_margins).select(
        "rows", LABEL, F.posexplode("margins").alias("tree", "margin")
    )
    # Include every tree in the output, even when there are no rows to score.
    all_trees = examples.sparkSession.range(len(ensemble.trees)).toDF("tree")
    loss = F.sum(F.col("rows") * log_loss(F.col("margin"), F.col(LABEL)))
    return (
        stack([staged, all_trees])
        .groupBy((F.col("tree") + 1).cast("int").alias("trees_used"))
        .agg(total("rows").alias("test_rows"), (loss / F.sum("rows")).alias("log_loss"))
    )


def compute_training_serving_skew(
    serving_scores: DataFrame, train: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compare each supplier's risk score in `serving_scores` with the score fitted on `train`."""
    combined = stack(
        [
            serving_scores.select("supplier", F.col("risk_score").alias("listed")),
            fit_supplier_scores(train).select(
                "supplier", F.col("risk_score").alias("fitted")
            ),
            requests.select("supplier", F.lit(1).alias("requests")),
        ]
    )
    suppliers = (
        combined.where(F.col("supplier").isNotNull())
        .groupBy("supplier")
        .agg(
            F.max("listed").alias("listed"),
            F.max("fitted").alias("fitted"),
            F.count("requests").alias("requests"),
        )
    )
    serving_score = F.coalesce(
        "listed", serving_scores.agg(F.avg("risk_score")).scalar()
    )
    training_score = F.coalesce("fitted", overall_delay_rate(train))
    return suppliers.select(
        "supplier",
        F.col("listed").isNotNull().alias("is_listed"),
        serving_score.alias("serving_score"),
        F.col("fitted").isNotNull().alias("is_trained"),
        training_score.alias("training_score"),
        (serving_score - training_score).alias("score_gap"),
        "requests",
    )


def rescore_log(prediction_log: DataFrame, model: DelayModel) -> DataFrame:
    """Rescore the logged inputs with `model` and return the old and new predictions."""
    inputs = prediction_log.select(
        "prediction_id",
        "tenant_id",
        F.col("prediction_value").alias("old_probability"),
        F.col("is_high_risk").alias("old_high_risk"),
        "input_payload.*",
    )
    return model.score(inputs).select(
        *inputs.columns[:4],
        round_for_serving("delay_probability").alias("new_probability"),
        F.col("is_high_risk").alias("new_high_risk"),
        (F.col("is_high_risk") != F.col("old_high_risk")).alias("flag_changed"),
    )
