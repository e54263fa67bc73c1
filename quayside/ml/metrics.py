"""Exact evaluation metrics for rows that have a `delay_probability` and a `was_delayed` label.

Rows may be weighted, as described in `quayside.operators.weights`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import month_start
from quayside.functions.numbers import zero_if_null, probability_bin, safe_divide, total
from quayside.ml.dataset import LABEL
from quayside.operators.running import preceding_rows_window
from quayside.operators.weights import weighted_count, weighted_mean

# A row is classified as delayed above this probability. Alerts use a separate, lower threshold.
CLASSIFICATION_THRESHOLD = 0.5
_SCORE_BUCKETS = 4096


def predicted_delayed() -> Column:
    """Return whether the delay probability exceeds `CLASSIFICATION_THRESHOLD`."""
    return F.col("delay_probability") > CLASSIFICATION_THRESHOLD


def squared_error(probability: Column) -> Column:
    """Return the per-row squared error, whose mean is the Brier score."""
    return F.pow(F.col(LABEL) - probability, 2)


def compute_roc_auc(
    scored: DataFrame,
    group_keys: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `positives`, `negatives` and exact `roc_auc` (null without both classes) per group.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half.
    Pairs are counted within each score, then within each score bucket, then across buckets, so no
    task sorts more than one bucket. `sums` are extra additive aggregates computed in the same pass.
    """
    sums = {
        "positives": weighted_count(scored, F.col(LABEL) == 1),
        "negatives": weighted_count(scored, F.col(LABEL) == 0),
        **(sums or {}),
    }
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    totals = [total(name).alias(name) for name in sums]
    preceding_negatives = F.sum(negatives).over(
        preceding_rows_window([*group_keys, "block"], "delay_probability")
    )
    buckets_df = (
        scored.groupBy(*group_keys, "delay_probability")
        .agg(*(aggregate.alias(name) for name, aggregate in sums.items()))
        .withColumn(
            "block", probability_bin(F.col("delay_probability"), _SCORE_BUCKETS)
        )
        .withColumn(
            "wins", positives * (zero_if_null(preceding_negatives) + negatives / 2)
        )
        .groupBy(*group_keys, "block")
        .agg(*totals, F.sum("wins").alias("wins"))
    )
    sorted_buckets = F.sort_array(
        F.collect_list(F.struct("block", "positives", "negatives"))
    )
    concordant_pairs = F.sum("wins") + _cross_bucket_concordant_pairs(sorted_buckets)
    groups_df = buckets_df.groupBy(*group_keys).agg(
        *totals, concordant_pairs.alias("wins")
    )
    return groups_df.select(
        *group_keys, *sums, F.try_divide("wins", positives * negatives).alias("roc_auc")
    )


def _cross_bucket_concordant_pairs(sorted_buckets: Column) -> Column:
    """Count pairs of a positive and a lower-bucket negative, in up to `_SCORE_BUCKETS` buckets."""

    def make_accumulator(
        concordant_pairs: Column, preceding_negatives: Column
    ) -> Column:
        return F.struct(
            concordant_pairs.alias("wins"), preceding_negatives.alias("lower")
        )

    def add_bucket(acc: Column, bucket: Column) -> Column:
        preceding_negatives = acc["lower"]
        return make_accumulator(
            acc["wins"] + bucket["positives"] * preceding_negatives,
            preceding_negatives + bucket["negatives"],
        )

    return F.aggregate(
        sorted_buckets, make_accumulator(F.lit(0.0), F.lit(0.0)), add_bucket
    )["wins"]


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix, accuracy, precision, recall and ROC AUC.

    Threshold-dependent metrics use `CLASSIFICATION_THRESHOLD`.
    """
    predicted_positive_counts = {
        "true_positives": weighted_count(
            scored, predicted_delayed() & (F.col(LABEL) == 1)
        ),
        "false_positives": weighted_count(
            scored, predicted_delayed() & (F.col(LABEL) == 0)
        ),
    }
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    positives = F.col("positives")
    negatives = F.col("negatives")
    return compute_roc_auc(scored, sums=predicted_positive_counts).select(
        (positives + negatives).alias("test_rows"),
        true_positives,
        false_positives,
        (positives - true_positives).alias("false_negatives"),
        (negatives - false_positives).alias("true_negatives"),
        safe_divide(
            true_positives + negatives - false_positives, positives + negatives
        ).alias("accuracy"),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision_score"
        ),
        safe_divide(true_positives, positives).alias("recall_score"),
        "roc_auc",
    )


def compute_monthly_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC for the orders in each calendar month."""
    monthly_df = compute_roc_auc(
        scored.withColumn("month_start", month_start("order_date")), ["month_start"]
    )
    return monthly_df.select(
        "month_start",
        (F.col("positives") + F.col("negatives")).alias("order_count"),
        F.col("positives").alias("delayed_orders"),
        "roc_auc",
    )


def threshold_sweep(
    scored: DataFrame, percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute alert volume, precision and recall at each threshold in a single pass."""
    is_delayed = F.col(LABEL) == 1

    def count_at_threshold(percent: int) -> Column:
        is_flagged = F.col("delay_probability") >= percent / 100
        return F.struct(
            F.lit(percent).alias("threshold_pct"),
            weighted_count(scored, is_flagged).alias("flagged_rows"),
            weighted_count(scored, is_flagged & is_delayed).alias("true_positives"),
        )

    counts_df = scored.agg(
        F.array(*map(count_at_threshold, percents)).alias("counts"),
        weighted_count(scored, is_delayed).alias("delayed"),
    )
    return counts_df.select(F.inline("counts"), "delayed").select(
        "threshold_pct",
        "flagged_rows",
        "true_positives",
        (F.col("delayed") - F.col("true_positives")).alias("missed_delays"),
        safe_divide("true_positives", "flagged_rows").alias("precision_score"),
        safe_divide("true_positives", "delayed").alias("recall_score"),
    )


def calibration_table(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Compare predicted and observed delay rates for each probability bin."""
    return scored.groupBy(
        probability_bin(F.col("delay_probability"), bands).alias("band")
    ).agg(
        weighted_count(scored).alias("row_count"),
        weighted_count(scored, F.col(LABEL) == 1).alias("delayed_rows"),
        weighted_mean(scored, F.col("delay_probability")).alias("mean_probability"),
        weighted_mean(scored, F.col(LABEL)).alias("observed_rate"),
        weighted_mean(scored, squared_error(F.col("delay_probability"))).alias(
            "brier_score"
        ),
    )
