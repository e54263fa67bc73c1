"""Backtesting and hyperparameter tuning with time-based splits to prevent data leakage."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.concurrency import map_concurrently
from quayside.functions.dates import month_start
from quayside.functions.numbers import sigmoid
from quayside.ml import dataset
from quayside.ml.boosting import (
    BoostingParams,
    fit_from_histogram,
    fit_trees,
    build_label_histogram,
)
from quayside.ml.dataset import FEATURES, LABEL
from quayside.ml.evaluation import with_margins
from quayside.ml.metrics import squared_error
from quayside.ml.scoring import with_probability
from quayside.operators.joins import stack
from quayside.sources.scratch import materialize
from quayside.sources.tables import column_names, empty_df

BACKTEST_SCHEMA = """
    fold_month date, train_rows bigint, tenant_id string, po_entity_id string,
    supplier_risk_score double, amount_usd double, was_delayed int, delay_probability double"""


def backtest(
    orders_df: DataFrame, num_months: int = 3, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Score each of the latest `num_months` months with a model trained on all earlier orders.

    `orders_df` should be materialized. The earliest month has no training data and is never a fold.
    """
    spark = orders_df.sparkSession
    order_month = month_start("order_date")
    # Collects only one row per calendar month.
    monthly_counts = dict(orders_df.groupBy(order_month).count().collect())

    def run_fold(fold_month) -> DataFrame:
        split_df = orders_df.where(order_month <= fold_month).withColumn(
            "is_train", F.col("order_date") < fold_month
        )
        examples_df = materialize(dataset.with_features(split_df), "fold")
        ensemble = fit_trees(dataset.train_rows(examples_df), FEATURES, LABEL, params)
        train_count = sum(
            count for month, count in monthly_counts.items() if month < fold_month
        )
        return (
            with_probability(dataset.get_holdout_rows(examples_df), ensemble)
            .withColumns(
                {
                    "fold_month": F.lit(fold_month),
                    "train_rows": F.lit(train_count).cast("bigint"),
                }
            )
            .select(*column_names(BACKTEST_SCHEMA))
        )

    fold_dfs = map_concurrently(
        spark, run_fold, sorted(monthly_counts)[1:][-num_months:]
    )
    return stack(fold_dfs) if fold_dfs else empty_df(spark, BACKTEST_SCHEMA)


def tune_hyperparameters(
    train_df: DataFrame,
    depths: Sequence[int] = (2, 4),
    tree_counts: Sequence[int] = (50, 150),
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Grid search depth and tree count by Brier score on the latest 20% of `train_df`.

    All candidates share one histogram, and smaller ensembles are prefixes of the largest. The best
    candidate has the lowest score; ties are broken by smaller depth, then by fewer trees.
    """
    examples_df = materialize(
        dataset.with_features(dataset.split_by_time(train_df)), "tuning"
    )
    histogram = build_label_histogram(
        dataset.train_rows(examples_df), FEATURES, LABEL, params.max_bins
    )
    ensembles, results = {}, []
    for depth in depths:
        full_ensemble = fit_from_histogram(
            histogram, replace(params, max_depth=depth, n_estimators=max(tree_counts))
        )
        for num_trees in tree_counts:
            margin_col = f"margin_{depth}_{num_trees}"
            ensembles[margin_col] = full_ensemble.first(num_trees)
            brier_score = F.avg(squared_error(sigmoid(F.col(margin_col)))).alias(
                "brier_score"
            )
            param_cols = F.lit(depth).alias("max_depth"), F.lit(num_trees).alias(
                "n_estimators"
            )
            results.append(F.struct(brier_score, *param_cols))
    metrics_df = with_margins(dataset.get_holdout_rows(examples_df), ensembles).agg(
        F.count("*").alias("validation_rows"),
        F.avg(squared_error(F.col("supplier_risk_score"))).alias("baseline_brier"),
        F.sort_array(F.array(*results)).alias("results"),
    )
    return metrics_df.select(
        "*", F.posexplode("results").alias("place", "result")
    ).select(
        "result.max_depth",
        "result.n_estimators",
        F.lit(int(histogram.rows.sum())).cast("bigint").alias("fit_rows"),
        "validation_rows",
        "baseline_brier",
        "result.brier_score",
        (F.col("place") == 0).alias("is_best"),
    )
