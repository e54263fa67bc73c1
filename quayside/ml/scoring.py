"""Score orders and explain the predictions for batch or streaming DataFrames."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import sigmoid
from quayside.ml.grid import apply_trees
from quayside.ml.trees import Ensemble
from quayside.operators.joins import lookup
from quayside.plans.predictions import (
    CONTRIBUTION_COLUMNS,
    format_explanation,
    get_top_feature,
)

# An order is flagged when its unrounded probability is at or above this threshold.
HIGH_RISK_THRESHOLD = 0.35
# Served probabilities and contributions have this many decimal places.
SERVING_DECIMAL_PLACES = 4


def round_for_serving(value: Column | str) -> Column:
    """Round a value to the precision used in responses and logs."""
    return F.round(value, SERVING_DECIMAL_PLACES)


def with_probability(features_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add the `margin` and the unrounded `delay_probability` to rows that have the features."""
    scored_df = apply_trees(features_df, ensemble, Ensemble.margins)
    return scored_df.withColumn("delay_probability", sigmoid(F.col("margin")))


@dataclass(frozen=True)
class DelayModel:
    """A tree ensemble and the lookup table that maps each `supplier` to its `risk_score` feature.

    All methods add columns to rows that have a `supplier` and an `amount_usd`.
    """

    ensemble: Ensemble
    supplier_scores: DataFrame
    threshold: float = HIGH_RISK_THRESHOLD

    @cached_property
    def default_score(self) -> float | None:
        """The fallback for null and unknown suppliers: the unweighted mean of the known scores."""
        return self.supplier_scores.agg(F.avg("risk_score")).first()[0]

    def with_features(self, orders_df: DataFrame) -> DataFrame:
        """Add `supplier_risk_score`, looked up by exact name."""
        joined_df = lookup(
            orders_df,
            self.supplier_scores.select("supplier", "risk_score"),
            ["supplier"],
        )
        score = F.coalesce("risk_score", F.lit(self.default_score))
        return joined_df.withColumn("supplier_risk_score", score).drop("risk_score")

    def score(self, orders_df: DataFrame) -> DataFrame:
        """Add the supplier's score, `margin`, unrounded `delay_probability` and `is_high_risk`."""
        return self._flag(
            apply_trees(self.with_features(orders_df), self.ensemble, Ensemble.margins)
        )

    def explain(self, orders_df: DataFrame) -> DataFrame:
        """Score orders for serving, adding `base_value`, feature contributions and a `summary`.

        The probability and contributions are rounded; `is_high_risk` is computed before rounding.
        """
        features_df = self.with_features(orders_df)
        return apply_trees(
            features_df, self.ensemble, Ensemble.explanations, self._present
        )

    def _flag(self, margins_df: DataFrame) -> DataFrame:
        probability = sigmoid(F.col("margin"))
        return margins_df.withColumns(
            {
                "delay_probability": probability,
                "is_high_risk": probability >= self.threshold,
            }
        )

    def _present(self, explained_df: DataFrame) -> DataFrame:
        rename_map = {
            f"shapley_{feature}": name for feature, name in CONTRIBUTION_COLUMNS.items()
        }
        cols_to_round = ["delay_probability", *rename_map.values()]
        top_feature = get_top_feature(
            {f: F.col(name) for f, name in CONTRIBUTION_COLUMNS.items()}
        )
        return (
            self._flag(explained_df.withColumnsRenamed(rename_map))
            .withColumns({name: round_for_serving(name) for name in cols_to_round})
            .withColumn("summary", format_explanation(top_feature))
        )
