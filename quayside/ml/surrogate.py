"""Local linear surrogates of the delay model, based on LIME (Ribeiro, Singh and Guestrin, 2016)."""

from math import exp

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.ml.grid import apply_trees
from quayside.ml.scoring import DelayModel
from quayside.ml.trees import Ensemble
from quayside.plans.predictions import CONTRIBUTION_COLUMNS, get_top_feature

# Perturbation offsets from the request along each feature, in steps.
_OFFSETS = (-1.0, -0.5, 0.0, 0.5, 1.0)
_KERNEL_WIDTH = 0.75
# Margins with a local variance at or below this tolerance are treated as constant.
_FLAT_TOLERANCE = 1e-12


def fit_local_surrogates(
    requests_df: DataFrame,
    model: DelayModel,
    risk_step: float = 0.2,
    amount_factor: float = 3.0,
) -> DataFrame:
    """Fit a linear model to the log-odds around each request and compare it with Shapley values.

    Shapley values explain why an order differs from the average; the surrogate shows what would
    change its score. `risk_slope` is the change per `risk_step` of supplier risk, and
    `amount_slope` is the change when the amount is multiplied by `amount_factor`. `fidelity` is the
    fraction of local variance explained (R-squared). Perturbations form a fixed symmetric grid with
    Gaussian weights, so the result is deterministic and weighted least squares reduces to a few
    sums per request.
    """
    kernel = [exp(-((offset / _KERNEL_WIDTH) ** 2) / 2) for offset in _OFFSETS]
    weighted_offsets = [
        (offset, weight / sum(kernel)) for offset, weight in zip(_OFFSETS, kernel)
    ]
    offset_variance = sum(weight * offset**2 for offset, weight in weighted_offsets)
    offset_grid = F.array(
        *(
            F.struct(
                F.lit(x).alias("x"), F.lit(y).alias("y"), F.lit(wx * wy).alias("weight")
            )
            for x, wx in weighted_offsets
            for y, wy in weighted_offsets
        )
    )

    shapley_top_feature = get_top_feature(
        {f: F.col(name) for f, name in CONTRIBUTION_COLUMNS.items()}
    )
    explained_df = model.explain(requests_df).select(
        "request_id",
        "supplier",
        "amount_usd",
        "supplier_risk_score",
        "delay_probability",
        F.col("margin").alias("model_margin"),
        shapley_top_feature["feature"].alias("shapley_top_feature"),
    )
    x = F.col("x")
    y = F.col("y")
    weight = F.col("weight")
    perturbed_df = explained_df.select(
        F.struct("*").alias("request"), F.inline(offset_grid)
    ).withColumns(
        {
            "supplier_risk_score": F.col("request.supplier_risk_score") + x * risk_step,
            "amount_usd": F.col("request.amount_usd") * F.pow(amount_factor, y),
        }
    )
    margin_delta = (F.col("margin") - F.col("request.model_margin")).alias("rise")
    deltas_df = apply_trees(perturbed_df, model.ensemble, Ensemble.margins).select(
        "request.*", x, y, weight, margin_delta
    )
    weighted_delta = weight * F.col("rise")
    # Round off floating-point error so a slope that is zero by symmetry is exactly zero.
    surrogates_df = deltas_df.groupBy(*explained_df.columns).agg(
        F.sum(weighted_delta).alias("mean_rise"),
        F.sum(weighted_delta * F.col("rise")).alias("mean_square"),
        F.round(F.sum(weighted_delta * x) / offset_variance, 12).alias("risk_slope"),
        F.round(F.sum(weighted_delta * y) / offset_variance, 12).alias("amount_slope"),
    )

    slopes = {
        "supplier_risk_score": F.col("risk_slope"),
        "amount_usd": F.col("amount_slope"),
    }
    total_variance = F.col("mean_square") - F.col("mean_rise") ** 2
    explained_variance = offset_variance * sum(slope**2 for slope in slopes.values())
    fidelity = F.when(
        total_variance > _FLAT_TOLERANCE,
        F.least(explained_variance / total_variance, F.lit(1.0)),
    ).otherwise(1.0)
    top_feature = F.when(explained_variance > 0, get_top_feature(slopes)["feature"])
    return surrogates_df.select(
        *explained_df.columns[:-1],
        (F.col("model_margin") + F.col("mean_rise")).alias("surrogate_margin"),
        *slopes.values(),
        fidelity.alias("fidelity"),
        top_feature.alias("top_feature"),
        "shapley_top_feature",
        top_feature.eqNullSafe(F.col("shapley_top_feature")).alias(
            "agrees_with_shapley"
        ),
    )
