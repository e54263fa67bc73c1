"""Per-tenant recalibration of the pooled model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import sigmoid
from quayside.ml.dataset import LABEL

# Enough iterations to narrow any initial bracket to about 1e-13.
_BISECTION_STEPS = 50


def fit_tenant_offsets(scored_df: DataFrame) -> DataFrame:
    """Fit a log-odds offset b per tenant with a standard normal prior; `odds_factor` is exp(b).

    The offset solves sum(sigmoid(margin + b)) + b = the tenant's delayed order count.
    `scored_df` has the `margin` of a tree model, which takes one value per grid cell. Each tenant's
    orders therefore aggregate to an array bounded by the grid size, regardless of order volume, and
    b is found by bisection over that array without another pass over the data.
    """
    tenant_stats_df = (
        scored_df.groupBy("tenant_id", "margin")
        .agg(F.count("*").alias("orders"), F.sum(LABEL).alias("delayed"))
        .groupBy("tenant_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("delayed").alias("delayed_orders"),
            F.max(F.abs("margin")).alias("widest_margin"),
            F.sort_array(F.collect_list(F.struct("margin", "orders"))).alias("cells"),
        )
    )

    def compute_expected_delays(offset: Column) -> Column:
        def add_cell(acc: Column, cell: Column) -> Column:
            return acc + cell.orders * sigmoid(cell.margin + offset)

        return F.aggregate("cells", F.lit(0.0), add_cell)

    # Bound on |b|: beyond it, the probability sum is within 1 of its limit and b dominates.
    offset_bound = F.col("widest_margin") + F.log("order_count") + 1

    def bisect_offset(offset: Column, step: Column) -> Column:
        residual = compute_expected_delays(offset) + offset - F.col("delayed_orders")
        return offset - F.signum(residual) * offset_bound / F.pow(2, step)

    offset = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), F.lit(0.0), bisect_offset
    )
    return tenant_stats_df.withColumn("offset", offset).select(
        "tenant_id",
        "order_count",
        "delayed_orders",
        F.exp("offset").alias("odds_factor"),
        (compute_expected_delays(F.lit(0.0)) / F.col("order_count")).alias(
            "mean_before"
        ),
        (compute_expected_delays(F.col("offset")) / F.col("order_count")).alias(
            "mean_after"
        ),
    )
