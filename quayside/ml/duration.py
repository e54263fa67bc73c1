"""Prediction of delay duration, in days, for delayed orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import zero_if_null
from quayside.ml.dataset import LABEL, get_holdout_rows, train_rows
from quayside.operators.joins import lookup
from quayside.sources.scratch import materialize

# Factors in fitting order, each mapped to the order count at which its effect is shrunk by half.
SHRINKAGE = {"supplier": 3.0, "amount_band": 20.0, "tenant_id": 40.0}


def predict_delay_days(split: DataFrame) -> DataFrame:
    """Return delayed holdout orders with `predicted_days` and the supplier mean as a baseline.

    The prediction is the mean training delay plus one effect per factor. Each effect is the shrunken
    mean residual after the preceding factors, or 0 for a value not seen in training.
    """
    amount = F.col("amount_usd")
    amount_band = F.when(amount > 0, F.floor(F.log2(amount)))
    delayed = split.where(F.col(LABEL) == 1).withColumn("amount_band", amount_band)
    group_totals = materialize(
        train_rows(delayed)
        .groupBy(*SHRINKAGE)
        .agg(F.count("*").alias("orders"), F.sum("delay_days").alias("days")),
        "delay-groups",
    )
    mean_days = F.sum("days") / F.sum("orders")
    global_mean = F.lit(group_totals.agg(mean_days).first()[0]).cast("double")
    supplier_means = group_totals.groupBy("supplier").agg(
        mean_days.alias("supplier_mean")
    )

    def add_effect(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
        adjusted = F.col("predicted_days") + zero_if_null("effect")
        return (
            lookup(df, effects, [factor])
            .withColumn("predicted_days", adjusted)
            .drop("effect")
        )

    fitted = group_totals.withColumn("predicted_days", zero_if_null(global_mean))
    predictions = get_holdout_rows(delayed).withColumn(
        "predicted_days", zero_if_null(global_mean)
    )
    residual_sum = F.sum(F.col("days") - F.col("orders") * F.col("predicted_days"))
    for factor, prior_weight in SHRINKAGE.items():
        effect = (residual_sum / (F.sum("orders") + prior_weight)).alias("effect")
        effects = materialize(fitted.groupBy(factor).agg(effect), "delay-effects")
        fitted = add_effect(fitted, effects, factor)
        predictions = add_effect(predictions, effects, factor)
    return lookup(predictions, supplier_means, ["supplier"]).select(
        "tenant_id",
        "po_entity_id",
        "order_date",
        "supplier",
        "amount_usd",
        "delay_days",
        F.coalesce("supplier_mean", global_mean).alias("baseline_days"),
        "predicted_days",
    )
