"""Prediction log records, human-readable explanations and model monitoring reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import month_start, utc_day
from quayside.functions.numbers import is_finite, probability_bin, total
from quayside.functions.rules import first_matching_rule
from quayside.operators.joins import lookup, skew_tolerant_join
from quayside.operators.ranking import get_top_n_per_group

MODEL_NAME = "shipment_delay_predictor"
# The column that holds each feature's contribution. Ties go to the feature listed first.
CONTRIBUTION_COLUMNS = {
    "supplier_risk_score": "risk_contribution",
    "amount_usd": "amount_contribution",
}
# The sentence shown with a prediction: feature, direction and signed contribution.
_EXPLANATION_TEMPLATE = (
    "%s %s delay risk the most for this prediction (contribution: %+.4f)."
)


def get_top_feature(contributions: Mapping[str, Column]) -> Column:
    """Return the `feature` and `contribution` of largest finite magnitude; ties go to the first."""
    candidates = [
        F.when(
            is_finite(value),
            F.struct(
                F.abs(value).alias("size"),
                F.lit(-position).alias("precedence"),
                F.lit(feature).alias("feature"),
                # Adding 0.0 turns -0.0 into 0.0.
                (value + 0.0).alias("contribution"),
            ),
        )
        for position, (feature, value) in enumerate(contributions.items())
    ]
    return F.array_max(F.array(*candidates))


def _direction(top_feature: Column) -> Column:
    contribution = top_feature["contribution"]
    return F.when(contribution > 0, "increases").when(contribution <= 0, "decreases")


def format_explanation(top_feature: Column) -> Column:
    """Format a `get_top_feature` result as a sentence, or return null if it is null."""
    name = F.replace(top_feature["feature"], F.lit("_"), F.lit(" "))
    sentence = F.format_string(
        _EXPLANATION_TEMPLATE,
        name,
        _direction(top_feature),
        top_feature["contribution"],
    )
    return F.when(top_feature.isNotNull(), sentence)


def with_log_columns(
    responses: DataFrame,
    prediction_id: Column | None = None,
    created_at: Column | None = None,
) -> DataFrame:
    """Add log columns to explained responses; ids default to UUIDs and `created_at` to now."""
    explanation = F.map_from_arrays(
        F.lit(list(CONTRIBUTION_COLUMNS)), F.array(*CONTRIBUTION_COLUMNS.values())
    )
    return responses.withColumns(
        {
            "prediction_id": F.uuid() if prediction_id is None else prediction_id,
            "model_name": F.lit(MODEL_NAME),
            "input_payload": F.struct("supplier", "amount_usd"),
            "prediction_value": F.col("delay_probability"),
            "explanation": explanation,
            "created_at": F.current_timestamp() if created_at is None else created_at,
        }
    )


def get_prediction_history(log: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest `limit` predictions per tenant, across all users and models."""
    sort_order = [F.desc("created_at"), "prediction_id"]
    flattened = log.select(
        "prediction_id",
        "tenant_id",
        "model_name",
        "input_payload.*",
        "prediction_value",
        "is_high_risk",
        *(
            F.col("explanation")[key].alias(name)
            for key, name in CONTRIBUTION_COLUMNS.items()
        ),
        "created_at",
    )
    latest = get_top_n_per_group(flattened, ["tenant_id"], sort_order, limit, "recency")
    return latest.select(
        "prediction_id", "tenant_id", "recency", *flattened.columns[2:]
    )


def summarize_explanations(log: DataFrame) -> DataFrame:
    """Return the top feature of each logged prediction, as columns and as a sentence."""
    top_feature = get_top_feature(
        {key: F.col("explanation")[key] for key in CONTRIBUTION_COLUMNS}
    )
    top_column = F.col("top")
    return log.withColumn("top", top_feature).select(
        "prediction_id",
        top_column["feature"].alias("top_feature"),
        top_column["contribution"].alias("contribution"),
        _direction(top_column).alias("direction"),
        format_explanation(top_column).alias("summary"),
    )


def compute_daily_usage(log: DataFrame) -> DataFrame:
    """Aggregate predictions, alerts, users and suppliers per tenant, model and day."""
    return log.groupBy(
        "tenant_id", "model_name", utc_day("created_at").alias("usage_date")
    ).agg(
        F.count("*").alias("predictions"),
        F.count_if("is_high_risk").alias("high_risk"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("input_payload.supplier").alias("suppliers"),
        F.avg("prediction_value").alias("mean_probability"),
    )


def summarize_feature_contributions(log: DataFrame) -> DataFrame:
    """Compute each feature's importance and how often it increases risk, per tenant."""
    feature_stats = (
        log.select("tenant_id", F.explode("explanation").alias("feature", "value"))
        .where(is_finite(F.col("value")))
        .groupBy("tenant_id", "feature")
        .agg(
            F.count("*").alias("predictions"),
            F.count_if(F.col("value") > 0).alias("raises_risk"),
            F.avg(F.abs("value")).alias("mean_abs_contribution"),
        )
    )
    tenant_totals = feature_stats.groupBy("tenant_id").agg(
        F.sum("mean_abs_contribution").alias("whole")
    )
    weight = F.try_divide("mean_abs_contribution", "whole").alias("weight")
    return lookup(feature_stats, tenant_totals, ["tenant_id"]).select(
        *feature_stats.columns, weight
    )


def compute_score_drift(log: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute monthly score stats and population stability index vs. each model's first month."""
    score = F.col("prediction_value")
    # Additive smoothing (0.5 per bin) keeps the logarithms finite.
    bin_shares = [
        (F.count_if(F.col("band") == bin_index) + 0.5) / (F.count("*") + num_bins / 2)
        for bin_index in range(num_bins)
    ]
    monthly_stats = (
        log.where(score.between(0, 1))
        .withColumn("band", probability_bin(score, num_bins))
        .groupBy("model_name", month_start(utc_day("created_at")).alias("month_start"))
        .agg(
            F.count("*").alias("predictions"),
            F.avg(score).alias("mean_probability"),
            (F.count_if("is_high_risk") / F.count("*")).alias("high_risk_share"),
            F.array(*bin_shares).alias("shares"),
        )
    )
    # One row per month, so window partition size is bounded by the number of months.
    baseline_shares = F.first("shares").over(
        Window.partitionBy("model_name").orderBy("month_start")
    )
    psi_terms = F.zip_with(
        "shares",
        "first_shares",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        monthly_stats.withColumn("first_shares", baseline_shares)
        .withColumn(
            "psi", F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        .drop("shares", "first_shares")
    )


def compute_prediction_outcomes(
    log: DataFrame, orders: DataFrame, within_days: int = 7
) -> DataFrame:
    """Evaluate each risk flag against matching orders placed up to `within_days` days later.

    Orders are pre-aggregated per day, and the range join uses date buckets as wide as the match
    period. Each prediction joins to at most two buckets of daily rows, however many orders match.
    """
    join_keys = ["tenant_id", "supplier", "amount_usd"]

    def date_bucket(day: Column) -> Column:
        return F.floor(F.unix_date(day) / (within_days + 1))

    daily_orders = (
        orders.withColumn("amount_usd", F.col("amount_usd").cast("double"))
        .groupBy(*join_keys, "order_date")
        .agg(F.count("*").alias("orders"), F.max("was_delayed").alias("was_delayed"))
        .withColumn("slot", date_bucket(F.col("order_date")))
    )
    start_date = utc_day("created_at")
    end_date = F.date_add(start_date, within_days)
    group_keys = ["prediction_id", "tenant_id", "is_high_risk"]
    buckets = F.explode(
        F.sequence(date_bucket(start_date), date_bucket(end_date))
    ).alias("slot")
    matches = skew_tolerant_join(
        log.select(*group_keys, "input_payload.*", "created_at", buckets),
        daily_orders,
        [*join_keys, "slot"],
        "left",
        where=F.col("order_date").between(start_date, end_date),
    )
    is_high_risk = F.col("is_high_risk")
    is_delayed = F.col("was_delayed") == 1
    outcome_rules = {
        "no_order": F.col("matched_orders") == 0,
        "true_alarm": is_high_risk & is_delayed,
        "false_alarm": is_high_risk,
        "missed": is_delayed,
    }
    return (
        matches.groupBy(*group_keys)
        .agg(
            total("orders").alias("matched_orders"),
            F.max("was_delayed").alias("was_delayed"),
        )
        .withColumn(
            "outcome", first_matching_rule(outcome_rules, otherwise="true_clear")
        )
    )
