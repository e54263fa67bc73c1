"""Training data: a time-based split of the orders, with suppliers target-encoded by delay rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup
from quayside.operators.ranking import add_global_row_number
from quayside.operators.splits import flag_earliest
from quayside.operators.weights import weighted_count, weighted_mean

FEATURES = ("supplier_risk_score", "amount_usd")
LABEL = "was_delayed"
TRAIN_FRACTION = 0.8

# Sort keys that break ties between rows on the cutoff date.
_TIE_BREAKERS = (
    "tenant_id",
    "po_entity_id",
    "delay_days",
    "was_delayed",
    "supplier",
    "amount_usd",
)


def split_by_time(orders: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add `is_train` to a materialized order table, flagging the earliest rows across tenants."""
    return flag_earliest(orders, "order_date", _TIE_BREAKERS, fraction, "is_train")


def train_rows(split: DataFrame) -> DataFrame:
    """Return the training rows."""
    return split.where("is_train").drop("is_train")


def get_holdout_rows(split: DataFrame) -> DataFrame:
    """Return the later rows, which are held out for evaluation."""
    return split.where(~F.col("is_train")).drop("is_train")


def split_name() -> Column:
    """Return a column that labels each row as 'train' or 'test'."""
    return F.when(F.col("is_train"), "train").otherwise("test").alias("split_name")


def fit_supplier_scores(train: DataFrame) -> DataFrame:
    """Compute `train_rows` and `risk_score`, the unsmoothed delay rate, per non-null supplier."""
    return (
        train.where(F.col("supplier").isNotNull())
        .groupBy("supplier")
        .agg(
            weighted_count(train).alias("train_rows"),
            weighted_mean(train, F.col(LABEL)).alias("risk_score"),
        )
    )


def overall_delay_rate(orders: DataFrame) -> Column:
    """Return the mean label of `orders` as a scalar subquery."""
    return orders.agg(weighted_mean(orders, F.col(LABEL))).scalar()


def with_features(split: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Add the model's features to every row of a split, fitting them on the training rows only.

    A holdout row with a null or unseen supplier falls back to the overall training delay rate. A
    training row with a null supplier keeps a null score, so the model learns to handle missing ones.
    Pass precomputed supplier `scores` for the training rows to avoid refitting them.
    """
    train = train_rows(split)
    fallback = F.when(~F.col("is_train"), overall_delay_rate(train))
    features = {
        "supplier_risk_score": F.coalesce("risk_score", fallback),
        "amount_usd": F.col("amount_usd").cast("double"),
    }
    fitted_scores = fit_supplier_scores(train) if scores is None else scores
    scores = fitted_scores.select("supplier", "risk_score")
    return lookup(split, scores, ["supplier"]).withColumns(features).drop("risk_score")


def split_profile(split: DataFrame) -> DataFrame:
    """Summarize the size, positive rate and date range of the train and test sets."""
    return split.groupBy(split_name()).agg(
        weighted_count(split).alias("row_count"),
        weighted_count(split, F.col(LABEL) == 1).alias("delayed_rows"),
        weighted_mean(split, F.col(LABEL)).alias("positive_rate"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def rank_suppliers_by_risk(scores: DataFrame) -> DataFrame:
    """Rank all fitted suppliers by descending risk score, breaking ties by name."""
    ranked = add_global_row_number(
        scores, [F.desc("risk_score"), "supplier"], "risk_rank"
    )
    return ranked.withColumnRenamed("risk_score", "supplier_risk_score")
