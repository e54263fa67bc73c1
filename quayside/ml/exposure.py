"""Predicted delay risk and spend exposure for open orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.ml.scoring import DelayModel
from quayside.operators.ranking import get_top_n_per_group


def get_open_orders(orders: DataFrame, recent_days: int = 30) -> DataFrame:
    """Return orders from the table's last `recent_days` with a positive amount and no delay yet."""
    max_order_date = orders.agg(F.max("order_date")).scalar()
    is_recent = F.col("order_date") > F.date_sub(max_order_date, recent_days)
    return orders.where(
        is_recent & (F.col("was_delayed") == 0) & (F.col("amount_usd") > 0)
    )


def _with_expected_late_spend(orders: DataFrame, model: DelayModel) -> DataFrame:
    expected_late_spend = F.col("amount_usd") * F.col("delay_probability")
    return model.score(orders).withColumn("expected_late_usd", expected_late_spend)


def compute_spend_at_risk(orders: DataFrame, model: DelayModel) -> DataFrame:
    """Aggregate open spend and expected late spend per tenant and supplier."""
    return (
        _with_expected_late_spend(orders, model)
        .groupBy("tenant_id", "supplier")
        .agg(
            F.count("*").alias("open_orders"),
            F.count_if("is_high_risk").alias("high_risk_orders"),
            F.sum("amount_usd").alias("open_spend_usd"),
            F.sum("expected_late_usd").alias("expected_late_usd"),
        )
    )


def build_watchlist(orders: DataFrame, model: DelayModel, limit: int = 10) -> DataFrame:
    """Return each tenant's top high-risk open orders by expected late spend, for buyer follow-up."""
    high_risk = _with_expected_late_spend(orders, model).where("is_high_risk")
    order_by = [F.desc("expected_late_usd"), F.asc_nulls_last("event_id")]
    return get_top_n_per_group(
        high_risk, ["tenant_id"], order_by, limit, "watch_rank"
    ).select(
        "tenant_id",
        "watch_rank",
        "event_id",
        "po_entity_id",
        "supplier",
        "order_date",
        "amount_usd",
        "delay_probability",
        "expected_late_usd",
    )
