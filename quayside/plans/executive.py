"""Per-tenant executive summaries, rendered from metrics using fixed sentence templates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import total


def _format_count(count_col: str, noun: str) -> Column:
    plural_suffix = F.when(F.col(count_col) == 1, "").otherwise("s")
    return F.concat(F.format_number(count_col, 0), F.lit(f" {noun}"), plural_suffix)


def _format_usd(amount: Column | str) -> Column:
    return F.concat(F.lit("USD "), F.format_number(amount, 2))


def _format_percent(ratio: Column) -> Column:
    return F.concat(F.format_number(ratio * 100, 1), F.lit("%"))


def _format_sentence(template: str, *values: Column | str) -> Column:
    """Fill in the `%s` placeholders. Return null if any value is null, which omits the sentence."""
    all_non_null = reduce(and_, map(F.isnotnull, values))
    return F.when(all_non_null, F.format_string(template, *values))


def _compute_order_metrics(orders: DataFrame, period_days: int) -> DataFrame:
    amount = F.col("amount_usd")
    was_delayed = F.col("was_delayed")
    latest_date = orders.agg(F.max("order_date")).scalar()
    period = F.floor(F.datediff(latest_date, "order_date") / period_days)
    aggregations = {
        "order_count": F.count("*"),
        "delayed_orders": F.sum(was_delayed),
        "days_late": F.sum("delay_days"),
        "spend_usd": total(amount),
        "recent_spend": total(F.when(F.col("period") == 0, amount)),
        "earlier_spend": total(F.when(F.col("period") == 1, amount)),
    }
    supplier_metrics = (
        orders.withColumn("period", period)
        .groupBy("tenant_id", "supplier")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )

    def get_top_supplier(metric: str) -> Column:
        is_eligible = (F.trim("supplier") != "") & (F.col(metric) > 0)
        sort_key = F.struct(
            -F.col(metric), "supplier", "spend_usd", "order_count", "delayed_orders"
        )
        return F.min(F.when(is_eligible, sort_key))

    return supplier_metrics.groupBy("tenant_id").agg(
        *(F.sum(name).alias(name) for name in aggregations),
        F.count("supplier").alias("suppliers"),
        get_top_supplier("spend_usd").alias("largest"),
        get_top_supplier("delayed_orders").alias("most_delayed"),
    )


def _build_report_text(period_days: int) -> Column:
    display_name = F.coalesce(
        "tenant_name", _format_sentence("Unregistered tenant '%s'", "tenant_id")
    )
    volume_text = _format_sentence(
        "%s placed %s worth %s with %s.",
        display_name,
        _format_count("order_count", "order"),
        _format_usd("spend_usd"),
        _format_count("suppliers", "named supplier"),
    )
    growth = F.when(
        F.col("earlier_spend") > 0, F.col("recent_spend") / F.col("earlier_spend") - 1
    )
    trend_text = _format_sentence(
        f"Spend in the last {period_days} days was %s, %s %s on the period before.",
        _format_usd("recent_spend"),
        F.when(growth < 0, "down").otherwise("up"),
        _format_percent(F.abs(growth)),
    )
    largest_supplier_text = _format_sentence(
        "The largest supplier is %s at %s.",
        "largest.supplier",
        _format_usd("largest.spend_usd"),
    )
    delay_text = _format_sentence(
        "Delays hit %s (%s), by %s days on average.",
        _format_count("delayed_orders", "order"),
        _format_percent(F.col("delay_rate")),
        F.format_number(F.try_divide("days_late", "delayed_orders"), 1),
    )
    most_delayed_text = _format_sentence(
        "%s was late most often, on %s of %s.",
        "most_delayed.supplier",
        F.format_number("most_delayed.delayed_orders", 0),
        _format_count("most_delayed.order_count", "order"),
    )
    usage_text = _format_sentence(
        "Buyers asked for %s, and %s warned of high risk.",
        _format_count("predictions", "delay prediction"),
        _format_percent(F.try_divide("high_risk_predictions", "predictions")),
    )
    return F.concat_ws(
        " ",
        F.coalesce(
            volume_text, _format_sentence("%s has placed no orders.", display_name)
        ),
        trend_text,
        largest_supplier_text,
        F.coalesce(
            delay_text, F.when(F.col("order_count") > 0, "No order was reported late.")
        ),
        most_delayed_text,
        F.coalesce(usage_text, F.lit("No delay predictions were requested.")),
    )


def build_executive_reports(
    orders: DataFrame,
    prediction_log: DataFrame,
    tenants: DataFrame,
    period_days: int = 90,
) -> DataFrame:
    """Build key metrics and a `report` for each tenant with a registration, orders or predictions."""
    usage = prediction_log.groupBy("tenant_id").agg(
        F.count("*").alias("predictions"),
        F.count_if("is_high_risk").alias("high_risk_predictions"),
    )
    zero_fill_cols = [
        "order_count",
        "spend_usd",
        "delayed_orders",
        "predictions",
        "high_risk_predictions",
    ]
    metrics = (
        _compute_order_metrics(orders, period_days)
        .join(usage, "tenant_id", "full")
        .join(tenants.select("tenant_id", "tenant_name"), "tenant_id", "full")
        .fillna(0, zero_fill_cols)
        .withColumn("delay_rate", F.try_divide("delayed_orders", "order_count"))
    )
    return metrics.select(
        "tenant_id",
        "tenant_name",
        "order_count",
        F.col("spend_usd").cast("decimal(22,2)"),
        "delayed_orders",
        "delay_rate",
        F.col("largest.supplier").alias("largest_supplier"),
        F.col("most_delayed.supplier").alias("most_delayed_supplier"),
        "predictions",
        "high_risk_predictions",
        _build_report_text(period_days).alias("report"),
    )
