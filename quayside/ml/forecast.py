"""Forecast daily order counts per tenant from weekly level, trend and weekday seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import total
from quayside.plans.silver import filter_by_event_type
from quayside.schemas import ORDER_CREATED
from quayside.sources.scratch import materialize

_DAYS_PER_WEEK = 7
_BASELINE_WEEKS = 8
# Weekly decay factors of the exponentially weighted means, with half-lives of 4 and 16 weeks.
_DECAYS = {"recent": 0.5 ** (1 / 4), "long_run": 0.5 ** (1 / 16)}
# Prior standard deviation of the relative weekly growth rate.
_TYPICAL_GROWTH = 0.004
# Weight, in orders, of the all-tenant prior used to smooth each tenant's weekday seasonality.
_SEASONALITY_PRIOR_ORDERS = 300
# A new tenant's orders are averaged over at least this many weeks.
_MIN_HISTORY_WEEKS = 2
# Churn thresholds: days without orders, and orders expected in that period. Both must be reached.
_SILENT_DAYS, _MISSED_ORDERS = 10, 7


def forecast_daily_orders(
    summary_df: DataFrame, horizon_days: int = 14, hold_out: bool = True
) -> DataFrame:
    """Forecast each tenant's orders per day from the daily tenant summary.

    With `hold_out`, the last `horizon_days` of the data are excluded from fitting and forecast
    alongside their `actual_orders`; otherwise the forecast starts after the data ends.
    `baseline_orders`, for comparison, is the mean for the same weekday over the last eight weeks.
    """
    daily_orders_df = materialize(
        filter_by_event_type(summary_df, ORDER_CREATED).select(
            "tenant_id",
            F.unix_date("event_date").alias("day"),
            F.col("event_count").alias("orders"),
        ),
        "order-series",
    )
    last_day = daily_orders_df.agg(F.max("day")).first()[0] or 0
    first_forecast_day = last_day + 1 - (horizon_days if hold_out else 0)

    orders = F.col("orders")
    days_ago = first_forecast_day - F.col("day")
    weekday = F.pmod("day", _DAYS_PER_WEEK)
    weeks_ago = F.floor((days_ago - 1) / _DAYS_PER_WEEK)

    def sum_by_weekday(value: Column) -> Column:
        return F.array(
            *(total(F.when(weekday == i, value)) for i in range(_DAYS_PER_WEEK))
        )

    history_df = daily_orders_df.where(days_ago > 0)
    tenant_stats_df = history_df.groupBy("tenant_id").agg(
        F.sum(orders).alias("all_orders"),
        sum_by_weekday(orders).alias("own_pattern"),
        sum_by_weekday(F.when(weeks_ago < _BASELINE_WEEKS, orders)).alias(
            "baseline_pattern"
        ),
        *(
            F.sum(orders * F.pow(decay, weeks_ago)).alias(name)
            for name, decay in _DECAYS.items()
        ),
        F.greatest(F.max(days_ago) / _DAYS_PER_WEEK, F.lit(_MIN_HISTORY_WEEKS)).alias(
            "history_weeks"
        ),
        (F.min(days_ago) - 1).alias("silent_days"),
    )

    pooled_counts = history_df.agg(sum_by_weekday(orders)).first()[0]
    prior = F.lit(
        [
            _SEASONALITY_PRIOR_ORDERS * count / max(sum(pooled_counts), 1)
            for count in pooled_counts
        ]
    )
    smoothed_count = F.col("own_pattern")[weekday] + prior[weekday]
    weekday_share = smoothed_count / (F.col("all_orders") + _SEASONALITY_PRIOR_ORDERS)
    forecast_days = F.sequence(
        F.lit(first_forecast_day), F.lit(first_forecast_day + horizon_days - 1)
    )
    return (
        tenant_stats_df.withColumn("day", F.explode(forecast_days))
        .join(daily_orders_df.where(days_ago <= 0), ["tenant_id", "day"], "left")
        .select(
            "tenant_id",
            F.date_from_unix_date("day").alias("forecast_date"),
            F.coalesce(orders, F.lit(0 if hold_out else None)).alias("actual_orders"),
            (F.col("baseline_pattern")[weekday] / _BASELINE_WEEKS).alias(
                "baseline_orders"
            ),
            (_expected_weekly_orders(weeks_ago) * weekday_share).alias(
                "forecast_orders"
            ),
        )
    )


def _weighted_mean(decay_name: str) -> tuple[Column, Column]:
    """Return a tenant's exponentially weighted mean weekly orders and that mean's lag in weeks."""
    decay = _DECAYS[decay_name]
    weeks = F.col("history_weeks")
    tail_weight = F.pow(decay, weeks)
    return F.col(decay_name) * (1 - decay) / (1 - tail_weight), decay / (
        1 - decay
    ) - weeks * tail_weight / (1 - tail_weight)


def _expected_weekly_orders(weeks_ago: Column) -> Column:
    """Return a tenant's expected orders for one week; `weeks_ago` is negative for future weeks.

    The trend is the slope from the long-run mean to the recent mean. It is shrunk toward zero to
    account for Poisson noise in their difference, so only high-volume tenants retain much of it.
    """
    recent_mean, recent_lag = _weighted_mean("recent")
    long_run_mean, long_run_lag = _weighted_mean("long_run")
    lag_diff = long_run_lag - recent_lag
    signal = recent_mean * _TYPICAL_GROWTH**2
    noise = (1 - _DECAYS["recent"]) / 2
    slope = (
        (recent_mean - long_run_mean)
        * signal
        * lag_diff
        / (signal * lag_diff**2 + noise)
    )
    expected_orders = F.greatest(
        recent_mean + slope * (recent_lag - weeks_ago), F.lit(0.0)
    )

    inactive_weeks = F.col("silent_days") / _DAYS_PER_WEEK
    missed_orders = F.try_divide(
        recent_mean * inactive_weeks, F.pow(_DECAYS["recent"], inactive_weeks)
    )
    has_churned = (F.col("silent_days") >= _SILENT_DAYS) & (
        missed_orders >= _MISSED_ORDERS
    )
    return F.when(has_churned, 0.0).otherwise(expected_orders)
