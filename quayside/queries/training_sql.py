"""DuckDB SQL for the model-independent output columns of `quayside.queries.training`."""

from quayside.queries import common_sql as base
from quayside.queries.features_sql import TRAINING_SET

HOLDOUT_EXAMPLES = f"""
SELECT tenant_id, po_entity_id, order_date, supplier_risk_score, amount_usd, was_delayed
FROM ({TRAINING_SET}) WHERE split_name = 'test'"""

BACKTEST_EXAMPLES = f"""
WITH o AS (SELECT *, date_trunc('month', order_date)::DATE AS fold_month FROM ({base.ORDER_LEVEL}))
SELECT fold_month, (SELECT count(*) FROM o e WHERE e.order_date < o.fold_month) AS train_rows,
       tenant_id, po_entity_id,
       (SELECT coalesce(avg(e.was_delayed) FILTER (e.supplier = o.supplier), avg(e.was_delayed))
        FROM o e WHERE e.order_date < o.fold_month) AS supplier_risk_score,
       amount_usd::DOUBLE AS amount_usd, was_delayed
FROM o
QUALIFY dense_rank() OVER (ORDER BY fold_month DESC) <= 3
    AND fold_month > min(fold_month) OVER ()"""

DELAY_DAY_BASELINES = f"""
WITH late AS (FROM ({base.SPLIT_ORDERS}) WHERE was_delayed = 1)
SELECT tenant_id, po_entity_id, order_date, supplier, amount_usd, delay_days,
       (SELECT coalesce(avg(t.delay_days) FILTER (t.supplier = o.supplier), avg(t.delay_days))
        FROM late t WHERE t.is_train) AS baseline_days
FROM late o WHERE NOT is_train"""

FORECAST_BASELINES = f"""
WITH days AS (
    SELECT *, max(event_date) OVER () - 13 AS cut FROM ({base.DAILY_SUMMARY})
    WHERE event_type = 'purchase_order_created'
)
SELECT tenant_id, forecast_date,
       coalesce(max(event_count) FILTER (event_date = forecast_date), 0) AS actual_orders,
       coalesce(sum(event_count) FILTER (
           cut - event_date BETWEEN 1 AND 56 AND (forecast_date - event_date) % 7 = 0
       ), 0) / 8 AS baseline_orders
FROM (SELECT *, cut + unnest(range(14))::INTEGER AS forecast_date FROM days)
GROUP BY tenant_id, forecast_date HAVING bool_or(event_date < cut)"""
