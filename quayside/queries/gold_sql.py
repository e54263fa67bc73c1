"""DuckDB reference queries for `quayside.queries.gold`."""

from quayside.queries import common_sql as base


def _build_tenant_spend(silver_sql: str) -> str:
    # Round the mean with integer arithmetic, because DuckDB divides decimals as doubles.
    return f"""
    SELECT tenant_id, order_count, total_spend_usd,
           (sign(cents) * ((20000 * abs(cents) + priced) // nullif(2 * priced, 0))::BIGINT
               * 0.000001)::DECIMAL(16, 6) AS avg_order_value_usd
    FROM (
        SELECT tenant_id, count(*) AS order_count, count(amount_usd) AS priced,
               sum(coalesce(amount_usd, 0))::DECIMAL(22, 2) AS total_spend_usd,
               sum((amount_usd * 100)::BIGINT) AS cents
        FROM ({silver_sql}) WHERE event_type = 'purchase_order_created' GROUP BY ALL)"""


def _build_supplier_activity(silver_sql: str) -> str:
    return f"""
    SELECT tenant_id, event_date, supplier, count(*) AS order_count,
           sum(coalesce(amount_usd, 0))::DECIMAL(22, 2) AS order_value_usd
    FROM ({silver_sql}) WHERE event_type = 'purchase_order_created' AND supplier IS NOT NULL
    GROUP BY ALL"""


def _build_supplier_delay(silver_sql: str) -> str:
    return f"""
    SELECT tenant_id, event_date, supplier, count(*) AS delay_event_count,
           sum(coalesce(delay_days, 0))::BIGINT AS supplier_delay_days
    FROM ({silver_sql}) WHERE event_type = 'shipment_delayed' AND supplier IS NOT NULL GROUP BY ALL"""


def _union_exports(silver_sql: str) -> str:
    return f"""
    SELECT 'daily_tenant_summary' AS export_name, tenant_id, event_date::TIMESTAMP AS day_start,
           total_amount_usd::DOUBLE AS amount_usd, total_delay_days AS delay_days, event_type,
           event_count, avg_quantity_remaining, NULL AS po_entity_id, NULL AS supplier,
           NULL AS was_delayed
    FROM ({base.build_daily_summary(silver_sql)})
    UNION ALL
    SELECT 'order_level', tenant_id, order_date::TIMESTAMP, amount_usd::DOUBLE, delay_days, NULL,
           NULL, NULL, po_entity_id, supplier, was_delayed
    FROM ({base.order_level(silver_sql)})"""


DAILY_TENANT_SUMMARY = base.DAILY_SUMMARY
ORDER_LEVEL = base.ORDER_LEVEL
LABELLED_ORDERS = base.LABELLED_ORDERS
TENANT_SPEND = _build_tenant_spend(base.SILVER)
SUPPLIER_ACTIVITY = _build_supplier_activity(base.SILVER)
SUPPLIER_DELAY = _build_supplier_delay(base.SILVER)

COMBINED_EXPORTS = _union_exports(base.SILVER)
REFRESHED_EXPORTS = _union_exports(base.SILVER_AFTER_MESSAGES)

TENANT_METRICS = f"""
WITH merged AS ({base.SILVER_AFTER_MESSAGES})
SELECT tenant_id, tenant_name, f.* EXCLUDE (tenant_id), worst_supplier, worst_supplier_days,
       delay_rate
FROM (
    SELECT tenant_id, count(*) AS event_count, max(event_date) AS last_event_date,
           count(*) FILTER (is_order) AS order_count,
           coalesce(sum(amount_usd) FILTER (is_order), 0)::DECIMAL(22, 2) AS total_spend_usd,
           count(DISTINCT supplier) FILTER (is_order) AS suppliers
    FROM (SELECT *, event_type = 'purchase_order_created' AS is_order FROM merged) GROUP BY ALL) f
LEFT JOIN tenants USING (tenant_id)
LEFT JOIN (
    SELECT tenant_id, supplier AS worst_supplier,
           sum(supplier_delay_days)::BIGINT AS worst_supplier_days
    FROM ({_build_supplier_delay("FROM merged")}) GROUP BY tenant_id, supplier
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id ORDER BY sum(supplier_delay_days) DESC, supplier) = 1
) USING (tenant_id)
LEFT JOIN (
    SELECT tenant_id, avg(was_delayed) AS delay_rate
    FROM ({base.order_level("FROM merged")}) GROUP BY ALL
) USING (tenant_id)"""

REFRESHED_SUMMARIES = f"""
WITH events AS ({base.SILVER_AFTER_MESSAGES})
SELECT 'daily_tenant_summary' AS table_name, tenant_id, event_date, event_type AS group_value,
       event_count AS row_count, total_amount_usd AS amount_usd, total_delay_days AS delay_days,
       avg_quantity_remaining AS average
FROM ({base.build_daily_summary("FROM events")})
UNION ALL
SELECT 'supplier_spend_summary', tenant_id, NULL, NULL, order_count, total_spend_usd, NULL,
       avg_order_value_usd::DOUBLE
FROM ({_build_tenant_spend("FROM events")})
UNION ALL
SELECT 'daily_supplier_activity', tenant_id, event_date, supplier, order_count, order_value_usd,
       NULL, NULL
FROM ({_build_supplier_activity("FROM events")})
UNION ALL
SELECT 'daily_supplier_delay', tenant_id, event_date, supplier, delay_event_count, NULL,
       supplier_delay_days, NULL
FROM ({_build_supplier_delay("FROM events")})"""

TOP_SUPPLIER_DELAYS = f"""
SELECT row_number() OVER (ORDER BY supplier_delay_days DESC, tenant_id, event_date, supplier)
           ::INTEGER AS delay_rank, *
FROM ({SUPPLIER_DELAY}) QUALIFY delay_rank <= 10"""

DELAY_RATES = f"""
WITH order_rows AS ({base.ORDER_LEVEL})
SELECT supplier, count(*) AS order_rows, sum(was_delayed)::BIGINT AS delayed_rows,
       avg(was_delayed) AS delay_rate,
       (SELECT avg(was_delayed) FROM order_rows) AS overall_delay_rate
FROM order_rows GROUP BY supplier"""

MESSAGE_DELAY_RATES = f"""
SELECT supplier, count(*) AS order_rows, sum(was_delayed)::BIGINT AS delayed_rows,
       avg(was_delayed) AS delay_rate, sum(delay_days)::BIGINT AS total_delay_days
FROM ({base.order_level(base.SILVER_FROM_MESSAGES)}) GROUP BY supplier"""

SUMMARY_CORRECTIONS = f"""
WITH earlier AS ({base.DAILY_SUMMARY}), later AS ({base.build_daily_summary(base.SILVER_AFTER_MESSAGES)})
SELECT tenant_id, event_date, event_type,
       coalesce(e.event_count, 0) AS old_event_count,
       coalesce(l.event_count, 0) AS new_event_count,
       coalesce(e.total_amount_usd, 0) AS old_amount_usd,
       coalesce(l.total_amount_usd, 0) AS new_amount_usd,
       coalesce(e.total_delay_days, 0) AS old_delay_days,
       coalesce(l.total_delay_days, 0) AS new_delay_days
FROM earlier e FULL JOIN later l USING (tenant_id, event_date, event_type)
WHERE event_date <= (SELECT max(event_date) FROM earlier)
  AND (old_event_count <> new_event_count OR old_amount_usd <> new_amount_usd
       OR old_delay_days <> new_delay_days)"""

RELABELLED_ORDERS = f"""
WITH earlier AS ({base.LABELLED_ORDERS}),
     later AS ({base.build_labelled_orders(base.SILVER_AFTER_MESSAGES)})
SELECT l.*, CASE WHEN e.was_delayed IS NULL THEN 'insert'
                 WHEN e IS DISTINCT FROM l THEN 'update' ELSE 'unchanged' END AS change_type,
       e.was_delayed AS previous_label
FROM later l LEFT JOIN earlier e ON e.event_id IS NOT DISTINCT FROM l.event_id"""
