"""DuckDB reference queries for `quayside.queries.reports`."""

from quayside.queries import common_sql as base

MONTHLY_SCORECARD = f"""
WITH months AS (
    SELECT tenant_id, supplier, date_trunc('month', event_date)::DATE AS month_start,
           count(*) FILTER (is_order) AS order_count,
           coalesce(sum(amount_usd) FILTER (is_order), 0)::DECIMAL(22, 2) AS order_value_usd,
           count(*) FILTER (NOT is_order) AS delay_event_count,
           coalesce(sum(delay_days) FILTER (NOT is_order), 0)::BIGINT AS supplier_delay_days
    FROM (SELECT *, event_type = 'purchase_order_created' AS is_order FROM ({base.SILVER}))
    WHERE (is_order OR event_type = 'shipment_delayed') AND supplier IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.delay_event_count / nullif(m.order_count, 0) AS delays_per_order,
       coalesce(p.order_value_usd, 0) AS previous_value_usd
FROM months m LEFT JOIN months p
  ON p.tenant_id = m.tenant_id AND p.supplier = m.supplier
 AND p.month_start = m.month_start - INTERVAL 1 MONTH"""

ROLLING_DELAY_RATES = f"""
SELECT DISTINCT supplier, order_date,
       count(*) OVER short AS orders_30d, avg(was_delayed) OVER short AS delay_rate_30d,
       count(*) OVER long AS orders_90d, avg(was_delayed) OVER long AS delay_rate_90d
FROM ({base.LABELLED_ORDERS}) WHERE supplier IS NOT NULL
WINDOW short AS (PARTITION BY supplier ORDER BY order_date RANGE INTERVAL 29 DAY PRECEDING),
       long AS (PARTITION BY supplier ORDER BY order_date RANGE INTERVAL 89 DAY PRECEDING)"""

TOP_SUPPLIERS = f"""
WITH spend AS (
    SELECT tenant_id, supplier, count(*) AS order_count, avg(was_delayed) AS delay_rate,
           sum(coalesce(amount_usd, 0))::DECIMAL(22, 2) AS spend_usd
    FROM ({base.LABELLED_ORDERS}) WHERE supplier IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, sum(spend_usd) OVER (PARTITION BY tenant_id) AS whole,
           row_number() OVER (PARTITION BY tenant_id ORDER BY spend_usd DESC, supplier) AS place
    FROM spend
)
SELECT tenant_id, place::INTEGER AS spend_rank, tenant_name, supplier, order_count, spend_usd,
       CASE WHEN whole > 0 THEN spend_usd::DOUBLE / whole::DOUBLE END AS spend_share, delay_rate
FROM ranked LEFT JOIN tenants USING (tenant_id) WHERE place <= 5"""

DELAY_REASONS = f"""
SELECT supplier, payload['reason'] AS reason, count(*) AS delay_events,
       count(*) / sum(count(*)) OVER (PARTITION BY supplier) AS reason_share,
       coalesce(sum(delay_days), 0)::BIGINT AS total_days, max(delay_days) AS max_days,
       median(delay_days::DOUBLE) AS median_days
FROM ({base.SILVER}) WHERE event_type = 'shipment_delayed' GROUP BY supplier, reason"""

PRICE_TRENDS = f"""
SELECT tenant_id, supplier, sku, count(*) AS announcements,
       first(price ORDER BY event_time, price) AS first_price_usd,
       last(price ORDER BY event_time, price) AS latest_price_usd, max(event_time) AS latest_at,
       CASE WHEN first_price_usd > 0 THEN latest_price_usd / first_price_usd - 1 END AS price_change
FROM (SELECT tenant_id, supplier, payload['sku'] AS sku, event_time,
             {base.parse_amount("unit_price_usd")} AS price
      FROM ({base.SILVER}) WHERE event_type = 'supplier_price_change'
      UNION
      SELECT tenant_id, supplier, sku, {base.utc("changed_at")}, unit_price_usd FROM price_history)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY tenant_id, supplier, sku"""

FREQUENTLY_DELAYED = f"""
SELECT supplier, count(*) AS delay_events, sum(count(*)) OVER ()::BIGINT AS total_delays
FROM ({base.SILVER}) WHERE event_type = 'shipment_delayed' AND supplier IS NOT NULL
GROUP BY supplier QUALIFY 100 * delay_events >= total_delays"""

LATEST_STOCK = f"""
SELECT tenant_id, payload['sku'] AS sku,
       first(s.quantity_remaining ORDER BY event_time DESC, s.quantity_remaining)
           AS quantity_remaining,
       max(event_time) AS reported_at, count(*) AS warnings,
       min(s.quantity_remaining) AS lowest_quantity
FROM ({base.SILVER}) s
WHERE event_type = 'inventory_low_stock' AND sku IS NOT NULL AND s.quantity_remaining IS NOT NULL
GROUP BY tenant_id, sku"""

SPEND_ANOMALIES = f"""
WITH days AS (
    SELECT tenant_id, event_date, total_amount_usd AS spend_usd
    FROM ({base.DAILY_SUMMARY}) WHERE event_type = 'purchase_order_created'
), baselines AS (
    SELECT d.tenant_id, d.event_date, d.spend_usd, count(b.spend_usd)::INTEGER AS active_days,
           avg(coalesce(b.spend_usd, 0)::DOUBLE) AS baseline_mean,
           stddev_samp(coalesce(b.spend_usd, 0)::DOUBLE) AS baseline_sd
    FROM (SELECT *, event_date - unnest(range(1, 29))::INTEGER AS baseline_date FROM days) d
    LEFT JOIN days b ON b.tenant_id = d.tenant_id AND b.event_date = d.baseline_date
    GROUP BY ALL
)
SELECT *, active_days >= 14 AND baseline_sd > 0
          AND abs(spend_usd - baseline_mean) > 3 * baseline_sd AS is_anomaly
FROM baselines"""

# Exact reference values for the approximate and narrative reports.

ORDER_AMOUNTS = f"""
SELECT tenant_id, list(amount_usd) AS amounts FROM ({base.SILVER})
WHERE event_type = 'purchase_order_created' AND amount_usd IS NOT NULL GROUP BY ALL"""

EXACT_DISTINCT_COUNTS = f"""
SELECT tenant_id, period, count(*) AS event_count, count(DISTINCT supplier) AS suppliers,
       count(DISTINCT payload['sku']) AS skus, count(DISTINCT entity_id) AS entities
FROM (SELECT *, unnest([strftime(event_time, '%Y-%m'), 'all']) AS period FROM ({base.SILVER}))
GROUP BY ALL"""

HEADLINE_METRICS = f"""
SELECT tenant_id, tenant_name, coalesce(placed, 0) AS order_count, coalesce(spend, 0) AS spend_usd,
       coalesce(late, 0) AS delayed_orders, coalesce(asked, 0) AS predictions
FROM (SELECT tenant_id, count(*) AS placed, sum(amount_usd) AS spend,
             sum(was_delayed)::BIGINT AS late
      FROM ({base.LABELLED_ORDERS}) GROUP BY ALL)
FULL JOIN (SELECT tenant_id, count(*) AS asked FROM prediction_log GROUP BY ALL) USING (tenant_id)
FULL JOIN tenants USING (tenant_id)"""
