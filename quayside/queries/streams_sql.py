"""DuckDB reference queries for the final output tables of `quayside.queries.streams`."""

from quayside.queries import common_sql as base

BRONZE_EVENTS = f"SELECT {base.ENVELOPE_COLUMNS} FROM ({base.DECODED_MESSAGES})"

SILVER_EVENTS = f"SELECT {base.SILVER_COLUMNS} FROM ({base.SILVER_FROM_MESSAGES})"

INGEST_HEALTH = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       count(*) FILTER ({base.IS_UNDECODABLE}) AS undecodable,
       count(*) FILTER ({base.IS_VALID}) AS valid,
       count(*) FILTER (NOT {base.IS_VALID} AND NOT {base.IS_UNDECODABLE}) AS invalid,
       count(*) FILTER ({base.IS_VALID} AND received_at > event_time + INTERVAL 1 HOUR) AS late
FROM ({base.DECODED_MESSAGES}) GROUP BY hour_start"""

ONLINE_FEATURES = f"""
FROM ({base.FEATURE_ROWS})
QUALIFY feature_time = max(feature_time) OVER (PARTITION BY tenant_id, event_type)
    AND feature_time >= max(feature_time) OVER () - INTERVAL 365 DAY"""

DELAY_MATCHES = f"""
WITH events AS ({base.to_silver_rows(base.BRONZE)})
SELECT DISTINCT o.tenant_id, d.po_entity_id, o.event_id AS order_event_id,
       o.event_time AS order_time, o.supplier, o.amount_usd, d.event_id AS delay_event_id,
       d.event_time AS delay_time, d.delay_days
FROM events o JOIN events d ON d.tenant_id = o.tenant_id AND d.po_entity_id = o.entity_id
WHERE o.event_type = 'purchase_order_created' AND d.event_type = 'shipment_delayed'
  AND d.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 30 DAY"""

DELAY_WINDOWS = f"""
WITH reports AS (
    SELECT DISTINCT event_id, tenant_id, event_time, supplier, delay_days
    FROM ({base.to_silver_rows(base.BRONZE)}) WHERE event_type = 'shipment_delayed' AND supplier IS NOT NULL
)
SELECT supplier, first_day::TIMESTAMP AS window_start, count(*) AS delay_events,
       sum(coalesce(delay_days, 0))::BIGINT AS total_delay_days, max(delay_days) AS max_delay_days
FROM (SELECT *, event_time::DATE - unnest(range(7))::INTEGER AS first_day FROM reports)
GROUP BY ALL HAVING count(*) >= 3"""

LOW_STOCK_EPISODES = f"""
WITH warnings AS (
    SELECT DISTINCT event_id, tenant_id, event_time, payload['sku'] AS sku, quantity_remaining
    FROM ({base.to_silver_rows(base.BRONZE)}) WHERE event_type = 'inventory_low_stock' AND sku IS NOT NULL
), marked AS (
    SELECT *, event_time - INTERVAL 48 HOUR
              > lag(event_time) OVER (PARTITION BY tenant_id, sku ORDER BY event_time) AS is_start
    FROM warnings
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY tenant_id, sku ORDER BY event_time)
                  AS episode
    FROM marked
)
SELECT tenant_id, sku, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS warnings, min(quantity_remaining) AS lowest_quantity
FROM numbered GROUP BY tenant_id, sku, episode"""
