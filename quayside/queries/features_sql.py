"""DuckDB SQL equivalents of the queries in `quayside.queries.features`."""

from quayside.queries import common_sql as base


def _build_lookup_query(min_age_days: int) -> str:
    return f"""
    SELECT r.*, f.* EXCLUDE (tenant_id)
    FROM (SELECT * REPLACE ({base.utc("lookup_time")} AS lookup_time) FROM feature_requests) r
    LEFT JOIN ({base.FEATURE_ROWS}) f
           ON f.tenant_id = r.tenant_id
          AND f.feature_time BETWEEN r.lookup_time - INTERVAL 365 DAY
                                 AND r.lookup_time - INTERVAL {min_age_days} DAY
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY feature_time DESC, event_type) = 1"""


FEATURE_LOOKUPS = _build_lookup_query(min_age_days=0)
COMPLETED_DAY_LOOKUPS = _build_lookup_query(min_age_days=1)

ONLINE_FEATURES = f"""
WITH features AS ({base.FEATURE_ROWS})
FROM features WHERE feature_time >= (SELECT max(feature_time) - INTERVAL 365 DAY FROM features)
QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY feature_time DESC, event_type) = 1"""

STORED_LOOKUPS = f"""
WITH offline AS ({FEATURE_LOOKUPS})
SELECT lookup_id, store, tenant_id, lookup_time, feature_time IS NOT NULL AS found,
       * EXCLUDE (lookup_id, store, tenant_id, lookup_time)
FROM (
    SELECT 'offline' AS store, * FROM offline
    UNION ALL BY NAME
    SELECT 'online' AS store, * FROM (SELECT lookup_id, tenant_id, lookup_time FROM offline)
    LEFT JOIN ({ONLINE_FEATURES}) USING (tenant_id))"""

ORDER_FEATURES = f"""
WITH order_rows AS ({base.LABELLED_ORDERS}), latest AS (
    SELECT d.order_date, s.*
    FROM (SELECT DISTINCT tenant_id, order_date FROM order_rows) d
    JOIN ({base.DAILY_SUMMARY}) s
      ON s.tenant_id = d.tenant_id AND d.order_date - s.event_date BETWEEN 1 AND 365
    QUALIFY s.event_date
            = max(s.event_date) OVER (PARTITION BY s.tenant_id, d.order_date, s.event_type)
)
SELECT event_id, tenant_id, order_date, was_delayed,
       o.event_date AS last_order_day, o.event_count AS last_order_count,
       o.total_amount_usd AS last_order_amount_usd,
       d.event_date AS last_delay_day, d.total_delay_days AS last_delay_days,
       s.event_date AS last_stock_day, s.avg_quantity_remaining AS last_avg_quantity
FROM order_rows
LEFT JOIN (FROM latest WHERE event_type = 'purchase_order_created') o USING (tenant_id, order_date)
LEFT JOIN (FROM latest WHERE event_type = 'shipment_delayed') d USING (tenant_id, order_date)
LEFT JOIN (FROM latest WHERE event_type = 'inventory_low_stock') s USING (tenant_id, order_date)"""

_ORDERS_WITH_FIRST_REPORT = f"""
WITH events AS ({base.SILVER})
SELECT event_id, tenant_id, supplier, event_time AS order_time,
       (SELECT min(d.event_time) FROM events d
        WHERE d.event_type = 'shipment_delayed' AND d.delay_days IS NOT NULL
          AND d.tenant_id = o.tenant_id AND d.po_entity_id = o.entity_id) AS reported_at
FROM events o WHERE event_type = 'purchase_order_created'"""

LABEL_MATURITY = f"""
SELECT tenant_id, days_to_report, count(*) AS delayed_orders, max(known_share) AS known_share
FROM (SELECT *, greatest(reported_at::DATE - order_time::DATE, 0)::INTEGER AS days_to_report,
             cume_dist() OVER (PARTITION BY tenant_id ORDER BY days_to_report) AS known_share
      FROM ({_ORDERS_WITH_FIRST_REPORT}) WHERE reported_at IS NOT NULL)
GROUP BY tenant_id, days_to_report"""

POINT_IN_TIME_RISK = f"""
WITH order_rows AS ({_ORDERS_WITH_FIRST_REPORT})
SELECT o.event_id, o.supplier, o.order_time, count(p.order_time) AS prior_orders,
       count(*) FILTER (p.reported_at < o.order_time) AS prior_delayed,
       prior_delayed / nullif(prior_orders, 0) AS risk_score
FROM order_rows o LEFT JOIN order_rows p ON p.supplier = o.supplier AND p.order_time < o.order_time
GROUP BY o.event_id, o.supplier, o.order_time"""

TRAINING_SET = f"""
WITH split AS ({base.SPLIT_ORDERS}),
     scores AS (SELECT supplier, avg(was_delayed) AS score FROM split WHERE is_train GROUP BY ALL)
SELECT if(is_train, 'train', 'test') AS split_name, tenant_id, po_entity_id, order_date, supplier,
       coalesce(score, if(is_train, NULL, (SELECT avg(was_delayed) FROM split WHERE is_train)))
           AS supplier_risk_score,
       amount_usd::DOUBLE AS amount_usd, was_delayed
FROM split LEFT JOIN scores USING (supplier)"""

SPLIT_PROFILE = f"""
SELECT if(is_train, 'train', 'test') AS split_name, count(*) AS row_count,
       sum(was_delayed)::BIGINT AS delayed_rows, avg(was_delayed) AS positive_rate,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM ({base.SPLIT_ORDERS}) GROUP BY ALL"""

RISK_RANKING = f"""
SELECT supplier, count(*) AS train_rows, sum(was_delayed) / count(*) AS supplier_risk_score,
       row_number() OVER (ORDER BY sum(was_delayed) / count(*) DESC, supplier) AS risk_rank
FROM ({base.SPLIT_ORDERS}) WHERE is_train AND supplier IS NOT NULL GROUP BY supplier"""
