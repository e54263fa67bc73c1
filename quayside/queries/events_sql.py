"""DuckDB SQL equivalents of the queries in `quayside.queries.events`."""

from quayside.queries import common_sql as base

UNUSABLE_MESSAGES = f"""
SELECT msg_partition, msg_offset, msg_key, msg_value, received_at,
       coalesce(CASE WHEN {base.IS_UNDECODABLE} THEN 'undecodable' END, {base.VALIDATION_ERROR},
                CASE WHEN event_id IS NULL THEN 'missing_event_id' END) AS reason
FROM ({base.DECODED_MESSAGES}) WHERE reason IS NOT NULL"""

REPLAYED_MESSAGES = f"""
WITH decoded AS ({base.DECODED_MESSAGES}), repaired AS (
    SELECT reason, d.* REPLACE (
        lower(trim(event_type, ' ')) AS event_type,
        if(reason = 'undecodable', NULL, coalesce(entity_id, d.msg_key)) AS entity_id,
        if(reason = 'undecodable', NULL, coalesce(event_time, d.received_at)) AS event_time)
    FROM decoded d JOIN ({UNUSABLE_MESSAGES}) USING (msg_partition, msg_offset)
)
SELECT msg_partition, msg_offset, reason,
       CASE WHEN NOT usable THEN 'unusable'
            WHEN event_id IN (SELECT event_id FROM decoded WHERE {base.IS_VALID}) THEN 'duplicate'
            WHEN row_number() OVER (PARTITION BY usable, event_id
                                    ORDER BY received_at, msg_partition, msg_offset) > 1
                THEN 'duplicate'
            ELSE 'replayed' END AS status, {base.ENVELOPE_COLUMNS}
FROM (SELECT *, event_id IS NOT NULL AND {base.IS_VALID} AS usable FROM repaired)"""

SILVER_EVENTS = f"SELECT {base.SILVER_COLUMNS} FROM ({base.SILVER})"

DEAD_LETTERS = base.build_dead_letters(base.BRONZE)

RUN_COUNTS = f"""
SELECT (SELECT count(*) FROM erp_events) AS rows_read,
       (SELECT count(*) FROM erp_events) - count(*) AS duplicates_removed,
       count(*) - count(reason) AS valid_rows, count(reason) AS rejected_rows,
       count(*) FILTER (reason = 'unknown_event_type') AS unknown_event_type,
       count(*) FILTER (reason = 'missing_tenant_id') AS missing_tenant_id,
       count(*) FILTER (reason = 'missing_entity_id') AS missing_entity_id,
       count(*) FILTER (reason = 'missing_event_time') AS missing_event_time
FROM (SELECT {base.VALIDATION_ERROR} AS reason FROM ({base.deduplicate_events(base.BRONZE)}))"""

EVENT_TYPE_COUNTS = (
    f"SELECT event_type, count(*) AS row_count FROM ({base.SILVER}) GROUP BY ALL"
)

SILVER_CHANGES = f"""
WITH earlier AS ({SILVER_EVENTS}),
     later AS (SELECT {base.SILVER_COLUMNS} FROM ({base.SILVER_AFTER_MESSAGES}))
SELECT CASE WHEN EXISTS (FROM earlier e WHERE e.event_id IS NOT DISTINCT FROM c.event_id)
            THEN 'update' ELSE 'insert' END AS change_type, *
FROM (FROM later EXCEPT FROM earlier) c
UNION ALL
SELECT 'delete', * FROM earlier e
WHERE NOT EXISTS (FROM later l WHERE l.event_id IS NOT DISTINCT FROM e.event_id)"""

ID_CONFLICTS = f"""
SELECT event_id, count(*) AS copies,
       count(DISTINCT (tenant_id, event_type, entity_id, event_time,
                       coalesce({base.NON_NULL_ENTRIES}, []))) AS versions,
       count(*) FILTER ({base.IS_VALID}) AS valid_copies,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM ({base.BRONZE}) WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

LOST_EVENTS = f"""
WITH valid AS (SELECT {base.ENVELOPE_COLUMNS} FROM ({base.BRONZE}) WHERE {base.IS_VALID}),
     kept AS (SELECT {base.ENVELOPE_COLUMNS} FROM ({base.SILVER}))
SELECT *, 'displaced' AS cause
FROM ({base.deduplicate_events("FROM valid")}) ANTI JOIN kept USING (event_id)
WHERE event_id IS NOT NULL
UNION ALL
SELECT *, 'null_id' FROM (FROM valid WHERE event_id IS NULL EXCEPT FROM kept)"""

PAYLOAD_PROFILE = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY event_type) AS type_rows FROM ({base.SILVER})
), entries AS (
    SELECT *, unnest(map_keys(payload)) AS payload_key, unnest(map_values(payload)) AS entry
    FROM counted
)
SELECT event_type, payload_key, type_rows, count(*) AS key_rows,
       count(*) - count(entry) AS null_values, count(DISTINCT entry) AS distinct_values,
       max(length(entry))::INTEGER AS max_length,
       count(entry) FILTER (
           payload_key = 'amount_usd' AND amount_usd IS NULL
           OR payload_key = 'delay_days' AND delay_days IS NULL
           OR payload_key = 'quantity_remaining' AND quantity_remaining IS NULL
       ) AS unparsable_values
FROM entries GROUP BY ALL"""

DELAY_LINKS = f"""
WITH events AS ({base.SILVER})
SELECT d.event_id, d.tenant_id, d.po_entity_id,
       count(*) FILTER (o.tenant_id = d.tenant_id) AS own_orders,
       count(*) FILTER (o.tenant_id <> d.tenant_id) AS other_orders,
       CASE WHEN d.po_entity_id IS NULL THEN 'no_order_id'
            WHEN own_orders + other_orders = 0 THEN 'orphan'
            WHEN other_orders > 0 THEN 'cross_tenant'
            WHEN own_orders > 1 THEN 'ambiguous'
            WHEN bool_or(d.event_time < o.event_time) THEN 'before_order'
            WHEN bool_or(d.supplier <> o.supplier) THEN 'supplier_mismatch'
            WHEN count(d.delay_days) = 0 THEN 'no_days'
            ELSE 'ok' END AS status
FROM (FROM events WHERE event_type = 'shipment_delayed') d
LEFT JOIN (FROM events WHERE event_type = 'purchase_order_created') o
       ON o.entity_id = d.po_entity_id
GROUP BY d.event_id, d.tenant_id, d.po_entity_id"""

NAME_VARIANTS = rf"""
WITH spellings AS (
    SELECT supplier,
           trim(regexp_replace(lower(nfc_normalize(supplier)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')
               AS normal_name,
           count(*) AS order_count
    FROM ({base.SILVER}) WHERE event_type = 'purchase_order_created' GROUP BY supplier
)
SELECT *, first_value(supplier) OVER (PARTITION BY normal_name ORDER BY order_count DESC, supplier)
              AS main_spelling
FROM spellings WHERE normal_name <> '' QUALIFY count(*) OVER (PARTITION BY normal_name) > 1"""

DAILY_LAGS = f"""
SELECT received_at::DATE AS received_date,
       list((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS lags
FROM ({base.DECODED_MESSAGES}) WHERE event_time IS NOT NULL GROUP BY ALL"""
