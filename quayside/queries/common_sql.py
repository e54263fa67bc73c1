"""DuckDB SQL for the derived tables shared by other queries. Timestamps are naive UTC."""


def utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


KNOWN_TYPE = """coalesce(event_type IN (
    'purchase_order_created', 'shipment_delayed', 'inventory_low_stock', 'supplier_price_change'
), false)"""

VALIDATION_ERROR = f"""CASE
    WHEN NOT {KNOWN_TYPE} THEN 'unknown_event_type'
    WHEN tenant_id IS NULL THEN 'missing_tenant_id'
    WHEN entity_id IS NULL THEN 'missing_entity_id'
    WHEN event_time IS NULL THEN 'missing_event_time' END"""

IS_VALID = f"({VALIDATION_ERROR}) IS NULL"

IS_UNDECODABLE = """(
    coalesce(event_id, tenant_id, event_type, entity_id) IS NULL
    AND payload IS NULL AND event_time IS NULL)"""

NON_NULL_ENTRIES = (
    "list_sort(list_filter(map_entries(payload), lambda e: e.value IS NOT NULL))"
)

PAYLOAD_TEXT = f"""coalesce(array_to_string(
    list_transform({NON_NULL_ENTRIES}, lambda e: e.key || '=' || e.value), '|'), '')"""

DEDUP_ORDER = """event_time NULLS LAST, tenant_id NULLS LAST, event_type NULLS LAST,
    entity_id NULLS LAST, payload_text"""

ENVELOPE_COLUMNS = (
    "event_id, tenant_id, event_type, entity_id, payload_text, event_time"
)
SILVER_COLUMNS = f"{ENVELOPE_COLUMNS}, amount_usd, delay_days, quantity_remaining, supplier, po_entity_id"

BRONZE = f"""
SELECT event_id, tenant_id, event_type, entity_id, payload, {utc("event_time")} AS event_time,
       {PAYLOAD_TEXT} AS payload_text
FROM erp_events"""

# DuckDB's JSON parser accepts trailing commas, which are invalid JSON, so reject them explicitly.
_IS_JSON = r"""json_valid(msg_value)
    AND NOT regexp_matches(regexp_replace(msg_value, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[\]}]')"""

DECODED_MESSAGES = rf"""
WITH bodies AS (
    SELECT * REPLACE ({utc("received_at")} AS received_at),
           CASE WHEN {_IS_JSON} THEN msg_value::JSON END AS body
    FROM erp_messages
), fields AS (
    SELECT * EXCLUDE (body),
           body ->> 'event_id' AS event_id, body ->> 'tenant_id' AS tenant_id,
           body ->> 'event_type' AS event_type, body ->> 'entity_id' AS entity_id,
           CASE WHEN json_type(body -> 'payload') = 'OBJECT'
                THEN json_transform(body -> 'payload', '"MAP(VARCHAR, VARCHAR)"') END AS payload,
           body ->> 'event_time' AS time_text
    FROM bodies
)
SELECT * EXCLUDE (time_text), {PAYLOAD_TEXT} AS payload_text,
       CASE WHEN regexp_matches(time_text, '^\d{{4}}-\d\d-\d\d[T ].*(Z|[+-]\d\d(:?\d\d)?)$')
                THEN {utc("try_cast(time_text AS TIMESTAMPTZ)")}
            WHEN regexp_matches(time_text, '^\d{{4}}-\d\d-\d\d')
                THEN try_cast(time_text AS TIMESTAMP) END AS event_time
FROM fields"""

PENDING_EVENTS = f"""
SELECT event_id, tenant_id, event_type, entity_id, payload, event_time, payload_text
FROM ({DECODED_MESSAGES})"""

ALL_EVENTS = f"{BRONZE} UNION ALL {PENDING_EVENTS}"


def _extract_number_text(key: str, exponent: str = "") -> str:
    pattern = rf"^\s*([+-]?(?:\d+\.?\d*|\.\d+){exponent})\s*$"
    return f"regexp_extract(payload['{key}'], '{pattern}', 1)"


def _parse_integer(key: str) -> str:
    return f"try_cast(trunc(try_cast({_extract_number_text(key)} AS DECIMAL(38, 20))) AS INTEGER)"


def parse_amount(key: str) -> str:
    """Return SQL that parses a payload value as a DECIMAL(12, 2) amount."""
    number_expr = _extract_number_text(key, exponent=r"(?:[eE][+-]?\d+)?")
    return f"try_cast({number_expr} AS DECIMAL(12, 2))"


def to_silver_rows(events_sql: str) -> str:
    """Return SQL that selects valid events and extracts their payload fields as columns."""
    return f"""
    SELECT *, {parse_amount("amount_usd")} AS amount_usd,
           {_parse_integer("delay_days")} AS delay_days,
           {_parse_integer("quantity_remaining")} AS quantity_remaining,
           payload['supplier'] AS supplier, payload['po_entity_id'] AS po_entity_id,
           event_time::DATE AS event_date
    FROM ({events_sql}) WHERE {IS_VALID}"""


def deduplicate_events(events_sql: str) -> str:
    """Return SQL that deduplicates by event ID, keeping the earliest event."""
    return f"""
    SELECT * FROM ({events_sql})
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DEDUP_ORDER}) = 1"""


def build_dead_letters(events_sql: str) -> str:
    """Return SQL for events that fail validation after deduplication, with their errors."""
    return f"""
    SELECT {ENVELOPE_COLUMNS}, {VALIDATION_ERROR} AS validation_error
    FROM ({deduplicate_events(events_sql)}) WHERE validation_error IS NOT NULL"""


def build_daily_summary(silver_sql: str) -> str:
    """Return SQL that aggregates silver events into the daily tenant summary."""
    return f"""
    SELECT tenant_id, event_date, event_type, count(*) AS event_count,
           sum(coalesce(amount_usd, 0))::DECIMAL(22, 2) AS total_amount_usd,
           sum(coalesce(delay_days, 0))::BIGINT AS total_delay_days,
           avg(quantity_remaining) AS avg_quantity_remaining
    FROM ({silver_sql}) GROUP BY ALL"""


def order_level(silver_sql: str) -> str:
    """Return SQL that left-joins silver orders to their delay reports."""
    return f"""
    WITH events AS ({silver_sql})
    SELECT o.tenant_id, o.entity_id AS po_entity_id, o.supplier, o.amount_usd,
           o.event_date AS order_date, (d.delay_days IS NOT NULL)::INTEGER AS was_delayed,
           coalesce(d.delay_days, 0) AS delay_days
    FROM (FROM events WHERE event_type = 'purchase_order_created') o
    LEFT JOIN (FROM events WHERE event_type = 'shipment_delayed') d
           ON d.po_entity_id = o.entity_id"""


def build_labelled_orders(silver_sql: str) -> str:
    """Return SQL that produces one labelled row per silver order event."""
    return f"""
    WITH events AS ({silver_sql})
    SELECT o.event_id, o.tenant_id, o.entity_id AS po_entity_id, o.supplier, o.amount_usd,
           o.event_date AS order_date, (count(d.delay_days) > 0)::INTEGER AS was_delayed,
           coalesce(max(d.delay_days), 0) AS delay_days, count(d.delay_days) AS delay_reports
    FROM (FROM events WHERE event_type = 'purchase_order_created') o
    LEFT JOIN (FROM events WHERE event_type = 'shipment_delayed') d
           ON d.tenant_id = o.tenant_id AND d.po_entity_id = o.entity_id
    GROUP BY ALL"""


SILVER = to_silver_rows(deduplicate_events(BRONZE))
SILVER_FROM_MESSAGES = to_silver_rows(deduplicate_events(PENDING_EVENTS))
SILVER_AFTER_MESSAGES = to_silver_rows(deduplicate_events(ALL_EVENTS))
DAILY_SUMMARY = build_daily_summary(SILVER)
ORDER_LEVEL = order_level(SILVER)
LABELLED_ORDERS = build_labelled_orders(SILVER)

FEATURE_ROWS = f"""
SELECT tenant_id, event_date::TIMESTAMP AS feature_time, event_type, event_count,
       total_amount_usd::DOUBLE AS total_amount_usd, total_delay_days, avg_quantity_remaining
FROM ({DAILY_SUMMARY})"""

SPLIT_ORDERS = f"""
SELECT *, 5 * row_number() OVER (
              ORDER BY order_date, tenant_id, po_entity_id, delay_days, was_delayed,
                       supplier NULLS LAST, amount_usd NULLS LAST
          ) <= 4 * count(*) OVER () AS is_train
FROM ({ORDER_LEVEL})"""

PREDICTIONS = f"""
SELECT * REPLACE ({utc("created_at")} AS created_at),
       input_payload.supplier AS supplier, input_payload.amount_usd AS amount_usd
FROM prediction_log"""

VALIDATED_REQUESTS = """
SELECT *, CASE
    WHEN NOT EXISTS (FROM app_users u WHERE u.user_id = r.user_id AND u.tenant_id = r.tenant_id)
        THEN 'unknown_user'
    WHEN supplier IS NULL THEN 'missing_supplier'
    WHEN NOT coalesce(isfinite(amount_usd) AND amount_usd > 0, false) THEN 'invalid_amount'
    END AS reason
FROM scoring_requests r"""


def with_explanation_summary(contributions_sql: str) -> str:
    """Return SQL that adds the top contributing feature and a text summary of its effect.

    The input query must provide `risk_contribution` and `amount_contribution`.
    """
    return f"""
    SELECT *,
           CASE WHEN isfinite(risk_contribution) AND NOT coalesce(
                         isfinite(amount_contribution)
                         AND abs(amount_contribution) > abs(risk_contribution), false)
                    THEN 'supplier_risk_score'
                WHEN isfinite(amount_contribution) THEN 'amount_usd' END AS top_feature,
           CASE top_feature WHEN 'supplier_risk_score' THEN risk_contribution
                            WHEN 'amount_usd' THEN amount_contribution END AS contribution,
           CASE WHEN contribution > 0 THEN 'increases'
                WHEN contribution <= 0 THEN 'decreases' END AS direction,
           printf('%s %s delay risk the most for this prediction (contribution: %+.4f).',
                  replace(top_feature, '_', ' '), direction,
                  if(contribution = 0, 0::DOUBLE, contribution)) AS summary
    FROM ({contributions_sql})"""
