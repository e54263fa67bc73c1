"""Explicit schemas for all input and persisted tables. Schemas are never inferred from data."""

ORDER_CREATED = "purchase_order_created"
SHIPMENT_DELAYED = "shipment_delayed"
LOW_STOCK = "inventory_low_stock"
PRICE_CHANGE = "supplier_price_change"
# The event types that the platform accepts.
EVENT_TYPES = (ORDER_CREATED, SHIPMENT_DELAYED, LOW_STOCK, PRICE_CHANGE)

ENVELOPE_COLUMNS = (
    "event_id",
    "tenant_id",
    "event_type",
    "entity_id",
    "payload",
    "event_time",
)

# Event ingestion.
OUTBOX = """
    outbox_id bigint, event_id string, tenant_id string, event_type string, entity_id string,
    event_time timestamp, supplier string, amount_usd decimal(12,2), reason string,
    delay_days int, po_entity_id string, sku string, quantity_remaining int"""
MESSAGES = """
    msg_partition int, msg_offset bigint, msg_key string, msg_value string,
    received_at timestamp"""
PUBLISHED = (
    f"{MESSAGES}, outbox_id bigint, id_defaulted boolean, time_defaulted boolean"
)
QUARANTINE = f"{MESSAGES}, reason string"

# Bronze and silver.
BRONZE = """
    event_id string, tenant_id string, event_type string, entity_id string,
    payload map<string,string>, event_time timestamp"""
SILVER = f"""{BRONZE},
    amount_usd decimal(12,2), delay_days int, quantity_remaining int, supplier string,
    po_entity_id string"""
DEAD_LETTER = f"{BRONZE}, validation_error string"

# Tenant price lists. Most price changes are never published as events.
PRICE_HISTORY = """
    price_id bigint, tenant_id string, supplier string, sku string, unit_price_usd decimal(12,2),
    changed_at timestamp"""

# Gold.
DAILY_TENANT_SUMMARY = """
    tenant_id string, event_date date, event_type string, event_count bigint,
    total_amount_usd decimal(22,2), total_delay_days bigint, avg_quantity_remaining double"""
SUPPLIER_SPEND_SUMMARY = """
    tenant_id string, order_count bigint, total_spend_usd decimal(22,2),
    avg_order_value_usd decimal(16,6)"""
DAILY_SUPPLIER_ACTIVITY = """
    tenant_id string, event_date date, supplier string, order_count bigint,
    order_value_usd decimal(22,2)"""
DAILY_SUPPLIER_DELAY = """
    tenant_id string, event_date date, supplier string, delay_event_count bigint,
    supplier_delay_days bigint"""
ORDER_LEVEL = """
    tenant_id string, po_entity_id string, supplier string, amount_usd decimal(12,2),
    order_date date, was_delayed int, delay_days int"""
SUPPLIER_RATES = """
    supplier string, order_rows bigint, delayed_rows bigint, delay_rate double,
    overall_delay_rate double"""
LABELLED_ORDERS = f"event_id string, {ORDER_LEVEL}, delay_reports bigint"

# Features, models and predictions.
FEATURE_REQUESTS = "lookup_id bigint, tenant_id string, lookup_time timestamp"
ONLINE_FEATURES = """
    tenant_id string, feature_time timestamp, event_type string, event_count bigint,
    total_amount_usd double, total_delay_days bigint, avg_quantity_remaining double"""
SUPPLIER_SCORES = "supplier string, risk_score double"
MODEL_TREES = """
    tree_id bigint, model_version bigint,
    nodes array<struct<
        feature: string, threshold: double, left_child: int, right_child: int,
        missing_left: boolean, gain: double, leaf_value: double, cover: double>>"""
TRAINING_RUNS = """
    run_id string, n_estimators int, max_depth int, learning_rate double, features string,
    grain string, supplier_encoding string, train_rows bigint, test_rows bigint,
    test_delayed bigint, true_positives bigint, false_positives bigint, accuracy double,
    precision_score double, recall_score double, roc_auc double, model_version bigint,
    finished_at timestamp, objective string, eval_metric string, max_bins int,
    min_child_weight double, l2_penalty double, log_loss double, current_log_loss double,
    promoted boolean"""
SCORING_REQUESTS = """
    request_id bigint, tenant_id string, user_id string, supplier string, amount_usd double,
    requested_at timestamp"""
SCORING_RESPONSES = """
    request_id bigint, tenant_id string, user_id string, supplier string, amount_usd double,
    supplier_risk_score double, delay_probability double, is_high_risk boolean,
    risk_contribution double, amount_contribution double, summary string"""
PREDICTION_LOG = """
    prediction_id string, tenant_id string, user_id string, model_name string,
    input_payload struct<supplier: string, amount_usd: double>, prediction_value double,
    is_high_risk boolean, explanation map<string,double>, created_at timestamp"""

# Accounts.
TENANTS = "tenant_id string, tenant_name string, created_at timestamp"
ROLES = "role_id string, role_name string, permissions string"
USERS = """
    user_id string, tenant_id string, role_id string, email string, last_login timestamp,
    created_at timestamp"""
SIGNUPS = """
    signup_id bigint, tenant_name string, email string, password_length int,
    requested_at timestamp"""
