"""DuckDB SQL equivalents of the queries in `quayside.queries.accounts`."""

from quayside.queries import common_sql as base

REJECTED_REQUESTS = f"""
SELECT request_id, tenant_id, user_id, {base.utc("requested_at")} AS requested_at, reason
FROM ({base.VALIDATED_REQUESTS}) WHERE reason IS NOT NULL"""

REQUEST_USERS = """
SELECT request_id, tenant_name, u.user_id IS NOT NULL AS user_found, email, role_name
FROM scoring_requests r
LEFT JOIN tenants t ON t.tenant_id = r.tenant_id
LEFT JOIN app_users u ON u.user_id = r.user_id AND u.tenant_id = r.tenant_id
LEFT JOIN app_roles USING (role_id)"""

CONSTRAINT_VIOLATIONS = """
WITH cells (table_name, column_name, bad_value) AS (
    SELECT 'erp_events', 'tenant_id', tenant_id FROM erp_events
    UNION ALL SELECT 'scoring_requests', 'tenant_id', tenant_id FROM scoring_requests
    UNION ALL SELECT 'scoring_requests', 'user_id', user_id FROM scoring_requests
    UNION ALL SELECT 'prediction_log', 'tenant_id', tenant_id FROM prediction_log
    UNION ALL SELECT 'prediction_log', 'user_id', user_id FROM prediction_log
    UNION ALL SELECT 'app_users', 'tenant_id', tenant_id FROM app_users
    UNION ALL SELECT 'app_users', 'role_id', role_id FROM app_users
    UNION ALL SELECT 'signups', 'tenant_name', tenant_name FROM signups
    UNION ALL SELECT 'signups', 'email', email FROM signups
), counted AS (SELECT *, count(*) AS row_count FROM cells GROUP BY ALL), broken AS (
    SELECT *, 'required' AS rule_name FROM counted
    WHERE bad_value IS NULL AND table_name IN ('erp_events', 'scoring_requests', 'signups')
    UNION ALL
    SELECT *, 'foreign_key' FROM counted WHERE bad_value IS NOT NULL AND (
        column_name = 'tenant_id' AND bad_value NOT IN (SELECT tenant_id FROM tenants)
        OR column_name = 'user_id' AND bad_value NOT IN (SELECT user_id FROM app_users)
        OR column_name = 'role_id' AND bad_value NOT IN (SELECT role_id FROM app_roles))
    UNION ALL
    SELECT *, 'unique' FROM counted WHERE column_name = 'email' AND bad_value IS NOT NULL
        AND (row_count > 1 OR bad_value IN (SELECT email FROM app_users))
    UNION ALL
    SELECT *, 'too_long' FROM counted WHERE table_name = 'signups' AND length(bad_value) > 255
)
SELECT table_name, column_name, rule_name, bad_value, row_count FROM broken"""

BUSIEST_TENANT_RECORDS = f"""
WITH events AS ({base.SILVER})
FROM (
    SELECT 'silver' AS table_name, event_id AS record_id, tenant_id, event_time AS record_time
    FROM events
    UNION ALL SELECT 'app_users', user_id, tenant_id, {base.utc("created_at")} FROM app_users
    UNION ALL
    SELECT 'prediction_log', prediction_id, tenant_id, created_at FROM ({base.PREDICTIONS})
)
WHERE tenant_id = (
    SELECT tenant_id FROM events GROUP BY tenant_id ORDER BY count(*) DESC, tenant_id LIMIT 1)"""
