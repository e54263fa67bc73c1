"""DuckDB reference queries for `quayside.queries.predictions`."""

from quayside.queries import common_sql as base

_WITH_CONTRIBUTIONS = f"""
SELECT *, explanation['supplier_risk_score'] AS risk_contribution,
       explanation['amount_usd'] AS amount_contribution
FROM ({base.PREDICTIONS})"""

HISTORY = f"""
SELECT prediction_id, tenant_id,
       row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, prediction_id)::INTEGER
           AS recency,
       model_name, supplier, amount_usd, prediction_value, is_high_risk, risk_contribution,
       amount_contribution, created_at
FROM ({_WITH_CONTRIBUTIONS}) QUALIFY recency <= 50"""

EXPLANATION_SUMMARIES = f"""
SELECT prediction_id, top_feature, contribution, direction, summary
FROM ({base.with_explanation_summary(_WITH_CONTRIBUTIONS)})"""

DAILY_USAGE = f"""
SELECT tenant_id, model_name, created_at::DATE AS usage_date, count(*) AS predictions,
       count(*) FILTER (is_high_risk) AS high_risk, count(DISTINCT user_id) AS active_users,
       count(DISTINCT supplier) AS suppliers, avg(prediction_value) AS mean_probability
FROM ({base.PREDICTIONS}) GROUP BY ALL"""

FEATURE_CONTRIBUTIONS = """
WITH features AS (
    SELECT tenant_id, entry.key AS feature, count(*) AS predictions,
           count(*) FILTER (entry.value > 0) AS raises_risk,
           avg(abs(entry.value)) AS mean_abs_contribution
    FROM (SELECT tenant_id, unnest(map_entries(explanation)) AS entry FROM prediction_log)
    WHERE isfinite(entry.value) GROUP BY ALL
)
SELECT *, mean_abs_contribution
              / nullif(sum(mean_abs_contribution) OVER (PARTITION BY tenant_id), 0) AS weight
FROM features"""

SCORE_DRIFT = f"""
WITH bands AS (
    SELECT model_name, date_trunc('month', created_at)::DATE AS month_start, band,
           count(*) AS predictions, avg(prediction_value) AS mean_probability,
           avg(is_high_risk::INTEGER) AS high_risk_share,
           (count(*) FILTER (least(floor(10 * prediction_value), 9) = band) + 0.5)::DOUBLE
               / (count(*) + 5) AS band_share
    FROM (SELECT *, unnest(range(10)) AS band FROM ({base.PREDICTIONS}))
    WHERE prediction_value BETWEEN 0 AND 1 GROUP BY model_name, month_start, band
)
SELECT model_name, month_start, predictions, max(mean_probability) AS mean_probability,
       max(high_risk_share) AS high_risk_share,
       sum((band_share - first_share) * ln(band_share / first_share)) AS psi
FROM (SELECT *, arg_min(band_share, month_start) OVER (PARTITION BY model_name, band) AS first_share
      FROM bands)
GROUP BY model_name, month_start, predictions"""

OUTCOMES = f"""
SELECT p.prediction_id, p.tenant_id, p.is_high_risk, count(o.was_delayed) AS matched_orders,
       max(o.was_delayed) AS was_delayed,
       CASE max(o.was_delayed) WHEN 1 THEN if(p.is_high_risk, 'true_alarm', 'missed')
                               WHEN 0 THEN if(p.is_high_risk, 'false_alarm', 'true_clear')
                               ELSE 'no_order' END AS outcome
FROM ({base.PREDICTIONS}) p LEFT JOIN ({base.LABELLED_ORDERS}) o
  ON o.tenant_id = p.tenant_id AND o.supplier = p.supplier AND o.amount_usd::DOUBLE = p.amount_usd
 AND o.order_date - p.created_at::DATE BETWEEN 0 AND 7
GROUP BY p.prediction_id, p.tenant_id, p.is_high_risk"""
