"""DuckDB reference queries for `quayside.queries.scoring`. Trees are traversed node by node."""

from quayside.queries import common_sql as base

_LATEST_TREES = "FROM model_trees QUALIFY model_version = max(model_version) OVER ()"

_ORDERS = f"""
SELECT event_id, tenant_id, entity_id AS po_entity_id, supplier, amount_usd::DOUBLE AS amount_usd
FROM ({base.SILVER}) WHERE event_type = 'purchase_order_created'"""

_HOLDOUT = f"FROM ({base.SPLIT_ORDERS}) WHERE NOT is_train"

_LOG_LOSS = "-ln(if(was_delayed = 1, probability, 1 - probability))"


def _build_tree_traversal_ctes(input_sql: str, trees_sql: str, coalitions: str) -> str:
    """Build CTEs for the feature rows (`featured`) and their `leaves`, per feature coalition."""
    return f"""
    WITH RECURSIVE featured AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY supplier_risk_score, amount_usd) AS input_id
        FROM (SELECT r.*, coalesce(risk_score, (SELECT avg(risk_score) FROM supplier_scores))
                              AS supplier_risk_score
              FROM ({input_sql}) r LEFT JOIN supplier_scores USING (supplier))
    ), tree_nodes AS MATERIALIZED (
        SELECT model_version, tree_id, generate_subscripts(nodes, 1) - 1 AS place,
               unnest(nodes, recursive := true)
        FROM ({trees_sql})
    ), walk AS (
        SELECT i.*, tree_id, 0::BIGINT AS place, unnest({coalitions}) AS known, 1::DOUBLE AS weight
        FROM (SELECT DISTINCT input_id, supplier_risk_score AS risk, amount_usd::DOUBLE AS amount
              FROM featured) i
        JOIN tree_nodes ON place = 0
        UNION ALL
        SELECT input_id, risk, amount, w.tree_id, child.place, known,
               if(known IN ('both', n.feature), weight, weight * child.cover / n.cover)
        FROM walk w
        JOIN (SELECT *, unnest([left_child, right_child]) AS child_place FROM tree_nodes) n
          ON n.tree_id = w.tree_id AND n.place = w.place
        JOIN tree_nodes child ON child.tree_id = n.tree_id AND child.place = n.child_place
        WHERE known NOT IN ('both', n.feature) OR (child.place = n.left_child) = coalesce(
            nullif(if(n.feature = 'amount_usd', amount, risk), 'NaN'::DOUBLE) < n.threshold,
            n.missing_left)
    ), leaves AS (
        SELECT input_id, model_version, tree_id, known, weight * leaf_value AS leaf
        FROM walk JOIN tree_nodes USING (tree_id, place) WHERE feature IS NULL
    )"""


def _build_scoring_query(input_sql: str, trees_sql: str = _LATEST_TREES) -> str:
    # Sum leaf values as decimals so the margin is independent of summation order, preserving ties.
    return f"""{_build_tree_traversal_ctes(input_sql, trees_sql, "['both']")}
    SELECT *, 1 / (1 + exp(-margin)) AS probability, probability >= 0.35 AS flagged
    FROM featured JOIN (
        SELECT input_id, model_version, sum(leaf::DECIMAL(18, 15))::DOUBLE AS margin
        FROM leaves GROUP BY ALL
    ) USING (input_id)"""


def _build_explanation_query(input_sql: str) -> str:
    coalitions = "['both', 'supplier_risk_score', 'amount_usd']"
    base_value_sql = f"""{_build_tree_traversal_ctes("SELECT '' AS supplier, 0 AS amount_usd", _LATEST_TREES, "['none']")}
    SELECT sum(leaf) FROM leaves"""
    return f"""{_build_tree_traversal_ctes(input_sql, _LATEST_TREES, coalitions)}
    SELECT *, 1 / (1 + exp(-margin)) AS probability,
           round((risk_only - base_value + margin - amount_only) / 2, 4) AS risk_contribution,
           round((amount_only - base_value + margin - risk_only) / 2, 4) AS amount_contribution
    FROM featured JOIN (
        SELECT input_id, ({base_value_sql}) AS base_value, sum(leaf) FILTER (known = 'both') AS margin,
               sum(leaf) FILTER (known = 'supplier_risk_score') AS risk_only,
               sum(leaf) FILTER (known = 'amount_usd') AS amount_only
        FROM leaves GROUP BY input_id
    ) USING (input_id)"""


def _build_roc_auc_query(group_col: str) -> str:
    """Build a query for the Mann-Whitney ROC AUC of the `scored` CTE, grouped by `group_col`."""
    return f"""
    SELECT grouped_by,
           (sum(mean_rank * was_delayed) - sum(was_delayed) * (sum(was_delayed) + 1) / 2)
               / nullif(sum(was_delayed) * sum(1 - was_delayed), 0) AS roc_auc
    FROM (SELECT {group_col} AS grouped_by, was_delayed,
                 (rank() OVER ranked + count(*) OVER ranked) / 2 AS mean_rank
          FROM scored WINDOW ranked AS (PARTITION BY {group_col} ORDER BY probability))
    GROUP BY grouped_by"""


SCORED_REQUESTS = f"""
SELECT request_id, tenant_id, user_id, supplier, amount_usd, supplier_risk_score,
       round(probability, 4) AS delay_probability, probability >= 0.35 AS is_high_risk,
       risk_contribution, amount_contribution, summary
FROM ({base.with_explanation_summary(_build_explanation_query(f"FROM ({base.VALIDATED_REQUESTS}) WHERE reason IS NULL"))})"""

ORDER_SCORES = f"""
SELECT event_id, tenant_id, po_entity_id, supplier, amount_usd, supplier_risk_score, margin,
       probability AS delay_probability, flagged AS is_high_risk
FROM ({_build_scoring_query(_ORDERS)})"""

ORDER_EXPLANATIONS = f"""
SELECT event_id, base_value, risk_contribution, amount_contribution, margin
FROM ({_build_explanation_query(_ORDERS)})"""

_OPEN_ORDERS = f"""
FROM ({_build_scoring_query(base.LABELLED_ORDERS)})
QUALIFY was_delayed = 0 AND amount_usd > 0 AND order_date >= max(order_date) OVER () - 29"""

WATCHLIST = f"""
SELECT tenant_id,
       row_number() OVER (PARTITION BY tenant_id
                          ORDER BY amount_usd * probability DESC, event_id)::INTEGER AS watch_rank,
       event_id, po_entity_id, supplier, order_date, amount_usd, probability AS delay_probability,
       amount_usd * probability AS expected_late_usd
FROM ({_OPEN_ORDERS}) WHERE flagged QUALIFY watch_rank <= 10"""

SPEND_AT_RISK = f"""
SELECT tenant_id, supplier, count(*) AS open_orders, count(*) FILTER (flagged) AS high_risk_orders,
       sum(amount_usd)::DECIMAL(22, 2) AS open_spend_usd,
       sum(amount_usd * probability) AS expected_late_usd
FROM ({_OPEN_ORDERS}) GROUP BY ALL"""

RESCORED_LOG = f"""
SELECT prediction_id, tenant_id, prediction_value AS old_probability, is_high_risk AS old_high_risk,
       round(probability, 4) AS new_probability, flagged AS new_high_risk,
       flagged <> is_high_risk AS flag_changed
FROM ({_build_scoring_query(base.PREDICTIONS)})"""

FEATURE_IMPORTANCES = """
WITH gains AS (
    SELECT model_version, feature, count(*) FILTER (node.feature = feature) AS split_count,
           coalesce(avg(node.gain) FILTER (node.feature = feature), 0) AS mean_gain
    FROM (SELECT *, unnest(['supplier_risk_score', 'amount_usd']) AS feature
          FROM (SELECT model_version, unnest(nodes) AS node FROM model_trees))
    GROUP BY ALL
)
SELECT *, coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model_version), 0), 0)
              AS importance
FROM gains"""

HOLDOUT_METRICS = f"""
WITH scored AS ({_build_scoring_query(_HOLDOUT)})
SELECT count(*) AS test_rows,
       count(*) FILTER (probability > 0.5 AND was_delayed = 1) AS true_positives,
       count(*) FILTER (probability > 0.5 AND was_delayed = 0) AS false_positives,
       count(*) FILTER (probability <= 0.5 AND was_delayed = 1) AS false_negatives,
       count(*) FILTER (probability <= 0.5 AND was_delayed = 0) AS true_negatives,
       (true_positives + true_negatives) / greatest(test_rows, 1) AS accuracy,
       true_positives / greatest(true_positives + false_positives, 1) AS precision_score,
       true_positives / greatest(true_positives + false_negatives, 1) AS recall_score,
       (SELECT roc_auc FROM ({_build_roc_auc_query("model_version")})) AS roc_auc
FROM scored"""

THRESHOLD_SWEEP = f"""
WITH scored AS ({_build_scoring_query(_HOLDOUT)})
SELECT percent::INTEGER AS threshold_pct, count(was_delayed) AS flagged_rows,
       count(*) FILTER (was_delayed = 1) AS true_positives,
       delayed - true_positives AS missed_delays,
       true_positives / greatest(flagged_rows, 1) AS precision_score,
       true_positives / greatest(delayed, 1) AS recall_score
FROM (SELECT unnest(range(5, 100, 5)) AS percent,
             (SELECT count(*) FROM scored WHERE was_delayed = 1) AS delayed)
LEFT JOIN scored ON probability >= percent / 100
GROUP BY percent, delayed"""

CALIBRATION = f"""
SELECT least(floor(10 * probability), 9)::INTEGER AS band, count(*) AS row_count,
       sum(was_delayed)::BIGINT AS delayed_rows, avg(probability) AS mean_probability,
       avg(was_delayed) AS observed_rate, avg(pow(probability - was_delayed, 2)) AS brier_score
FROM ({_build_scoring_query(_HOLDOUT)}) GROUP BY band"""

MONTHLY_ROC_AUC = f"""
WITH scored AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start
    FROM ({_build_scoring_query(base.LABELLED_ORDERS)})
)
SELECT month_start, count(*) AS order_count, sum(was_delayed)::BIGINT AS delayed_orders, roc_auc
FROM scored JOIN ({_build_roc_auc_query("month_start")}) ON grouped_by = month_start GROUP BY ALL"""

VERSION_COMPARISON = f"""
WITH scored AS (
    SELECT *, arg_max(flagged, model_version) OVER (PARTITION BY input_id) AS latest_flag
    FROM ({_build_scoring_query(_HOLDOUT, "FROM model_trees")})
)
SELECT model_version, count(was_delayed) AS test_rows, avg({_LOG_LOSS}) AS log_loss, roc_auc,
       count(*) FILTER (flagged) AS high_risk_rows,
       count(*) FILTER (flagged <> latest_flag) AS flag_changes
FROM (SELECT DISTINCT model_version FROM model_trees)
LEFT JOIN scored USING (model_version)
LEFT JOIN ({_build_roc_auc_query("model_version")}) ON grouped_by = model_version
GROUP BY ALL"""

LOSS_CURVE = f"""{_build_tree_traversal_ctes(_HOLDOUT, _LATEST_TREES, "['both']")}, staged AS (
    SELECT input_id, tree_id,
           1 / (1 + exp(-sum(leaf) OVER (PARTITION BY input_id ORDER BY tree_id))) AS probability
    FROM leaves
)
SELECT row_number() OVER (ORDER BY tree_id)::INTEGER AS trees_used,
       count(was_delayed) AS test_rows, avg({_LOG_LOSS}) AS log_loss
FROM ({_LATEST_TREES}) LEFT JOIN (FROM staged JOIN featured USING (input_id)) USING (tree_id)
GROUP BY tree_id"""

SCORE_SKEW = f"""
WITH train AS (FROM ({base.SPLIT_ORDERS}) WHERE is_train)
SELECT supplier, risk_score IS NOT NULL AS is_listed,
       coalesce(risk_score, listed_mean) AS serving_score, fitted IS NOT NULL AS is_trained,
       coalesce(fitted, train_rate) AS training_score, serving_score - training_score AS score_gap,
       coalesce(asked, 0) AS requests
FROM (
    SELECT *, (SELECT avg(risk_score) FROM supplier_scores) AS listed_mean,
           (SELECT avg(was_delayed) FROM train) AS train_rate
    FROM supplier_scores
    FULL JOIN (SELECT supplier, avg(was_delayed) AS fitted FROM train GROUP BY ALL) USING (supplier)
    FULL JOIN (SELECT supplier, count(*) AS asked FROM scoring_requests GROUP BY ALL)
         USING (supplier)
) WHERE supplier IS NOT NULL"""
