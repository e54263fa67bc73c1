"""Test every query that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.queries import (
    accounts,
    accounts_sql,
    events,
    events_sql,
    features,
    features_sql,
    gold,
    gold_sql,
    predictions,
    predictions_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from quayside.queries.catalog import discover_queries
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    events.message_quarantine: events_sql.UNUSABLE_MESSAGES,
    events.replay_quarantined_messages: events_sql.REPLAYED_MESSAGES,
    events.silver_transform: events_sql.SILVER_EVENTS,
    events.dead_letter_events: events_sql.DEAD_LETTERS,
    events.silver_run_counts: events_sql.RUN_COUNTS,
    events.event_type_breakdown: events_sql.EVENT_TYPE_COUNTS,
    events.silver_incremental_merge: events_sql.SILVER_CHANGES,
    events.event_id_conflicts: events_sql.ID_CONFLICTS,
    events.recover_lost_events: events_sql.LOST_EVENTS,
    events.payload_profile: events_sql.PAYLOAD_PROFILE,
    events.delay_link_audit: events_sql.DELAY_LINKS,
    events.supplier_name_variants: events_sql.NAME_VARIANTS,
    gold.gold_aggregate: gold_sql.DAILY_TENANT_SUMMARY,
    gold.gold_order_level: gold_sql.ORDER_LEVEL,
    gold.export_gold: gold_sql.COMBINED_EXPORTS,
    gold.refresh_through_exports: gold_sql.REFRESHED_EXPORTS,
    gold.stored_lake_report: gold_sql.TENANT_METRICS,
    gold.hourly_refresh: gold_sql.REFRESHED_SUMMARIES,
    gold.supplier_spend_summary: gold_sql.TENANT_SPEND,
    gold.daily_supplier_activity: gold_sql.SUPPLIER_ACTIVITY,
    gold.daily_supplier_delay: gold_sql.SUPPLIER_DELAY,
    gold.top_supplier_delays: gold_sql.TOP_SUPPLIER_DELAYS,
    gold.delay_rate_by_supplier: gold_sql.DELAY_RATES,
    gold.order_level_per_order: gold_sql.LABELLED_ORDERS,
    gold.messages_to_delay_rates: gold_sql.MESSAGE_DELAY_RATES,
    gold.late_event_corrections: gold_sql.SUMMARY_CORRECTIONS,
    gold.order_label_upsert: gold_sql.RELABELLED_ORDERS,
    reports.supplier_monthly_scorecard: reports_sql.MONTHLY_SCORECARD,
    reports.supplier_rolling_delay_rate: reports_sql.ROLLING_DELAY_RATES,
    reports.top_suppliers_by_spend: reports_sql.TOP_SUPPLIERS,
    reports.delay_reason_breakdown: reports_sql.DELAY_REASONS,
    reports.supplier_price_trends: reports_sql.PRICE_TRENDS,
    reports.approx_frequent_delay_suppliers: reports_sql.FREQUENTLY_DELAYED,
    reports.latest_stock_levels: reports_sql.LATEST_STOCK,
    reports.daily_spend_anomalies: reports_sql.SPEND_ANOMALIES,
    features.features_as_of: features_sql.FEATURE_LOOKUPS,
    features.features_as_of_completed_days: features_sql.COMPLETED_DAY_LOOKUPS,
    features.materialize_features: features_sql.ONLINE_FEATURES,
    features.stored_feature_retrieval: features_sql.STORED_LOOKUPS,
    features.order_features_as_of: features_sql.ORDER_FEATURES,
    features.supplier_risk_as_of_order: features_sql.POINT_IN_TIME_RISK,
    features.label_maturity: features_sql.LABEL_MATURITY,
    features.training_set: features_sql.TRAINING_SET,
    features.split_profile: features_sql.SPLIT_PROFILE,
    features.supplier_risk_ranking: features_sql.RISK_RANKING,
    scoring.predict_shipment_delay: scoring_sql.SCORED_REQUESTS,
    scoring.score_orders: scoring_sql.ORDER_SCORES,
    scoring.explain_orders: scoring_sql.ORDER_EXPLANATIONS,
    scoring.spend_at_risk: scoring_sql.SPEND_AT_RISK,
    scoring.open_order_watchlist: scoring_sql.WATCHLIST,
    scoring.rescore_prediction_log: scoring_sql.RESCORED_LOG,
    scoring.feature_importances: scoring_sql.FEATURE_IMPORTANCES,
    scoring.holdout_metrics: scoring_sql.HOLDOUT_METRICS,
    scoring.threshold_sweep: scoring_sql.THRESHOLD_SWEEP,
    scoring.calibration_table: scoring_sql.CALIBRATION,
    scoring.approx_monthly_roc_auc: scoring_sql.MONTHLY_ROC_AUC,
    scoring.model_version_comparison: scoring_sql.VERSION_COMPARISON,
    scoring.boosting_loss_curve: scoring_sql.LOSS_CURVE,
    scoring.serving_score_skew: scoring_sql.SCORE_SKEW,
    predictions.prediction_history: predictions_sql.HISTORY,
    predictions.explanation_summary: predictions_sql.EXPLANATION_SUMMARIES,
    predictions.prediction_usage_daily: predictions_sql.DAILY_USAGE,
    predictions.tenant_risk_drivers: predictions_sql.FEATURE_CONTRIBUTIONS,
    predictions.prediction_drift: predictions_sql.SCORE_DRIFT,
    predictions.prediction_outcomes: predictions_sql.OUTCOMES,
    accounts.rejected_requests: accounts_sql.REJECTED_REQUESTS,
    accounts.resolve_request_users: accounts_sql.REQUEST_USERS,
    accounts.constraint_violations: accounts_sql.CONSTRAINT_VIOLATIONS,
    accounts.tenant_extract: accounts_sql.BUSIEST_TENANT_RECORDS,
    streams.bronze_ingest: streams_sql.BRONZE_EVENTS,
    streams.stream_silver: streams_sql.SILVER_EVENTS,
    streams.stream_ingest_health: streams_sql.INGEST_HEALTH,
    streams.stream_daily_tenant_summary: gold_sql.DAILY_TENANT_SUMMARY,
    streams.stream_online_features: streams_sql.ONLINE_FEATURES,
    streams.stream_order_delay_matches: streams_sql.DELAY_MATCHES,
    streams.stream_supplier_delay_windows: streams_sql.DELAY_WINDOWS,
    streams.stream_low_stock_episodes: streams_sql.LOW_STOCK_EPISODES,
    streams.stream_predict_delay: scoring_sql.SCORED_REQUESTS,
}


def check(spark, data_dir, query) -> int:
    result_df = query(spark, data_dir)
    if query in SQL_BY_QUERY:
        return assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)
    return result_df.toArrow().num_rows


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run this module's selected test cases concurrently, as a single case leaves cores idle."""
    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["query"]): pool.submit(
            check, spark, request.getfixturevalue(case["tables"]), case["query"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(checks, tables, query):
    assert checks[tables, query].result() > 0


@pytest.mark.parametrize("query", discover_queries().values())
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_handles_empty_input(checks, tables, query):
    checks[tables, query].result()
