"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.plans.changes import to_published_summary
from quayside.plans.silver import with_payload_text
from quayside.queries import common
from quayside.sources.inputs import input_table, read_input
from quayside.sources.lake import Lake
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import Table, column_names
from quayside.streaming import alerts, ingest, matches, serving, summaries
from quayside.streaming.runner import StreamRun


def _prepare(
    spark: SparkSession, data_dir: str, source: str
) -> tuple[DataFrame, str, StreamRun]:
    """Return the source stream, a new output path and a stream config with a fresh checkpoint."""
    root = create_scratch_folder(spark, "stream")
    stream = input_table(data_dir, source).read_stream(spark)
    return stream, f"{root}/output", StreamRun(f"{root}/checkpoint")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages into an empty bronze table, and return its rows."""
    messages, output_path, config = _prepare(spark, data_dir, "erp_messages")
    bronze = Lake(output_path).bronze
    ingest.start_bronze(messages, bronze, config).awaitTermination()
    return with_payload_text(bronze.read(spark))


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the silver and dead-letter tables, and return the silver rows."""
    messages, output_path, config = _prepare(spark, data_dir, "erp_messages")
    silver, dead_letter = ingest.silver_tables(output_path)
    ingest.start_silver(messages, silver, dead_letter, config).awaitTermination()
    return with_payload_text(silver.read(spark))


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid, undecodable and late messages in the stream per arrival hour."""
    messages, output_path, config = _prepare(spark, data_dir, "erp_messages")
    table = ingest.health_table(output_path)
    ingest.start_ingest_health(messages, table, config).awaitTermination()
    return table.read(spark)


def stream_daily_tenant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily tenant summary from the bronze stream."""
    events, output_path, config = _prepare(spark, data_dir, "erp_events")
    tables = summaries.StreamedSummary(output_path)
    summaries.start_summary(events, tables, config).awaitTermination()
    return to_published_summary(tables.summary.read(spark))


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest features per tenant and event type from the bronze stream."""
    events, output_path, config = _prepare(spark, data_dir, "erp_events")
    tables = summaries.StreamedSummary(output_path)
    summaries.start_summary(
        events, tables, config, online_features=True
    ).awaitTermination()
    return tables.online_features.read(spark)


def stream_order_delay_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join delay events to their orders as both arrive, for buyer notifications."""
    events, output_path, config = _prepare(spark, data_dir, "erp_events")
    tables = matches.DelayMatches(output_path)
    matches.start_delay_matches(events, tables, config).awaitTermination()
    return tables.pairs.read(spark)


def stream_supplier_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect suppliers with three or more delay events in a seven-day sliding window."""
    events, output_path, config = _prepare(spark, data_dir, "erp_events")
    table = alerts.delay_window_table(output_path)
    alerts.start_delay_windows(events, table, config).awaitTermination()
    return table.read(spark)


def stream_low_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed low-stock events into shortage episodes per tenant and SKU."""
    events, output_path, config = _prepare(spark, data_dir, "erp_events")
    table = alerts.episode_table(output_path)
    alerts.start_low_stock_episodes(events, table, config).awaitTermination()
    return table.read(spark).select(*column_names(alerts.EPISODES_SCHEMA))


def stream_predict_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, explain and log the requests as a stream, and return the stored responses."""
    requests, output_path, config = _prepare(spark, data_dir, "scoring_requests")
    users = read_input(spark, data_dir, "app_users")
    model = common.load_serving_model(spark, data_dir)
    responses = Table(f"{output_path}/responses", schemas.SCORING_RESPONSES)
    log = Table(f"{output_path}/prediction_log", schemas.PREDICTION_LOG)
    serving.start_predictions(
        requests, users, model, responses, log, config
    ).awaitTermination()
    return responses.read(spark)
