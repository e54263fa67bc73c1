"""Command-line interface: one subcommand per job, each taking its input and output locations."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.jobs import accounts, features, lake, messages, serving, training
from quayside.jobs.incremental import IncrementalLake
from quayside.ml.boosting import BoostingParams
from quayside.ml.registry import ModelRegistry, load_latest_model
from quayside.ml.scoring import DelayModel
from quayside.plans.envelope import decode_messages
from quayside.plans.predictions import get_prediction_history
from quayside.plans.tenants import filter_by_tenant
from quayside.queries.catalog import discover_queries
from quayside.session import build_session
from quayside.sources.lake import Lake
from quayside.sources.tables import Table
from quayside.sources.topics import KafkaTopic
from quayside.streaming import alerts, ingest, matches, summaries
from quayside.streaming.runner import StreamRun
from quayside.streaming.serving import start_predictions

_KAFKA_SCHEME = "kafka://"


def _read_table(
    spark: SparkSession, location: str, schema: str, table_format: str = "parquet"
) -> DataFrame:
    return Table(location, schema, table_format).read_checked(spark)


def _write_or_show(df: DataFrame, output: str) -> None:
    """Write the DataFrame to a new table, or show a preview if `output` is empty."""
    if output:
        print(f"wrote {Table(output).create(df)} rows")
    else:
        df.show(truncate=40)


def _read_bronze(spark: SparkSession, location: str, target: Lake) -> DataFrame:
    """Read the bronze input for a rebuild, exiting if the rebuild would overwrite it."""
    if target.rebuilds(spark, location):
        raise SystemExit(f"{location} would be replaced while it is being read")
    return _read_table(spark, location, schemas.BRONZE, target.format)


def _resolve_topic(location: str, schema: str) -> Table | KafkaTopic:
    """Return a Kafka topic for `kafka://SERVERS/TOPIC`, otherwise a Parquet table of messages."""
    if location.startswith(_KAFKA_SCHEME):
        return KafkaTopic(*location.removeprefix(_KAFKA_SCHEME).split("/", 1))
    return Table(location, schema)


def _load_model(spark: SparkSession, location: str, supplier_scores: str) -> DelayModel:
    """Load the latest model from a registry, or from a tree table if `supplier_scores` is set."""
    if not supplier_scores:
        return ModelRegistry(location).load(spark)
    trees = _read_table(spark, location, schemas.MODEL_TREES)
    return load_latest_model(
        trees, _read_table(spark, supplier_scores, schemas.SUPPLIER_SCORES)
    )


def publish(spark: SparkSession, outbox: str, topic: str) -> None:
    """Publish the valid rows of an outbox table as JSON messages."""
    df = _read_table(spark, outbox, schemas.OUTBOX)
    print(
        f"published {messages.publish_outbox(df, _resolve_topic(topic, schemas.PUBLISHED))} messages"
    )


def quarantine(spark: SparkSession, raw_messages: str, output: str) -> None:
    """Add unusable messages to a quarantine table."""
    messages_df = _read_table(spark, raw_messages, schemas.MESSAGES)
    inserted_count = messages.quarantine_messages(
        messages_df, Table(output, schemas.QUARANTINE)
    )
    print(f"quarantined {inserted_count} messages")


def replay(
    spark: SparkSession, quarantined: str, lake_root: str, output: str = ""
) -> None:
    """Repair quarantined messages and add them to the silver table maintained by merge."""
    silver_table = Lake(lake_root).live_silver
    if not silver_table.version(spark):
        raise SystemExit(f"{lake_root} has no live silver table")
    quarantined_df = _read_table(spark, quarantined, schemas.QUARANTINE)
    _write_or_show(messages.replay_quarantine(quarantined_df, silver_table), output)


def silver(
    spark: SparkSession,
    bronze: str,
    lake_root: str,
    table_format: str = "parquet",
    keep_null_ids: bool = False,
) -> None:
    """Rebuild the silver and dead-letter tables from a bronze table."""
    target = Lake(lake_root, table_format)
    print(
        lake.rebuild_silver(_read_bronze(spark, bronze, target), target, keep_null_ids)
    )


def gold(spark: SparkSession, lake_root: str, table_format: str = "parquet") -> None:
    """Rebuild the four summary tables from silver."""
    print(lake.rebuild_gold(spark, Lake(lake_root, table_format)))


def orders(
    spark: SparkSession,
    lake_root: str,
    table_format: str = "parquet",
    tenant_scoped: bool = False,
) -> None:
    """Rebuild the labelled order table and the supplier delay rates from silver."""
    target = Lake(lake_root, table_format)
    result = lake.rebuild_order_level(spark, target, tenant_scoped)
    print(
        f"wrote {result.rows_written} rows with a delay rate of {result.overall_delay_rate}"
    )
    print(f"all suppliers are in {target.supplier_rates.path}; the busiest:")
    result.delay_rate_by_supplier.orderBy("order_rows", ascending=False).show(
        truncate=False
    )


def export(spark: SparkSession, lake_root: str, table_format: str = "parquet") -> None:
    """Export the daily summary and the order table as plain Parquet."""
    print(f"exported {lake.export_gold(spark, Lake(lake_root, table_format))}")


def refresh(
    spark: SparkSession,
    bronze: str,
    lake_root: str,
    table_format: str = "parquet",
    through_exports: bool = False,
) -> None:
    """Rebuild silver and the summaries, and optionally the order table and the exports."""
    target = Lake(lake_root, table_format)
    events_df = _read_bronze(spark, bronze, target)
    if through_exports:
        print(f"exported {lake.refresh_and_export(events_df, target)}")
    else:
        print(*lake.refresh(events_df, target), sep="\n")


def report(
    spark: SparkSession,
    lake_root: str,
    tenants: str,
    output: str = "",
    table_format: str = "parquet",
) -> None:
    """Write or preview per-tenant metrics from a lake's gold tables."""
    tenants_df = _read_table(spark, tenants, schemas.TENANTS)
    _write_or_show(
        lake.tenant_report(tenants_df, Lake(lake_root, table_format)), output
    )


def merge(
    spark: SparkSession,
    lake_root: str,
    bronze: str = "",
    raw_messages: str = "",
    table_format: str = "parquet",
) -> None:
    """Incrementally merge bronze rows or raw messages into a lake's live tables."""
    if not (bronze or raw_messages):
        raise SystemExit("give --bronze, --raw-messages or both")
    target = IncrementalLake(lake_root)
    if bronze:
        target.merge_events(_read_table(spark, bronze, schemas.BRONZE, table_format))
    if raw_messages:
        target.merge_events(
            decode_messages(_read_table(spark, raw_messages, schemas.MESSAGES))
        )
    target.update_summary(spark)
    target.update_orders(spark)
    print(f"the live tables are at version {target.silver.version(spark)}")


def materialize(spark: SparkSession, summary_export: str, output: str) -> None:
    """Upsert each tenant's current features into the online table."""
    online_table = features.materialize_online(spark, Table(summary_export), output)
    print(f"{online_table.read(spark).count()} tenants have current features")


def lookup(
    spark: SparkSession,
    requests: str,
    summary_export: str,
    online: str,
    output: str = "",
) -> None:
    """Look up features in the offline export and the online table."""
    requests_df = _read_table(spark, requests, schemas.FEATURE_REQUESTS)
    _write_or_show(
        features.retrieve_features(requests_df, Table(summary_export), online), output
    )


def train(
    spark: SparkSession,
    order_export: str,
    registry: str,
    trees: int = BoostingParams.n_estimators,
    depth: int = BoostingParams.max_depth,
    learning_rate: float = BoostingParams.learning_rate,
    only_if_better: bool = False,
) -> None:
    """Train the delay model and register it, optionally only if it beats the latest version."""
    params = BoostingParams(trees, depth, learning_rate)
    job = training.train_and_promote if only_if_better else training.train_and_register
    run = job(spark, Table(order_export), ModelRegistry(registry), params)
    status = (
        "not registered"
        if run.model_version is None
        else f"version {run.model_version}"
    )
    print(f"run {run.run_id} is {status}")
    print(f"metrics: {run.metrics}\nimportances: {run.importances}")


def predict(
    spark: SparkSession,
    requests: str,
    users: str,
    model: str,
    output: str,
    log: str,
    supplier_scores: str = "",
) -> None:
    """Score requests with the latest model and append the results to the prediction log."""
    response_count = serving.serve_predictions(
        _read_table(spark, requests, schemas.SCORING_REQUESTS),
        _read_table(spark, users, schemas.USERS),
        _load_model(spark, model, supplier_scores),
        Table(output, schemas.SCORING_RESPONSES),
        Table(log, schemas.PREDICTION_LOG),
    )
    print(f"answered {response_count} requests")


def history(spark: SparkSession, log: str, tenant: str, limit: int = 50) -> None:
    """Show a tenant's most recent predictions."""
    log_df = filter_by_tenant(_read_table(spark, log, schemas.PREDICTION_LOG), tenant)
    get_prediction_history(log_df, limit).drop("tenant_id").orderBy("recency").show(
        limit, truncate=False
    )


def extract(
    spark: SparkSession,
    tenant: str,
    lake_root: str,
    users: str,
    log: str,
    output: str,
    table_format: str = "parquet",
) -> None:
    """Write a tenant's silver events, users and predictions to new tables."""
    tables = {
        "silver": Lake(lake_root, table_format).read_silver(spark),
        "app_users": _read_table(spark, users, schemas.USERS),
        "prediction_log": _read_table(spark, log, schemas.PREDICTION_LOG),
    }
    for table in accounts.extract_tenant(spark, tables, tenant, output).values():
        print(f"wrote {table.path}")


def register(
    spark: SparkSession, signups: str, accounts_root: str, output: str
) -> None:
    """Register signups in the account tables and write the result of each."""
    signups_df = _read_table(spark, signups, schemas.SIGNUPS)
    output_table = Table(output)
    if output_table.exists(spark):
        raise SystemExit(f"{output} exists already")
    output_table.create(
        accounts.register_signups(signups_df, accounts.AccountTables(accounts_root))
    )
    output_table.read(spark).groupBy("status").count().show(truncate=False)


def stream_bronze(
    spark: SparkSession,
    topic: str,
    bronze: str,
    checkpoint: str,
    every: str = "",
    table_format: str = "parquet",
) -> None:
    """Stream messages into the bronze table."""
    stream = _resolve_topic(topic, schemas.MESSAGES).read_stream(spark)
    table = Table(bronze, schemas.BRONZE, table_format)
    ingest.start_bronze(stream, table, StreamRun(checkpoint, every)).awaitTermination()


def stream_silver(
    spark: SparkSession, topic: str, lake_root: str, checkpoint: str, every: str = ""
) -> None:
    """Stream messages directly into a lake's silver and dead-letter tables."""
    stream = _resolve_topic(topic, schemas.MESSAGES).read_stream(spark)
    tables = ingest.silver_tables(lake_root)
    ingest.start_silver(
        stream, *tables, StreamRun(checkpoint, every)
    ).awaitTermination()


def snapshot_silver(spark: SparkSession, lake_root: str) -> None:
    """Speed up reads of the tables that merge or stream-silver keeps. Both may run meanwhile."""
    IncrementalLake(lake_root).snapshot(spark)


def stream_health(
    spark: SparkSession, topic: str, output: str, checkpoint: str, every: str = ""
) -> None:
    """Maintain hourly counts of valid, invalid and late messages."""
    stream = _resolve_topic(topic, schemas.MESSAGES).read_stream(spark)
    table = ingest.health_table(output)
    ingest.start_ingest_health(
        stream, table, StreamRun(checkpoint, every)
    ).awaitTermination()


def stream_summary(
    spark: SparkSession,
    bronze: str,
    output: str,
    checkpoint: str,
    every: str = "",
    table_format: str = "parquet",
) -> None:
    """Update the daily summary and the online features from the bronze stream."""
    stream = Table(bronze, schemas.BRONZE, table_format).read_stream(spark)
    tables = summaries.StreamedSummary(output)
    config = StreamRun(checkpoint, every)
    summaries.start_summary(
        stream, tables, config, online_features=True
    ).awaitTermination()


def stream_alerts(
    spark: SparkSession,
    bronze: str,
    output: str,
    checkpoint: str,
    every: str = "",
    table_format: str = "parquet",
) -> None:
    """Stream delay matches, weekly supplier delay windows and low-stock episodes from bronze."""
    stream = Table(bronze, schemas.BRONZE, table_format).read_stream(spark)
    alert_jobs = {
        "delay_matches": (matches.start_delay_matches, matches.DelayMatches),
        "delay_windows": (alerts.start_delay_windows, alerts.delay_window_table),
        "low_stock_episodes": (alerts.start_low_stock_episodes, alerts.episode_table),
    }
    active_queries = [
        start(
            stream,
            make_sink(f"{output}/{name}"),
            StreamRun(f"{checkpoint}/{name}", every),
        )
        for name, (start, make_sink) in alert_jobs.items()
    ]
    while active_queries:
        active_queries = [
            q for q in active_queries if not q.awaitTermination(timeout=5)
        ]


def stream_predict(
    spark: SparkSession,
    requests: str,
    users: str,
    model: str,
    output: str,
    log: str,
    checkpoint: str,
    supplier_scores: str = "",
    every: str = "",
) -> None:
    """Score a stream of requests and log the predictions."""
    start_predictions(
        Table(requests, schemas.SCORING_REQUESTS).read_stream(spark),
        _read_table(spark, users, schemas.USERS),
        _load_model(spark, model, supplier_scores),
        Table(output, schemas.SCORING_RESPONSES),
        Table(log, schemas.PREDICTION_LOG),
        StreamRun(checkpoint, every),
    ).awaitTermination()


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a named query on input tables or on a lake, and write or preview its result."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[name](spark, data_dir), output)


COMMANDS = (
    publish,
    quarantine,
    replay,
    silver,
    gold,
    orders,
    export,
    refresh,
    report,
    merge,
    materialize,
    lookup,
    train,
    predict,
    history,
    extract,
    register,
    stream_bronze,
    stream_silver,
    snapshot_silver,
    stream_health,
    stream_summary,
    stream_alerts,
    stream_predict,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from the command signatures. Parameters without a default are required."""
    parser = argparse.ArgumentParser(
        prog="quayside",
        description="Procurement event lake and shipment-delay prediction.",
        epilog="A topic is a Parquet folder or kafka://SERVERS/TOPIC. A model is a registry, or a "
        "table of trees if --supplier-scores is given. Streams stop once they have "
        "caught up, unless --every gives a batch interval such as '1 minute'.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            elif parameter.default is parameter.empty:
                subparser.add_argument(option, type=parameter.annotation, required=True)
            else:
                default = parameter.default
                subparser.add_argument(
                    option, type=parameter.annotation, default=default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark = SparkSession.getActiveSession() or build_session(
        f"quayside {command.__name__}"
    )
    command(spark, **options)
