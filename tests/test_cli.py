"""End-to-end tests that chain CLI commands as a deployment would."""

import pytest

from quayside import cli, schemas
from quayside.jobs.incremental import IncrementalLake
from quayside.plans.changes import to_published_summary
from quayside.queries import common_sql as base
from quayside.queries import (
    events_sql,
    features_sql,
    gold_sql,
    reports_sql,
    scoring_sql,
    streams_sql,
)
from quayside.sources.inputs import read_input
from quayside.sources.lake import Lake
from quayside.sources.tables import Table
from quayside.streaming import alerts, ingest, matches, summaries
from tests.comparison import assert_matches_sql, run_sql


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout.

    `in:NAME` expands to an input table path and `out:PATH` to a path under `tmp_path`.
    """

    def resolve_arg(arg: str) -> str:
        prefix, _, name = arg.partition(":")
        return {"in": f"{odd_dir}/{name}.parquet", "out": f"{tmp_path}/{name}"}.get(
            prefix, arg
        )

    def run_command(command_line: str) -> str:
        cli.main([resolve_arg(arg) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_ingestion_to_predictions(spark, odd_dir, tmp_path, run):
    run(
        "stream-bronze --topic in:erp_messages --bronze out:bronze --checkpoint out:progress"
    )
    assert "duplicates_removed" in run(
        "refresh --bronze out:bronze --lake-root out:lake"
    )
    assert "overall_delay_rate" in run("orders --lake-root out:lake")
    order_level = Lake(f"{tmp_path}/lake").gold("order_level").read(spark)
    assert_matches_sql(
        order_level, base.order_level(base.SILVER_FROM_MESSAGES), odd_dir
    )

    run("export --lake-root out:lake")
    command = "materialize --summary-export out:lake/exports/daily_tenant_summary --output out:now"
    active_tenants_sql = f"""
        SELECT DISTINCT tenant_id FROM ({base.SILVER_FROM_MESSAGES})
        QUALIFY event_date >= max(event_date) OVER () - 365"""
    assert run(command).startswith(
        f"{run_sql(active_tenants_sql, odd_dir).num_rows} tenants"
    )
    train_cmd = "train --order-export out:lake/exports/order_level --registry out:models --trees 5"
    assert "is version 1" in run(train_cmd)
    num_scored = run_sql(scoring_sql.SCORED_REQUESTS, odd_dir).num_rows
    inputs = "--requests in:scoring_requests --users in:app_users --model out:models"
    assert f"answered {num_scored} " in run(
        f"predict {inputs} --output out:answers --log out:log"
    )
    assert (
        run("history --log out:log --tenant t1 --limit 3").count(
            "shipment_delay_predictor"
        )
        == 3
    )
    sources = "--lake-root out:lake --users in:app_users --log out:log"
    run(f"extract --tenant t2 {sources} --output out:t2")
    assert Table(f"{tmp_path}/t2/app_users").read(spark).count() == 1


def test_full_rebuild_and_merge_produce_same_summary(spark, odd_dir, tmp_path, run):
    run("silver --bronze in:erp_events --lake-root out:lake")
    run("gold --lake-root out:lake")
    assert "version 1" in run("merge --bronze in:erp_events --lake-root out:live")
    rebuilt = Lake(f"{tmp_path}/lake").gold("daily_tenant_summary")
    for table in (rebuilt, IncrementalLake(f"{tmp_path}/live").summary):
        assert_matches_sql(
            to_published_summary(table.read(spark)), base.DAILY_SUMMARY, odd_dir
        )


def test_downstream_commands_use_merged_lake_without_reading_bronze(
    spark, odd_dir, tmp_path, run
):
    Table(f"{tmp_path}/bronze", format="orc").create(
        read_input(spark, odd_dir, "erp_events")
    )
    lake_args = "--lake-root out:lake --table-format orc"
    run(f"merge --bronze out:bronze {lake_args}")
    for command in ("gold", "orders", "export"):
        run(f"{command} {lake_args}")
    export = "--summary-export out:lake/exports/daily_tenant_summary"
    run(f"materialize {export} --output out:online")
    run(
        f"lookup --requests in:feature_requests {export} --online out:online --output out:features"
    )
    run("query --name delay_reason_breakdown --data-dir out:lake --output out:reasons")

    run(f"merge --raw-messages in:erp_messages {lake_args}")
    run("snapshot-silver --lake-root out:lake")
    for command in (
        "gold",
        "orders",
        "report --tenants in:tenants --output out:report",
    ):
        run(f"{command} {lake_args}")
    expected = {
        "features": features_sql.STORED_LOOKUPS,
        "reasons": reports_sql.DELAY_REASONS,
        "report": gold_sql.TENANT_METRICS,
    }
    for name, sql in expected.items():
        assert (
            assert_matches_sql(Table(f"{tmp_path}/{name}").read(spark), sql, odd_dir)
            > 0
        )


def test_streaming_commands_populate_output_tables(spark, odd_dir, tmp_path, run):
    for command, flag in (
        ("stream-silver", "--lake-root"),
        ("stream-health", "--output"),
    ):
        run(
            f"{command} --topic in:erp_messages {flag} out:{command} --checkpoint out:_{command}"
        )
    run("gold --lake-root out:stream-silver")
    rebuilt = Lake(f"{tmp_path}/stream-silver").gold("daily_tenant_summary").read(spark)
    assert_matches_sql(
        rebuilt, base.build_daily_summary(base.SILVER_FROM_MESSAGES), odd_dir
    )
    for command in ("stream-summary", "stream-alerts"):
        run(
            f"{command} --bronze in:erp_events --output out:{command} --checkpoint out:_{command}"
        )
    run(
        "stream-predict --requests in:scoring_requests --users in:app_users --model in:model_trees "
        "--supplier-scores in:supplier_scores --output out:answers --log out:log "
        "--checkpoint out:at/predict"
    )
    alerts_root = f"{tmp_path}/stream-alerts"
    expected = {
        ingest.silver_tables(f"{tmp_path}/stream-silver")[0]: streams_sql.SILVER_EVENTS,
        ingest.health_table(f"{tmp_path}/stream-health"): streams_sql.INGEST_HEALTH,
        summaries.StreamedSummary(
            f"{tmp_path}/stream-summary"
        ).summary: base.DAILY_SUMMARY,
        matches.DelayMatches(
            f"{alerts_root}/delay_matches"
        ).pairs: streams_sql.DELAY_MATCHES,
        alerts.delay_window_table(
            f"{alerts_root}/delay_windows"
        ): streams_sql.DELAY_WINDOWS,
        alerts.episode_table(
            f"{alerts_root}/low_stock_episodes"
        ): streams_sql.LOW_STOCK_EPISODES,
        Table(f"{tmp_path}/log", schemas.PREDICTION_LOG): scoring_sql.SCORED_REQUESTS,
    }
    for table, sql in expected.items():
        assert table.read(spark).count() == run_sql(sql, odd_dir).num_rows


def test_publish_quarantine_register_and_query_commands(spark, odd_dir, tmp_path, run):
    assert "published" in run("publish --outbox in:erp_outbox --topic out:topic")
    assert "quarantined 0 " in run(
        "quarantine --raw-messages out:topic --output out:quarantine"
    )
    quarantine_cmd = "quarantine --raw-messages in:erp_messages --output out:quarantine"
    assert [" 0 " in run(quarantine_cmd) for _ in range(2)] == [False, True]
    assert "registered" in run(
        "register --signups in:signups --accounts-root out:a --output out:b"
    )
    run(f"query --name event_type_breakdown --data-dir {odd_dir} --output out:types")
    stored = Table(f"{tmp_path}/types").read(spark)
    assert_matches_sql(stored, events_sql.EVENT_TYPE_COUNTS, odd_dir)
    with pytest.raises(SystemExit, match="unknown query"):
        run(f"query --name nonsense --data-dir {odd_dir}")


def test_invalid_arguments_are_rejected_before_any_write(tmp_path, run):
    with pytest.raises(ValueError, match="lacks the columns event_id"):
        run("refresh --bronze in:tenants --lake-root out:lake")
    with pytest.raises(SystemExit, match="replaced while it is being read"):
        run("silver --bronze out:lake/gold/../silver/events --lake-root out:lake")
    with pytest.raises(ValueError, match="n_estimators must be positive"):
        run("train --order-export out:orders --registry out:models --trees 0")
    with pytest.raises(SystemExit, match="--bronze"):
        run("merge --lake-root out:live")
    assert not list(tmp_path.iterdir())
