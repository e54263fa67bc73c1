"""Test the physical plan properties that jobs rely on for large tables and skewed keys."""

import re

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.joins import lookup
from quayside.plans import envelope, orders, silver, summaries
from quayside.queries import (
    common,
    events,
    features,
    gold,
    predictions,
    reports,
    scoring,
)
from quayside.sources.inputs import read_input
from quayside.sources.lake import Lake
from tests.settings import final_plan, session_settings

# Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


def skewed_key():
    """Return a key column in which one third of the rows share the same value."""
    return F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))


def test_lookup_against_aggregate_uses_skew_join(spark):
    facts_df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key())
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = lookup(facts_df, facts_df.groupBy("key").count(), ["key"])
        assert "skew=true" in final_plan(
            joined_df.agg(F.sum(F.col("id") * F.col("count")))
        )


@pytest.mark.parametrize("hot_column", ["entity_id", "po_entity_id"])
def test_order_level_uses_skew_join_when_either_side_is_skewed(spark, hot_column):
    event_type = F.when(F.col("id") % 2 == 0, schemas.ORDER_CREATED).otherwise(
        schemas.SHIPMENT_DELAYED
    )
    events_df = spark.range(120_000, numPartitions=8).selectExpr(
        "id",
        *(f"string(id) AS {name}" for name in ("event_id", "tenant_id", "supplier")),
        *(f"string(id div 2) AS {name}" for name in ("entity_id", "po_entity_id")),
        "timestamp_seconds(id) AS event_time",
        "decimal(id) AS amount_usd",
        "hash(id) AS delay_days",
    )
    labelled_df = orders.order_level(
        events_df.withColumns({"event_type": event_type, hot_column: skewed_key()})
    )
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in final_plan(
            labelled_df.agg(F.max(F.hash(*labelled_df.columns)))
        )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, odd_dir):
    bronze_df = common.bronze(spark, odd_dir)
    for deduplicated_df in (
        silver.deduplicate_events(bronze_df),
        silver.clean_events(bronze_df, "supplier"),
    ):
        _, pre_shuffle_plan = final_plan(deduplicated_df).split(
            "Exchange hashpartitioning(event_id"
        )
        assert "partial_min" in pre_shuffle_plan


def test_prediction_history_applies_group_limit_before_shuffle(spark, odd_dir):
    _, pre_shuffle_plan = final_plan(
        predictions.prediction_history(spark, odd_dir)
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* 50, Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    "query",
    [
        gold.order_level_per_order,
        gold.delay_rate_by_supplier,
        events.delay_link_audit,
        events.payload_profile,
        events.supplier_name_variants,
        features.order_features_as_of,
        features.supplier_risk_as_of_order,
        reports.supplier_monthly_scorecard,
    ],
    ids=lambda query: query.__name__,
)
def test_query_scans_bronze_once(spark, odd_dir, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert final_plan(query(spark, odd_dir)).count("FileScan") == 1


def test_silver_run_counts_prunes_payload_column(spark, odd_dir):
    assert "payload" not in final_plan(events.silver_run_counts(spark, odd_dir))


def test_gold_prunes_silver_partitions_and_columns(spark, odd_dir, tmp_path):
    table = Lake(str(tmp_path)).silver
    table.replace(common.load_full_silver(spark, odd_dir))
    plan = final_plan(summaries.daily_supplier_delay(table.read(spark)))
    assert re.search(r"PartitionFilters: \[[^]]*= shipment_delayed", plan)
    assert "PushedFilters: [IsNotNull(supplier)]" in plan and "payload" not in plan


def test_json_parsing_is_not_repeated_per_validation_rule(spark, odd_dir):
    unusable_df = envelope.get_unusable_messages(
        read_input(spark, odd_dir, "erp_messages")
    )
    parsed_types = re.findall(r"from_json\((\w+)", final_plan(unusable_df))
    assert sorted(parsed_types) == ["ArrayType", "StructField"]


def test_explain_orders_uses_no_python_udfs(spark, odd_dir):
    assert "Python" not in final_plan(scoring.explain_orders(spark, odd_dir))
