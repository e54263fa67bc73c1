"""Loaders for the derived tables shared by the named queries.

If `data_dir` is a lake root, clean events are read from its silver table instead of from bronze.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.ml import dataset
from quayside.ml.registry import load_latest_model
from quayside.ml.scoring import DelayModel
from quayside.plans import envelope, orders, silver, summaries
from quayside.sources.inputs import read_input
from quayside.sources.lake import Lake
from quayside.sources.scratch import materialize


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw bronze events."""
    return read_input(spark, data_dir, "erp_events")


def load_pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode events from messages not yet ingested into bronze."""
    return envelope.decode_messages(read_input(spark, data_dir, "erp_messages"))


def load_clean_events(
    spark: SparkSession, data_dir: str, *payload_keys: str
) -> DataFrame:
    """Load silver events with the given payload keys as columns."""
    if Lake(data_dir).has_silver(spark):
        keys_to_extract = (
            key for key in payload_keys if key not in silver.SILVER_FIELDS
        )
        columns_to_drop = (
            key for key in silver.SILVER_FIELDS if key not in payload_keys
        )
        silver_df = load_full_silver(spark, data_dir)
        return silver.with_payload_fields(silver_df, *keys_to_extract).drop(
            "payload", *columns_to_drop
        )
    return silver.clean_events(bronze(spark, data_dir), *payload_keys)


def load_full_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver events with all columns, including the payload."""
    if Lake(data_dir).has_silver(spark):
        return Lake(data_dir).read_silver(spark)
    return silver.to_silver_rows(silver.deduplicate_bronze(bronze(spark, data_dir)))


def load_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily tenant summary from clean events."""
    return summaries.daily_tenant_summary(
        load_clean_events(spark, data_dir, *silver.NUMBER_PARSERS)
    )


def order_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders left-joined to their delay reports."""
    return orders.order_level(load_clean_events(spark, data_dir, *orders.ORDER_FIELDS))


def load_labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per order event."""
    return orders.build_labelled_orders(
        load_clean_events(spark, data_dir, *orders.ORDER_FIELDS)
    )


def load_split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the order-level table and apply a time-based train/test split."""
    return dataset.split_by_time(
        materialize(order_level(spark, data_dir), "order-level")
    )


def load_weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted version of `load_split_orders` for count-only queries.

    Identical (order, delay report) pairs are aggregated into one weighted row.
    """
    weighted_orders = orders.build_weighted_order_level(
        load_clean_events(spark, data_dir, *orders.ORDER_FIELDS)
    )
    return dataset.split_by_time(materialize(weighted_orders, "order-level"))


def load_serving_model(spark: SparkSession, data_dir: str) -> DelayModel:
    """Load the latest registered tree model with the manually maintained supplier scores."""
    trees = read_input(spark, data_dir, "model_trees")
    return load_latest_model(trees, read_input(spark, data_dir, "supplier_scores"))
