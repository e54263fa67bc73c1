"""Queries for point-in-time features and training data."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.features import materialize_online, retrieve_features
from quayside.ml import dataset
from quayside.plans import features, orders, silver, summaries, suppliers
from quayside.queries import common
from quayside.sources.inputs import read_input
from quayside.sources.keyed import KeyedTable
from quayside.sources.lake import Lake
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import Table


def _lookup_features(
    spark: SparkSession, data_dir: str, view: features.FeatureView
) -> DataFrame:
    requests = read_input(spark, data_dir, "feature_requests")
    source = summaries.cast_for_export(common.load_daily_summary(spark, data_dir))
    return view.as_of(requests, source, F.col("lookup_time"))


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily tenant features as of each request's lookup time."""
    return _lookup_features(spark, data_dir, features.TENANT_FEATURES)


def features_as_of_completed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time features from completed days only, to avoid leaking future events."""
    view = replace(features.TENANT_FEATURES, available_after=timedelta(days=1))
    return _lookup_features(spark, data_dir, view)


def _build_feature_stores(
    spark: SparkSession, data_dir: str
) -> tuple[Table, KeyedTable]:
    root = create_scratch_folder(spark, "features")
    offline_store = Lake(root).export("daily_tenant_summary")
    offline_store.replace(
        summaries.cast_for_export(common.load_daily_summary(spark, data_dir))
    )
    return offline_store, materialize_online(spark, offline_store, f"{root}/online")


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each tenant's latest features to the online store and return its contents."""
    _, online_store = _build_feature_stores(spark, data_dir)
    return online_store.read(spark)


def stored_feature_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve features for each request from both the offline and online stores."""
    offline_store, online_store = _build_feature_stores(spark, data_dir)
    return retrieve_features(
        read_input(spark, data_dir, "feature_requests"),
        offline_store,
        online_store.path,
    )


def order_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its tenant's latest completed-day metrics for each event type."""
    events = common.load_clean_events(spark, data_dir, *silver.SILVER_FIELDS)
    summary = summaries.daily_tenant_summary(events)
    return features.build_order_features(orders.build_labelled_orders(events), summary)


def supplier_risk_as_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supplier's point-in-time delay rate for each order."""
    events = common.load_clean_events(
        spark, data_dir, "supplier", "po_entity_id", "delay_days"
    )
    return suppliers.compute_point_in_time_risk(events)


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label maturity per tenant: the distribution of days from order to first delay report."""
    events = common.load_clean_events(
        spark, data_dir, "supplier", "po_entity_id", "delay_days"
    )
    return orders.compute_label_maturity(events)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split orders 80/20 by time and target-encode suppliers with their training delay rate."""
    return dataset.with_features(common.load_split_orders(spark, data_dir)).select(
        dataset.split_name(),
        "tenant_id",
        "po_entity_id",
        "order_date",
        "supplier",
        *dataset.FEATURES,
        dataset.LABEL,
    )


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, positive rate and date range of the train and test splits."""
    return dataset.split_profile(common.load_weighted_split(spark, data_dir))


def supplier_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by their delay rate in the training period."""
    train_df = dataset.train_rows(common.load_weighted_split(spark, data_dir))
    return dataset.rank_suppliers_by_risk(dataset.fit_supplier_scores(train_df))
