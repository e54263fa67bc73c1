"""Online feature materialization, and feature retrieval from the online and offline stores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.joins import lookup, stack
from quayside.plans.features import TENANT_FEATURES, FeatureView
from quayside.sources.keyed import KeyedTable
from quayside.sources.tables import Table


def online_table(path: str, view: FeatureView = TENANT_FEATURES) -> KeyedTable:
    """Return the table of current features, keyed by the view's entity columns."""
    return KeyedTable(path, schemas.ONLINE_FEATURES, view.entity)


def materialize_online(
    spark: SparkSession,
    summary_export: Table,
    path: str,
    view: FeatureView = TENANT_FEATURES,
    as_of: Column | None = None,
) -> KeyedTable:
    """Upsert each entity's current features into the table at `path`, and delete expired ones."""
    online_store = online_table(path, view)
    online_store.sync(view.latest(summary_export.read_committed(spark), as_of))
    return online_store


def retrieve_features(
    requests_df: DataFrame,
    summary_export: Table,
    online_path: str,
    view: FeatureView = TENANT_FEATURES,
) -> DataFrame:
    """Look up each request's features in both stores and add a `found` flag.

    The 'offline' row holds the point-in-time features as of `lookup_time`, for training. The
    'online' row holds the entity's current features, for serving.
    """
    spark = requests_df.sparkSession
    online_store = online_table(online_path, view)
    if not online_store.version(spark):
        raise RuntimeError(f"{online_path} has not been filled yet")
    features_by_store = {
        "offline": view.as_of(
            requests_df, summary_export.read_committed(spark), F.col("lookup_time")
        ),
        "online": lookup(requests_df, online_store.read(spark), view.entity),
    }
    results_df = stack(
        [df.withColumn("store", F.lit(name)) for name, df in features_by_store.items()]
    )
    found = F.col("feature_time").isNotNull().alias("found")
    request_columns = ("lookup_id", "store", *view.entity, "lookup_time")
    return results_df.select(*request_columns, found, "feature_time", *view.features)
