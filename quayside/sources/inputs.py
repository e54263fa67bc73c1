"""The platform's raw input tables, stored as `NAME.parquet` in a single folder."""

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.sources.tables import Table

INPUT_SCHEMAS = {
    "app_roles": schemas.ROLES,
    "app_users": schemas.USERS,
    "erp_events": schemas.BRONZE,
    "erp_messages": schemas.MESSAGES,
    "erp_outbox": schemas.OUTBOX,
    "feature_requests": schemas.FEATURE_REQUESTS,
    "model_trees": schemas.MODEL_TREES,
    "prediction_log": schemas.PREDICTION_LOG,
    "price_history": schemas.PRICE_HISTORY,
    "scoring_requests": schemas.SCORING_REQUESTS,
    "signups": schemas.SIGNUPS,
    "supplier_scores": schemas.SUPPLIER_SCORES,
    "tenants": schemas.TENANTS,
}


def input_table(data_dir: str, name: str) -> Table:
    """Return the named input table with its declared schema."""
    return Table(f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of the named input table."""
    return input_table(data_dir, name).read(spark)
