"""Queries for tenants, users and scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.concurrency import map_concurrently
from quayside.jobs.accounts import AccountTables, extract_tenant, register_signups
from quayside.operators import constraints
from quayside.operators.joins import stack
from quayside.plans import accounts, envelope, silver, tenants
from quayside.queries import common
from quayside.sources.inputs import read_input
from quayside.sources.scratch import create_scratch_folder

# The (ID column, timestamp column) used to list the records of each extracted table.
_RECORD_COLUMNS = {
    "silver": ("event_id", "event_time"),
    "app_users": ("user_id", "created_at"),
    "prediction_log": ("prediction_id", "created_at"),
}


def _copy_accounts(spark: SparkSession, data_dir: str) -> AccountTables:
    account_tables = AccountTables(create_scratch_folder(spark, "accounts"))
    targets = {
        "tenants": account_tables.tenants,
        "app_roles": account_tables.roles,
        "app_users": account_tables.users,
    }
    map_concurrently(
        spark,
        lambda name: targets[name].replace(read_input(spark, data_dir, name)),
        targets,
    )
    return account_tables


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register signups in a scratch copy of the account tables and return each signup's outcome."""
    return register_signups(
        read_input(spark, data_dir, "signups"), _copy_accounts(spark, data_dir)
    )


def tenant_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register signups in a scratch copy of the account tables and return the resulting tenants."""
    account_tables = _copy_accounts(spark, data_dir)
    outcomes = register_signups(read_input(spark, data_dir, "signups"), account_tables)
    return accounts.summarize_tenant_growth(
        account_tables.tenants.read(spark),
        read_input(spark, data_dir, "tenants"),
        read_input(spark, data_dir, "app_users"),
        outcomes,
    )


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected scoring requests with the first validation error for each."""
    requests = read_input(spark, data_dir, "scoring_requests")
    return accounts.get_rejected_requests(
        requests, read_input(spark, data_dir, "app_users")
    )


def resolve_request_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the user, role and tenant of each scoring request for auditing."""
    table_names = ("scoring_requests", "app_users", "app_roles", "tenants")
    return accounts.resolve_request_users(
        *(read_input(spark, data_dir, name) for name in table_names)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account values that violate not-null, foreign key, unique or length constraints."""
    table_names = {
        "tenants",
        "app_roles",
        *(rules.table for rules in accounts.ACCOUNT_RULES),
    }
    tables = {name: read_input(spark, data_dir, name) for name in table_names}
    return constraints.find_constraint_violations(tables, accounts.ACCOUNT_RULES)


def tenant_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the busiest tenant's events, users and predictions, and list the records written."""
    envelopes = silver.deduplicate_envelopes(common.bronze(spark, data_dir))
    tenant_id = tenants.get_busiest_tenant(envelopes.where(envelope.is_valid()))
    tables = {
        "silver": common.load_full_silver(spark, data_dir),
        "app_users": read_input(spark, data_dir, "app_users"),
        "prediction_log": read_input(spark, data_dir, "prediction_log"),
    }
    extracts = extract_tenant(
        spark, tables, tenant_id, create_scratch_folder(spark, "extract")
    )
    return stack(
        [
            extracts[name]
            .read(spark)
            .select(
                F.lit(name).alias("table_name"),
                F.col(id_column).alias("record_id"),
                "tenant_id",
                F.col(time_column).alias("record_time"),
            )
            for name, (id_column, time_column) in _RECORD_COLUMNS.items()
        ]
    )
