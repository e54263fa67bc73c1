"""Bulk user registration and per-tenant data extraction."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.concurrency import map_concurrently
from quayside.operators.joins import lookup
from quayside.plans.accounts import REGISTERED, validate_signups
from quayside.plans.tenants import filter_by_tenant
from quayside.sources.scratch import materialize
from quayside.sources.tables import Table, single_row_df

# Role assigned to every new user.
DEFAULT_ROLE = "viewer"
DEFAULT_PERMISSIONS = {"can_view_dashboard": True}


@dataclass(frozen=True)
class AccountTables:
    """The tenant, role and user tables under `root`."""

    root: str
    format: str = "parquet"

    @property
    def tenants(self) -> Table:
        """Customer organisations, unique by name."""
        return Table(f"{self.root}/tenants", schemas.TENANTS, self.format)

    @property
    def roles(self) -> Table:
        """Roles, unique by name."""
        return Table(f"{self.root}/app_roles", schemas.ROLES, self.format)

    @property
    def users(self) -> Table:
        """Users, unique by email."""
        return Table(f"{self.root}/app_users", schemas.USERS, self.format)


def register_signups(signups_df: DataFrame, accounts: AccountTables) -> DataFrame:
    """Insert users and missing tenants for valid signups, and return the result of every signup.

    Writes are append-only, parent tables first. The job is idempotent: a rerun skips emails that
    are already registered, and a retry after a failure inserts only the missing rows.
    """
    spark = signups_df.sparkSession
    is_registered = F.col("status") == REGISTERED
    validated_df = validate_signups(
        signups_df, accounts.users.read_or_empty(spark)
    ).select(
        "signup_id",
        "email",
        "status",
        F.when(is_registered, F.uuid()).alias("user_id"),
        F.when(is_registered, DEFAULT_ROLE).alias("role_name"),
        F.when(is_registered, F.col("tenant_name")).alias("tenant_name"),
    )
    # Materialize so that the users table and the results share the same generated UUIDs.
    validated_df = materialize(validated_df, "signups")
    accepted_df = validated_df.where(is_registered)
    tenants_df = _get_or_create_tenants(
        accepted_df.select("tenant_name"), accounts.tenants
    )
    results_df = lookup(validated_df, tenants_df, ["tenant_name"]).drop("tenant_name")
    if not accepted_df.isEmpty():
        user_columns = {
            "role_id": F.lit(_get_or_create_role(spark, accounts.roles)),
            "last_login": F.lit(None).cast("timestamp"),
            "created_at": F.current_timestamp(),
        }
        accounts.users.append(results_df.where(is_registered).withColumns(user_columns))
    return results_df


def _get_or_create_tenants(names_df: DataFrame, table: Table) -> DataFrame:
    """Insert missing tenants and return every `tenant_name` with its id and `new_tenant` flag."""
    spark = names_df.sparkSession
    existing_df = table.read_or_empty(spark).select("tenant_name")
    missing_df = names_df.distinct().join(existing_df, "tenant_name", "anti")
    created_df = materialize(
        missing_df.withColumns(
            {"tenant_id": F.uuid(), "created_at": F.current_timestamp()}
        ),
        "tenants",
    )
    table.append(created_df)
    flags_df = created_df.select("tenant_id", F.lit(True).alias("new_tenant"))
    tenants_df = (
        table.read(spark)
        .select("tenant_name", "tenant_id")
        .join(flags_df, "tenant_id", "left")
    )
    return tenants_df.fillna(False, ["new_tenant"])


def _get_or_create_role(spark: SparkSession, table: Table) -> str:
    """Return the id of the default role, inserting the role if it is missing."""

    def find_default_role():
        return (
            table.read_or_empty(spark).where(F.col("role_name") == DEFAULT_ROLE).first()
        )

    role = find_default_role()
    if role is None:
        values = {
            "role_name": DEFAULT_ROLE,
            "permissions": json.dumps(DEFAULT_PERMISSIONS),
        }
        table.append(single_row_df(spark, schemas.ROLES, role_id=F.uuid(), **values))
        role = find_default_role()
    return role.role_id


def extract_tenant(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    tenant_id: str | None,
    root: str,
) -> dict[str, Table]:
    """Write a tenant's rows from each table, with all columns, to a new table at `root/NAME`."""
    extracts = {name: Table(f"{root}/{name}") for name in tables}
    map_concurrently(
        spark,
        lambda name: extracts[name].create(filter_by_tenant(tables[name], tenant_id)),
        tables,
    )
    return extracts
