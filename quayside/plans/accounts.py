"""Tenants, roles and users: signup validation, scoring request validation and constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import is_finite, zero_if_null
from quayside.functions.rules import first_matching_rule
from quayside.functions.text import is_email, normal_email
from quayside.operators.constraints import ColumnRules
from quayside.operators.joins import flag_matching, lookup

REGISTERED = "registered"
# Length limits of the account schema, in characters.
MAX_TEXT_LENGTH = 255
TENANT_NAME_LENGTHS = (2, MAX_TEXT_LENGTH)
PASSWORD_LENGTHS = (8, 128)

_TENANT = ("tenants", "tenant_id")
_USER = ("app_users", "user_id")
ACCOUNT_RULES = (
    ColumnRules("erp_events", "tenant_id", required=True, foreign_key=_TENANT),
    ColumnRules("scoring_requests", "tenant_id", required=True, foreign_key=_TENANT),
    ColumnRules("scoring_requests", "user_id", required=True, foreign_key=_USER),
    ColumnRules("prediction_log", "tenant_id", foreign_key=_TENANT),
    ColumnRules("prediction_log", "user_id", foreign_key=_USER),
    ColumnRules("app_users", "tenant_id", foreign_key=_TENANT),
    ColumnRules("app_users", "role_id", foreign_key=("app_roles", "role_id")),
    ColumnRules("signups", "tenant_name", required=True, max_length=MAX_TEXT_LENGTH),
    ColumnRules(
        "signups",
        "email",
        required=True,
        unique=True,
        taken_in=("app_users", "email"),
        max_length=MAX_TEXT_LENGTH,
    ),
)


def _is_null_or_out_of_range(value: Column, bounds: tuple[int, int]) -> Column:
    return value.isNull() | ~value.between(*bounds)


def validate_signups(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Normalize each signup's `email` and add its `status`.

    The earliest valid signup for an email is registered, unless an existing user has that email.
    """
    rules = {
        "invalid_tenant_name": _is_null_or_out_of_range(
            F.length("tenant_name"), TENANT_NAME_LENGTHS
        ),
        "invalid_email": ~is_email(F.col("email")),
        "invalid_password": _is_null_or_out_of_range(
            F.col("password_length"), PASSWORD_LENGTHS
        ),
    }
    validated = signups.withColumn("email", normal_email(F.col("email")))
    validated = validated.withColumn("flaw", first_matching_rule(rules))
    accepted_signups = (
        validated.where(F.isnull("flaw"))
        .groupBy("email")
        .agg(F.min(F.struct("requested_at", "signup_id"))["signup_id"].alias("winner"))
        .join(users.select("email"), "email", "anti")
    )
    outcome = F.when(F.col("winner") == F.col("signup_id"), REGISTERED).otherwise(
        "email_taken"
    )
    status = F.coalesce("flaw", outcome).alias("status")
    return lookup(validated, accepted_signups, ["email"]).select(
        *signups.columns, status
    )


def summarize_tenant_growth(
    tenants: DataFrame,
    previous_tenants: DataFrame,
    previous_users: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Summarize a registration run per tenant: whether it is new, and its prior and added users."""
    users_before = previous_users.groupBy("tenant_id").agg(F.count("*").alias("before"))
    users_added = outcomes.groupBy("tenant_id").agg(F.count("*").alias("added"))
    user_counts = tenants.join(users_before, "tenant_id", "left").join(
        users_added, "tenant_id", "left"
    )
    return flag_matching(
        user_counts, previous_tenants.select("tenant_id"), "existed"
    ).select(
        "tenant_name",
        "tenant_id",
        "created_at",
        (~F.col("existed")).alias("is_new"),
        zero_if_null("before").alias("users_before"),
        zero_if_null("added").alias("users_added"),
    )


def request_input_rules() -> dict[str, Column]:
    """Return the rejection rules for a scoring request's inputs, in order of precedence."""
    amount = F.col("amount_usd")
    return {
        "missing_supplier": F.isnull("supplier"),
        "invalid_amount": ~(is_finite(amount) & (amount > 0)),
    }


def validate_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each scoring request, null if valid. Supports streaming."""
    members = users.select("user_id", "tenant_id", F.lit(True).alias("is_member"))
    reason = first_matching_rule(
        {"unknown_user": F.isnull("is_member"), **request_input_rules()}
    )
    joined = lookup(requests, members, ["user_id", "tenant_id"])
    return joined.select(*requests.columns, reason.alias("reason"))


def get_accepted_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the scoring requests with valid inputs and a user who belongs to their tenant."""
    return validate_requests(requests, users).where(F.isnull("reason")).drop("reason")


def get_rejected_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the rejected scoring requests, each with its first rejection reason."""
    rejected = validate_requests(requests, users).where(F.col("reason").isNotNull())
    return rejected.select(
        "request_id", "tenant_id", "user_id", "requested_at", "reason"
    )


def resolve_request_users(
    requests: DataFrame, users: DataFrame, roles: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Look up each request's tenant, user and role. Users of other tenants are never exposed."""
    members = lookup(users, roles.select("role_id", "role_name"), ["role_id"]).select(
        "user_id", "tenant_id", "email", "role_name", F.lit(True).alias("is_member")
    )
    with_tenant = lookup(
        requests, tenants.select("tenant_id", "tenant_name"), ["tenant_id"]
    )
    return lookup(with_tenant, members, ["user_id", "tenant_id"]).select(
        "request_id",
        "tenant_name",
        F.col("is_member").isNotNull().alias("user_found"),
        "email",
        "role_name",
    )
