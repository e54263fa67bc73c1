"""Test batch registration against a sequential Python reference implementation."""

import json
from collections import Counter

import pytest

from quayside.jobs.accounts import AccountTables, extract_tenant, register_signups
from quayside.queries import accounts as queries
from quayside.sources.inputs import read_input
from tests.comparison import assert_same_rows, collect_records, rows


def reference_screen_signups(signups, users):
    taken_emails = {user["email"] for user in users}
    for signup in sorted(
        signups, key=lambda row: (row["requested_at"], row["signup_id"])
    ):
        local_part, at_sign, domain = (signup["email"] or "").strip(" ").partition("@")
        email = local_part + at_sign + domain.lower()
        labels = domain.split(".")
        well_formed = (
            local_part and "@" not in domain and len(labels) > 1 and all(labels)
        )
        if not 2 <= len(signup["tenant_name"] or "") <= 255:
            status = "invalid_tenant_name"
        elif not well_formed or any(character.isspace() for character in email):
            status = "invalid_email"
        elif not 8 <= (signup["password_length"] or 0) <= 128:
            status = "invalid_password"
        else:
            status = "email_taken" if email in taken_emails else "registered"
            taken_emails.add(email)
        yield signup | {
            "email": None if signup["email"] is None else email,
            "status": status,
        }


def load(spark, data_dir):
    signups, users, tenants = (
        collect_records(read_input(spark, data_dir, name))
        for name in ("signups", "app_users", "tenants")
    )
    return list(reference_screen_signups(signups, users)), users, tenants


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_registration_outcomes_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    screened, users, tenants = load(spark, data_dir)
    actual = collect_records(queries.register_users(spark, data_dir))
    outcomes = {row["signup_id"]: row for row in actual}
    assert len(actual) == len(outcomes) == len(screened)
    existing = {tenant["tenant_name"]: tenant["tenant_id"] for tenant in tenants}
    tenant_ids = dict(existing)
    user_ids = [user["user_id"] for user in users]
    for signup in screened:
        outcome = outcomes[signup["signup_id"]]
        name = signup["tenant_name"]
        assert (outcome["email"], outcome["status"]) == (
            signup["email"],
            signup["status"],
        )
        if signup["status"] == "registered":
            assert (outcome["role_name"], outcome["new_tenant"]) == (
                "viewer",
                name not in existing,
            )
            assert outcome["tenant_id"] == tenant_ids.setdefault(
                name, outcome["tenant_id"]
            )
            user_ids.append(outcome["user_id"])
        else:
            assert list(outcome.values())[3:] == [None] * 4
    assert len(set(user_ids) - {None}) == len(user_ids) > len(users)
    assert len(set(tenant_ids.values()) - {None}) == len(tenant_ids) > len(existing)


def test_get_or_create_merges_tenants_and_counts_users(spark, odd_dir):
    screened, users, tenants = load(spark, odd_dir)
    added = Counter(
        row["tenant_name"] for row in screened if row["status"] == "registered"
    )
    before = Counter(user["tenant_id"] for user in users)
    existing = {tenant["tenant_name"]: tenant for tenant in tenants}
    merged = collect_records(queries.tenant_get_or_create(spark, odd_dir))
    assert sorted(row["tenant_name"] for row in merged) == sorted({*existing, *added})
    for row in merged:
        name = row["tenant_name"]
        assert None not in row.values() and row["is_new"] == (name not in existing)
        assert existing.get(name, {}).items() <= row.items()
        assert (row["users_before"], row["users_added"]) == (
            before[row["tenant_id"]],
            added[name],
        )


def test_registration_is_idempotent_and_creates_missing_role(spark, odd_dir, tmp_path):
    accounts = AccountTables(str(tmp_path))
    tables = {
        "tenants": accounts.tenants,
        "app_roles": accounts.roles,
        "app_users": accounts.users,
    }
    for name, table in tables.items():
        table.replace(read_input(spark, odd_dir, name))

    def take_snapshot():
        return {name: rows(table.read(spark)) for name, table in tables.items()}

    before = take_snapshot()
    signups = read_input(spark, odd_dir, "signups")
    registered = register_signups(signups, accounts).where("status = 'registered'")
    after = take_snapshot()
    assert all(set(before[name]) < set(after[name]) for name in tables)
    ((role_id, role_name, permissions),) = set(after["app_roles"]) - set(
        before["app_roles"]
    )
    assert (role_name, json.loads(permissions)) == (
        "viewer",
        {"can_view_dashboard": True},
    )
    new_users = accounts.users.read(spark).where(f"role_id = '{role_id}'")
    common_columns = ["user_id", "tenant_id", "email"]
    assert_same_rows(
        new_users.select(*common_columns), registered.select(*common_columns)
    )

    assert register_signups(signups, accounts).where("status = 'registered'").isEmpty()
    assert take_snapshot() == after


@pytest.mark.parametrize(("tenant_id", "count"), [("t1", 2), ("T1", 0), (None, 0)])
def test_extract_keeps_schema_and_matches_exact_tenant(
    spark, odd_dir, tmp_path, tenant_id, count
):
    users = read_input(spark, odd_dir, "app_users")
    extract = extract_tenant(spark, {"users": users}, tenant_id, str(tmp_path))[
        "users"
    ].read(spark)
    assert (extract.dtypes, extract.count()) == (users.dtypes, count)
