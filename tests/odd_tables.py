"""Generate a full set of small input tables in which almost every row is an edge case.

All names, addresses and malformed text are synthetic test data. Values are drawn from
low-cardinality pools so that ties, duplicate keys and exact boundary values are common.
"""

import math
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from quayside import schemas
from quayside.sources.inputs import INPUT_SCHEMAS
from tests.builders import make_arrow_table, at, message_body, order

TENANTS = ["t1", "t1", "t1", "t1", "t2", "t2", "T1", "", "stranger"]
SUPPLIERS = [
    *["Acme"] * 4,
    *(
        "acme",
        " Acme\t",
        "Caf\u00e9  Sud",
        "Cafe\u0301 Sud",
        "Bolt",
        "\U0001f69a",
        "\uff5e",
    ),
    *("", " ", None),
]
AMOUNTS = [
    *(
        "100",
        "100",
        "100.00",
        "2500.5",
        "40000",
        "7.5e3",
        " 12.345 ",
        "-0.005",
        "+.5",
        "8.",
    ),
    *(
        "0",
        "-30",
        "9999999999.99",
        "9999999999.995",
        "1e12",
        "1,250.00",
        "NaN",
        "",
        None,
    ),
]
INTEGER_STRINGS = [
    *("3", "3", "7", "12", "0", "-2", " 4 ", "+5", "007", "3.7", "-1.9", ".5", "6."),
    *("2147483647", "2147483648", "-2147483648", "1e2", "tbc", "", ".", None),
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "not json",
        "[1]",
        "17",
        "null",
        "{}",
        '{"other": 1}',
        "{'event_id': 'x'}",
    ),
    '[{"event_id": "listed"}]',
    '{"event_id": "cut", "tenant_id": "t1", "payload": {"a": 1, "b":',
    '{"event_id": "comma", "payload": {"a": 1,}, "entity_id": "x"}',
    '{"event_id": "trailing"} and more',
    '{"event_id": "twice"}{"event_id": "again"}',
    '{"event_id": "flat", "payload": 7, "entity_id": "x", "event_time": "last week"}',
    '{"event_id": "typed", "payload": {"a": 12.50, "b": 7.0, "c": true, "d": {"e": [1, 2]}}}',
    '{"event_id": "epoch", "event_time": 17}',
    '{"event_id": "year", "event_time": "2026"}',
    '{"event_id": "local", "event_time": "2026-03-01T10:00:00.000001"}',
    '{"event_id": "east", "event_time": "2026-03-01T02:00:00+05:30"}',
    '{"payload": {}}',
]
DAYS = [-21_000, 0, 1, 2, 30, 31, 365, 366, *range(380, 440)]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(0),
    timedelta(hours=11),
    timedelta(days=1, microseconds=-1),
]
REQUEST_AMOUNTS = [
    100.0,
    100.0,
    2500.5,
    40000.0,
    1e-9,
    1e300,
    0.0,
    -5.0,
    math.nan,
    math.inf,
    None,
]
CONTRIBUTIONS = [0.25, -0.25, 0.0, -0.0, -1.0312, 0.0001, math.nan, -math.inf, None]
TREE_VERSIONS_AND_DEPTHS = [(9, 4), (9, 3), (9, 0), (9, 2), (4, 2), (2, 0)]
EMAILS = [
    *("ann@shop.example", " ann@SHOP.example ", "Ann@shop.example", "u1@shop.example"),
    *(
        "bo@a.b.example",
        "cy@x.example",
        "di@x.example",
        "ed@x.example",
        "x" * 260 + "@x.example",
    ),
    *(
        "no-at",
        "@x.example",
        "a@@x.example",
        "a b@x.example",
        "a@example",
        "a@x..example",
    ),
    *("", None),
]


def _random_timestamp(choice):
    return at("2025-01-01") + timedelta(days=choice(DAYS)) + choice(TIMES_OF_DAY)


def _random_event(rng: random.Random) -> dict:
    choice = rng.choice
    order_ids = [f"po{i}" for i in range(150)] + ["", "PO1"]
    payload = {
        "supplier": choice(SUPPLIERS),
        "amount_usd": choice(AMOUNTS),
        "delay_days": choice(INTEGER_STRINGS),
        "quantity_remaining": choice(INTEGER_STRINGS),
        "po_entity_id": choice([*order_ids, "nowhere", None]),
        "reason": choice(["storm", "customs", "", None]),
        "sku": choice(["a", "a", "a", "b", "", None]),
        "unit_price_usd": choice(AMOUNTS),
        "sku-note": choice(["two\nlines", "x|y=z"]),
    }
    row = {
        "event_id": choice([f"e{rng.randrange(1_500)}"] * 30 + ["", None]),
        "tenant_id": choice(TENANTS),
        "event_type": choice(
            [*schemas.EVENT_TYPES, *schemas.EVENT_TYPES[:2], schemas.ORDER_CREATED]
        ),
        "entity_id": choice(order_ids),
        "payload": dict(
            rng.sample(sorted(payload.items()), choice([0, 7, 8, 9, 9, 9, 9, 9]))
        ),
        "event_time": _random_timestamp(choice),
    }
    if rng.random() < 0.15:
        row[choice(list(row))] = None
    if rng.random() < 0.04:
        row["event_type"] = choice(["SHIPMENT_DELAYED", "shipment_delayed ", ""])
    return row


def _add_duplicates(
    events: list[dict], originals: list[dict], rng: random.Random
) -> list[dict]:
    """Return `events` shuffled with duplicates of sampled `originals`, some with one field changed."""
    duplicates = rng.sample(originals, 40)
    for original in rng.sample(originals, 80):
        field = rng.choice(list(original)[1:])
        duplicates.append({**original, field: _random_event(rng)[field]})
    return rng.sample(events + duplicates, len(events) + len(duplicates))


def _random_tree(rng: random.Random, max_depth: int) -> list[dict]:
    nodes: list[dict] = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append({"leaf_value": rng.uniform(-1, 1), "cover": rng.randint(1, 9)})
        if remaining_depth and rng.random() < 0.9:
            feature, threshold = rng.choice(
                [("supplier_risk_score", value) for value in (0.25, 0.4, 0.75)]
                + [("amount_usd", value) for value in (0.0, 100.0, 2500.5, 9000.0)]
            )
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            nodes[node_index] = {
                "feature": feature,
                "threshold": threshold,
                "left_child": left,
                "right_child": right,
                "missing_left": rng.random() < 0.5,
                "gain": rng.random(),
                "cover": nodes[left]["cover"] + nodes[right]["cover"],
            }
        return node_index

    build_subtree(max_depth)
    return nodes


def odd_rows(seed: int = 7) -> dict[str, list]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    events = [_random_event(rng) for _ in range(900)]
    events = _add_duplicates(events, events, rng)
    events.append(order(None, "po1", "1960-01-01", supplier="Acme", amount_usd="5"))
    events.append(order("gone", "po2", "2024-01-01", "lapsed", supplier="Bolt"))
    message_events = _add_duplicates(
        [_random_event(rng) for _ in range(300)], events, rng
    )
    bodies = [*map(message_body, message_events), *MALFORMED_BODIES]
    users = [("u1", "t1"), ("u2", "t1"), ("u3", "t2"), ("u4", "stranger")]
    callers = [
        *users,
        *users,
        ("u3", "t1"),
        ("nobody", "t1"),
        (None, "t1"),
        ("u1", None),
    ]
    return {
        "erp_events": events,
        "erp_messages": [
            (
                i % 3,
                i // 3,
                choice(["k", None]),
                body,
                _random_timestamp(choice) + timedelta(hours=1),
            )
            for i, body in enumerate(bodies)
        ],
        "erp_outbox": [
            {
                **_random_event(rng),
                "outbox_id": i,
                "supplier": choice(SUPPLIERS),
                "amount_usd": choice(
                    [Decimal("0.00"), Decimal("-9999999999.99"), None]
                ),
                "reason": choice(['say "no"\\\n\u2028\U0001f327', None]),
                "delay_days": choice([0, -3, None]),
            }
            for i in range(150)
        ],
        "scoring_requests": [
            (
                i,
                *choice(callers)[::-1],
                choice(SUPPLIERS),
                choice(REQUEST_AMOUNTS),
                _random_timestamp(choice),
            )
            for i in range(200)
        ],
        "prediction_log": [
            (
                f"p{i}",
                choice(TENANTS),
                choice(["u1", "u2", "nobody"]),
                choice(["old", "Old"]),
                {"supplier": choice(SUPPLIERS), "amount_usd": choice(REQUEST_AMOUNTS)},
                choice([0.0, 0.1, 0.3, 0.35, 0.7, 0.9999, 1.0, 1.5, -0.1]),
                choice([True, False]),
                {
                    feature: choice(CONTRIBUTIONS)
                    for feature in rng.sample(
                        ["supplier_risk_score", "amount_usd", "other"],
                        choice([0, 2, 3, 3]),
                    )
                },
                _random_timestamp(choice),
            )
            for i in range(500)
        ],
        "feature_requests": [
            (
                i,
                choice([*TENANTS, "lapsed", None]),
                choice(
                    [
                        _random_timestamp(choice),
                        _random_timestamp(choice) + timedelta(days=365),
                        None,
                    ]
                ),
            )
            for i in range(300)
        ]
        + [
            (300, "lapsed", at("2024-12-31")),
            (301, "lapsed", at("2024-12-31T00:00:00.000001")),
        ],
        "app_users": [
            (
                user,
                tenant,
                choice(["r1", "r2", "gone"]),
                f"{user}@shop.example",
                None,
                _random_timestamp(choice),
            )
            for user, tenant in users
        ],
        "signups": [
            (
                i,
                choice(
                    [
                        "One",
                        "One",
                        "one",
                        "New",
                        "New",
                        "\U0001f69a",
                        "n" * 255,
                        "n" * 256,
                        None,
                    ]
                ),
                choice(EMAILS),
                choice([8, 12, 12, 128, 7, 129, None]),
                at("2026-01-01") + timedelta(days=choice(range(4))),
            )
            for i in range(150)
        ],
        "tenants": [
            (tenant, name, at("2024-01-01"))
            for tenant, name in (("t1", "One"), ("t2", "Two"), ("idle", "Idle"))
        ],
        "app_roles": [("r1", "buyer", "{}"), ("r2", "Viewer", "{}")],
        "supplier_scores": [
            ("Acme", 0.75),
            ("Caf\u00e9  Sud", 0.25),
            ("", 0.125),
            ("Gone", 0.25),
        ],
        "model_trees": [
            (100 - i, version, _random_tree(rng, depth))
            for i, (version, depth) in enumerate(TREE_VERSIONS_AND_DEPTHS)
        ],
        "price_history": [
            (
                i,
                choice([*TENANTS, None]),
                choice(SUPPLIERS),
                choice(["a", "a", "b", "", None]),
                choice(
                    [
                        Decimal("100"),
                        Decimal("12.35"),
                        Decimal("0"),
                        Decimal("-1"),
                        None,
                    ]
                ),
                choice([_random_timestamp(choice), at("2025-01-01"), None]),
            )
            for i in range(300)
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables to `output_dir` as Parquet; any missing from `tables` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
