"""Test message publishing, decoding and quarantine."""

import json
import uuid
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.jobs.messages import quarantine_messages, replay_quarantine
from quayside.plans import envelope
from quayside.plans.silver import SILVER_FIELDS, to_silver_rows, with_payload_fields
from quayside.queries import events
from quayside.sources.inputs import read_input
from quayside.sources.lake import Lake
from quayside.sources.tables import Table
from tests.builders import at, make_event, make_df, message_body, order
from tests.comparison import assert_same_rows, collect_records


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_published_json_preserves_source_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    start_time = datetime.now(timezone.utc)
    published = {
        row["outbox_id"]: row
        for row in collect_records(events.publish_events(spark, data_dir))
    }
    source_rows = [
        row
        for row in collect_records(read_input(spark, data_dir, "erp_outbox"))
        if row["event_type"] in schemas.EVENT_TYPES
        and None not in (row["tenant_id"], row["entity_id"])
    ]
    assert sorted(published) == sorted(row["outbox_id"] for row in source_rows)
    generated_ids = []
    for source in source_rows:
        message = published[source["outbox_id"]]
        body = json.loads(message["msg_value"], parse_float=Decimal)
        assert set(body) == set(schemas.ENVELOPE_COLUMNS)
        assert message["msg_key"] == body["entity_id"] == source["entity_id"]
        assert all(body[name] == source[name] for name in ("tenant_id", "event_type"))
        expected = {
            key: source[key]
            for key in envelope.OUTBOX_PAYLOAD_COLUMNS
            if source[key] is not None
        }
        assert body["payload"] == expected
        assert message["id_defaulted"] == (source["event_id"] is None)
        assert message["time_defaulted"] == (source["event_time"] is None)
        event_time = datetime.strptime(body["event_time"], "%Y-%m-%dT%H:%M:%S.%f%z")
        if message["time_defaulted"]:
            assert start_time <= event_time <= datetime.now(timezone.utc)
        else:
            assert event_time == source["event_time"].replace(tzinfo=timezone.utc)
        if message["id_defaulted"]:
            generated_ids.append(uuid.UUID(body["event_id"]))
        else:
            assert body["event_id"] == source["event_id"]
    assert len(set(generated_ids)) == len(generated_ids) > 0


def test_encode_decode_round_trip(spark, odd_dir):
    defaults = {"event_id": F.lit("fixed"), "event_time": F.lit(at("2026-09-01"))}
    outbox = read_input(spark, odd_dir, "erp_outbox")
    events_df = envelope.to_events(
        outbox, new_id=defaults["event_id"], now=defaults["event_time"]
    )
    decoded = envelope.decode_messages(
        envelope.encode_events(events_df), keep=["outbox_id"]
    )
    actual = with_payload_fields(decoded, *SILVER_FIELDS, "reason", "sku").select(
        *outbox.columns
    )
    expected = outbox.withColumns(
        {name: F.coalesce(name, defaults[name]) for name in defaults}
    )
    assert assert_same_rows(actual, expected.where(envelope.is_valid())) > 0


def test_quarantine_is_idempotent(spark, odd_dir, tmp_path):
    messages = read_input(spark, odd_dir, "erp_messages")
    table = Table(str(tmp_path / "quarantine"), schemas.QUARANTINE)
    first_count = quarantine_messages(messages.where("msg_partition = 0"), table)
    second_count = quarantine_messages(messages, table)
    assert first_count > 0 and quarantine_messages(messages, table) == 0
    total_count = assert_same_rows(
        table.read(spark), envelope.get_unusable_messages(messages)
    )
    assert total_count == first_count + second_count


def test_decoding_requires_single_json_object(spark):
    # Synthetic messages, deliberately malformed.
    fields = (
        '"event_id":"e","tenant_id":"t","event_type":"shipment_delayed","entity_id":"s"'
    )
    prefix = f'{{{fields},"event_time":"20260701T100000Z"'
    valid = f"{prefix}}}"
    payloads = {
        f" {valid}\n": None,
        f'{prefix},"payload":[1],"x":1,"x":2}}': None,
        f'{{"payload":[{{"a":[]}}],{prefix[1:]}}}': None,
        f'{prefix},"payload":{{"days":1,"a":null,"days":2}}}}': [
            ("days", "2"),
            ("a", None),
        ],
    }
    malformed = [
        *(
            valid + suffix
            for suffix in (',"x":1', ',"closed":true} junk', ',"x"] junk', "]", ",")
        ),
        f'null,"body":{valid}',
        f"{valid},{valid}",
        json.dumps(valid),
        f'{prefix},"payload":{{"amount_usd":NaN}}}}',
    ]
    message_rows = [
        (0, offset, None, body) for offset, body in enumerate([*payloads, *malformed])
    ]
    messages = make_df(spark, schemas.MESSAGES, message_rows)
    envelope_values = ("e", "t", "shipment_delayed", "s")
    event_time = datetime(2026, 7, 1, 10)
    expected = [
        (body, *envelope_values, payload, event_time)
        for body, payload in payloads.items()
    ]
    expected += [(body, *[None] * 6) for body in malformed]
    assert_same_rows(envelope.decode_messages(messages, keep=["msg_value"]), expected)
    quarantined = envelope.get_unusable_messages(messages).select("msg_value", "reason")
    assert_same_rows(quarantined, [(body, "undecodable") for body in malformed])


def test_replay_inserts_repaired_events_once_and_preserves_existing_events(
    spark, tmp_path
):
    silver = Lake(str(tmp_path)).live_silver
    silver.upsert(
        to_silver_rows(
            make_df(spark, schemas.BRONZE, [order("old", "P1", "2026-05-01")])
        )
    )
    invalid = [
        make_event(event_id, " SHIPMENT_DELAYED", None, None)
        for event_id in ("old", "new", "new", None)
    ]
    message_rows = [
        (0, offset, f"key{offset}", body, at("2026-01-01"))
        for offset, body in enumerate([*map(message_body, invalid), "no json"])
    ]
    quarantined = envelope.get_unusable_messages(
        make_df(spark, schemas.MESSAGES, message_rows)
    )
    for new_event_status in ("replayed", "duplicate"):
        expected = ["duplicate", new_event_status, "duplicate", "unusable", "unusable"]
        outcomes = replay_quarantine(quarantined, silver).select("msg_offset", "status")
        assert_same_rows(outcomes, list(enumerate(expected)))
    stored = silver.read(spark).select("event_id", "entity_id")
    assert_same_rows(stored, [("old", "P1"), ("new", "key1")])


def test_decoding_avoids_scientific_notation_for_numbers_and_preserves_strings(spark):
    cases = {
        "12.50": "12.5",
        "7.0": "7.0",
        "12345678.9": "12345678.9",
        "-10000000.00": "-10000000.0",
        "0.0005": "0.0005",
        '"1.5E7"': "1.5E7",
    }
    bodies = [(f'{{"payload":{{"n":{literal}}}}}', literal) for literal in cases]
    decoded = envelope.decode_messages(
        make_df(spark, "msg_value string, n string", bodies), ["n"]
    )
    assert_same_rows(
        decoded.selectExpr("n", "payload.n AS stored"), list(cases.items())
    )
