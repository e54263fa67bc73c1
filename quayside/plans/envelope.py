"""Event envelope validation and JSON serialization for topic messages.

All transformations are stateless and support both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import parse_iso_time
from quayside.functions.rules import first_matching_rule
from quayside.schemas import ENVELOPE_COLUMNS, EVENT_TYPES

OUTBOX_PAYLOAD_COLUMNS = (
    "supplier",
    "amount_usd",
    "reason",
    "delay_days",
    "po_entity_id",
    "sku",
    "quantity_remaining",
)

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BODY_SCHEMA = """
    event_id string, tenant_id string, event_type string, entity_id string,
    payload map<string,string>, event_time string"""


def envelope_rules() -> dict[str, Column]:
    """Return the event rejection rules in order of precedence. No condition evaluates to null."""
    return {
        "unknown_event_type": F.isnull("event_type")
        | ~F.col("event_type").isin(*EVENT_TYPES),
        "missing_tenant_id": F.isnull("tenant_id"),
        "missing_entity_id": F.isnull("entity_id"),
        "missing_event_time": F.isnull("event_time"),
    }


def is_valid() -> Column:
    """Check whether an event violates none of the `envelope_rules`."""
    return ~reduce(or_, envelope_rules().values())


def is_usable() -> Column:
    """Check whether an event is valid and has an id. Otherwise its message is quarantined."""
    return is_valid() & F.col("event_id").isNotNull()


def is_undecodable() -> Column:
    """Check whether every envelope column is null after decoding."""
    return reduce(and_, (F.isnull(name) for name in ENVELOPE_COLUMNS))


def to_events(
    df: DataFrame,
    payload_columns: Sequence[str] = OUTBOX_PAYLOAD_COLUMNS,
    new_id: Column | None = None,
    now: Column | None = None,
) -> DataFrame:
    """Wrap typed rows as events, dropping those with an unknown type or a null tenant or entity.

    A missing id defaults to `new_id` (a random UUID) and a missing time to `now` (the current time),
    as flagged by `id_defaulted` and `time_defaulted`. The payload is a struct to preserve its types.
    """
    with_defaults = df.withColumns(
        {
            "id_defaulted": F.isnull("event_id"),
            "time_defaulted": F.isnull("event_time"),
            "event_time": F.coalesce(
                "event_time", F.current_timestamp() if now is None else now
            ),
            "payload": F.struct(*payload_columns),
        }
    )
    event_id = F.coalesce("event_id", F.uuid() if new_id is None else new_id)
    return (
        with_defaults.where(is_valid())
        .withColumn("event_id", event_id)
        .drop(*payload_columns)
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Replace the envelope columns with `msg_key` (the entity id) and `msg_value` (the JSON body)."""
    body = F.to_json(F.struct(*ENVELOPE_COLUMNS), _JSON_WRITE_OPTIONS)
    messages = events.withColumns({"msg_key": F.col("entity_id"), "msg_value": body})
    return messages.drop(*ENVELOPE_COLUMNS)


def _is_single_json_object(raw_json: Column) -> Column:
    """Check whether a string is exactly one JSON object.

    Spark's parser stops after the first value and returns partial results on syntax errors, but
    does neither inside an array of strings. The input is therefore parsed as the first of two array
    elements. The second is its MD5 hash, a sentinel the input cannot forge to close the array early.
    """
    sentinel = F.md5(raw_json)
    json_array = F.concat(F.lit("["), raw_json, F.lit(',"'), sentinel, F.lit('"]'))
    trailing_elements = F.slice(
        F.from_json(json_array, "array<string>", _JSON_READ_OPTIONS), 2, 2
    )
    return raw_json.rlike(r"^\s*\{") & (trailing_elements == F.array(sentinel))


def build_payload_map(keys: Column, values: Column) -> Column:
    """Build a map from key and value arrays. JSON allows duplicate keys; the last value is kept."""
    unique_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        return F.element_at(values, -F.array_position(F.reverse(keys), key).cast("int"))

    deduplicated = F.map_from_arrays(
        unique_keys, F.transform(unique_keys, get_last_value)
    )
    has_duplicates = F.size(unique_keys) < F.size(keys)
    return F.when(has_duplicates, deduplicated).otherwise(
        F.map_from_arrays(keys, values)
    )


def _restore_decimal_notation(value: Column, raw_json: Column) -> Column:
    """Undo the parser's scientific notation, e.g. 1.23456789E7 to 12345678.9, 5.0E-4 to 0.0005."""
    was_reformatted = value.rlike(
        r"^-?\d\.\d+E(-[4-6]|[7-9]|1[0-5])\z"
    ) & ~raw_json.contains(value)
    decimal_str = value.try_cast("decimal(38,22)").cast("string")
    return F.when(
        was_reformatted, F.regexp_replace(decimal_str, r"(?<=\d)0+\z", "")
    ).otherwise(value)


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse `msg_value` into the six envelope columns, placed after the columns in `keep`.

    Every message produces one row. If the body is not a single JSON object, all envelope columns
    are null; an unparsable timestamp or a non-object payload nulls only that field. For duplicate
    keys, the last value is kept.
    """
    raw_json = F.col("msg_value")
    body = F.when(
        _is_single_json_object(raw_json),
        F.from_json(raw_json, _BODY_SCHEMA, _JSON_READ_OPTIONS),
    )
    # The `inline` generator prevents each downstream filter from reparsing the JSON.
    parsed = messages.select(*keep, raw_json.alias("_text"), F.inline(F.array(body)))
    values = F.transform(
        F.map_values("payload"),
        lambda value: _restore_decimal_notation(value, F.col("_text")),
    )
    normalized_cols = {
        "payload": build_payload_map(F.map_keys("payload"), values),
        "event_time": parse_iso_time(F.col("event_time")),
    }
    return parsed.withColumns(normalized_cols).drop("_text")


def get_unusable_messages(messages: DataFrame) -> DataFrame:
    """Return raw messages whose event is invalid or has no id, with the first rejection `reason`."""
    rules = {
        "undecodable": is_undecodable(),
        **envelope_rules(),
        "missing_event_id": F.isnull("event_id"),
    }
    decoded = decode_messages(messages, keep=messages.columns)
    validated = decoded.select(
        *messages.columns, first_matching_rule(rules).alias("reason")
    )
    return validated.where(F.col("reason").isNotNull())


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Decode quarantined messages and repair each event using only its own record.

    The event type is trimmed and lowercased, a missing entity id falls back to the message key, and
    a missing event time to the arrival time. Undecodable messages are not repaired.
    """
    repairs = {
        "event_type": F.lower(F.trim("event_type")),
        "entity_id": F.coalesce("entity_id", "msg_key"),
        "event_time": F.coalesce("event_time", "received_at"),
    }
    decoded = decode_messages(quarantined, keep=quarantined.columns)
    is_decodable = ~is_undecodable()
    return decoded.withColumns(
        {name: F.when(is_decodable, expr) for name, expr in repairs.items()}
    )
