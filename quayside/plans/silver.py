"""From bronze to silver: one copy per event id, then validation, then typed payload fields."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import parse_amount, parse_whole_number, total
from quayside.functions.rules import first_matching_rule
from quayside.functions.text import payload_text
from quayside.operators.joins import semi_join, anti_join, split_duplicate_candidates
from quayside.operators.ranking import get_first_per_key, sort_key
from quayside.plans.envelope import envelope_rules, is_valid, build_payload_map
from quayside.schemas import ENVELOPE_COLUMNS
from quayside.sources.scratch import materialize

# The payload keys that are columns of the silver table.
SILVER_FIELDS = (
    "amount_usd",
    "delay_days",
    "quantity_remaining",
    "supplier",
    "po_entity_id",
)
# Payload keys that hold numbers. All others stay text.
NUMBER_PARSERS: dict[str, Callable[[Column], Column]] = {
    "amount_usd": parse_amount,
    "delay_days": parse_whole_number,
    "quantity_remaining": parse_whole_number,
}

# Among the copies of an event id, the first by these columns is kept; nulls come last.
_ENVELOPE_ORDER = ("event_time", "tenant_id", "event_type", "entity_id")
DEDUP_ORDER = (*_ENVELOPE_ORDER, "payload_text")


def _parse_field(key: str, text: Column) -> Column:
    return NUMBER_PARSERS[key](text) if key in NUMBER_PARSERS else text


def with_payload_fields(events: DataFrame, *keys: str) -> DataFrame:
    """Add payload keys as typed columns. Missing and unreadable values are null."""
    return events.withColumns(
        {key: _parse_field(key, F.col("payload")[key]) for key in keys}
    )


def with_payload_text(events: DataFrame) -> DataFrame:
    """Show the payload map as `payload_text`, in its place."""
    shown = events.withColumn("payload", payload_text("payload"))
    return shown.withColumnRenamed("payload", "payload_text")


def filter_by_event_type(
    events: DataFrame, event_type: str, *required: str
) -> DataFrame:
    """The events of one type in which all `required` columns are non-null."""
    events = events.where(F.col("event_type") == event_type)
    for name in required:
        events = events.where(F.col(name).isNotNull())
    return events


def deduplicate_events(events: DataFrame, *aggregates: Column) -> DataFrame:
    """One whole event per id, the first by `COPY_ORDER`; all null ids count as one.

    The choice ignores arrival order, so rebuilds, merges and streams agree. Each task forwards one
    copy per id, so a flood of redeliveries never meets in one place. `aggregates` are further
    figures over all copies of the id.
    """
    order = sort_key(
        _ENVELOPE_ORDER,
        payload_text("payload"),
        # Payloads with the same text can still differ in their null entries.
        F.isnull("payload"),
        F.xxhash64(F.sort_array(F.map_keys("payload"))),
        # As arrays the payload fits inside the sort key, so the envelope is shuffled only once.
        F.map_keys("payload").alias("keys"),
        F.map_values("payload").alias("values"),
    )
    first = F.min("_order").alias("_first")
    grouped = (
        events.withColumn("_order", order).groupBy("event_id").agg(first, *aggregates)
    )
    restored = {name: F.col("_first")[name] for name in _ENVELOPE_ORDER}
    restored["payload"] = build_payload_map(
        F.col("_first.keys"), F.col("_first.values")
    )
    return grouped.withColumns(restored).select(*ENVELOPE_COLUMNS, *grouped.columns[2:])


def deduplicate_stored_events(bronze: DataFrame) -> DataFrame:
    """`first_copies` for a large stored table, whose events without a copy need no shuffle."""
    single, repeated = split_duplicate_candidates(
        bronze.select(*ENVELOPE_COLUMNS), ["event_id"]
    )
    payload = build_payload_map(F.map_keys("payload"), F.map_values("payload"))
    return single.withColumn("payload", payload).unionByName(
        deduplicate_events(repeated)
    )


def to_silver_rows(events: DataFrame) -> DataFrame:
    """The valid events, as rows of the silver table."""
    return with_payload_fields(events.where(is_valid()), *SILVER_FIELDS)


def to_dead_letter_rows(events: DataFrame) -> DataFrame:
    """The invalid events, as rows of the dead-letter table."""
    return events.where(~is_valid()).withColumn(
        "validation_error", first_matching_rule(envelope_rules())
    )


def deduplicate_bronze(bronze: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    """Bronze without repeated ids. With `keep_null_ids`, events without an id all stay."""
    if not keep_null_ids:
        return deduplicate_events(bronze)
    anonymous = F.isnull("event_id")
    return deduplicate_events(bronze.where(~anonymous)).unionByName(
        bronze.where(anonymous)
    )


def derive_dead_letters(
    bronze: DataFrame, silver: DataFrame, keep_null_ids: bool = False
) -> DataFrame:
    """The dead letters of `bronze`, given its finished silver table.

    An id that is missing from silver has an invalid first copy. So only the few invalid rows need
    ordering. Once stored, they have a known size and usually filter silver's ids as a broadcast.
    """
    candidates = materialize(
        deduplicate_bronze(bronze.where(~is_valid()), keep_null_ids), "invalid"
    )
    kept = semi_join(
        silver.select("event_id"), candidates.select("event_id"), nulls_match=True
    )
    return to_dead_letter_rows(
        anti_join(candidates, kept, nulls_match=not keep_null_ids)
    )


def clean_events(bronze: DataFrame, *keys: str) -> DataFrame:
    """The silver events with only the given payload keys, as typed columns, and without the map.

    For reports that start from bronze. The payload crosses the shuffle once, as the text that
    breaks ties between copies, and all branches of a plan share that one shuffle.
    """
    narrow = bronze.select(
        "event_id",
        *_ENVELOPE_ORDER,
        payload_text("payload").alias("payload_text"),
        *(F.col("payload")[key].alias(key) for key in keys),
    )
    kept = (
        get_first_per_key(narrow, ["event_id"], DEDUP_ORDER)
        .drop("payload_text")
        .where(is_valid())
    )
    return kept.withColumns({key: _parse_field(key, F.col(key)) for key in keys})


def deduplicate_envelopes(bronze: DataFrame) -> DataFrame:
    """The envelope of each id's first copy, and the number of its `copies`.

    The payload only decides between copies with equal envelopes, so it is not even read.
    """
    first = F.min(sort_key(_ENVELOPE_ORDER)).alias("first")
    grouped = bronze.groupBy("event_id").agg(first, F.count("*").alias("copies"))
    return grouped.select(
        "event_id", *(f"first.{name}" for name in _ENVELOPE_ORDER), "copies"
    )


def compute_run_counts(bronze: DataFrame) -> DataFrame:
    """One row that accounts for all of bronze: repeats, valid rows and rejects by reason."""
    rules = envelope_rules()
    screened = deduplicate_envelopes(bronze).select(
        "copies", first_matching_rule(rules).alias("reason")
    )
    return screened.agg(
        total("copies").alias("rows_read"),
        total(F.col("copies") - 1).alias("duplicates_removed"),
        F.count_if(F.isnull("reason")).alias("valid_rows"),
        F.count("reason").alias("rejected_rows"),
        *(F.count_if(F.col("reason") == name).alias(name) for name in rules),
    )


def count_events_by_type(silver: DataFrame) -> DataFrame:
    """The number of events of each type."""
    return silver.groupBy("event_type").agg(F.count("*").alias("row_count"))
