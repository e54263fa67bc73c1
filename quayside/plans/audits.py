"""Data-quality reports on ingest lag, duplicates, data loss, referential integrity and spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import micros_between, utc_day
from quayside.functions.numbers import zero_if_null, total
from quayside.functions.rules import first_matching_rule
from quayside.functions.text import normal_name
from quayside.operators.joins import lookup, anti_join, stack
from quayside.operators.ranking import get_first_per_key, sort_key
from quayside.plans.envelope import decode_messages, is_valid
from quayside.plans.orders import ORDER_KEYS
from quayside.plans.silver import (
    DEDUP_ORDER,
    NUMBER_PARSERS,
    filter_by_event_type,
    with_payload_text,
)
from quayside.schemas import ORDER_CREATED, SHIPMENT_DELAYED


def find_event_id_conflicts(bronze: DataFrame) -> DataFrame:
    """Return one row per duplicated event id. Multiple versions mean its duplicates conflict."""
    non_null_entries = F.filter(
        F.map_entries("payload"), lambda entry: entry.value.isNotNull()
    )
    entries = F.sort_array(F.coalesce(non_null_entries, F.array())).alias("entries")
    versions = (
        bronze.where(F.col("event_id").isNotNull())
        .groupBy(
            "event_id", "tenant_id", "event_type", "entity_id", "event_time", entries
        )
        .agg(F.count("*").alias("rows"))
    )
    id_stats = versions.groupBy("event_id").agg(
        F.sum("rows").alias("copies"),
        F.count("*").alias("versions"),
        total(F.when(is_valid(), F.col("rows"))).alias("valid_copies"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return id_stats.where(F.col("copies") > 1)


def find_events_lost_to_dedup(bronze: DataFrame) -> DataFrame:
    """Return the valid events that silver drops because it deduplicates before validating.

    The `cause` is 'displaced' when an invalid duplicate sorts first, and 'null_id' when the event
    has a null id and is not the single null-id event that deduplication retains.
    """
    events = with_payload_text(bronze)
    dedup_sort_key = F.col("copy")
    displaced = (
        events.where(F.col("event_id").isNotNull())
        .withColumn("copy", sort_key(DEDUP_ORDER))
        .groupBy("event_id")
        .agg(
            F.min(F.when(is_valid(), dedup_sort_key)).alias("valid"),
            F.min(F.when(~is_valid(), dedup_sort_key)).alias("invalid"),
        )
        .where(F.col("invalid") < F.col("valid"))
        .select("event_id", "valid.*", F.lit("displaced").alias("cause"))
    )
    null_id_events = events.where(F.isnull("event_id"))
    retained = get_first_per_key(null_id_events, ["event_id"], DEDUP_ORDER)
    dropped = anti_join(
        null_id_events.where(is_valid()).distinct(), retained, nulls_match=True
    )
    lost_events = stack([displaced, dropped.withColumn("cause", F.lit("null_id"))])
    return lost_events.select(*events.columns, "cause")


def profile_payloads(silver: DataFrame) -> DataFrame:
    """Profile presence, nulls, cardinality, length and parse failures per event type and key."""
    # Append a null-key sentinel to each event so the same pass also counts rows per event type.
    sentinel = F.array(F.lit(None).cast("struct<key: string, value: string>"))
    entries = F.concat(F.coalesce(F.map_entries("payload"), F.array()), sentinel)
    value_counts = (
        silver.select("event_type", F.inline(entries))
        .groupBy("event_type", F.col("key").alias("payload_key"), "value")
        .agg(F.count("*").alias("rows"))
    )
    key = F.col("payload_key")
    value = F.col("value")
    row_count = F.col("rows")
    is_unparsable = F.coalesce(
        *(
            F.when(key == name, parse(value).isNull())
            for name, parse in NUMBER_PARSERS.items()
        )
    )
    key_stats = value_counts.groupBy("event_type", "payload_key").agg(
        F.sum(row_count).alias("key_rows"),
        total(F.when(value.isNull(), row_count)).alias("null_values"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        total(F.when(value.isNotNull() & is_unparsable, row_count)).alias(
            "unparsable_values"
        ),
    )
    type_counts = value_counts.groupBy("event_type").agg(
        F.sum(F.when(key.isNull(), row_count)).alias("type_rows")
    )
    profile = lookup(key_stats.where(key.isNotNull()), type_counts, ["event_type"])
    return profile.select(
        "event_type", "payload_key", "type_rows", *key_stats.columns[2:]
    )


def audit_delay_links(silver: DataFrame) -> DataFrame:
    """Return each delay report's matching order counts and its first failed link check, if any."""
    tenant_orders = (
        filter_by_event_type(silver, ORDER_CREATED)
        .groupBy("tenant_id", F.col("entity_id").alias("po_entity_id"))
        .agg(
            F.count("*").alias("own"),
            # These two columns are compared only when exactly one order matches.
            F.min("event_time").alias("order_time"),
            F.min("supplier").alias("order_supplier"),
        )
    )
    global_orders = tenant_orders.groupBy("po_entity_id").agg(
        F.sum("own").alias("anywhere")
    )
    reports = lookup(
        filter_by_event_type(silver, SHIPMENT_DELAYED), tenant_orders, ORDER_KEYS
    )
    tenant_matches = zero_if_null("own")
    total_matches = zero_if_null("anywhere")
    rules = {
        "no_order_id": F.isnull("po_entity_id"),
        "orphan": total_matches == 0,
        "cross_tenant": total_matches > tenant_matches,
        "ambiguous": tenant_matches > 1,
        "before_order": F.col("event_time") < F.col("order_time"),
        "supplier_mismatch": F.col("supplier") != F.col("order_supplier"),
        "no_days": F.isnull("delay_days"),
    }
    return lookup(reports, global_orders, ["po_entity_id"]).select(
        "event_id",
        *ORDER_KEYS,
        tenant_matches.alias("own_orders"),
        (total_matches - tenant_matches).alias("other_orders"),
        first_matching_rule(rules, otherwise="ok").alias("status"),
    )


def find_supplier_name_variants(silver: DataFrame) -> DataFrame:
    """Find supplier names on orders that differ only in case, whitespace or Unicode form.

    Each variant is listed with the most common spelling of its name.
    """
    spellings = (
        filter_by_event_type(silver, ORDER_CREATED, "supplier")
        .groupBy("supplier")
        .agg(F.count("*").alias("order_count"))
        .withColumn("normal_name", normal_name(F.col("supplier")))
        .where(F.col("normal_name") != "")
    )
    most_common = F.min_by("supplier", F.struct(-F.col("order_count"), "supplier"))
    name_stats = spellings.groupBy("normal_name").agg(
        most_common.alias("main_spelling"), F.count("*").alias("spellings")
    )
    variants = lookup(spellings, name_stats, ["normal_name"]).where(
        F.col("spellings") > 1
    )
    return variants.select("supplier", "normal_name", "order_count", "main_spelling")


def compute_ingest_lag(messages: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute ingest lag in seconds per arrival date. Quantile rank error is at most 1/`accuracy`."""
    lag = micros_between("event_time", "received_at") / 1_000_000
    lags = decode_messages(messages, keep=["received_at"]).select(
        utc_day("received_at").alias("received_date"), lag.alias("lag")
    )
    quantiles = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    daily_stats = lags.groupBy("received_date").agg(
        F.count("lag").alias("messages"),
        F.max("lag").alias("max_seconds"),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p95_seconds"),
        quantiles[2].alias("p99_seconds"),
    )
    return daily_stats.where(F.col("messages") > 0)
