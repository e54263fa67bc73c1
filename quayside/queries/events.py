"""Queries for publishing, cleaning and auditing events."""

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.jobs.incremental import IncrementalLake
from quayside.jobs.lake import rebuild_silver
from quayside.jobs.messages import (
    publish_outbox,
    quarantine_messages,
    replay_quarantine,
)
from quayside.plans import audits, changes, envelope, silver
from quayside.queries import common
from quayside.sources.inputs import read_input
from quayside.sources.lake import Lake
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import Table


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as JSON messages keyed by entity and return the published messages."""
    topic = Table(
        f"{create_scratch_folder(spark, 'topic')}/messages", schemas.PUBLISHED
    )
    publish_outbox(read_input(spark, data_dir, "erp_outbox"), topic)
    published_df = topic.read(spark)
    return published_df.select(
        "outbox_id", "msg_key", "msg_value", "id_defaulted", "time_defaulted"
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their raw text, partition and offset for repair and replay."""
    quarantine = Table(
        f"{create_scratch_folder(spark, 'quarantine')}/messages", schemas.QUARANTINE
    )
    quarantine_messages(read_input(spark, data_dir, "erp_messages"), quarantine)
    return quarantine.read(spark)


def replay_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined messages, replay them into silver and return each message's status."""
    silver_table = Lake(create_scratch_folder(spark, "lake")).live_silver
    usable_events = common.load_pending_events(spark, data_dir).where(
        envelope.is_usable()
    )
    silver_table.upsert(silver.to_silver_rows(silver.deduplicate_events(usable_events)))
    return silver.with_payload_text(
        replay_quarantine(message_quarantine(spark, data_dir), silver_table)
    )


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver and dead-letter tables from bronze and return the silver table."""
    lake = Lake(create_scratch_folder(spark, "lake"))
    rebuild_silver(common.bronze(spark, data_dir), lake)
    return silver.with_payload_text(lake.silver.read(spark))


def dead_letter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dead-letter table and return each event with its first validation error."""
    dead_letter_table = Lake(create_scratch_folder(spark, "lake")).dead_letter
    dead_letter_table.replace(
        silver.to_dead_letter_rows(
            silver.deduplicate_bronze(common.bronze(spark, data_dir))
        )
    )
    return silver.with_payload_text(dead_letter_table.read(spark))


def silver_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the bronze row count into duplicate, valid and rejected rows."""
    return silver.compute_run_counts(common.bronze(spark, data_dir))


def event_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean events of each type."""
    envelopes = silver.deduplicate_envelopes(common.bronze(spark, data_dir))
    return silver.count_events_by_type(envelopes.where(envelope.is_valid()))


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending messages into the silver table and return the changed events."""
    lake = IncrementalLake(create_scratch_folder(spark, "live"))
    lake.merge_events(common.bronze(spark, data_dir))
    lake.merge_events(common.load_pending_events(spark, data_dir))
    return changes.list_silver_changes(lake.silver.last_changes(spark))


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs, distinguishing exact redeliveries from conflicting versions."""
    return audits.find_event_id_conflicts(common.bronze(spark, data_dir))


def recover_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid events dropped by deduplication because of an invalid duplicate or a null ID."""
    return audits.find_events_lost_to_dedup(common.bronze(spark, data_dir))


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys by event type, including counts of unparsable values."""
    return audits.profile_payloads(common.load_full_silver(spark, data_dir))


def delay_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the join from delay reports to orders to detect missing or misattributed labels."""
    events = common.load_clean_events(
        spark, data_dir, "supplier", "po_entity_id", "delay_days"
    )
    return audits.audit_delay_links(events)


def supplier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier name variants that split aggregates and fail to match the risk lookup."""
    return audits.find_supplier_name_variants(
        common.load_clean_events(spark, data_dir, "supplier")
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event ingestion lag per day."""
    return audits.compute_ingest_lag(read_input(spark, data_dir, "erp_messages"))
