"""Jobs that publish events to the topic, and quarantine and replay unusable messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import flag_matching, anti_join
from quayside.operators.ranking import get_first_per_key
from quayside.plans.envelope import (
    encode_events,
    is_usable,
    repair_messages,
    to_events,
    get_unusable_messages,
)
from quayside.plans.silver import to_silver_rows
from quayside.schemas import ENVELOPE_COLUMNS
from quayside.sources.keyed import KeyedTable
from quayside.sources.scratch import materialize
from quayside.sources.tables import Table
from quayside.sources.topics import TOPIC_PARTITIONS, KafkaTopic

_OFFSET_COLUMNS = ("msg_partition", "msg_offset")


def publish_outbox(outbox_df: DataFrame, destination: Table | KafkaTopic) -> int:
    """Publish valid outbox rows as keyed JSON messages and return the message count."""
    messages_df = encode_events(to_events(outbox_df))
    if isinstance(destination, KafkaTopic):
        # Retried tasks resend messages. Materializing keeps ids stable so silver can deduplicate.
        return destination.append(materialize(messages_df, "outgoing"))
    # A file sink has no broker to assign partitions, offsets and arrival timestamps.
    metadata_columns = {
        "msg_partition": F.pmod(F.hash("msg_key"), TOPIC_PARTITIONS),
        "msg_offset": F.col("outbox_id"),
        "received_at": F.current_timestamp(),
    }
    return destination.append(messages_df.withColumns(metadata_columns))


def quarantine_messages(messages_df: DataFrame, quarantine: Table) -> int:
    """Insert unusable messages that are not already quarantined and return the inserted count."""
    return quarantine.insert_missing(
        get_unusable_messages(messages_df), _OFFSET_COLUMNS
    )


def replay_quarantine(quarantined_df: DataFrame, silver: KeyedTable) -> DataFrame:
    """Insert repairable events with new ids into silver and return each message with its `status`.

    The status is 'unusable' if the repair fails, 'duplicate' if silver or an earlier repaired
    message has the same id, and 'replayed' otherwise. Existing events are never updated, so
    replaying is idempotent. No rows are deleted from the quarantine table.
    """
    events_df = repair_messages(quarantined_df).drop("msg_key", "msg_value")
    repaired_df = materialize(events_df, "repaired")
    deduped_df = get_first_per_key(
        repaired_df.where(is_usable()), ["event_id"], ["received_at", *_OFFSET_COLUMNS]
    )
    existing_ids_df = silver.fetch(deduped_df.select("event_id")).select("event_id")
    new_events_df = materialize(anti_join(deduped_df, existing_ids_df), "replayed")
    silver.upsert(to_silver_rows(new_events_df))
    status = F.when(~is_usable(), "unusable").when(F.col("is_new"), "replayed")
    return flag_matching(
        repaired_df, new_events_df.select(*_OFFSET_COLUMNS), "is_new"
    ).select(
        *_OFFSET_COLUMNS,
        "reason",
        status.otherwise("duplicate").alias("status"),
        *ENVELOPE_COLUMNS
    )
