"""Stream-stream join of delay reports to orders, allowing out-of-order and arbitrarily late data.

Both sides are kept in keyed state on disk, so a batch looks up only its own order ids and never
scans history. Hot keys, such as a placeholder order id, are split by time slot and salted.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import micros_between, time_bucket, to_micros
from quayside.plans.orders import ORDER_KEYS
from quayside.plans.silver import to_silver_rows, filter_by_event_type
from quayside.schemas import ORDER_CREATED, SHIPMENT_DELAYED
from quayside.sources.tables import Table
from quayside.streaming.alerts import deduplicate_stream
from quayside.streaming.runner import StreamRun

DELAY_MATCHES_SCHEMA = """
    tenant_id string, po_entity_id string, order_event_id string, order_time timestamp,
    supplier string, amount_usd decimal(12,2), delay_event_id string, delay_time timestamp,
    delay_days int"""


@dataclass(frozen=True)
class DelayMatches:
    """Output location and join settings for `start_delay_matches`, all tied to one checkpoint.

    A report matches the order it references in the same tenant if it occurs at most `within` after
    it. Reports are salted across `lanes` state keys, and the order is replicated to each of them.
    """

    root: str
    within: timedelta = timedelta(days=30)
    lanes: int = 4

    @property
    def pairs(self) -> Table:
        """The output table, with one row per distinct match."""
        return Table(f"{self.root}/pairs", DELAY_MATCHES_SCHEMA)


def delay_matches(events: DataFrame, within: timedelta, num_salts: int) -> DataFrame:
    """Join distinct valid orders to their distinct valid delay reports."""
    valid_events = to_silver_rows(events)
    slot_seconds = int(within.total_seconds()) + 1
    orders = filter_by_event_type(valid_events, ORDER_CREATED).select(
        "tenant_id",
        F.col("entity_id").alias("po_entity_id"),
        F.col("event_id").alias("order_event_id"),
        F.col("event_time").alias("order_time"),
        "supplier",
        "amount_usd",
    )
    delays = filter_by_event_type(
        valid_events, SHIPMENT_DELAYED, "po_entity_id"
    ).select(
        *ORDER_KEYS,
        F.col("event_id").alias("delay_event_id"),
        F.col("event_time").alias("delay_time"),
        "delay_days",
    )
    delay_slot = time_bucket("delay_time", slot_seconds)
    salted_orders = deduplicate_stream(orders).withColumns(
        {
            "slot": time_bucket("order_time", slot_seconds),
            "lane": F.explode(F.lit([*range(num_salts)])),
        }
    )
    salted_delays = deduplicate_stream(delays).withColumns(
        {
            "slot": F.explode(F.array(delay_slot - 1, delay_slot)),
            "lane": F.pmod(F.hash("delay_event_id", "delay_time"), F.lit(num_salts)),
        }
    )
    in_time_range = micros_between("order_time", "delay_time").between(
        0, to_micros(within)
    )
    return salted_orders.join(salted_delays, [*ORDER_KEYS, "slot", "lane"]).where(
        in_time_range
    )


def start_delay_matches(
    events: DataFrame, tables: DelayMatches, run: StreamRun
) -> StreamingQuery:
    """Append each match exactly once. Redeliveries are ignored, but modified versions add rows."""
    matches = delay_matches(events, tables.within, tables.lanes)
    return run.start(events.sparkSession, tables.pairs.stream_writer(matches))
