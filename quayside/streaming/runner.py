"""Helpers for starting and checkpointing streaming queries and upserting into keyed tables."""

from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.session import default_settings
from quayside.sources.keyed import KeyedTable

# Late events are never dropped, so state spans all history. It must be stored on disk rather than
# on the heap, and checkpointed incrementally. Values set on the session override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """A checkpoint location and an optional trigger `interval` such as '1 minute'.

    Without an interval, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session's settings at startup, so they can be restored afterwards.
        with default_settings(spark, STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def current_batch_id(spark: SparkSession) -> Column:
    """Return the current micro-batch id, which increases monotonically and is stable on replay.

    Spark exposes it only to tasks, so a scalar subquery fetches it once per batch.
    """
    batch_id_udf = F.udf(
        lambda: int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), "long"
    )
    return spark.range(1, numPartitions=1).select(batch_id_udf()).scalar()


def upsert_writer(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the groups changed by each batch. Replays are idempotent."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
