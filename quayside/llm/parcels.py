"""Pack many small records into few rows to reduce Spark's per-row shuffle overhead.

Records are hash-partitioned into shards. Each batch emits one row per non-empty shard, with the
shard id in `lane` and the packed records in `parcel`.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm import batches
from quayside.llm.arrays import Ragged, is_run_start, argsort_keys
from quayside.llm.texts import text_bytes

PARCEL_SCHEMA = "lane long, parcel binary"
_RECORDS_PER_SHARD = 2**16
_MAX_BUFFERED_RECORDS = 2**18


def choose_num_shards(df: DataFrame, num_records: int) -> int:
    """Choose a shard count that keeps shards small and shuffle partitions balanced."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(num_records // _RECORDS_PER_SHARD, 4 * num_partitions)


def coalesce_batches(record_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine small batches into ones large enough to pack efficiently."""
    buffer, num_buffered = [], 0
    for batch in record_batches:
        buffer.append(batch)
        num_buffered += len(batch)
        if num_buffered >= _MAX_BUFFERED_RECORDS:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def pack_records(
    records: np.ndarray, hashes: np.ndarray, num_shards: int
) -> batches.Columns:
    """Pack a structured array into `PARCEL_SCHEMA` rows. Equal hashes map to the same shard."""
    shard_ids = hashes % num_shards
    order = argsort_keys(shard_ids)
    shard_starts = np.flatnonzero(is_run_start(shard_ids[order]))
    offsets = np.append(shard_starts, len(order)) * records.itemsize
    payloads = batches.to_binary_array(
        Ragged(records.take(order).view(np.uint8), offsets)
    )
    return {"lane": shard_ids[order[shard_starts]], "parcel": payloads}


def map_shards(
    packed_df: DataFrame,
    record_dtype: np.dtype,
    func: Callable[[Iterator[np.ndarray]], Iterator[batches.Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the shards of each partition, unpacked as arrays of `record_dtype`."""

    def unpack(record_batches: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
        shards = batches.rebatch_by_key(record_batches, "lane", 1)
        return func(
            text_bytes(shard["parcel"]).values.view(record_dtype) for shard in shards
        )

    partitioned_df = packed_df.repartition("lane").sortWithinPartitions("lane")
    return batches.map_batches(partitioned_df, unpack, schema)
