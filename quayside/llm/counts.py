"""Corpus-wide counts of 64-bit keys, and tables for looking them up from each document."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import KeyTable, is_run_start
from quayside.llm.batches import Columns, map_batches, iter_slices

# A task flushes its partial counts once it has buffered this many distinct keys.
_MAX_BUFFERED_KEYS = 2**20
_SLICE_BYTES = 2**20


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, and the per-key sums of each value array."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(is_run_start(keys))
    return keys[group_starts], *(
        np.add.reduceat(values[order], group_starts) for values in value_arrays
    )


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count the keys that `extract_keys` finds in `text`. `df` also needs a boolean `marked` column.

    The result has one row per `key`, with its count over all rows (`n_all`) and over marked rows
    (`n_marked`). Counts are pre-aggregated within each task, so frequent keys do not cause skew.
    """

    def merge_counts(partials: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        return sum_by_key(*map(np.concatenate, zip(*partials)))

    def iter_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            marked_mask = batch["marked"].to_numpy(zero_copy_only=False)
            for is_marked in (False, True):
                texts = batch["text"].filter(marked_mask == is_marked)
                for chunk in iter_slices(texts, _SLICE_BYTES):
                    keys, counts = np.unique(
                        extract_keys(texts[chunk]), return_counts=True
                    )
                    yield keys.view(np.int64), counts, counts * is_marked

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        column_names, buffered = ("key", "n_all", "n_marked"), []
        for partial in iter_partial_counts(batches):
            buffered.append(partial)
            if sum(len(keys) for keys, *_ in buffered[1:]) >= _MAX_BUFFERED_KEYS // 2:
                buffered = [merge_counts(buffered)]
                if len(buffered[0][0]) >= _MAX_BUFFERED_KEYS:
                    yield dict(zip(column_names, buffered.pop()))
        if buffered:
            yield dict(zip(column_names, merge_counts(buffered)))

    input_df = df.select("text", F.coalesce("marked", F.lit(False)).alias("marked"))
    partial_counts = map_batches(
        input_df, aggregate_partition, "key long, n_all long, n_marked long"
    )
    return partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("n_all", "n_marked"))
    )


@dataclass(frozen=True)
class SplitTable:
    """A lookup table of any size, split into a `head` to broadcast and a `tail` to join.

    The head holds the most frequent keys and returns NaN for all others. Together the two parts
    give exact lookups, while keeping hot keys out of the join to avoid skew.
    """

    head: KeyTable
    tail: DataFrame

    @classmethod
    def of(cls, df: DataFrame, head_size: int) -> "SplitTable":
        """Split a materialised DataFrame of `key`, `value` and `n_all` (expected lookup count)."""
        # Eight frequency buckets per doubling give about 500 at most. Keys used once are in bucket 0.
        bucket = F.floor(8 * F.log2("n_all"))
        max_tail_bucket, remaining_capacity = 0, head_size
        for bucket_id, num_keys in sorted(
            df.groupBy(bucket).count().collect(), reverse=True
        ):
            remaining_capacity -= num_keys
            if remaining_capacity < 0:
                max_tail_bucket = bucket_id
                break
        head = df.where(bucket > max_tail_bucket).select("key", "value").toArrow()
        keys = head["key"].to_numpy().view(np.uint64)
        values = head["value"].to_numpy()
        tail = df.where(bucket <= max_tail_bucket).select("key", "value")
        return cls(KeyTable.of(keys, values.astype(np.float64), np.nan), tail)
