"""Exact substring deduplication using suffix sorting with bucket-pointer refinement.

A window is the first `min_length` bytes of a suffix. It is repeated if its suffix still shares a
bucket with another once the suffixes are sorted to that depth. As in the algorithm of Schürmann and
Stoye (2007), suffixes start in buckets of equal q-grams, singleton buckets are resolved, and the
other buckets are refined using the bucket pointers of later suffixes.

To distribute the work, windows are partitioned by anchor: the q-gram in the window with the
smallest hash (its minimizer). Equal windows have equal anchors, and adjacent windows usually share
one, so a run of them is shuffled as a single text segment. Hashes only determine partitioning;
equality is checked on the actual bytes.

Only unique windows are joined back to the documents. Each has exactly one position, which can be
carried through aggregations, so a very frequent passage never becomes a hot join key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import batches, parcels
from quayside.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    argsort_keys,
)
from quayside.llm.columns import sanitize_utf8
from quayside.llm.texts import (
    Spans,
    uint64_windows,
    span_hashes,
    text_bytes,
    find_true_runs,
)
from quayside.operators.joins import flag_matching, lookup, stack
from quayside.sources.scratch import shuffle_cleanup, materialize

# The checksum distinguishes different texts with duplicate or null ids.
_DOCUMENT_KEY = ("document", "checksum")
_POSITION_KEY = (*_DOCUMENT_KEY, "start")
# A fragment's `copies` is capped at two, which is enough to mark all its windows as repeated.
_FRAGMENT_COLUMNS = (*_POSITION_KEY, "copies")
_FRAGMENT_SCHEMA = "document long, checksum long, start long, copies long"
_RUN_DTYPE = np.dtype(
    [(name, np.int64) for name in ("anchor", *_FRAGMENT_COLUMNS, "run")]
)
_CLASSIFIED_ANCHORS_SCHEMA = f"{_FRAGMENT_SCHEMA}, anchor long, unique array<long>"
_SEGMENTS_SCHEMA = f"{_FRAGMENT_SCHEMA}, anchor long, data binary"
_RESOLVED_SCHEMA = f"{_FRAGMENT_SCHEMA}, run long, data binary"
_OUTPUT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept_bytes binary"
# A run of windows is packed into one integer: document offset (high bits), length - 1 (low bits).
_RUN_BITS = 8
_SEGMENT_BATCH_SIZE = 1024
_WINDOW_BATCH_SIZE = 2**15


def refine_buckets(pieces: Ragged, depth: int) -> np.ndarray:
    """Return the positions of suffixes that share their first `depth` bytes with another suffix.

    `suffixes` is the unresolved part of the suffix array, and `pointers` holds each suffix's bucket
    id, or 0 once it is resolved. Each iteration sorts every bucket by the pointers at a later offset
    and updates them in place. The next iteration reuses them, doubling the compared prefix length.
    """
    suffix_lengths = np.repeat(pieces.offsets[1:], pieces.lengths) - np.arange(
        len(pieces.values)
    )
    pointers = np.zeros(len(suffix_lengths), np.int32)
    depths = [depth]
    while depths[0] > 8:
        depths.insert(0, (depths[0] + 1) // 2)
    suffixes = np.flatnonzero(suffix_lengths >= depths[0])
    keys = uint64_windows(pieces.values)[suffixes].byteswap() >> 8 * (8 - depths[0])
    for current_depth, next_depth in zip(depths, [*depths[1:], depth]):
        order = argsort_keys(keys)
        is_bucket_start = is_run_start(keys[order])
        in_shared_bucket = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        pointers[:] = 0
        pointers[suffixes.take(order)] = (
            np.cumsum(is_bucket_start, dtype=np.int32) * in_shared_bucket
        )
        shifted_pointers = np.roll(pointers, current_depth - next_depth)
        suffixes = np.flatnonzero(
            (pointers > 0) & (shifted_pointers > 0) & (suffix_lengths >= next_depth)
        )
        keys = pointers.take(suffixes) * np.int64(
            len(order) + 1
        ) + shifted_pointers.take(suffixes)
    return suffixes


def _find_anchors(
    data: np.ndarray, gram: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, and the position of each new anchor."""
    dtype, half_bits = (
        (np.uint32, 16) if _WINDOW_BATCH_SIZE + window <= 2**16 else (np.uint64, 32)
    )
    multiplier = 0x9E3779B97F4A7C15
    changes = [np.zeros(0, int)]
    positions = [np.zeros(0, int)]
    for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = data[offset : offset + _WINDOW_BATCH_SIZE + window - 1].astype(dtype)
        width = 1
        hashes *= multiplier % 4**half_bits
        while width < gram:
            step = min(width, gram - width)
            hashes = (
                hashes[:-step] * pow(multiplier, step, 4**half_bits) + hashes[step:]
            )
            width += step
        # Store the position in the low half of each hash, so a minimum also gives its first position.
        minima = hashes >> half_bits << half_bits | np.arange(len(hashes), dtype=dtype)
        while width < window:
            step = min(width - gram + 1, window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        change_idx = np.flatnonzero(is_run_start(minima))
        changes.append(offset + change_idx)
        positions.append(offset + (minima[change_idx] % 2**half_bits).astype(np.int64))
    changes = np.concatenate(changes)
    positions = np.concatenate(positions)
    is_new_anchor = is_run_start(positions)
    return changes[is_new_anchor], positions[is_new_anchor]


def _split_runs(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split window ranges at the maximum run length; return each run's start, end and range index."""
    run_counts = ((ends - starts - 1) >> _RUN_BITS) + 1
    range_idx = np.repeat(np.arange(len(run_counts)), run_counts)
    run_starts = starts[range_idx] + (concat_ranges(0, run_counts) << _RUN_BITS)
    return run_starts, np.minimum(ends[range_idx], run_starts + 2**_RUN_BITS), range_idx


@dataclass(frozen=True)
class _Fragments:
    """A batch of text fragments, each with its document position and copy count."""

    rows: pa.RecordBatch
    data: Ragged
    window: int

    @classmethod
    def of(cls, rows: pa.RecordBatch, window: int) -> "_Fragments":
        return cls(rows, text_bytes(rows["data"]), window)

    def _shifts(self) -> np.ndarray:
        """Return each fragment's offset for converting batch positions to document positions."""
        return self.rows["start"].to_numpy() - self.data.offsets[:-1]

    def outside(
        self, *intervals: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the ranges in each fragment not covered by `intervals`."""
        starts, ends = (
            np.sort(np.hstack([self.data.offsets, *bounds]))
            for bounds in zip(*intervals)
        )
        gaps = np.flatnonzero(ends[:-1] < starts[1:])
        return ends[gaps], starts[gaps + 1]

    def open_windows(
        self, *excluded: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges of window start positions outside `excluded` and the `unique` runs."""
        ends = self.data.offsets[1:]
        excluded += (
            (np.maximum(ends - self.window + 1, self.data.offsets[:-1]), ends),
        )
        if "unique" in self.rows.column_names:
            runs = batches.from_list_array(self.rows["unique"])
            run_starts = (runs.values >> _RUN_BITS) - self._shifts()[runs.owners]
            excluded += ((run_starts, run_starts + runs.values % 2**_RUN_BITS + 1),)
        return self.outside(*excluded)

    def runs(self, gram: int) -> tuple[np.ndarray, ...]:
        """Return runs of windows with equal anchors: start, end, anchor, and whether it recurs in the run."""
        starts, ends = self.open_windows()
        changes, positions = _find_anchors(self.data.values, gram, self.window)
        run_starts = np.sort(np.concatenate([starts, changes]))
        range_idx = np.searchsorted(ends, run_starts, "right")
        is_valid = is_run_start(run_starts) & (
            np.searchsorted(starts, run_starts, "right") > range_idx
        )
        run_starts = run_starts[is_valid]
        ends = ends[range_idx[is_valid]]
        positions = positions[np.searchsorted(changes, run_starts, "right") - 1]
        anchor_spans = Spans(
            positions, positions + gram, np.searchsorted(run_starts, self.data.offsets)
        )
        anchors = span_hashes(self.data, anchor_spans).values.view(np.int64)
        is_new_run = is_run_start(anchors) | is_run_start(ends)
        run_starts = run_starts[is_new_run]
        ends = ends[is_new_run]
        ends[:-1] = np.minimum(ends[:-1], run_starts[1:])
        run_starts, ends, parent_idx = _split_runs(run_starts, ends)
        return (
            run_starts,
            ends,
            anchors[is_new_run][parent_idx],
            ~np.roll(is_new_run, -1)[is_new_run][parent_idx],
        )

    def describe(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        """Encode each run in document coordinates, along with its fragment's metadata columns."""
        columns, doc_starts = self._locate(starts)
        return columns | {"run": doc_starts << _RUN_BITS | ends - starts - 1}

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        """Extract each range of windows as a separate fragment."""
        columns, doc_starts = self._locate(starts)
        data = self.between(starts, ends + self.window - 1)
        return pa.record_batch(columns | {"start": doc_starts, "data": data})

    def between(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each interval."""
        data = self.data.values.tobytes()
        return pa.array(
            [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
        )

    def _locate(self, starts: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        row_idx = np.searchsorted(self.data.offsets, starts, "right") - 1
        columns = {
            name: self.rows[name].to_numpy()[row_idx] for name in _FRAGMENT_COLUMNS
        }
        return columns, starts + self._shifts()[row_idx]


def _aggregate_by_anchor(runs: np.ndarray) -> np.ndarray:
    """Keep one run per anchor, summing `copies` over the group."""
    order = np.argsort(runs["anchor"])
    group_starts = np.flatnonzero(is_run_start(runs["anchor"][order]))
    aggregated = runs.take(order[group_starts])
    aggregated["copies"] = np.add.reduceat(runs["copies"][order], group_starts)
    return aggregated


def _emit_anchor_runs(
    window: int, gram: int, lanes: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    """Yield runs of windows with equal anchors, packed and sharded by anchor."""

    def extract_runs(rows: pa.RecordBatch) -> np.ndarray:
        fragments = _Fragments.of(rows, window)
        starts, ends, anchors, anchor_recurs = fragments.runs(gram)
        runs = np.empty(len(starts), _RUN_DTYPE)
        for name, values in (
            fragments.describe(starts, ends) | {"anchor": anchors}
        ).items():
            runs[name] = values
        # In periodic text the anchor recurs within a run, so the run may contain duplicate windows.
        runs["copies"] += anchor_recurs
        return runs

    slices = (
        rows[row_slice]
        for rows in parts
        for row_slice in batches.iter_slices(rows["data"])
    )
    for runs in map(
        _aggregate_by_anchor, parcels.coalesce_batches(map(extract_runs, slices))
    ):
        yield parcels.pack_records(runs, runs["anchor"], lanes)


def _select_singleton_and_hot_runs(
    bucket_size: int, lanes: int, parts: Iterator[np.ndarray]
) -> Iterator[batches.Columns]:
    """Yield runs whose anchor occurs once, plus one run per hot anchor, sharded by document."""
    for runs in parcels.coalesce_batches(map(_aggregate_by_anchor, parts)):
        is_singleton = runs["copies"] == 1
        runs["anchor"][is_singleton] = 0
        runs = runs.compress(is_singleton | (runs["copies"] > bucket_size))
        yield parcels.pack_records(runs, runs["checksum"], lanes)


def _emit_classified_anchors(parts: Iterator[np.ndarray]) -> Iterator[batches.Columns]:
    """Yield each fragment's list of singleton runs, plus one row per hot anchor."""
    key_cols = (*_FRAGMENT_COLUMNS, "anchor")
    for runs in parts:
        runs = runs.take(np.lexsort([runs[name] for name in key_cols]))
        group_starts = np.flatnonzero(
            np.any([is_run_start(runs[name]) for name in key_cols], axis=0)
        )
        run_lists = batches.to_list_array(
            np.append(group_starts, len(runs)), runs["run"].copy()
        )
        yield {name: runs[name][group_starts] for name in key_cols} | {
            "unique": run_lists
        }


def _deduplicate_batch(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a batch of segments on `data`, summing `copies` and capping it at two."""
    group_ids = pieces["data"].dictionary_encode().indices.to_numpy()
    copies = np.minimum(np.bincount(group_ids, pieces["copies"].to_numpy()), 2).astype(
        np.int64
    )
    first_idx = np.unique(group_ids, return_index=True)[1]
    return (
        pieces.drop_columns("copies")
        .take(first_idx)
        .append_column("copies", pa.array(copies))
    )


def _extract_segments(window: int, gram: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Extract the unresolved runs as deduplicated segments with their anchors."""
    fragments = _Fragments.of(rows, window)
    fragments = _Fragments.of(fragments.cut(*fragments.open_windows()), window)
    starts, ends, anchors, _ = fragments.runs(gram)
    return _deduplicate_batch(
        fragments.cut(starts, ends).append_column("anchor", pa.array(anchors))
    )


def _resolve_segments(
    window: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    """Find runs of unique windows in segments sorted by anchor. Hot-anchor segments pass through."""
    for rows in map(
        _deduplicate_batch, batches.rebatch_by_key(parts, "anchor", _SEGMENT_BATCH_SIZE)
    ):
        is_hot = rows["crowded"].to_numpy(zero_copy_only=False)
        if is_hot.any():
            yield rows.filter(is_hot).append_column("run", pa.nulls(is_hot.sum()))
        anchors = rows["anchor"].to_numpy()
        is_singleton = rows["copies"].to_numpy() == 1
        # Skip anchors whose segments are all duplicated, since none of their windows can be unique.
        segments = _Fragments.of(
            rows.filter(~is_hot & np.isin(anchors, anchors[is_singleton])), window
        )
        is_repeated = np.repeat(
            segments.rows["copies"].to_numpy() > 1, segments.data.lengths
        )
        is_repeated[refine_buckets(segments.data, window)] = True
        repeats = find_true_runs(segments.data.holding(is_repeated))
        starts, ends, _ = _split_runs(
            *segments.open_windows((repeats.starts, repeats.ends))
        )
        yield segments.describe(starts, ends) | {"data": pa.nulls(len(starts))}


def _classify_anchors(
    fragments: DataFrame, window: int, gram: int, bucket_size: int
) -> DataFrame:
    """Find singleton and hot anchors and materialize the output of `_emit_classified_anchors`."""
    total_bytes = fragments.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    # On average, the number of windows sharing an anchor is half the number of q-grams per window.
    num_shards = parcels.choose_num_shards(
        fragments, 2 * total_bytes // (window - gram + 2)
    )
    runs = batches.map_batches(
        fragments,
        partial(_emit_anchor_runs, window, gram, num_shards),
        parcels.PARCEL_SCHEMA,
    )
    runs = parcels.map_shards(
        runs,
        _RUN_DTYPE,
        partial(_select_singleton_and_hot_runs, bucket_size, num_shards),
        parcels.PARCEL_SCHEMA,
    )
    return materialize(
        parcels.map_shards(
            runs, _RUN_DTYPE, _emit_classified_anchors, _CLASSIFIED_ANCHORS_SCHEMA
        ),
        "anchors",
    )


def _deduplicate_segments(pieces: DataFrame, *keys: str) -> DataFrame:
    """Like `_deduplicate_batch`, but across partitions. Position matters only for unique segments."""
    copies = F.least(F.sum("copies"), F.lit(2)).alias("copies")
    return pieces.groupBy(*keys).agg(
        copies, *(F.min(name).alias(name) for name in _POSITION_KEY)
    )


def _find_unique_runs(
    fragments: DataFrame, window: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield the runs of windows that occur once, in any number of `unique` lists per document.

    To handle skew, segments whose anchor occurs more than `bucket_size` times are reprocessed with
    a longer q-gram, and finally with the whole window, which distributes them evenly.
    """
    for gram in sorted({max(window // 4, 1), window - window // 8, window}):
        classified = _classify_anchors(fragments, window, gram, bucket_size)
        singletons = classified.where("copies = 1").drop("anchor")
        yield singletons.select(*_DOCUMENT_KEY, "unique")

        joined = lookup(fragments, singletons, _FRAGMENT_COLUMNS, nulls_match=True)
        segments = batches.map_slices(
            joined, "data", partial(_extract_segments, window, gram), _SEGMENTS_SCHEMA
        )
        if gram == window:
            segments = _deduplicate_segments(segments, "anchor", "data").withColumn(
                "crowded", F.lit(False)
            )
        else:
            # Materialize hot anchors separately so their size is known and a small set avoids a shuffle.
            hot_anchors = (
                classified.where("copies > 1").select("anchor").hint("rebalance")
            )
            segments = flag_matching(
                segments, materialize(hot_anchors, "crowded"), "crowded"
            )
        partition_key = F.when(F.col("crowded"), F.xxhash64(*_POSITION_KEY)).otherwise(
            F.col("anchor")
        )
        partitioned = segments.withColumn("anchor", partition_key).repartition("anchor")
        partitioned = partitioned.sortWithinPartitions("anchor")
        results = batches.map_batches(
            partitioned, partial(_resolve_segments, window), _RESOLVED_SCHEMA
        )
        results = materialize(results, "pieces")
        yield results.where("run is not null").select(
            *_DOCUMENT_KEY, F.array("run").alias("unique")
        )

        unresolved = results.where("run is null")
        if not unresolved.count():
            return
        fragments = materialize(_deduplicate_segments(unresolved, "data"), "fragments")


def _remove_repeated_windows(window: int, rows: pa.RecordBatch) -> batches.Columns:
    """Remove from each document the bytes covered by any window not listed in `unique`."""
    documents = _Fragments.of(rows, window)
    data = documents.data
    starts, ends = documents.open_windows()
    retained_ranges = documents.outside((starts, ends + window - 1))
    starts, ends = documents.outside(retained_ranges)
    offsets = np.searchsorted(starts, data.offsets)
    doc_offsets = np.repeat(data.offsets[:-1], np.diff(offsets))
    n_retained = data.lengths - Ragged(ends - starts, offsets).sums()
    retained_bytes = Ragged(
        text_bytes(documents.between(*retained_ranges)).values,
        lengths_to_offsets(n_retained),
    )
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": data.lengths,
        "spans": batches.to_list_array(
            offsets, {"start": starts - doc_offsets, "end": ends - doc_offsets}
        ),
        "kept_bytes": batches.to_binary_array(retained_bytes),
    }


def remove_repeats(
    docs: DataFrame, min_length: int = 200, bucket_size: int = 4096
) -> DataFrame:
    """Remove every substring of `min_length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross documents. Returns one row per input row: `doc_id`, `n_bytes`, the maximal
    removed `spans` as half-open UTF-8 offsets, the remaining `kept_bytes`, and their decoded `text`,
    where split characters become replacement characters. `bucket_size` only affects performance.

    Null text is treated as empty. Duplicate rows count as repeats of each other, and rows with a
    null id are processed normally. Empty input gives an empty result.
    """
    if min_length < 1:
        raise ValueError(f"min_length must be positive, not {min_length}")
    doc_id = F.col("doc_id").cast("long")
    data = F.col("text").cast("binary")
    documents = docs.select(
        doc_id,
        F.coalesce(doc_id, F.lit(0)).alias("document"),
        F.xxhash64(data).alias("checksum"),
        F.lit(0).cast("long").alias("start"),
        F.lit(1).cast("long").alias("copies"),
        data.alias("data"),
    )
    with shuffle_cleanup(docs.sparkSession):
        run_lists = stack(
            list(_find_unique_runs(documents.drop("doc_id"), min_length, bucket_size))
        )
        unique_runs = run_lists.groupBy(*_DOCUMENT_KEY).agg(
            F.flatten(F.collect_list("unique")).alias("unique")
        )
        joined = lookup(
            documents,
            materialize(unique_runs, "unique"),
            _DOCUMENT_KEY,
            nulls_match=True,
        )
    deduplicated = batches.map_slices(
        joined, "data", partial(_remove_repeated_windows, min_length), _OUTPUT_SCHEMA
    )
    return deduplicated.withColumn("text", sanitize_utf8("kept_bytes"))
