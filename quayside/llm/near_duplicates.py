"""Near-duplicate document clustering with one-permutation MinHash and LSH.

1. Each shingle is hashed once into a signature bin. Empty bins are filled by optimal densification
   (Shrivastava, 2017). Each band of bins is hashed to an LSH bucket.
2. Documents with identical shingle sets are collapsed to one representative.
3. Candidate pairs form a star per bucket: the smallest id is paired with every other member, so a
   bucket of n members needs n - 1 comparisons. Candidates are verified on the full shingle sets.
4. Bucket members left in different components may still be similar to each other. Those with too
   many unique shingles provably are not, which prunes pages that only share a template. The rest
   become the centres of additional stars, evaluated in bounded-size tiles that emit only edges
   that merge components.

As a result, two similar documents end up in the same component whenever they share a bucket.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import batches
from quayside.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from quayside.llm.columns import temp_column_name, sanitize_utf8
from quayside.llm.components import connected_components
from quayside.llm.texts import lower_ascii, ngram_hashes, text_bytes, word_hashes
from quayside.operators.joins import lookup, semi_join, anti_join, skew_tolerant_join
from quayside.operators.ranking import get_first_per_key
from quayside.sources.scratch import shuffle_cleanup, materialize

_PROBE_BATCH_SIZE = 2**20
_SET_KEY = ("n_shingles", "digest_low", "digest_high")
_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest_low long, digest_high long, buckets array<long>"


def _scale_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Scale hashes to the range [0, `size`), preserving their order."""
    return (((hashes >> 32) * size) >> 32).view(np.int64)


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH candidate generation for near-duplicate detection.

    A pair with Jaccard similarity s shares no bucket with probability (1 - s^band_size)^bands. With
    the defaults, that is 3 in a million at the threshold and under 1 in 10^12 for s >= 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"sizes must be positive and the threshold in (0, 1]: {self}"
            )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's sorted, distinct shingle hashes.

        Texts with at least one word but fewer than `shingle_words` are padded to one shingle.
        """
        words = word_hashes(lower_ascii(text_bytes(texts)))
        lengths = words.lengths
        offsets = lengths_to_offsets(
            np.where(lengths > 0, np.maximum(lengths, self.shingle_words), 0)
        )
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], lengths)] = words.values
        return ngram_hashes(Ragged(padded, offsets), self.shingle_words).as_sets()

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute the minimum hash per bin for each set, densifying empty bins."""
        num_bins = self.bands * self.band_size
        cells = sets.owners * num_bins + _scale_hashes(sets.values, num_bins)
        is_min = is_run_start(cells)
        minima = np.zeros(len(sets) * num_bins, np.uint64)
        filled = np.zeros(len(sets) * num_bins, bool)
        minima[cells[is_min]], filled[cells[is_min]] = sets.values[is_min], True

        # Each empty bin copies the first filled bin in its own random probe sequence, which is the
        # same for all sets. The number of probes per iteration grows, up to a memory limit.
        empty = np.flatnonzero(~filled & np.repeat(sets.lengths > 0, num_bins))
        seeds = mix64(np.arange(1, num_bins + 1, dtype=np.uint64))[:, None]
        probe_start = 0
        while len(empty):
            probe_end = probe_start + min(
                probe_start + 4, _PROBE_BATCH_SIZE // len(empty) + 1
            )
            probes = np.arange(probe_start, probe_end, dtype=np.uint64)
            bins = empty % num_bins
            sources = (empty - bins)[:, None] + _scale_hashes(
                mix64(seeds + probes * GOLDEN_GAMMA), num_bins
            )[bins]
            sources = sources[np.arange(len(empty)), filled[sources].argmax(axis=1)]
            minima[empty] = minima[sources]
            empty = empty[~filled[sources]]
            probe_start = probe_end
        return minima.reshape(len(sets), num_bins)

    def sign(self, docs: pa.RecordBatch) -> batches.Columns:
        """Compute each document's shingle count, 128-bit set digest and LSH bucket per band."""
        sets = self.shingle_sets(docs["text"])
        minima = self.signatures(sets)
        salted_hashes = mix64(
            minima + np.arange(minima.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
        )
        buckets = salted_hashes.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        return {
            "doc_id": docs["doc_id"],
            "n_shingles": sets.lengths,
            "digest_low": sets.sums().view(np.int64),
            "digest_high": sets.holding(mix64(sets.values)).sums().view(np.int64),
            "buckets": batches.to_list_array(
                np.arange(len(sets) + 1) * self.bands, buckets
            ),
        }

    def are_similar(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Check whether each pair of sets meets the Jaccard threshold, using exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlaps * threshold.denominator
            >= (summed_sizes - overlaps) * threshold.numerator
        )

    def confirm(self, edges: pa.RecordBatch) -> batches.Columns:
        """Filter candidate edges to those whose texts meet the similarity threshold."""
        doc_sets = self.shingle_sets(edges["text"])
        centre_sets = self.shingle_sets(edges["centre_text"])
        pairs = (
            (doc_sets.row(index), centre_sets.row(index))
            for index in range(len(doc_sets))
        )
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        return edges.filter(
            self.are_similar(overlaps, doc_sets.lengths + centre_sets.lengths)
        )

    def pooled_shingles(self, members: pa.RecordBatch) -> batches.Columns:
        """Explode each member into shingle hashes salted with its `host` component.

        `lack` is an upper bound on how many of the member's shingles a similar set can be missing.
        """
        sets = self.shingle_sets(members["text"])
        row_indices = sets.owners
        host_ids = members["host"].to_numpy().view(np.uint64)
        return {
            "shingle": (sets.values + (host_ids * GOLDEN_GAMMA)[row_indices]).view(
                np.int64
            ),
            "member": members["member"].take(row_indices),
            "lack": np.ceil(sets.lengths * (1 - self.threshold)).astype(np.int64)[
                row_indices
            ],
        }

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Find edges that merge a tile's components, using its `first` block as star centres."""
        rows = tile.sort_by(
            [("part", "ascending"), ("doc_id", "ascending")]
        ).combine_chunks()
        sets = _to_dense_ids(self.shingle_sets(rows["text"].chunk(0)))
        buckets = _to_dense_ids(batches.from_list_array(rows["buckets"].chunk(0)))
        blocks = rows["part"].to_numpy()
        components = rows["component"].to_numpy().copy()
        pending = blocks == rows["second"][0].as_py()
        sizes = sets.lengths
        edges = []
        for centre in np.flatnonzero(blocks == rows["first"][0].as_py()):
            pending[centre] = False
            candidates = np.flatnonzero(pending & (components != components[centre]))
            candidates = candidates[_overlaps(buckets, centre, candidates) > 0]
            overlaps = _overlaps(sets, centre, candidates)
            matches = candidates[
                self.are_similar(overlaps, sizes[candidates] + sizes[centre])
            ]
            for component in set(components[matches].tolist()):
                edges.append((component, components[centre]))
                components[components == component] = components[centre]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"node": endpoints[:, 0], "component": endpoints[:, 1]})


def _to_dense_ids(sets: Ragged) -> Ragged:
    return sets.holding(np.unique(sets.values, return_inverse=True)[1])


def _overlaps(sets: Ragged, centre: int, candidates: np.ndarray) -> np.ndarray:
    """Count the elements each candidate shares with the centre. `sets` must hold dense ids."""
    in_centre = np.zeros(len(sets.values), bool)
    in_centre[sets.row(centre)] = True
    candidate_sets = sets.take(candidates)
    return candidate_sets.holding(in_centre[candidate_sets.values]).sums()


def _with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    joined = lookup(rows, components.withColumnRenamed("node", node), [node])
    return joined.withColumn("component", F.coalesce("component", node))


def _bucket_star_edges(distinct_sets: DataFrame) -> DataFrame:
    """Pair the `centre` of each `bucket` with every other member's `doc_id`, one row per edge."""
    entries = distinct_sets.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("n")
    )
    star_edges = skew_tolerant_join(
        entries, bucket_stats.where("n > 1").drop("n"), ["bucket"], "inner"
    )
    return star_edges.where("doc_id != centre")


def _unresolved_members(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple components, listing those `buckets`.

    Buckets are grouped by `host`, the component with the most members in the bucket, so each text
    is shuffled once per host rather than once per bucket.
    """
    members = _with_component(star_edges.drop("centre"), components, "doc_id")
    component_ranks = members.groupBy("bucket", "component").agg(
        (-F.count("*")).alias("rank")
    )
    hosts = component_ranks.groupBy("bucket").agg(
        F.min(F.struct("rank", "component"))["component"].alias("host"),
        F.count("*").alias("n"),
    )
    with_host = skew_tolerant_join(
        members, hosts.where("n > 1").drop("n"), ["bucket"], "inner"
    )
    buckets = F.collect_set("bucket").alias("buckets")
    return with_host.groupBy("host", "doc_id", "component").agg(buckets)


def _prune_unmatchable(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop members with too many unique shingles in their `host` group to meet the threshold."""
    schema = "shingle long, member long, lack long"
    shingles = batches.map_slices(
        members.select("host", "member", "text"),
        "text",
        minhash.pooled_shingles,
        schema,
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"),
        F.min("member").alias("member"),
        F.min("lack").alias("lack"),
    )
    unmatchable = (
        shingle_counts.where("n = 1")
        .groupBy("member", "lack")
        .count()
        .where("count > lack")
    )
    return anti_join(members, materialize(unmatchable.select("member"), "loners")).drop(
        "member"
    )


def _tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Replicate each `host` group's members to their comparison tiles. Requires a `size` column.

    Members outside the host component (`guests`) and inside it (`own`) are split separately into
    blocks of about `tile_bytes`. A tile pairs a `first` block of external members with a `second`
    block of either kind. Members of the host component are already connected and are never compared
    with each other, so the cost of a very large near-duplicate cluster stays linear.
    """
    is_external = F.col("component") != F.col("host")
    block_counts = members.groupBy("host").agg(
        F.ceil(
            F.sum(F.when(is_external, F.col("size")).otherwise(0)) / tile_bytes
        ).alias("guests"),
        F.ceil(
            F.sum(F.when(is_external, 0).otherwise(F.col("size"))) / tile_bytes
        ).alias("own"),
    )
    n_external = F.col("guests")
    n_host = F.col("own")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_external, F.pmod(doc_hash, n_external)).otherwise(
        n_external + F.pmod(doc_hash, n_host)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_external, n_external + n_host).otherwise(n_external) - 1
    )
    replicated = skew_tolerant_join(
        members, block_counts.where(n_external > 0), ["host"], "inner"
    ).select(
        *members.columns, block.alias("part"), F.explode(paired_blocks).alias("partner")
    )
    tile_keys = {
        "first": F.least("part", "partner"),
        "second": F.greatest("part", "partner"),
    }
    return replicated.withColumns(tile_keys).drop("partner", "size")


def _resolve_components(
    docs: DataFrame, star_edges: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    candidate_ids = star_edges.select(
        F.explode(F.array("doc_id", "centre")).alias("doc_id")
    )
    texts = materialize(semi_join(docs, candidate_ids).distinct(), "candidates")

    edges = star_edges.select("doc_id", "centre").distinct()
    edges = skew_tolerant_join(
        edges, texts.toDF("centre", "centre_text"), ["centre"], "inner"
    )
    edges = skew_tolerant_join(edges, texts, ["doc_id"], "inner")
    verified_edges = batches.map_slices(
        edges, "text", minhash.confirm, "doc_id long, centre long"
    )
    components = connected_components(verified_edges)

    members = skew_tolerant_join(
        _unresolved_members(star_edges, components), texts, ["doc_id"], "inner"
    )
    # Add a fixed overhead per text so the byte budget also bounds a tile's row count.
    member_cols = {
        "member": F.monotonically_increasing_id(),
        "size": F.octet_length("text") + 1024,
    }
    members = _prune_unmatchable(
        materialize(members.withColumns(member_cols), "unsettled"), minhash
    )
    tiles = _tiles(members, tile_bytes).groupBy("host", "first", "second")
    tile_edges = tiles.applyInArrow(
        lambda tile: minhash.link_tile(tile), "node long, component long"
    )
    return connected_components(components.unionByName(tile_edges))


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_bytes: int = 2**20
) -> DataFrame:
    """Cluster documents, returning `doc_id`, `n_shingles`, `component_id` and `kept` per input row.

    Documents are linked if the Jaccard similarity of their word shingle sets is at or above the
    threshold. Shingles cover the full text, with ASCII letters lowercased. `component_id` is the
    smallest id in the connected component, and that document is marked `kept`. `tile_bytes` affects
    performance only.

    Null texts and texts without words are never linked. Neither are rows with a null id, which are
    kept with a null component. Rows that share an id are treated as one document, linked through
    any of their texts. Empty input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8())
    signatures = materialize(
        batches.map_slices(texts, "text", minhash.sign, _SIGNATURE_SCHEMA), "signatures"
    )
    by_set = signatures.where("n_shingles > 0 and doc_id is not null").groupBy(
        *_SET_KEY
    )
    distinct_sets = by_set.agg(
        F.min("doc_id").alias("doc_id"), F.min("buckets").alias("buckets")
    )
    components = _resolve_components(
        texts,
        materialize(_bucket_star_edges(distinct_sets), "stars"),
        minhash,
        tile_bytes,
    )

    representatives = _with_component(
        by_set.agg(F.min("doc_id").alias("original")), components, "original"
    )
    doc_id = F.col("doc_id")
    component = F.when(doc_id.isNotNull(), F.coalesce("component", doc_id))
    return lookup(signatures.drop("buckets"), representatives, _SET_KEY).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(doc_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, with all their columns.

    Rows that share an id are deduplicated, keeping the first by text and then by the other columns.
    """
    with shuffle_cleanup(docs.sparkSession):
        grouped = group_near_duplicates(docs, minhash)
        kept_ids = materialize(grouped.where("kept").groupBy("doc_id").count(), "kept")
    # The kept ids grow with the corpus, so use a sort-merge join rather than a broadcast.
    kept_ids = kept_ids.hint("merge")
    count_col = temp_column_name(docs)
    with_counts = lookup(docs, kept_ids.toDF("doc_id", count_col), ["doc_id"])
    unique_docs = with_counts.where(
        F.col("doc_id").isNull() | (F.col(count_col) == 1)
    ).drop(count_col)
    duplicate_id_docs = semi_join(docs, kept_ids.where("count > 1").select("doc_id"))
    sortable_cols = (name for name, dtype in docs.dtypes if "map<" not in dtype)
    tiebreak_cols = [name for name in sortable_cols if name not in ("doc_id", "text")]
    return unique_docs.unionByName(
        get_first_per_key(duplicate_id_docs, ["doc_id"], ["text", *tiebreak_cols])
    )
