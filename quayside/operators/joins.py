"""Equi-joins that let adaptive query execution (AQE) split skewed partitions.

Spark splits a skewed join partition only when both inputs come directly from a shuffle. A side that
was just grouped by the join key needs no shuffle, so `facts.join(grouped, key)` silently sends all
rows of a hot key to one task. These joins use null-safe equality, which partitions by different
expressions than the grouping did and so preserves both shuffles. Spark broadcasts a side only when
its measured size is below the session's broadcast threshold.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.sources.scratch import materialize

# Approximate maximum number of 64-bit key hashes per broadcast.
BROADCAST_HASHES = 2_000_000


def skew_tolerant_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on `keys` and an optional `where` condition, keeping the key columns of `rows`.

    Inner joins tolerate skew on both sides; left joins tolerate it only in `rows`.
    """
    if not nulls_match:
        other = other.where(reduce(and_, (F.col(key).isNotNull() for key in keys)))
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Left join `lookup_df`, which must have one row per key. Unmatched rows get nulls."""
    return skew_tolerant_join(rows, lookup_df, keys, "left", nulls_match=nulls_match)


def semi_join(
    rows: DataFrame, wanted: DataFrame, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows with a match in `wanted`, using all of its columns as join keys."""
    return skew_tolerant_join(
        rows, wanted.distinct(), wanted.columns, "semi", nulls_match=nulls_match
    )


def _find_matching_hashes(stored: DataFrame, other: DataFrame) -> DataFrame:
    """Return, as `_hit`, the row hashes of `other` also found in the same columns of `stored`."""
    key_hash = F.xxhash64(*other.columns).alias("_hit")
    return materialize(
        semi_join(stored.select(key_hash), other.select(key_hash)).distinct(), "hits"
    )


def _split_by_hashes(
    stored: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `stored` by key hash into definite non-matches and candidate matches.

    If there are too many hashes to broadcast, every row is a candidate.
    """
    if hashes.count() > BROADCAST_HASHES:
        return stored.limit(0), stored
    hashes = F.broadcast(hashes)
    is_match = F.xxhash64(*keys) == F.col("_hit")
    return stored.join(hashes, is_match, "anti"), stored.join(hashes, is_match, "semi")


def split_duplicate_candidates(
    stored: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows known to be unique on `keys` and possible duplicates, shuffling only hashes."""
    hash_counts = stored.groupBy(F.xxhash64(*keys).alias("_hit")).count()
    duplicate_hashes = materialize(
        hash_counts.where("count > 1").select("_hit"), "hits"
    )
    return _split_by_hashes(stored, keys, duplicate_hashes)


def fetch_matching(
    stored: DataFrame, wanted: DataFrame, *, nulls_match: bool = False
) -> DataFrame:
    """Apply `semi_join` to a large stored table without shuffling its unmatched rows.

    A probe shuffles only key hashes to find those present on both sides. The matching hashes are
    then broadcast to filter the scan. Large hash sets are split into batches, with one scan each.
    """
    key_hash = F.xxhash64(*wanted.columns)
    hashes = _find_matching_hashes(stored, wanted)
    num_batches = hashes.count() // BROADCAST_HASHES + 1
    candidates = []
    for batch in range(num_batches):
        batch_hashes = F.broadcast(
            hashes.where(F.pmod("_hit", F.lit(num_batches)) == batch)
        )
        candidates.append(
            materialize(
                stored.join(batch_hashes, key_hash == F.col("_hit"), "semi"), "found"
            )
        )
    return semi_join(stack(candidates), wanted, nulls_match=nulls_match)


def anti_join(
    rows: DataFrame, other: DataFrame, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows with no match in `other`, using all of its columns as join keys."""
    return skew_tolerant_join(
        rows, other.distinct(), other.columns, "anti", nulls_match=nulls_match
    )


def anti_join_with_hash_probe(
    stored: DataFrame, other: DataFrame, *, nulls_match: bool = False
) -> DataFrame:
    """Apply `anti_join` to a large stored table so the result can be reread without a shuffle.

    Rows with a matching key hash are compared once, and the unmatched ones are materialized.
    """
    unmatched, candidates = _split_by_hashes(
        stored, other.columns, _find_matching_hashes(stored, other)
    )
    return stack(
        [
            unmatched,
            materialize(anti_join(candidates, other, nulls_match=nulls_match), "rest"),
        ]
    )


def flag_matching(rows: DataFrame, other: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking the rows that match a row of `other` on all of its columns."""
    joined = lookup(
        rows, other.distinct().withColumn(flag_col, F.lit(True)), other.columns
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
