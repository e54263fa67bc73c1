"""Deterministic, bounded-size sampling, independent of row order and partitioning."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import sanitize_utf8
from quayside.llm.examples import with_text_digest, labelled_digests
from quayside.sources.scratch import materialize


def _bottom_k_by_digest(df: DataFrame, wanted: int, total_rows: int) -> DataFrame:
    """Return up to `wanted` rows with the lowest 64-bit `digest`.

    A plain top-k would send that many rows from every partition to one task. Digests are uniform,
    so a threshold first filters the input from `total_rows` down to about twice `wanted`.
    """
    threshold = min(2**64 * (2 * wanted + 100) // max(total_rows, 1), 2**64 - 1)
    return (
        df.where(F.col("digest") <= threshold - 2**63).orderBy("digest").limit(wanted)
    )


def sample_texts(
    df: DataFrame, key_col: str, text_col: str, max_rows: int, max_text_bytes: int
) -> DataFrame:
    """Sample up to `max_rows` texts of 1 to `max_text_bytes` bytes; return `digest` and `text_col`."""
    eligible = df.where(F.octet_length(text_col).between(1, max_text_bytes))
    candidates = eligible.select(
        F.xxhash64(key_col, text_col).alias("digest"), sanitize_utf8(text_col)
    )
    return _bottom_k_by_digest(candidates.distinct(), max_rows, df.count())


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_rows` distinct labelled texts, totalling at most `max_bytes`.

    Returns `doc_id`, `text` and `label`. Duplicate texts are merged, with their smallest id and mean
    label. Labels other than 0 and 1, or with no matching document, are ignored. Null text is
    treated as empty.
    """
    texts = with_text_digest(docs)
    candidates = materialize(labelled_digests(texts, labels, label_col), "labelled")
    bottom_k = _bottom_k_by_digest(candidates, max_rows, candidates.count()).toArrow()
    within_budget = np.zeros(len(bottom_k), bool)
    remaining_bytes = max_bytes
    for index, size in enumerate(bottom_k["size"].to_pylist()):
        if size <= remaining_bytes:
            within_budget[index], remaining_bytes = True, remaining_bytes - size
    sampled = candidates.limit(0)
    if within_budget.any():
        sampled = F.broadcast(
            docs.sparkSession.createDataFrame(bottom_k.filter(within_budget))
        )
    return (
        texts.join(sampled, ["doc_id", "digest"])
        .select("doc_id", "text", "label")
        .distinct()
    )
