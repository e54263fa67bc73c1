"""Labelled training texts for classifiers, deduplicated by text digest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import sanitize_utf8
from quayside.operators.joins import skew_tolerant_join

# The broadcast bitmap uses eight bits per labelled text and is capped at 8 MB.
_TEXTS_PER_WORD = 8
_MAX_WORDS = 2**20


def with_text_digest(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and its hash as `digest`. Null text becomes an empty string."""
    text = F.coalesce(sanitize_utf8(), F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )


def labelled_digests(texts: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return `digest`, `size`, `doc_id` and `label` for labelled texts from `with_text_digest`.

    Identical texts are deduplicated, keeping the smallest id and the mean label. Labels other than
    0 and 1, and labels with no matching document, are ignored.
    """
    doc_labels = labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
    mean_labels = (
        doc_labels.where("label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sizes = texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
    return (
        skew_tolerant_join(sizes, mean_labels, ["doc_id"], "inner")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("label"))
    )


def join_texts(labelled: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `text` onto the materialised output of `labelled_digests` and drop duplicate rows.

    A broadcast bitmap of join key hashes (a single-hash Bloom filter) removes most other texts
    before the shuffle. The join drops false positives, so the bitmap size never affects the result.
    """
    join_keys = ["doc_id", "digest"]
    num_words = min(labelled.count() // _TEXTS_PER_WORD + 1, _MAX_WORDS)
    bucket = F.pmod(F.xxhash64(*join_keys), 64 * num_words)
    word_idx = F.shiftright(bucket, 6)
    bit_idx = (bucket % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)
    bitmap = labelled.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
    candidates = texts.join(F.broadcast(bitmap), word_idx == F.col("word"))
    candidates = candidates.where(F.bit_get("bits", bit_idx) == 1).select(
        *join_keys, "text"
    )
    return candidates.join(labelled, join_keys).distinct()
