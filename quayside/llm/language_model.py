"""Score documents with a prediction by partial matching (PPM) model trained on the corpus itself.

The model predicts each byte from the longest context that preceded it in training. If a context
never preceded the byte, the model applies an escape probability, estimated by method D (Howard,
1993), and backs off to a shorter context, excluding symbols already seen (Cleary and Witten, 1984).

Contexts form a trie in which a node's parent drops its oldest byte. An n-gram (a context plus the
next symbol) is packed into one integer with the oldest byte lowest, so `ngram >> 8` is its parent.
The trie is never pruned or collected: its top levels are broadcast and the rest is partitioned by
subtree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import batches
from quayside.llm.arrays import KeyTable, Ragged, lengths_to_offsets, concat_ranges
from quayside.llm.columns import sanitize_utf8
from quayside.llm.counts import SplitTable, count_keys, sum_by_key
from quayside.llm.texts import uint64_windows, lower_ascii, text_bytes, word_hashes
from quayside.operators.joins import skew_tolerant_join, stack
from quayside.sources.scratch import materialize

# This byte never occurs in UTF-8. It marks the end of a document and pads the initial context.
END_SYMBOL = b"\xff"
# A subtree spans the three deepest levels. Up to this order, neither a subtree nor the broadcast
# top levels can exceed 256^3 n-grams per level.
MAX_ORDER = 5
_SUBTREE_LEVELS = 3
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, score double, "
    "rare_words array<long>, rare_grams array<long>"
)


def _hash_words(texts: pa.Array) -> Ragged:
    return word_hashes(lower_ascii(text_bytes(texts)))


def _byte_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Return one n-gram per symbol: each word's bytes and trailing space, then the end symbol."""
    padded = [
        END_SYMBOL * order + b" ".join([*(text or b"").lower().split(), END_SYMBOL])
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    lengths = np.array([len(text) for text in padded])
    windows = uint64_windows(np.frombuffer(b"".join(padded), np.uint8)) & (
        256 ** (order + 1) - 1
    )
    num_ngrams = lengths - order
    return Ragged(
        windows[concat_ranges(lengths_to_offsets(lengths)[:-1], num_ngrams)],
        lengths_to_offsets(num_ngrams),
    )


@dataclass(frozen=True)
class _TrieLevel:
    """Statistics for the trie nodes at one depth.

    `counts` is keyed by n-gram. The rest are keyed by context: `totals` is the sum of its counts,
    `symbols` its number of distinct symbols, and `excluded` their total count in the parent node.
    """

    counts: KeyTable
    totals: KeyTable
    symbols: KeyTable
    excluded: KeyTable


def _build_trie_levels(
    top_levels: list[_TrieLevel], ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[_TrieLevel]:
    """Return `top_levels` extended down to depth `order`, using n-grams of that order."""
    levels, seen = list(top_levels), counts > 0
    for depth in range(len(top_levels), order + 1):
        keys, totals = sum_by_key(ngrams[seen] >> 8 * (order - depth), counts[seen])
        parent_counts = (
            levels[-1].counts.get(keys >> 8) if depth else np.zeros_like(totals)
        )
        contexts, *sums = sum_by_key(
            keys & (256**depth - 1), totals, np.sign(totals), parent_counts
        )
        context_tables = (KeyTable.of(contexts, values, 0) for values in sums)
        levels.append(_TrieLevel(KeyTable.of(keys, totals, 0), *context_tables))
    return levels


def _log_probabilities(levels: list[_TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each n-gram's last symbol given its context."""
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_total = excluded_symbols = np.zeros(len(ngrams), np.int64)
    for depth, level in reversed(list(enumerate(levels))):
        contexts = ngrams & (256**depth - 1)
        counts = level.counts.get(ngrams)
        num_symbols = level.symbols.get(contexts)
        total = level.totals.get(contexts) - excluded_total
        numerator = np.where(
            counts > 0, counts - 0.5, (num_symbols - excluded_symbols) / 2
        )
        # A context with no symbols left after exclusion is skipped without an escape penalty.
        has_symbols = total > 0
        log_probs[pending[has_symbols]] += np.log10(
            numerator[has_symbols] / total[has_symbols]
        )
        escaped = counts == 0
        excluded_total = level.excluded.get(contexts[escaped])
        excluded_symbols = num_symbols[escaped]
        pending = pending[escaped]
        ngrams = ngrams[escaped] >> 8
    log_probs[pending] -= np.log10(256 - excluded_symbols)
    return log_probs


def ngram_probabilities(counts_df: DataFrame, order: int) -> DataFrame:
    """Estimate the log10 probability (`value`) of each `count_keys` n-gram from `n_marked`."""
    num_top_levels = max(order + 1 - _SUBTREE_LEVELS, 0)
    top_levels = []
    if num_top_levels:
        top_key = F.shiftright("key", 8 * _SUBTREE_LEVELS).alias("key")
        top_counts = (
            counts_df.groupBy(top_key).agg(F.sum("n_marked").alias("n")).toArrow()
        )
        keys = top_counts["key"].to_numpy().view(np.uint64)
        top_levels = _build_trie_levels(
            [], keys, top_counts["n"].to_numpy(), num_top_levels - 1
        )
    get_top_levels = batches.broadcast_value(counts_df.sparkSession, top_levels)

    def score_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        upper_levels = get_top_levels()
        for batch in batches.rebatch_by_key(record_batches, "subtree", 50_000):
            ngrams = batch["key"].to_numpy().view(np.uint64)
            levels = _build_trie_levels(
                upper_levels, ngrams, batch["n_marked"].to_numpy(), order
            )
            log_probs = _log_probabilities(levels, ngrams)
            yield {"key": batch["key"], "n_all": batch["n_all"], "value": log_probs}

    subtree = F.shiftright("key", 8 * (order - num_top_levels)).bitwiseAND(
        256**num_top_levels - 1
    )
    partitioned_df = counts_df.withColumn("subtree", subtree).repartition("subtree")
    schema = "key long, n_all long, value double"
    return batches.map_batches(
        partitioned_df.sortWithinPartitions("subtree"), score_partition, schema
    )


def _score_frequent_terms(
    word_counts: KeyTable, probabilities: KeyTable, order: int, texts: pa.Array
) -> batches.Columns:
    """Sum each text's scores over frequent words and n-grams, and list the rare ones to join."""
    words = _hash_words(texts)
    ngrams = _byte_ngrams(texts, order)
    counts = word_counts.get(words.values)
    log_probs = probabilities.get(ngrams.values)
    is_rare = np.isnan(log_probs)
    log_probs[is_rare] = 0
    rare_words = words.where(np.isnan(counts))
    rare_ngrams = ngrams.where(is_rare)
    return {
        "n_tokens": words.lengths + 1,
        "n_known": words.holding(counts > 0).sums(),
        "log_counts": words.holding(np.nan_to_num(np.log10(counts + 0.5))).sums(),
        "score": ngrams.holding(log_probs).sums(),
        "rare_words": batches.to_list_array(
            rare_words.offsets, rare_words.values.view(np.int64)
        ),
        "rare_grams": batches.to_list_array(
            rare_ngrams.offsets, rare_ngrams.values.view(np.int64)
        ),
    }


def _add_rare_term_scores(
    partial_scores_df: DataFrame, words_df: DataFrame, ngrams_df: DataFrame
) -> DataFrame:
    """Add the contributions of rare words and n-grams to each row's partial scores."""

    def join_term_values(array_column: str, lookup_df: DataFrame) -> DataFrame:
        exploded_df = partial_scores_df.select(
            "row", F.explode(array_column).alias("key")
        )
        return skew_tolerant_join(exploded_df, lookup_df, ["key"], "inner")

    count = F.col("value")
    word_scores_df = join_term_values("rare_words", words_df).select(
        "row",
        (count > 0).cast("long").alias("n_known"),
        F.log10(count + 0.5).alias("log_counts"),
    )
    ngram_scores_df = join_term_values("rare_grams", ngrams_df).select(
        "row", F.col("value").alias("score")
    )
    combined_df = stack(
        [
            partial_scores_df.drop("rare_words", "rare_grams"),
            word_scores_df,
            ngram_scores_df,
        ]
    )
    return combined_df.groupBy("row").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "held_out", "n_tokens")),
        *(F.sum(name).alias(name) for name in ("n_known", "log_counts", "score")),
    )


def score_documents(
    docs_df: DataFrame, held_out: Column, order: int = 4, head_size: int = 1_000_000
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score every document's full text.

    Texts are tokenised into ASCII-lowercased words followed by one end token. The result has one
    row per input row, with `doc_id`, `held_out` and:

    - `score`, the log10 probability under PPM with contexts of up to `order` bytes, and
      `code_bits`, the equivalent code length in bits;
    - `base_score`, a baseline: the log10 probability under a unigram model with add-0.5 smoothing
      and one extra token for all out-of-vocabulary words;
    - `n_tokens`, `n_known` (tokens seen in training), and `train_tokens` (total training tokens).

    At most `head_size` words and `head_size` n-grams are broadcast. The rest are joined, so this
    setting only affects performance.

    A null text is treated as empty and has only the end token. A null `held_out` is treated as
    false. Duplicate rows and rows with a null id each count in training and each get a result.
    With no training rows, every byte has probability 1/256. Empty input gives an empty result.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie from 0 to {MAX_ORDER}, not {order}")
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts_df = docs_df.select("doc_id", sanitize_utf8(), is_held_out)
    marked_df = texts_df.withColumn("marked", ~F.col("held_out"))
    word_counts_df = materialize(
        count_keys(marked_df, lambda texts: _hash_words(texts).values), "words"
    )
    ngram_counts_df = materialize(
        count_keys(marked_df, lambda texts: _byte_ngrams(texts, order).values), "grams"
    )
    word_table = SplitTable.of(
        word_counts_df.withColumnRenamed("n_marked", "value"), head_size
    )
    ngram_table = SplitTable.of(
        materialize(ngram_probabilities(ngram_counts_df, order), "trie"), head_size
    )

    kernel = partial(_score_frequent_terms, word_table.head, ngram_table.head, order)
    scored_df = batches.with_kernel_columns(
        texts_df, "text", kernel, _PARTIAL_SCORES_SCHEMA
    ).drop("text")
    partial_scores_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id()), "scores"
    )

    num_end_tokens = marked_df.where("marked").count()
    word_stats = (
        word_counts_df.where("n_marked > 0")
        .agg(F.sum("n_marked"), F.count("*"))
        .first()
    )
    train_tokens = (word_stats[0] or 0) + num_end_tokens
    vocab_size = word_stats[1] + bool(num_end_tokens)
    log_total = math.log10(train_tokens + 0.5 * (vocab_size + 1))
    base_score = (
        F.col("log_counts")
        + math.log10(num_end_tokens + 0.5)
        - F.col("n_tokens") * log_total
    )
    return _add_rare_term_scores(
        partial_scores_df, word_table.tail, ngram_table.tail
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + int(num_end_tokens > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        (F.col("score") * -math.log2(10)).alias("code_bits"),
    )
