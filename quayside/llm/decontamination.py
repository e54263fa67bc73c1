"""Detect verbatim and paraphrased benchmark contamination using latent semantic retrieval.

Documents and benchmark items are split into overlapping passages and encoded as TF-IDF vectors.
A randomised SVD projects these into a low-dimensional latent space, where every corpus passage is
compared with the benchmark passages. Pairs that are similar or share an n-gram become candidates.
Candidates are verified by their word-level longest common subsequence (LCS) and, when that is
inconclusive, by whether the item's answer appears nearby.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import batches
from quayside.llm.arrays import (
    KeyTable,
    Ragged,
    SparseRows,
    lengths_to_offsets,
    concat_ranges,
)
from quayside.llm.columns import temp_column_name, sanitize_utf8
from quayside.llm.counts import count_keys
from quayside.llm.latent import right_singular_vectors
from quayside.llm.texts import hashes_to_buckets, ngram_hashes, term_hashes
from quayside.sources.scratch import IterationCheckpoint

# A passage maps to a 32-bit mask, one bit per word. Consecutive passages overlap by half.
PASSAGE_WORDS = 32
CLOSING_WORDS = 5
_STRIDE = PASSAGE_WORDS // 2
_TERM_BITS = 18
# Minimum bytes of text an SVD task reads per element of the partial sum it returns.
_BYTES_PER_NUMBER = 32
_BATCH_SIZE = 1024
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
_MATCHES_TYPE = """array<struct<
    item_id: long, first_word: long, cosine: double, overlap: double, has_answer: boolean>>"""


@dataclass(frozen=True)
class RetrievalConfig:
    """Candidate retrieval settings and contamination thresholds.

    A passage is a candidate if it shares an n-gram of `min_words` words with an item, contains all
    of a shorter item, or has a latent cosine similarity of at least `min_cosine`. For that check,
    its norm is capped at the item passage's, so surrounding text cannot dilute a quote.

    A candidate's overlap is the lower of two fractions of the item passage: its words in the LCS,
    and its IDF weight present in the candidate. A match requires an overlap of at least
    `min_overlap`, or `min_answered_overlap` if the answer is nearby. The LCS must also have at
    least `min_words` words to rule out chance matches. Shorter items must appear verbatim and have
    an answer that appears nearby. A shared n-gram of `excerpt_words` words matches regardless of
    overlap. N-grams of up to 17 words always fit in one passage, wherever they start in the item.

    The SVD keeps `rank` dimensions. It is fitted on the benchmark and all corpus passages, with
    equal total weight for each side. The benchmark is indexed and broadcast in blocks of about
    `block_bytes`, and each block requires three passes over the corpus.
    """

    rank: int = 128
    min_cosine: float = 0.25
    min_overlap: float = 0.55
    min_answered_overlap: float = 0.35
    min_words: int = 8
    block_bytes: int = 2**20
    excerpt_words: int = 13


@dataclass(frozen=True)
class _Passages:
    """Sliding windows over texts, each with a text index (`owners`) and word offset (`firsts`)."""

    terms: Ragged
    owners: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Passages":
        terms = term_hashes(texts)
        max_starts = np.maximum(terms.lengths - PASSAGE_WORDS, 0)
        counts = -(-max_starts // _STRIDE) + (terms.lengths > 0)
        text_idx = np.repeat(np.arange(len(terms)), counts)
        return cls(
            terms,
            text_idx,
            np.minimum(concat_ranges(0, counts) * _STRIDE, max_starts[text_idx]),
        )

    def words(
        self, indices: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return one row of term hashes per passage, zero-padded outside the text bounds."""
        text_idx = self.owners[indices]
        offsets = np.arange(-margin, PASSAGE_WORDS + margin)
        positions = self.firsts[indices, None] + offsets
        words = self.terms.values.take(
            positions + self.terms.offsets[text_idx, None], mode="clip"
        )
        words[(positions < 0) | (positions >= self.terms.lengths[text_idx, None])] = 0
        return words


@dataclass(frozen=True)
class _Runs:
    """Inverted index of the `size`-word n-grams in a subset of benchmark passages.

    `numbers` maps each n-gram hash to an id, and `holders` lists the passages containing each id.
    """

    size: int
    numbers: KeyTable
    holders: Ragged

    @classmethod
    def of(cls, passages: _Passages, indices: np.ndarray, size: int) -> "_Runs":
        words = passages.words(indices)
        ngrams = ngram_hashes(
            Ragged(words[words != 0], lengths_to_offsets((words != 0).sum(axis=1))),
            size,
        )
        keys, counts = np.unique(ngrams.values, return_counts=True)
        postings = Ragged(
            indices[ngrams.owners[np.argsort(ngrams.values)]],
            lengths_to_offsets(counts),
        )
        return cls(size, KeyTable.of(keys, np.arange(len(keys)), -1), postings)

    def within(self, passages: _Passages) -> Ragged:
        """Return the ids of the indexed n-grams found in each passage."""
        ngrams = ngram_hashes(passages.terms, self.size)
        ngram_ids = self.numbers.get(ngrams.values)
        positions = np.flatnonzero(ngram_ids >= 0)
        starts = ngrams.offsets[passages.owners] + passages.firsts
        ends = np.minimum(
            starts + PASSAGE_WORDS - self.size + 1, ngrams.offsets[passages.owners + 1]
        )
        low, high = np.searchsorted(positions, [starts, ends])
        return Ragged(
            ngram_ids[positions[concat_ranges(low, high - low)]],
            lengths_to_offsets(high - low),
        )


def _term_buckets(words: np.ndarray) -> np.ndarray:
    return (words >> (64 - _TERM_BITS)).astype(np.int32)


@dataclass(frozen=True)
class _TermWeights:
    """IDF and column index of each term bucket. Buckets not in the benchmark have column -1."""

    idf: np.ndarray
    columns: np.ndarray

    def vectors(self, passages: _Passages) -> tuple[SparseRows, np.ndarray]:
        """Return L2-normalised TF-IDF vectors (binary term frequency) and their original norms.

        Terms absent from the benchmark get no column, because they only affect cosine similarity
        with a benchmark passage through the norm.
        """
        words = passages.words()
        buckets = _term_buckets(np.where(words == 0, words[:, :1], words))
        buckets.sort(axis=1)
        weights = self.idf.take(buckets)
        weights[:, 1:] *= buckets[:, 1:] != buckets[:, :-1]
        norms = np.linalg.norm(weights, axis=1)
        weights /= norms[:, None]
        columns = self.columns.take(buckets)
        mask = (columns >= 0) & (weights > 0)
        return (
            SparseRows(
                Ragged(columns[mask], lengths_to_offsets(mask.sum(axis=1))),
                weights[mask],
            ),
            norms,
        )

    def matrix_rows(self, rows: pa.RecordBatch) -> Iterator[SparseRows]:
        """Yield the passage vectors of each `text`, multiplied by its `scale`."""
        for chunk in batches.iter_slices(rows["text"]):
            passages = _Passages.of(rows["text"][chunk])
            vectors, _ = self.vectors(passages)
            scales = rows["scale"][chunk].to_numpy().astype(np.float32)[passages.owners]
            yield SparseRows(
                vectors.columns, vectors.weights * scales[vectors.columns.owners]
            )


def lcs_lengths(word_matches: np.ndarray) -> np.ndarray:
    """Return the LCS length of each pair using a bit-parallel algorithm (Hyyrö, 2004).

    `word_matches[pair, i, j]` is true if word i of the text equals word j of the passage.
    """
    masks = np.packbits(word_matches, axis=2, bitorder="little").view("<u4")[:, :, 0]
    unmatched = np.full(len(word_matches), 2**PASSAGE_WORDS - 1, np.uint32)
    for mask in masks.T:
        matched = unmatched & mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return np.bitwise_count(~unmatched)


def _has_common_ngram(word_matches: np.ndarray, size: int) -> np.ndarray:
    """Return whether each pair shares a `size`-word n-gram. See `lcs_lengths` for the input."""
    for _ in range(size - 1):
        word_matches = word_matches[:, :-1, :-1] & word_matches[:, 1:, 1:]
    return word_matches.any(axis=(1, 2))


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one block of items, with the latent basis and passage embeddings."""

    item_ids: list[int | None]
    passages: _Passages
    answers: Ragged
    weights: _TermWeights
    basis: np.ndarray
    probes: np.ndarray
    norms: np.ndarray
    runs: list[_Runs]
    settings: RetrievalConfig

    @classmethod
    def build(
        cls,
        items: DataFrame,
        corpus: DataFrame,
        corpus_bytes: int,
        settings: RetrievalConfig,
    ) -> "_BenchmarkIndex":
        table = items.toArrow().sort_by([(name, "ascending") for name in items.columns])
        passages = _Passages.of(table["text"].combine_chunks())
        idf = _compute_idf(corpus, passages.terms)
        vocab = np.flatnonzero(np.bincount(_term_buckets(passages.terms.values)))
        columns = np.full(len(idf), -1, np.int32)
        columns[vocab] = np.arange(len(vocab))
        weights = _TermWeights(idf, columns)

        scale = min(math.sqrt(table["text"].nbytes / max(corpus_bytes, 1)), 1.0)
        num_partitions = corpus_bytes // max(
            _BYTES_PER_NUMBER * len(vocab) * settings.rank, 1
        )
        num_partitions = max(
            num_partitions, corpus.sparkSession.sparkContext.defaultParallelism
        )
        texts = corpus.select("text", F.lit(scale).alias("scale")).coalesce(
            num_partitions
        )
        texts = texts.union(items.select("text", F.lit(1.0)).coalesce(1))
        basis = right_singular_vectors(
            texts, len(vocab), settings.rank, rows_of=weights.matrix_rows
        )

        vectors, norms = weights.vectors(passages)
        # Rescale so each passage has self-similarity 1, however little of it the basis captures.
        latent = vectors.times(basis)
        embeddings = latent / np.maximum((latent**2).sum(axis=1, keepdims=True), 1e-12)
        answers = term_hashes(table["answer"].combine_chunks())
        item_ids = table["item_id"].to_pylist()

        lengths = passages.terms.lengths
        can_match = (lengths >= settings.min_words) | (answers.lengths > 0)
        max_ngram_size = min(settings.min_words, settings.excerpt_words, PASSAGE_WORDS)
        ngram_sizes = (np.minimum(lengths, max_ngram_size) * can_match)[passages.owners]
        ngram_indexes = [
            _Runs.of(passages, np.flatnonzero(ngram_sizes == size), size)
            for size in np.unique(ngram_sizes[ngram_sizes > 0]).tolist()
        ]
        return cls(
            item_ids,
            passages,
            answers,
            weights,
            basis,
            embeddings,
            norms,
            ngram_indexes,
            settings,
        )

    def _candidates(self, passages: _Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate batches: document passage indices, benchmark passage indices, cosines."""
        vectors, norms = self.weights.vectors(passages)
        ngram_hits = [(index.holders, index.within(passages)) for index in self.runs]
        for row_start in range(0, len(vectors), _BATCH_SIZE):
            rows = np.arange(row_start, min(row_start + _BATCH_SIZE, len(vectors)))
            latent = vectors.take(rows).times(self.basis)
            shares_ngram = np.zeros((len(rows), len(self.probes)), bool)
            for postings, ngram_ids in ngram_hits:
                batch_hits = ngram_ids.take(rows)
                for row, ngram_id in zip(batch_hits.owners, batch_hits.values):
                    shares_ngram[row, postings.row(ngram_id)] = True
            for bench_start in range(0, len(self.probes), _BATCH_SIZE):
                chunk = slice(bench_start, bench_start + _BATCH_SIZE)
                cosines = latent @ self.probes[chunk].T
                norm_correction = np.maximum(norms[rows, None] / self.norms[chunk], 1)
                is_similar = cosines * norm_correction >= self.settings.min_cosine
                pairs = np.flatnonzero(is_similar | shares_ngram[:, chunk])
                for start in range(0, len(pairs), _BATCH_SIZE):
                    row_idx, col_idx = np.divmod(
                        pairs[start : start + _BATCH_SIZE], cosines.shape[1]
                    )
                    yield rows[row_idx], bench_start + col_idx, cosines[
                        row_idx, col_idx
                    ]

    def _overlaps(
        self, windows: np.ndarray, bench_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's overlap score and whether it contains a verbatim excerpt."""
        item_words = self.passages.words(bench_idx)
        word_matches = (windows[:, :, None] == item_words[:, None, :]) & (windows != 0)[
            :, :, None
        ]
        lcs_len = lcs_lengths(word_matches)
        idf = self.weights.idf[_term_buckets(item_words)] * (item_words != 0)
        idf_coverage = (idf * word_matches.any(axis=1)).sum(axis=1) / idf.sum(axis=1)
        lengths = (item_words != 0).sum(axis=1)
        min_words = self.settings.min_words
        is_question = self.answers.lengths[self.passages.owners[bench_idx]] > 0
        has_enough_words = (lcs_len >= min_words) | (is_question & (lcs_len == lengths))
        has_excerpt = lcs_len >= self.settings.excerpt_words
        has_excerpt[has_excerpt] = _has_common_ngram(
            word_matches[has_excerpt], self.settings.excerpt_words
        )
        return (
            np.minimum(lcs_len / lengths, idf_coverage) * has_enough_words,
            has_excerpt,
        )

    def _judge(
        self, item_idx: int, words: np.ndarray, first: int, overlap: float
    ) -> tuple[bool, bool]:
        """Return whether the passage matches the item and whether the answer appears nearby.

        The search radius for the answer grows with the item's length.
        """
        question, answer = self.passages.terms.row(item_idx), self.answers.row(item_idx)
        answer = answer if len(answer) else question[-CLOSING_WORDS:]
        radius = len(question) + len(answer) + PASSAGE_WORDS
        context = words[max(first - radius, 0) : first + radius + _STRIDE].tobytes()
        if len(question) < self.settings.min_words:
            # Search outside the question only, since it may contain its own answer.
            segments = context.split(question.tobytes())
            has_answer = any(answer.tobytes() in segment for segment in segments)
            return has_answer and len(segments) > 1, has_answer
        has_answer = answer.tobytes() in context
        return has_answer or overlap >= self.settings.min_overlap, has_answer

    def search(self, texts: pa.Array) -> batches.Columns:
        """Return the best match for each benchmark item found in each text."""
        passages = _Passages.of(texts)
        settings = self.settings
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for passage_idx, bench_idx, cosines in self._candidates(passages):
            overlaps, has_excerpt = self._overlaps(
                passages.words(passage_idx, _STRIDE), bench_idx
            )
            for i in np.flatnonzero(
                has_excerpt | (overlaps >= settings.min_answered_overlap)
            ):
                text_idx, start = passages.owners[passage_idx[i]], int(
                    passages.firsts[passage_idx[i]]
                )
                item_idx, overlap = int(self.passages.owners[bench_idx[i]]), float(
                    overlaps[i]
                )
                is_match, has_answer = self._judge(
                    item_idx, passages.terms.row(text_idx), start, overlap
                )
                if is_match or has_excerpt[i]:
                    match = (overlap, has_answer, float(cosines[i]), start)
                    best_matches[text_idx][item_idx] = max(
                        best_matches[text_idx].get(item_idx, match), match
                    )
        matches = [
            [
                (self.item_ids[item_idx], start, cosine, overlap, has_answer)
                for item_idx, (overlap, has_answer, cosine, start) in sorted(
                    text_matches.items()
                )
            ]
            for text_matches in best_matches
        ]
        return {"matches": pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))}


def _compute_idf(texts: DataFrame, item_terms: Ragged) -> np.ndarray:
    """Compute the IDF of each term bucket over all documents.

    Occurrences inside a bigram that also appears in `item_terms` are excluded. Otherwise, an
    item's terms would lose weight as more documents quote it.
    """
    keys = np.unique(ngram_hashes(item_terms, 2).values)
    item_bigrams = KeyTable.of(keys, np.ones(len(keys), bool), False)

    def extract_distinct_buckets(batch: pa.Array) -> np.ndarray:
        terms = term_hashes(batch)
        bigrams = ngram_hashes(terms, 2)
        starts = concat_ranges(terms.offsets[:-1], bigrams.lengths)[
            item_bigrams.get(bigrams.values)
        ]
        keep_mask = np.ones(len(terms.values), bool)
        keep_mask[starts] = keep_mask[starts + 1] = False
        return hashes_to_buckets(terms.where(keep_mask), _TERM_BITS).as_sets().values

    counts = count_keys(
        texts.withColumn("marked", F.lit(False)), extract_distinct_buckets
    ).toArrow()
    doc_frequencies = np.ones(2**_TERM_BITS)
    doc_frequencies[counts["key"].to_numpy()] += counts["n_all"].to_numpy()
    return np.log1p((1 + texts.count()) / doc_frequencies).astype(np.float32)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Add `matches`, the benchmark items found anywhere in `text`, and a `contaminated` flag.

    `benchmark` has `item_id`, `text` and optionally `answer`. An item without an answer is treated
    as a completion task, with its last words as the answer. Case and punctuation are ignored. Each
    match holds the item id, the word offset of the best passage, and the signals described in
    `RetrievalConfig`.

    Null and empty texts on either side never match. Distinct items with identical text are all
    reported, but duplicate benchmark rows are reported once. Duplicate documents and null ids are
    preserved. An empty benchmark flags nothing, and an empty corpus returns an empty DataFrame.
    """
    texts = docs.select(sanitize_utf8())
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    if "answer" not in benchmark.columns:
        benchmark = benchmark.withColumn("answer", F.lit(None))
    item_id = F.col("item_id").cast("long")
    items = benchmark.select(
        item_id, sanitize_utf8(), sanitize_utf8("answer")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text", "answer"))
    num_blocks = (
        1 + (items.agg(F.sum(item_bytes)).first()[0] or 0) // settings.block_bytes
    )

    matches_col = temp_column_name(docs)
    checkpoint = IterationCheckpoint("matches")
    result = docs.withColumn(matches_col, F.array().cast(_MATCHES_TYPE))
    for block in range(num_blocks):
        if block:
            result = checkpoint.advance(result)
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        )
        index = _BenchmarkIndex.build(block_items, texts, corpus_bytes, settings)
        result = batches.with_kernel_columns(
            result, "text", index.search, f"matches {_MATCHES_TYPE}"
        )
        result = result.withColumn(matches_col, F.concat(matches_col, "matches"))
    output_cols = {
        "matches": F.array_sort(matches_col),
        "contaminated": F.size(matches_col) > 0,
    }
    return result.withColumns(output_cols).drop(matches_col)
