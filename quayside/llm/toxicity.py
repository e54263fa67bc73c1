"""Toxicity scoring by k-nearest-neighbour voting, with the nearest labelled examples as evidence.

Plain TF-IDF finds neighbours on the same topic, toxic or not. Each term in the examples therefore
has its own TF-IDF dimension, weighted by the strength of its association with toxic labels. Two
extra dimensions hold the text length and the norm of its term weights. Texts are then similar if
they have a similar density of discriminative terms, and most similar if they share those terms.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import batches
from quayside.llm.arrays import KeyTable, Ragged, SparseRows, lengths_to_offsets
from quayside.llm.block_max import BlockMaxIndex
from quayside.llm.columns import sanitize_utf8
from quayside.llm.counts import count_keys
from quayside.llm.learning import Calibration
from quayside.llm.sampling import labelled_sample
from quayside.llm.texts import term_hashes
from quayside.sources.scratch import materialize

NUM_EVIDENCE_EXAMPLES = 3
# Critical value of the likelihood-ratio statistic at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
# Weight floor, so that terms unrelated to toxicity still break ties between examples.
_MIN_WEIGHT = 0.004
# Each vote has weight similarity / (distance + _SMOOTHING); the base rate has weight _PRIOR_WEIGHT.
_SMOOTHING = 0.05
_PRIOR_WEIGHT = 0.5
_CALIBRATION_ROWS = 4_000
# Bytes of text per search call. Batching amortizes each block read over many queries.
_SEARCH_BYTES = 16 * 2**20
_SCORE_SCHEMA = (
    "score double, evidence array<struct<doc_id:long,similarity:double,label:double>>"
)


@dataclass(frozen=True)
class TermSpace:
    """The term-to-column mapping of the examples, and the weight of each column.

    Column 0 counts all terms in a text, including out-of-vocabulary ones. The last column holds the
    norm of all term columns; without it, texts with different insults would be no closer to each
    other than to a non-toxic text.
    """

    columns: KeyTable
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, terms: np.ndarray, llr: np.ndarray) -> "TermSpace":
        """Weight terms by their log-likelihood ratio `llr` and their IDF over all of `docs`."""
        columns = KeyTable.of(terms, np.arange(1, len(terms) + 1, dtype=np.int32), 0)

        def get_term_columns(texts: pa.Array) -> np.ndarray:
            return _term_counts(columns, texts).columns.values.astype(np.int64)

        texts = docs.select(sanitize_utf8(), F.lit(False).alias("marked"))
        counts = count_keys(texts, get_term_columns).toArrow()
        doc_freqs = np.ones(len(terms) + 1)
        doc_freqs[counts["key"].to_numpy()] += counts["n_all"].to_numpy()
        weights = np.log1p((1 + docs.count()) / doc_freqs)
        # Cubed, or the many rare terms that occur in one toxic example by chance would dominate.
        odds = _MIN_WEIGHT + (llr / _SIGNIFICANCE_THRESHOLD) ** 3
        weights[1:] *= odds / (1 + odds)
        return cls(columns, weights.astype(np.float32))

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return the unit-norm TF-IDF vector of each text, using square-root term frequencies."""
        counts = _term_counts(self.columns, texts)
        weights = np.sqrt(counts.weights) * self.weights[counts.columns.values]
        norms = np.sqrt(
            counts.columns.holding(weights**2 * (counts.columns.values > 0)).sums()
        )
        ends = counts.columns.offsets[1:][norms > 0]
        columns = np.insert(counts.columns.values, ends, len(self.weights))
        entries = Ragged(
            columns, counts.columns.offsets + lengths_to_offsets(norms > 0)
        )
        return SparseRows(
            entries, np.insert(weights, ends, norms[norms > 0])
        ).normalised()

    def as_lists(self, texts: pa.Array) -> batches.Columns:
        """Return the TF-IDF vectors as the list columns `terms` and `weights`."""
        vectors = self.vectors(texts)
        arrays = {"terms": vectors.columns.values, "weights": vectors.weights}
        return {
            name: batches.to_list_array(vectors.columns.offsets, v)
            for name, v in arrays.items()
        }


def _term_counts(columns: KeyTable, texts: pa.Array) -> SparseRows:
    terms = term_hashes(texts)
    ids = columns.get(terms.values)
    counts = SparseRows.counting(terms.holding(ids).where(ids > 0))
    has_terms = terms.lengths > 0
    starts = counts.columns.offsets[:-1][has_terms]
    offsets = counts.columns.offsets + lengths_to_offsets(has_terms)
    entries = Ragged(np.insert(counts.columns.values, starts, 0), offsets)
    return SparseRows(
        entries, np.insert(counts.weights, starts, terms.lengths[has_terms])
    )


def _term_likelihood_ratios(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return terms and likelihood-ratio statistics (0 unless overrepresented in toxic texts)."""
    flagged = sample.withColumn("marked", F.col("label") >= 0.5)
    counts = count_keys(flagged, lambda texts: term_hashes(texts).as_sets().values)
    counts = materialize(counts, "term-counts")
    toxic_rate = counts.agg(F.sum("n_marked") / F.sum("n_all")).first()[0] or 0.0
    n_toxic = F.col("n_marked")
    n_total = F.col("n_all")
    n_expected = n_total * toxic_rate

    def compute_llr_term(observed: Column, expected: Column) -> Column:
        return F.coalesce(
            2 * observed * F.log(F.try_divide(observed, expected)), F.lit(0.0)
        )

    llr = compute_llr_term(n_toxic, n_expected) + compute_llr_term(
        n_total - n_toxic, n_total - n_expected
    )
    llr = F.when(n_toxic > n_expected, llr).otherwise(0.0).alias("evidence")
    term_stats = counts.select("key", llr).toArrow().sort_by("key")
    return (
        term_stats["key"].to_numpy().view(np.uint64),
        term_stats["evidence"].to_numpy(),
    )


def _vectorize_examples(
    sample: DataFrame, space: TermSpace
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Return the vector, id and label of each example, in index order."""
    schema = "terms array<int>, weights array<float>"
    vectorized = batches.with_kernel_columns(sample, "text", space.as_lists, schema)
    # Sort so that examples with a similar density of discriminative terms share index blocks.
    examples = (
        vectorized.drop("text")
        .withColumn("length_weight", F.get("weights", 0))
        .toArrow()
    )
    examples = examples.sort_by(
        [("length_weight", "ascending"), ("digest", "ascending")]
    )
    terms, weights = (
        batches.from_list_array(examples[name].combine_chunks())
        for name in ("terms", "weights")
    )
    doc_ids, labels = (examples[name].to_numpy() for name in ("doc_id", "label"))
    return SparseRows(terms, weights.values), doc_ids, labels


def _log_odds(
    labels: np.ndarray, indices: np.ndarray, similarities: np.ndarray
) -> np.ndarray:
    """Return each text's weighted neighbour vote as log-odds. `labels[-1]` is the base rate."""
    weights = similarities / (1 + _SMOOTHING - similarities)
    toxic_weight = (weights * labels[indices]).sum(axis=1) + _PRIOR_WEIGHT * labels[-1]
    return np.log(toxic_weight / (weights.sum(axis=1) + _PRIOR_WEIGHT - toxic_weight))


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated k-nearest-neighbour classifier over an index of labelled examples."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        neighbours: int = 15,
        max_examples: int = 20_000,
        max_bytes: int = 128 * 2**20,
    ) -> "ToxicityModel":
        """Index a `labelled_sample` of at most `max_examples` texts and `max_bytes` bytes.

        These limits also bound the vocabulary and therefore the size of the broadcast model. Votes
        are calibrated on leave-one-out predictions.
        """
        sample = labelled_sample(docs, labels, label, max_examples, max_bytes)
        sample = materialize(sample.withColumn("digest", F.xxhash64("text")), "sample")
        space = TermSpace.fit(docs, *_term_likelihood_ratios(sample))
        vectors, doc_ids, targets = _vectorize_examples(sample, space)
        # Arrow would otherwise retain the memory allocated for copies during sorting.
        pa.default_memory_pool().release_unused()
        index = BlockMaxIndex.of(vectors, len(space.weights) + 1)
        labels_with_prior = np.append(targets, (targets.sum() + 1) / (len(targets) + 2))

        calibration_idx = np.arange(
            0, len(targets), 1 + len(targets) // _CALIBRATION_ROWS
        )
        indices, similarities = index.nearest(
            vectors.take(calibration_idx), neighbours + 1
        )
        is_self = indices == calibration_idx[:, None]
        is_self[~is_self.any(axis=1), -1] = True
        log_odds = _log_odds(labels_with_prior, indices, similarities * ~is_self)
        calibration = Calibration.fit(log_odds, targets[calibration_idx])
        return cls(space, index, doc_ids, labels_with_prior, neighbours, calibration)

    def score(self, texts: pa.Array) -> batches.Columns:
        """Return the calibrated score and nearest examples of each text."""
        chunks = [texts[batch_slice] for batch_slice in batches.iter_slices(texts)] or [
            texts
        ]
        vectors = SparseRows.stacked([self.space.vectors(chunk) for chunk in chunks])
        indices, similarities = self.index.nearest(vectors, self.neighbours)
        scores = self.calibration(_log_odds(self.labels, indices, similarities))
        is_evidence = (indices >= 0) & (
            np.arange(self.neighbours) < NUM_EVIDENCE_EXAMPLES
        )
        evidence = {
            "doc_id": self.doc_ids[indices[is_evidence]],
            "similarity": similarities[is_evidence],
            "label": self.labels[indices[is_evidence]],
        }
        return {
            "score": np.where(is_evidence[:, 0], scores, self.labels[-1]),
            "evidence": batches.to_list_array(
                lengths_to_offsets(is_evidence.sum(axis=1)), evidence
            ),
        }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, with neighbours as `evidence`.

    The score depends only on the text. A text with no neighbours, such as a null or empty one, gets
    the examples' base rate, or 0.5 if there are no examples. Identical texts get identical results,
    even when neighbours tie. Duplicate rows and null ids pass through, and empty input stays empty.
    """
    return batches.with_kernel_columns(
        docs, "text", model.score, _SCORE_SCHEMA, _SEARCH_BYTES
    )
