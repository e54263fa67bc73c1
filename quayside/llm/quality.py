"""Text quality filtering: heuristic rules, then a calibrated logistic regression on hashed n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import texts as tx
from quayside.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    SparseRows,
    interval_mask,
    is_run_start,
    argsort_keys,
)
from quayside.llm.batches import (
    Columns,
    with_kernel_columns,
    map_batches,
    map_slices,
    iter_slices,
    to_binary_array,
)
from quayside.llm.examples import with_text_digest, labelled_digests, join_texts
from quayside.llm.learning import Calibration, log_loss, minimise, sum_partitions
from quayside.operators.ranking import add_global_row_number
from quayside.session import default_settings
from quayside.sources.scratch import IterationCheckpoint, shuffle_cleanup

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (2, 3)
# Each n-gram type is hashed into its own set of 2^16 weights.
_BUCKET_BITS = 16
_WEIGHTS_SHAPE = (len(WORD_NGRAM_SIZES) + len(CHAR_NGRAM_SIZES), 2**_BUCKET_BITS)
_NUM_PARAMETERS = prod(_WEIGHTS_SHAPE) + 1
_CALIBRATION_DIVISOR = 5
# Bytes of source text per training task, sized to amortise the 2 MB gradient each task sends.
_TASK_BYTES = 128 * 2**20
# Features are stored as bucket indices sorted by weight, plus the run-length encoded weights.
_BUCKET_DTYPE = np.min_scalar_type(2**_BUCKET_BITS - 1)
_RUN_DTYPE = np.dtype([("weight", np.float32), ("length", np.int32)])
_FEATURE_COLUMNS = [(f"buckets_{i}", f"runs_{i}") for i in range(_WEIGHTS_SHAPE[0])]
_EXAMPLES_SCHEMA = "label double, calibrates boolean, " + ", ".join(
    f"{buckets_col} binary, {runs_col} binary"
    for buckets_col, runs_col in _FEATURE_COLUMNS
)
# Each example takes kilobytes, so default batches of thousands of rows would strain executor memory.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20),
}
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "quality double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_quality: float = 0.5


def _count_duplicate_lines(texts: Ragged, words: tx.Spans) -> np.ndarray:
    lines = tx.split(texts, b"\n")
    word_start_idx, word_end_idx = np.searchsorted(
        words.starts, [lines.starts, lines.ends]
    )
    nonblank_lines = tx.span_hashes(texts, lines).where(word_start_idx < word_end_idx)
    return nonblank_lines.lengths - nonblank_lines.as_sets().lengths


def _count_repeated_words(words: Ragged) -> np.ndarray:
    ngrams = tx.ngram_hashes(words, REPEAT_WINDOW)
    row_idx = ngrams.owners
    keys = ngrams.values + row_idx.view(np.uint64) * GOLDEN_GAMMA
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated_idx = np.flatnonzero(counts[inverse] > 1)
    starts = repeated_idx + (words.offsets - ngrams.offsets)[row_idx[repeated_idx]]
    return words.holding(
        interval_mask(len(words.values), starts, starts + REPEAT_WINDOW)
    ).sums()


def _extract_features(texts: Ragged, words: Ragged) -> list[SparseRows]:
    """Return the square roots of each text's relative bucket frequencies, per n-gram type."""
    characters = tx.char_codes(texts)
    ngram_specs = [(words, size) for size in WORD_NGRAM_SIZES] + [
        (characters, n) for n in CHAR_NGRAM_SIZES
    ]
    bucket_counts = (
        SparseRows.counting(
            tx.hashes_to_buckets(tx.ngram_hashes(tokens, size), _BUCKET_BITS)
        )
        for tokens, size in ngram_specs
    )
    return [
        SparseRows(counts.columns, np.sqrt(counts.weights)).normalised()
        for counts in bucket_counts
    ]


def _margins(features: list[SparseRows], parameters: np.ndarray) -> np.ndarray:
    weights = parameters[:-1].reshape(_WEIGHTS_SHAPE)
    intercept = parameters[-1]
    return (
        sum(
            matrix.dot(ngram_weights)
            for matrix, ngram_weights in zip(features, weights)
        )
        + intercept
    )


def _pack_examples(labelled: pa.RecordBatch) -> Columns:
    """Encode labelled texts as `_EXAMPLES_SCHEMA` rows, compressing features losslessly by about 3x."""
    texts = tx.text_bytes(labelled["text"])
    examples = {"label": labelled["label"], "calibrates": labelled["calibrates"]}
    for names, matrix in zip(
        _FEATURE_COLUMNS, _extract_features(texts, tx.word_hashes(texts))
    ):
        keys = matrix.columns.owners << 32 | matrix.weights.view(np.int32)
        order = argsort_keys(keys)
        offsets = matrix.columns.offsets
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        runs = np.empty(len(run_starts), _RUN_DTYPE)
        runs["weight"] = matrix.weights[order[run_starts]]
        runs["length"] = np.diff(run_starts, append=len(order))
        buckets = Ragged(matrix.columns.values[order].astype(_BUCKET_DTYPE), offsets)
        for name, column in zip(
            names, (buckets, Ragged(runs, np.searchsorted(run_starts, offsets)))
        ):
            data = Ragged(
                column.values.view(np.uint8), column.offsets * column.values.itemsize
            )
            examples[name] = to_binary_array(data)
    return examples


def _unpack_examples(
    examples: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[SparseRows], np.ndarray]]:
    """Decode `_EXAMPLES_SCHEMA` batches into features and labels, in slices of bounded size."""

    def decode_features(buckets: Ragged, runs: Ragged) -> SparseRows:
        columns = Ragged(
            buckets.values.view(_BUCKET_DTYPE),
            buckets.offsets // _BUCKET_DTYPE.itemsize,
        )
        weight_runs = runs.values.view(_RUN_DTYPE)
        return SparseRows(
            columns, np.repeat(weight_runs["weight"], weight_runs["length"])
        )

    largest_col, _ = _FEATURE_COLUMNS[-1]
    for batch in examples:
        for row_slice in iter_slices(batch[largest_col]):
            packed = (
                [tx.text_bytes(batch[name][row_slice]) for name in names]
                for names in _FEATURE_COLUMNS
            )
            yield [decode_features(*pair) for pair in packed], batch["label"][
                row_slice
            ].to_numpy()


def _loss_and_gradient(
    examples: Iterator[pa.RecordBatch], parameters: np.ndarray
) -> np.ndarray:
    """Return one array holding the total log loss over `examples`, followed by its gradient."""
    total_loss = 0.0
    gradient = np.zeros(_NUM_PARAMETERS)
    for features, targets in _unpack_examples(examples):
        loss, errors = log_loss(_margins(features, parameters), targets)
        total_loss += loss
        gradient[-1] += errors.sum()
        for matrix, ngram_gradient in zip(
            features, gradient[:-1].reshape(_WEIGHTS_SHAPE)
        ):
            contributions = matrix.weights * np.repeat(errors, matrix.columns.lengths)
            ngram_gradient += np.bincount(
                matrix.columns.values, contributions, len(ngram_gradient)
            )
    return np.append(total_loss, gradient)


def _train(examples: DataFrame, penalty: float) -> np.ndarray:
    """Fit parameters by minimising the L2-regularised loss. Each step is a full pass over `examples`."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        sums = sum_partitions(examples, _loss_and_gradient, parameters)
        return (
            sums[0] + penalty * (parameters @ parameters) / 2,
            sums[1:] + penalty * parameters,
        )

    return minimise(objective, _NUM_PARAMETERS)


def _score_examples(examples: DataFrame, parameters: np.ndarray) -> DataFrame:
    """Return the uncalibrated `score` and the `label` of each example."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for features, targets in _unpack_examples(batches):
            yield {"score": _margins(features, parameters), "label": targets}

    return map_batches(examples, score_batches, "score double, label double")


@dataclass(frozen=True)
class QualityModel:
    """Calibrated text quality classifier. `parameters` holds 2 MB of weights, then the intercept."""

    parameters: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        penalty: float = 1.0,
    ) -> "QualityModel":
        """Fit the model on all labelled texts, untruncated and deduplicated by `labelled_digests`.

        80% are used to fit the weights with an L2 `penalty`; the rest are held out for calibration.
        If there are no labelled rows, the model predicts a quality of 0.5 for every text.
        """
        spark = docs.sparkSession
        texts = with_text_digest(docs)
        checkpoint = IterationCheckpoint("quality")
        with shuffle_cleanup(spark), default_settings(spark, _SMALL_BATCH_CONF):
            digests = checkpoint.advance(labelled_digests(texts, labels, label_col))
            num_examples, total_bytes = digests.agg(F.count("*"), F.sum("size")).first()
            if not num_examples:
                return cls(np.zeros(_NUM_PARAMETERS), Calibration(1.0, 0.0))
            is_calibration = (F.col("place") % _CALIBRATION_DIVISOR == 0).alias(
                "calibrates"
            )
            numbered = add_global_row_number(
                digests, [F.asc("digest"), F.asc("size")], "place"
            )
            digests = checkpoint.advance(
                numbered.select("doc_id", "digest", "label", is_calibration)
            )
            # Checkpoint the join separately so its shuffle is freed before the features are written.
            labelled = checkpoint.advance(join_texts(digests, texts))
            examples = checkpoint.advance(
                map_slices(labelled, "text", _pack_examples, _EXAMPLES_SCHEMA)
            )

            num_partitions = max(
                total_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism
            )
            parameters = _train(
                examples.where("not calibrates").coalesce(num_partitions), penalty
            )
            held_out_scores = _score_examples(
                examples.where("calibrates").coalesce(num_partitions), parameters
            )
            return cls(
                parameters, Calibration.fit_table(checkpoint.advance(held_out_scores))
            )

    def measure(self, batch: pa.Array) -> Columns:
        """Compute the heuristic metrics and the calibrated quality score of each text."""
        texts = tx.text_bytes(batch)
        in_word = ~tx.is_any_of(texts, tx.WHITE_SPACE)
        spans = tx.find_true_runs(texts.holding(in_word))
        words = tx.span_hashes(texts, spans)
        return {
            "n_words": words.lengths,
            "word_chars": texts.holding(in_word & tx.is_char_start(texts)).sums(),
            "n_symbols": texts.holding(tx.is_any_of(texts, SYMBOLS)).sums(),
            "n_dup_lines": _count_duplicate_lines(texts, spans),
            "n_repeat_words": _count_repeated_words(words),
            "quality": self.calibration(
                _margins(_extract_features(texts, words), self.parameters)
            ),
        }


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics over the full `text`, and a `kept` flag for documents that pass.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`, the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`, the number of words covered by 5-grams that repeat within the text;
    - `base_failed`, whether the text is too short or too repetitive;
    - `quality`, the predicted probability that the text is high quality. The threshold is inclusive.

    Null or empty text has no words and fails. Rows are scored independently, so duplicate rows and
    null ids pass through, and empty input gives an empty result.
    """
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    fails_rules = (n_words < thresholds.min_words) | is_repetitive
    passes_filter = ~fails_rules & (F.col("quality") >= thresholds.min_quality)
    scored = with_kernel_columns(docs, "text", model.measure, _METRICS_SCHEMA)
    return scored.withColumns({"base_failed": fails_rules, "kept": passes_filter})
