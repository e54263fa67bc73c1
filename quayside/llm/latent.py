"""Randomised singular value decomposition of a distributed sparse matrix (Halko et al., 2011)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from quayside.llm import batches
from quayside.llm.arrays import SparseRows

SPARSE_ROWS_SCHEMA = "columns array<int>, weights array<float>"
_OVERSAMPLING = 10
_BLOCK_COLUMNS = 64
# Columns present in more than this fraction of a batch's rows use dense multiplication.
_DENSITY_THRESHOLD = 1 / 64

RowReader = Callable[[pa.RecordBatch], Iterator[SparseRows]]


def _read_sparse_rows(part: pa.RecordBatch) -> Iterator[SparseRows]:
    columns, weights = (
        batches.from_list_array(part[name]) for name in ("columns", "weights")
    )
    yield SparseRows(columns, weights.values)


def _accumulate_gram_product(
    total: np.ndarray, rows: SparseRows, basis: np.ndarray
) -> None:
    """Add the contribution of `rows` to `total`, the running sum for `_gram_product`, in place."""
    columns = rows.columns.values
    counts = np.bincount(columns, minlength=len(total))
    is_frequent = counts > _DENSITY_THRESHOLD * len(rows)
    is_rare = (counts > 0) & ~is_frequent
    is_dense = is_frequent[columns]
    local_columns = (
        np.where(is_frequent, np.cumsum(is_frequent), np.cumsum(is_rare))[columns] - 1
    )
    dense = np.zeros((len(rows), is_frequent.sum()), np.float32)
    flat_indices = rows.columns.owners * dense.shape[1] + local_columns
    np.add.at(dense.reshape(-1), flat_indices[is_dense], rows.weights[is_dense])
    sparse = SparseRows(
        rows.columns.holding(local_columns).where(~is_dense), rows.weights[~is_dense]
    )
    projected = dense @ basis[is_frequent] + sparse.times(basis[is_rare])
    total[is_frequent] += dense.T @ projected
    total[is_rare] += sparse.transposed(is_rare.sum()).times(projected)


def _gram_product(
    matrix: DataFrame, rows_of: RowReader, basis: np.ndarray
) -> np.ndarray:
    """Compute `matrix.T @ matrix @ basis` in a single pass.

    Each task emits one partial sum, regardless of how many rows it reads.
    """
    get_basis = batches.broadcast_value(
        matrix.sparkSession, np.ascontiguousarray(basis, np.float32)
    )

    def multiply_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        local_basis = get_basis()
        partial_sum = np.zeros_like(local_basis)
        for batch in record_batches:
            for rows in rows_of(batch):
                _accumulate_gram_product(partial_sum, rows, local_basis)
        block_starts = np.arange(
            0, partial_sum.size, _BLOCK_COLUMNS * partial_sum.shape[1]
        )
        blocks = batches.to_list_array(
            np.append(block_starts, partial_sum.size), partial_sum.ravel()
        )
        yield {"first": block_starts, "part": blocks}

    partials_df = batches.map_batches(
        matrix, multiply_partition, "first long, part array<float>"
    )
    sum_expr = vector_to_array(
        Summarizer.sum(array_to_vector("part")), "float32"
    ).alias("total")
    totals = partials_df.groupBy("first").agg(sum_expr).toArrow().sort_by("first")
    return batches.from_list_array(totals["total"].combine_chunks()).values.reshape(
        basis.shape
    )


def right_singular_vectors(
    matrix: DataFrame,
    width: int,
    rank: int,
    power_steps: int = 1,
    seed: int = 0,
    rows_of: RowReader = _read_sparse_rows,
) -> np.ndarray:
    """Return up to `rank` leading right singular vectors as columns, for any number of input rows.

    `matrix` must match `SPARSE_ROWS_SCHEMA` or be readable by `rows_of`. Rows stay on the executors
    and are scanned once per power iteration: the Nystrom variant needs no final pass. The driver
    only holds matrices with `width` rows and slightly more than `rank` columns.
    """
    if not width:
        return np.zeros((0, 0), np.float32)
    shape = (width, min(width, rank + _OVERSAMPLING))
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(shape, np.float32)
    ).Q
    for _ in range(max(power_steps, 1)):
        product = _gram_product(matrix, rows_of, basis)
        core = (basis.T @ product).astype(np.float64)
        basis, r_factor = np.linalg.qr(product)
    # The sums are single precision, so singular values below this cutoff are rounding error.
    core_pinv = np.linalg.pinv(core + core.T, 1e-6, hermitian=True)
    rotation = np.linalg.eigh(r_factor @ core_pinv @ r_factor.T).eigenvectors.astype(
        np.float32
    )
    return basis @ rotation[:, ::-1][:, :rank]
