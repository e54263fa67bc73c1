"""Discretize the feature space into grid cells within which a tree model's output is constant.

A tree only compares features with thresholds, so all rows in a cell have the same outputs. Training
therefore needs only label counts per cell, and scoring only one table lookup per row. The number of
cells depends only on the thresholds, not on the number of rows.
"""

from collections.abc import Callable, Mapping, Sequence
from math import inf, isfinite, nan, prod

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.ml import trees
from quayside.ml.trees import Ensemble, FeatureArrays

CELL_COLUMN = "_cell"
# Maximum size of the broadcast lookup table of model outputs.
MAX_TABLE_BYTES = 4 * 2**20

# Pickle the trees module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)


class BinGrid:
    """Grid of per-feature bins: one below the first edge, one starting at each, one for missing."""

    def __init__(self, edges: Mapping[str, Sequence[float]]):
        # Bucketizer needs at least one inner edge and distinguishes -0.0; adding 0.0 normalizes it.
        self.edges = {
            feature: [float(edge) + 0.0 for edge in values if isfinite(edge)] or [0.0]
            for feature, values in edges.items()
        }
        self.shape = tuple(len(values) + 2 for values in self.edges.values())
        self.size = prod(self.shape)

    def with_cell(self, df: DataFrame) -> DataFrame:
        """Add each row's cell index, using one binary search per feature."""
        input_cols = {
            f"_value_{feature}": F.coalesce(
                F.col(feature).cast("double") + 0.0, F.lit(nan)
            )
            for feature in self.edges
        }
        bin_cols = [f"_bin_{feature}" for feature in self.edges]
        bucketizer = Bucketizer(
            splitsArray=[[-inf, *edges, inf] for edges in self.edges.values()],
            inputCols=list(input_cols),
            outputCols=bin_cols,
            handleInvalid="keep",
        )
        cell_index = F.lit(0)
        for bin_col, num_bins in zip(bin_cols, self.shape):
            cell_index = cell_index * num_bins + F.col(bin_col).cast("bigint")
        binned_df = bucketizer.transform(df.withColumns(input_cols))
        return binned_df.select(*df.columns, cell_index.alias(CELL_COLUMN))

    def points(self) -> FeatureArrays:
        """Return one representative point per cell, ordered by cell index."""
        axes = [[-inf, *edges, nan] for edges in self.edges.values()]
        mesh = np.meshgrid(*axes, indexing="ij")
        return {feature: values.ravel() for feature, values in zip(self.edges, mesh)}


def apply_trees(
    df: DataFrame,
    ensemble: Ensemble,
    predict_fn: Callable[[Ensemble, FeatureArrays], dict[str, np.ndarray]],
    postprocess_fn: Callable[[DataFrame], DataFrame] = lambda outputs_df: outputs_df,
    max_bytes: int = MAX_TABLE_BYTES,
) -> DataFrame:
    """Add the output columns of `predict_fn`, an `Ensemble` method, and apply `postprocess_fn`.

    If the outputs for all cells fit in `max_bytes`, they are precomputed and broadcast, so no row
    leaves the JVM. Larger models fall back to an Arrow UDF that gives the same results.
    """
    features = ensemble.features

    def evaluate(points: FeatureArrays) -> pa.RecordBatch:
        arrays = predict_fn(ensemble, points)
        return pa.record_batch(
            {k: v if v.ndim == 1 else list(v) for k, v in arrays.items()}
        )

    sample_output = evaluate({feature: np.zeros(1) for feature in features})
    grid = BinGrid(ensemble.thresholds())
    if grid.size * sample_output.nbytes <= max_bytes:
        cell_outputs = evaluate(grid.points()).append_column(
            CELL_COLUMN, pa.array(np.arange(grid.size))
        )
        lookup_df = postprocess_fn(
            df.sparkSession.createDataFrame(pa.table(cell_outputs))
        )
        return (
            grid.with_cell(df)
            .join(F.broadcast(lookup_df), CELL_COLUMN, "left")
            .drop(CELL_COLUMN)
        )

    def predict_batch(*columns: pa.Array) -> pa.Array:
        arrays = (column.to_numpy(zero_copy_only=False) for column in columns)
        return evaluate(dict(zip(features, arrays))).to_struct_array()

    predict_udf = F.arrow_udf(predict_batch, from_arrow_schema(sample_output.schema))
    outputs = predict_udf(*(F.col(feature).cast("double") for feature in features))
    return postprocess_fn(
        df.withColumn("_outputs", outputs).select(*df.columns, "_outputs.*")
    )
