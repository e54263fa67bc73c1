"""Helpers for running vectorised kernels over a DataFrame's Arrow batches in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.arrays import Ragged, lengths_to_offsets, is_run_start
from quayside.llm.columns import temp_column_name, sanitize_utf8

# Kernels use dozens of bytes of memory per byte of text, and are fastest if that fits the CPU cache.
SLICE_BYTES = 256 * 1024

Value = TypeVar("Value")
Columns = Mapping[str, Any]


def broadcast_value(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size and return a getter for tasks. Its arrays are read-only."""
    buffers: list[pickle.PickleBuffer] = []
    pickled = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    broadcast = spark.sparkContext.broadcast(
        (pickled, [buffer.raw().tobytes() for buffer in buffers])
    )
    return lambda: pickle.loads(broadcast.value[0], buffers=broadcast.value[1])


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of about `slice_bytes` bytes each, without splitting any text."""
    # Add a fixed overhead per text so that the number of rows per slice is bounded too.
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + 64
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(lengths)[:-1] // slice_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` to about `batch_size` rows, without splitting any key group."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.flatnonzero(is_run_start(batch[key].to_numpy()))[1:]
        start = 0
        for end in group_starts[is_run_start(group_starts // batch_size)].tolist():
            yield pa.concat_batches([*buffered, batch[start:end]])
            buffered, start = [], end
        buffered.append(batch[start:])
    if buffered:
        yield pa.concat_batches(buffered)


def from_list_array(list_array: pa.Array) -> Ragged:
    """Convert a numeric Arrow list array to a ragged array. Null lists become empty rows."""
    lengths = pc.fill_null(pc.list_value_length(list_array), 0).to_numpy()
    return Ragged(list_array.flatten().to_numpy(), lengths_to_offsets(lengths))


def to_list_array(offsets: np.ndarray, values: np.ndarray | Columns) -> pa.Array:
    """Build an Arrow list array of numbers, or of structs if `values` is a mapping of fields."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(rows: Ragged) -> pa.Array:
    """Build an Arrow binary array from the bytes of each row."""
    buffers = [None, pa.py_buffer(rows.offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)


def batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function, usable in tasks, that casts named arrays to a batch with a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda arrays: pa.record_batch(
        {n: arrays[n] for n in arrow_schema.names}
    ).cast(arrow_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition and cast the output to `schema`."""
    build_batch = batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_slices(
    df: DataFrame, column: str, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Slice batches by the byte size of `column` and apply `kernel` to each slice."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            kernel(batch[chunk])
            for batch in batches
            for chunk in iter_slices(batch[column])
        )

    return map_batches(df, process_partition, schema)


def with_kernel_columns(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to the text in `column`.

    The kernel is broadcast along with any model it references. Only the text column is sent to the
    Python workers, and no shuffle is needed.
    """
    build_batch = batch_builder(schema)
    get_kernel = broadcast_value(df.sparkSession, kernel)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        task_kernel = get_kernel()
        batches = [
            build_batch(task_kernel(texts[chunk]))
            for chunk in iter_slices(texts, slice_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return_type = StructType.fromDDL(schema)
    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    result = F.arrow_udf(apply_kernel, return_type).asNondeterministic()(
        sanitize_utf8(column)
    )
    temp_column = temp_column_name(df)
    new_columns = {name: F.col(temp_column)[name] for name in return_type.names}
    return df.withColumn(temp_column, result).withColumns(new_columns).drop(temp_column)
