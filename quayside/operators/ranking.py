"""Deduplication, top-N selection and row numbering without sorting a whole group in one task."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.sources.scratch import materialize


def sort_key(order_by: Sequence[str], *extra_cols: Column | str) -> Column:
    """Build a struct that sorts by the `order_by` columns, ascending with nulls last."""
    fields = [
        field
        for name in order_by
        for field in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    return F.struct(*fields, *extra_cols)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` ascending with nulls last.

    This uses an aggregation, so each task shuffles one row per key regardless of how many
    duplicates there are. It also supports streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if any("map<" in data_type for _, data_type in df.dtypes):
        # Maps are not orderable, so keep the value columns outside the sort key.
        first_row = F.min_by(F.struct(*value_cols), "_key")
        keyed = df.withColumn("_key", sort_key(order_by))
    else:
        first_row = F.min("_key")
        keyed = df.withColumn(
            "_key", sort_key(order_by, *(c for c in value_cols if c not in order_by))
        )
    columns = [
        name if name in keys else F.col("_first")[name].alias(name)
        for name in df.columns
    ]
    return keyed.groupBy(*keys).agg(first_row.alias("_first")).select(*columns)


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, numbered from 1 in `rank_col`."""
    top_rows = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    # With a single partition, these ids are consecutive and start at 0.
    return top_rows.withColumn(
        rank_col, (F.monotonically_increasing_id() + 1).cast("int")
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Each input partition contributes at most `limit` rows per group. Spark does this automatically
    up to its window group limit threshold; above it, an explicit per-partition pass does the same.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, *keys, F.spark_partition_id())
    return rank_and_limit(df, *keys)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1 by `order_by`, in the bigint column `output_col`.

    Rows are range-partitioned, sorted in parallel and materialized, which pins the sampled range
    bounds. Each partition is then offset by the row count of the preceding partitions.
    """
    partitioned = materialize(
        # Including the source partition id spreads a long run of ties over several ranges.
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        ),
        "ranges",
    )
    # One row per shuffle partition, so small enough to collect and to broadcast.
    stats_df = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    stats = stats_df.toArrow().sort_by("_range")
    offsets = stats["rows"].to_numpy().cumsum() - stats["last_id"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_range": stats["_range"], "_shift": offsets})
    )
    row_number = (F.col("_id") + F.col("_shift")).alias(output_col)
    return partitioned.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, row_number
    )
