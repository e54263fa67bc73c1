"""Running totals and exact medians over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions.numbers import zero_if_null


def preceding_rows_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def trailing_days_window(
    keys: Sequence[str], date_col: str, start: int, end: int
) -> WindowSpec:
    """Return a window from `start` to `end` calendar days before the current row's date.

    Use it on one row per key and day, so that the number of days bounds each partition's size.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-start, -end)
    )


def add_exclusive_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    sums: Mapping[str, str],
) -> DataFrame:
    """For each `name: column` in `sums`, add the column's total over the group's preceding rows.

    `df` must be unique on `keys` and `order_col`, and `block` must be non-decreasing in
    `order_col`. Blocks are summed in parallel, each seeded with an offset row holding the totals of
    the preceding blocks, so no window partition holds more than one block of a group.
    """
    with_blocks = df.withColumns({"_block": block, "_is_data": F.lit(True)})
    columns = list(dict.fromkeys(sums.values()))
    block_totals = with_blocks.groupBy(*keys, "_block").agg(
        *(F.sum(c).alias(c) for c in columns)
    )
    block_offsets = block_totals.withColumns(
        {
            c: zero_if_null(F.sum(c).over(preceding_rows_window(keys, "_block")))
            for c in columns
        }
    ).withColumn("_is_data", F.lit(False))
    block_window = preceding_rows_window([*keys, "_block"], "_is_data", order_col)
    return (
        with_blocks.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(column).over(block_window) for name, column in sums.items()}
        )
        .where("_is_data")
        .drop("_block", "_is_data")
    )


def compute_exact_median(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    total_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact median of each group from a frequency table.

    `counts` has one row per group and non-null 32-bit integer in `value_col`. `count_col` holds the
    value's frequency, and `total_col` the number of values in its group.
    """
    # 2^16 blocks of 2^16 values cover all 32-bit integers.
    cumulative = add_exclusive_running_totals(
        counts, keys, value_col, F.shiftright(value_col, 16), {"_before": count_col}
    )
    midpoint = F.col(total_col) / 2
    spans_midpoint = (F.col("_before") <= midpoint) & (
        midpoint <= F.col("_before") + F.col(count_col)
    )
    return (
        cumulative.where(spans_midpoint)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
