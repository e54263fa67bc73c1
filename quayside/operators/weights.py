"""Weighted aggregates for tables in which one row may represent several identical rows.

`WEIGHT_COLUMN` holds the frequency weight. In tables without it, each row has a weight of 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import total

WEIGHT_COLUMN = "row_weight"


def get_row_weight(df: DataFrame) -> Column:
    """Return the weight column, or a literal 1 if `df` is unweighted."""
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else F.lit(1)


def weighted_count(df: DataFrame, where: Column | None = None) -> Column:
    """Return the weighted row count aggregate, optionally filtered by `where`."""
    return total(
        get_row_weight(df) if where is None else F.when(where, get_row_weight(df))
    )


def weighted_mean(df: DataFrame, value: Column) -> Column:
    """Return the weighted mean aggregate of the non-null values; null if there are none."""
    return F.try_divide(
        F.sum(get_row_weight(df) * value), weighted_count(df, value.isNotNull())
    )
