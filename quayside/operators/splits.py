"""Exact chronological splits."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.ranking import add_global_row_number
from quayside.operators.running import add_exclusive_running_totals
from quayside.operators.weights import WEIGHT_COLUMN, weighted_count


def flag_earliest(
    df: DataFrame,
    date_col: str,
    tie_breakers: Sequence[str],
    fraction: float,
    flag_col: str,
) -> DataFrame:
    """Add a boolean column that is true for the earliest `fraction` of the rows, rounded down.

    Rows are ordered by `date_col`, then by `tie_breakers`, all ascending with nulls last. Daily row
    counts determine the cutoff date. Only that date's rows are sorted; all others are flagged by a
    date comparison. `df` is scanned repeatedly, so pass a materialized table.

    If `WEIGHT_COLUMN` is present, rows count by weight, and a row spanning the cutoff is split in two.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, not {fraction}")
    daily_counts = dict(
        df.groupBy(F.unix_date(date_col)).agg(weighted_count(df)).collect()
    )
    quota = int(sum(daily_counts.values()) * Fraction(str(fraction)))
    for cutoff in sorted(
        daily_counts, key=lambda epoch_day: (epoch_day is None, epoch_day)
    ):
        if quota < daily_counts[cutoff]:
            break
        quota -= daily_counts[cutoff]
    else:
        return df.withColumn(flag_col, F.lit(True))

    cutoff_date = F.date_from_unix_date(F.lit(cutoff).cast("int"))
    on_cutoff = F.col(date_col).eqNullSafe(cutoff_date)
    before_cutoff = F.col(date_col).isNotNull() & (
        cutoff_date.isNull() | (F.col(date_col) < cutoff_date)
    )
    order_by = [F.asc_nulls_last(name) for name in (date_col, *tie_breakers)]
    cutoff_rows = _flag_within_quota(
        add_global_row_number(df.where(on_cutoff), order_by, "_number"),
        date_col,
        quota,
        flag_col,
    )
    return (
        df.where(~on_cutoff)
        .withColumn(flag_col, before_cutoff)
        .unionByName(cutoff_rows)
    )


def _flag_within_quota(
    numbered: DataFrame, date_col: str, quota: int, flag_col: str
) -> DataFrame:
    """Flag the first `quota` of one day's numbered rows."""
    if WEIGHT_COLUMN not in numbered.columns:
        return numbered.withColumn(flag_col, F.col("_number") <= quota).drop("_number")
    block = F.shiftright("_number", 16)
    cumulative = add_exclusive_running_totals(
        numbered, [date_col], "_number", block, {"_before": WEIGHT_COLUMN}
    )
    flagged_weight = F.least(
        F.col(WEIGHT_COLUMN), F.greatest(quota - F.col("_before"), F.lit(0))
    )
    return (
        cumulative.withColumn(flag_col, F.explode(F.lit([True, False])))
        .withColumn(
            WEIGHT_COLUMN,
            F.when(F.col(flag_col), flagged_weight).otherwise(
                F.col(WEIGHT_COLUMN) - flagged_weight
            ),
        )
        .where(F.col(WEIGHT_COLUMN) > 0)
        .drop("_number", "_before")
    )
