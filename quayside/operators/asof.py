"""Point-in-time joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import to_micros
from quayside.operators.joins import skew_tolerant_join

# A history row is replicated into at most this many time buckets, plus one.
_BUCKETS_PER_TTL = 32


def join_as_of(
    df: DataFrame,
    history_df: DataFrame,
    join_keys: Sequence[str],
    as_of_time: Column,
    history_time: Column,
    max_age: timedelta,
    min_age: timedelta = timedelta(0),
) -> DataFrame:
    """Join each row to its key's latest history row aged `min_age` to `max_age` at `as_of_time`.

    Both bounds are inclusive, and unmatched rows get nulls. `history_df` must have at most one row
    per key and day, so the number of days bounds each partition of the only window used. That
    window assigns each history row a validity interval. Splitting the intervals into time buckets
    allows an equi-join on key and bucket: `df` is never sorted by key, and a hot key is spread
    across its buckets.
    """
    min_age_micros = to_micros(min_age)
    max_age_micros = to_micros(max_age)
    bucket_width = max((max_age_micros - min_age_micros) // _BUCKETS_PER_TTL, 1)

    def to_bucket(micros: Column) -> Column:
        return F.floor(micros / bucket_width)

    history_micros = F.col("_stamp")
    valid_from = F.col("_from")
    valid_to = F.col("_to")
    next_micros = F.lead(history_micros).over(
        Window.partitionBy(*join_keys).orderBy(history_micros)
    )
    intervals_df = (
        history_df.withColumn("_stamp", F.unix_micros(history_time))
        .withColumn("_from", history_micros + min_age_micros)
        .withColumn(
            "_to",
            F.least(history_micros + max_age_micros, next_micros + min_age_micros - 1),
        )
        .withColumn(
            "_slot", F.explode(F.sequence(to_bucket(valid_from), to_bucket(valid_to)))
        )
    )
    as_of_micros = F.unix_micros(as_of_time)
    joined_df = skew_tolerant_join(
        df.withColumns({"_at": as_of_micros, "_slot": to_bucket(as_of_micros)}),
        intervals_df,
        [*join_keys, "_slot"],
        "left",
        where=F.col("_at").between(valid_from, valid_to),
    )
    return joined_df.drop("_at", "_slot", "_stamp", "_from", "_to")
