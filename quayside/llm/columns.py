"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences in a text column with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def word_count(column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(F.col(column).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns)))
