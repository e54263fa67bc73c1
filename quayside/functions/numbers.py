"""Parsing of untrusted numeric strings, and arithmetic helpers that never raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"

_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"^\s*+{_DECIMAL_PATTERN}\s*+\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"^\s*+{_DECIMAL_PATTERN}[eE][+-]?\d++\s*+\z"


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to cents; null if invalid or out of range."""
    # Rescaling text like '1e-999999999' as a decimal would stall the task.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    return (
        F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .when(
            text.rlike(_SCIENTIFIC_NUMBER_PATTERN),
            F.when(is_near_zero, "0").otherwise(text),
        )
        .try_cast(AMOUNT_TYPE)
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal string, truncating it to an int; null if invalid or out of range."""
    integer_part = F.regexp_replace(text, r"^\s*([+-]?)(\d*)\.\d*", r"$1\0$2")
    integer_text = F.when(text.contains("."), integer_part).otherwise(text)
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), integer_text).try_cast("int")


def is_finite(value: Column) -> Column:
    """Check that a double is not null, NaN or infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return zero_if_null(F.try_divide(numerator, denominator))


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute numerically stable log loss from log-odds and a 0/1 label."""
    error_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(error_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(error_margin)))


def probability_bin(probability: Column, num_bins: int) -> Column:
    """Return the zero-based index of a probability's equal-width bin. The last bin includes 1."""
    return F.least(F.floor(probability * num_bins), F.lit(num_bins - 1)).cast("int")
