"""Ordered validation rules that label a row with its failure reason."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true, or `otherwise` if none match."""
    reasons = [F.when(condition, name) for name, condition in rules.items()]
    return F.coalesce(*reasons, F.lit(otherwise).cast("string"))
