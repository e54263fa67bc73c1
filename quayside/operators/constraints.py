"""Relational constraint checks that report violations instead of enforcing them in a database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import flag_matching, stack


@dataclass(frozen=True)
class ColumnRules:
    """Constraints on a single column. Other columns are referenced as `(table, column)`.

    Nulls can only violate `required`. A `unique` value must not repeat or appear in `taken_in`.
    """

    table: str
    column: str
    required: bool = False
    foreign_key: tuple[str, str] | None = None
    unique: bool = False
    taken_in: tuple[str, str] | None = None
    max_length: int | None = None


def find_constraint_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[ColumnRules]
) -> DataFrame:
    """Return one row per table, column, violated rule and invalid value, with its row count."""
    return stack(
        [_find_column_violations(tables, column_rules) for column_rules in rules]
    )


def _find_column_violations(
    tables: Mapping[str, DataFrame], rules: ColumnRules
) -> DataFrame:
    def select_values(table: str, column: str) -> DataFrame:
        return tables[table].select(F.col(column).cast("string").alias("bad_value"))

    # Rules are checked on distinct values, so a table is scanned once per column and never joined.
    values_df = select_values(rules.table, rules.column)
    counts_df = values_df.groupBy("bad_value").agg(F.count("*").alias("row_count"))
    is_not_null = F.col("bad_value").isNotNull()
    violations = {"required": F.lit(rules.required) & ~is_not_null}
    if rules.foreign_key:
        counts_df = flag_matching(
            counts_df, select_values(*rules.foreign_key), "has_parent"
        )
        violations["foreign_key"] = is_not_null & ~F.col("has_parent")
    if rules.unique:
        violations["unique"] = is_not_null & (F.col("row_count") > 1)
        if rules.taken_in:
            counts_df = flag_matching(
                counts_df, select_values(*rules.taken_in), "is_taken"
            )
            violations["unique"] |= F.col("is_taken")
    if rules.max_length is not None:
        violations["too_long"] = F.length("bad_value") > rules.max_length
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return counts_df.select(
        F.lit(rules.table).alias("table_name"),
        F.lit(rules.column).alias("column_name"),
        F.explode(violated_rules).alias("rule_name"),
        "bad_value",
        "row_count",
    )
