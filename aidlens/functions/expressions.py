"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = "|"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, falling back to `default`."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_where(condition: Column, count_col: str = "n") -> Column:
    """Sum a count column over the rows matching the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    return F.try_divide(100.0 * as_column(numerator), denominator)


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def make_struct(**fields: Any) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*alias_columns(fields))


def join_sorted(values: Column | str) -> Column:
    """Sort an array and join its elements into a '|'-delimited string."""
    return F.array_join(F.sort_array(values).cast("array<string>"), LIST_SEPARATOR)


def collect_sorted(value: Column | str) -> Column:
    """Aggregate the non-null values of a small group into a sorted array."""
    return F.sort_array(F.collect_list(value))


def collect_map(key: Column | str, value: Column | str) -> Column:
    """Aggregate a small group into a map sorted by key, which serialises as a JSON object."""
    entries = F.collect_list(F.named_struct(F.lit("key"), key, F.lit("value"), value))
    return F.map_from_entries(
        F.array_sort(entries, lambda a, b: flag(a.key > b.key) - flag(a.key < b.key))
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it, but Spark does not
    push those filters below a generator.
    """
    return F.explode(F.array(expr))
