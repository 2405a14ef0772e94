"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str | int


def as_column(value: ColumnLike) -> Column:
    """Convert a value to a Column, treating strings as column names and other plain values as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def quoted_col(name: str) -> Column:
    """Reference a top-level column by its exact name, even if the name contains dots."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` as one expression that evaluates ``value`` once, however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression that returns the result of the first true condition, or null if none match."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(None) if case_expr is None else case_expr


def with_pushdown_barrier(value: Column) -> Column:
    """Return the same value, wrapped in a generator to block predicate pushdown.

    Catalyst pushes a filter below the projections it depends on by inlining them, which would repeat expensive
    parsing for every reference. It does not push filters through a generator.
    """
    return F.explode(F.array(value))


def with_bisect_right(
    df: DataFrame,
    output_col: str,
    sorted_array: Column,
    target: Column,
    max_length: int,
) -> DataFrame:
    """Add a column counting the elements <= ``target`` in an ascending array of up to ``max_length`` elements.

    The result is null if the array is null. The binary search is unrolled into projections, which run in generated
    code and never copy the array. Each step references the previous one three times, so a pushed-down filter would
    triple in size at every step. The result is therefore wrapped in a pushdown barrier.
    """
    position = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        candidate = position + (1 << bit)
        df = df.withColumn(
            output_col,
            F.when(
                F.try_element_at(sorted_array, candidate) <= target, candidate
            ).otherwise(position),
        )
    return df.withColumn(
        output_col, with_pushdown_barrier(F.when(sorted_array.isNotNull(), position))
    )
