"""Parse and format numbers.

Spark's casts are more lenient than the store: they trim whitespace around integers and accept ``inf``. Each parser
therefore validates the whole string against a regex first, and returns null if it does not match.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphkiln.functions.columns import ColumnLike, as_column, first_match
from graphkiln.functions.integers import wrap_to_long

_SIGNED_PATTERN = r"\A[+-]?[0-9]+\z"
_UNSIGNED_PATTERN = r"\A0*+[0-9]{19,20}\z"
_DECIMAL_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_HEX_PATTERN = r"0[xX](?:\p{XDigit}++\.?\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?[0-9]++"
_DOUBLE_PATTERN = rf"\A[\x00-\x20]*+[+-]?(?:NaN|Infinity|(?:{_HEX_PATTERN}|{_DECIMAL_PATTERN})[dDfF]?)[\x00-\x20]*+\z"

# Units for human-readable sizes, in increasing powers of 1024.
SIZE_UNITS = ("B", "kB", "MB", "GB", "TB", "PB", "EB")


def parse_id(text: ColumnLike) -> Column:
    """Parse a vertex id: an optional sign followed by ASCII digits, within the signed 64-bit range."""
    text = as_column(text)
    return F.when(text.rlike(_SIGNED_PATTERN), text.try_cast("long"))


def parse_integer(text: ColumnLike) -> Column:
    """Parse an integer property like an id, but wrap unsigned values up to 2^64 - 1 and treat an empty string as 0."""
    text = as_column(text)
    decimal_value = text.try_cast("decimal(20,0)")
    fits_unsigned = text.rlike(_UNSIGNED_PATTERN) & (
        decimal_value < F.lit(Decimal(2**64))
    )
    return F.coalesce(
        parse_id(text),
        F.when(text == "", 0).when(fits_unsigned, wrap_to_long(decimal_value)),
    )


def parse_double(text: ColumnLike) -> Column:
    """Parse a double property: a Java floating-point literal, ``NaN`` or ``Infinity``. An empty string is 0."""
    text = as_column(text)
    return F.when(text == "", 0.0).when(
        text.rlike(_DOUBLE_PATTERN), text.try_cast("double")
    )


def shortest_text(number: ColumnLike) -> Column:
    """Format a float or double in Java notation, using the fewest digits that round-trip (at least two).

    A cast would depend on the JVM version: before Java 19, 2e23 is formatted as ``1.9999999999999998E23``.
    Jackson's formatter, which ships with Spark, gives the same output on every JVM.
    """
    formatter_class = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    number = as_column(number)
    return F.when(
        number.isNotNull(),
        F.reflect(formatter_class, F.lit("toString"), number, F.lit(True)),
    )


def readable_size(byte_count: ColumnLike) -> Column:
    """Format a byte count with three decimal places, such as ``1.500 kB``. Zero or negative counts give ``0 B``."""
    count = as_column(byte_count).cast("long")
    cases = [(count <= 0, F.lit("0 B"))]
    for power, unit in reversed(list(enumerate(SIZE_UNITS))):
        scaled = (count.cast("decimal(19,0)") / F.lit(Decimal(1024**power))).try_cast(
            "decimal(7,3)"
        )
        cases.append(
            (count >= 1024**power, F.concat(scaled.cast("string"), F.lit(f" {unit}")))
        )
    return first_match(cases)
