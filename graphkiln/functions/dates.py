"""Compact date parsing, and conversion between timestamps and record versions that sort newest first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from graphkiln.functions.columns import ColumnLike, as_column
from graphkiln.functions.integers import LONG_MAX, divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
FIRST_GREGORIAN_YEAR = "1583"
UNDATED_VERSION = 0


def epoch_seconds(date_text: ColumnLike, zone: str = "UTC") -> Column:
    """Parse a 4- to 14-digit prefix of ``yyyyMMddHHmmss`` into epoch seconds. Return null for any other input.

    Missing fields default to their minimum, a single trailing digit is read as the whole field, and out-of-range
    fields roll over: ``20243`` and ``20240230`` are both 1 March 2024. The session time zone is ignored.
    """
    text = as_column(date_text)

    def parse_field(start: int, default: int, width: int = 2) -> Column:
        field_value = F.substring(text, start, width).try_cast("int")
        return F.when(F.octet_length(text) >= start, field_value).otherwise(default)

    year_start = F.make_date(parse_field(1, 1970, width=4), F.lit(1), F.lit(1))
    days = (
        F.unix_date(F.add_months(year_start, parse_field(5, 1) - 1)).cast("long")
        + parse_field(7, 1)
        - 1
    )
    seconds = (
        (days * 24 + parse_field(9, 0)) * 60 + parse_field(11, 0)
    ) * 60 + parse_field(13, 0)
    if zone != "UTC":
        seconds = F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(seconds), zone))
    return F.when(
        text.rlike(r"\A[0-9]{4,14}\z") & (text >= FIRST_GREGORIAN_YEAR), seconds
    )


def epoch_micros(timestamp: ColumnLike, data_type: DataType) -> Column:
    """Convert a timestamp to epoch microseconds. ``timestamp_ntz`` values are interpreted as UTC."""
    timestamp = as_column(timestamp)
    if not isinstance(data_type, TimestampNTZType):
        return F.unix_micros(timestamp)
    elapsed = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(19,6)") * MICROS_PER_SECOND).cast("long")


def utc_day(micros: ColumnLike) -> Column:
    """Convert epoch microseconds to a UTC date."""
    micros = as_column(micros)
    day_start_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(divide(day_start_micros, MICROS_PER_DAY).cast("int"))


def version_at(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a version: 2^63 - 1 minus the epoch microseconds, so newer records sort first."""
    return (as_column(seconds) * MICROS_PER_SECOND).bitwiseXOR(LONG_MAX)


def version_micros(version: ColumnLike) -> Column:
    """Convert a version to epoch microseconds. Return null for an undated record."""
    return F.nullif(as_column(version), F.lit(UNDATED_VERSION)).bitwiseXOR(LONG_MAX)
