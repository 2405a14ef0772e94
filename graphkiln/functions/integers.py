"""Unsigned, wrapping and byte-order arithmetic on 64-bit integers. All functions are safe under ANSI mode."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphkiln.functions.columns import ColumnLike, as_column

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def divide(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide two integers, truncating towards zero."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def unsigned_mod(value: ColumnLike, modulus: int) -> Column:
    """Return ``value`` modulo ``modulus``, treating ``value`` as an unsigned 64-bit integer."""
    value = as_column(value).cast("long")
    sign_correction = F.when(value < 0, 2**64 % modulus).otherwise(0)
    return F.pmod(value % modulus + sign_correction, F.lit(modulus))


def unsigned_sort_key(value: ColumnLike) -> Column:
    """Return a signed sort key that orders ``value`` as an unsigned integer."""
    return as_column(value).bitwiseXOR(LONG_MIN)


def descending_sort_key(value: ColumnLike) -> Column:
    """Return a sort key that reverses the order of ``value``. Unlike negation, this cannot overflow."""
    return F.bitwise_not(as_column(value))


def wrap_to_long(decimal_value: Column) -> Column:
    """Return the low 64 bits of an integral decimal as a signed long."""
    half_range = F.lit(Decimal(2**63))
    full_range = F.lit(Decimal(2**64))
    return (F.pmod(decimal_value + half_range, full_range) - half_range).cast("long")


def wrapping_sum(value: ColumnLike) -> Column:
    """Aggregate function: sum 64-bit integers, wrapping around on overflow."""
    return wrap_to_long(F.sum(as_column(value).cast("decimal(27,0)")))


def to_big_endian(value: ColumnLike) -> Column:
    """Encode an integer as eight big-endian bytes."""
    return F.lpad(F.unhex(F.hex(as_column(value).cast("long"))), 8, F.lit(b"\x00"))


def to_little_endian(value: ColumnLike, width: int = 8) -> Column:
    """Encode the low ``width`` bytes of an integer in little-endian order."""
    # Swap the bytes with bitwise operations because Spark's reverse() treats binary as UTF-8 text.
    bits = as_column(value).cast("long")
    for shift, mask in ((8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF)):
        shifted_left = F.shiftleft(bits.bitwiseAND(mask), shift)
        bits = shifted_left.bitwiseOR(
            F.shiftrightunsigned(bits, shift).bitwiseAND(mask)
        )
    swapped = to_big_endian(
        F.shiftleft(bits, 32).bitwiseOR(F.shiftrightunsigned(bits, 32))
    )
    return swapped if width == 8 else F.substring(swapped, 1, width)


def read_big_endian(data: Column) -> Column:
    """Decode eight big-endian bytes as a signed integer."""
    return F.conv(F.hex(data), 16, -10).cast("long")


def read_little_endian(data: ColumnLike, offset: int, width: int = 8) -> Column:
    """Decode ``width`` little-endian bytes at a 0-based offset as a signed integer."""
    data = as_column(data)
    value = read_big_endian(
        F.concat(*[F.substring(data, offset + i, 1) for i in range(width, 0, -1)])
    )
    padding_bits = 64 - 8 * width
    return (
        F.shiftright(F.shiftleft(value, padding_bits), padding_bits)
        if padding_bits
        else value
    )
