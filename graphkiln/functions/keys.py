"""Encode and decode the store's binary keys.

======  ======================================  ======================================
offset  edge key, 40 bytes                      vertex key, 24 bytes
======  ======================================  ======================================
0       int32 ``partition << 8 | 1``            int32 ``partition << 8 | 1``
4       int64 source id                         int64 vertex id
12      int32 edge type, with bit 30 set        int32 tag id, with bit 30 clear
16      int64 rank                              int64 version
24      int64 destination id
32      int64 version
======  ======================================  ======================================

The version is big-endian and all other fields are little-endian. Keys sort as unsigned bytes, so all records of
a vertex (their *owner*) are contiguous, as are all versions of a tag or edge (which share an *identity*).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphkiln.functions.columns import ColumnLike, as_column, first_match
from graphkiln.functions.integers import (
    to_big_endian,
    to_little_endian,
    read_big_endian,
    read_little_endian,
)
from graphkiln.layout import Layout

# Key lengths, flags and field offsets in the store's key format.
VERTEX_KEY_BYTES = 24
EDGE_KEY_BYTES = 40
DATA_RECORD_MARKER = 0x01
EDGE_BIT = 0x40000000
OWNER_AT, TYPE_AT, RANK_AT, DST_AT = 4, 12, 16, 24

MAX_TYPE_ID = EDGE_BIT - 1


def key_header(part: ColumnLike) -> Column:
    """Return the four-byte prefix shared by all keys in a partition."""
    return to_little_endian(
        F.shiftleft(as_column(part), 8).bitwiseOR(DATA_RECORD_MARKER), 4
    )


def encode_edge_key(
    part: ColumnLike,
    src: ColumnLike,
    edge_type: ColumnLike,
    edge_rank: ColumnLike,
    dst: ColumnLike,
    version: ColumnLike,
) -> Column:
    return F.concat(
        key_header(part),
        to_little_endian(src),
        _encode_edge_type(edge_type),
        to_little_endian(edge_rank),
        to_little_endian(dst),
        to_big_endian(version),
    )


def encode_vertex_key(
    part: ColumnLike, vid: ColumnLike, tag_id: ColumnLike, version: ColumnLike
) -> Column:
    tag_field = to_little_endian(as_column(tag_id).bitwiseAND(~EDGE_BIT), 4)
    return F.concat(
        key_header(part), to_little_endian(vid), tag_field, to_big_endian(version)
    )


def is_valid_edge_type(edge_type: ColumnLike) -> Column:
    """Check whether a type is valid for a forward edge. Zero is invalid because it equals its own reverse type."""
    return as_column(edge_type).between(1, MAX_TYPE_ID)


def is_valid_tag_id(tag_id: ColumnLike) -> Column:
    return as_column(tag_id).between(0, MAX_TYPE_ID)


def is_vertex(key: ColumnLike) -> Column:
    return F.length(key) == VERTEX_KEY_BYTES


def is_edge(key: ColumnLike) -> Column:
    return F.length(key) == EDGE_KEY_BYTES


def has_valid_key_length(key: ColumnLike) -> Column:
    return F.length(key).isin(VERTEX_KEY_BYTES, EDGE_KEY_BYTES)


def is_reverse(key: ColumnLike) -> Column:
    """Check whether the type field is negative, which marks a reverse edge (the copy owned by the destination)."""
    return _type_high_byte(key) >= F.lit(b"\x80")


def is_in_partition(key: ColumnLike, part: ColumnLike) -> Column:
    return _slice_key(key, 0, 4) == key_header(part)


def key_kind(key: ColumnLike) -> Column:
    """Classify a key as ``vertex``, ``edge`` or ``other``, based only on its length."""
    return (
        F.when(is_vertex(key), "vertex").when(is_edge(key), "edge").otherwise("other")
    )


def key_partition(key: ColumnLike) -> Column:
    return read_little_endian(key, 1, 3).cast("int")


def key_owner(key: ColumnLike) -> Column:
    return read_little_endian(key, OWNER_AT)


def key_tag(key: ColumnLike) -> Column:
    return read_little_endian(key, TYPE_AT, 4).cast("int")


def key_type(key: ColumnLike) -> Column:
    """Return the signed type of an edge key, or the tag id of a valid vertex key."""
    return key_tag(key).bitwiseAND(F.when(is_reverse(key), -1).otherwise(~EDGE_BIT))


def key_rank(key: ColumnLike) -> Column:
    return read_little_endian(key, RANK_AT)


def key_dst(key: ColumnLike) -> Column:
    return read_little_endian(key, DST_AT)


def key_version(key: ColumnLike) -> Column:
    return read_big_endian(version_bytes(key))


def version_bytes(key: ColumnLike) -> Column:
    """Return the raw version bytes. Among records with the same identity, the latest sorts first."""
    return F.substring(key, -8, 8)


def key_identity(key: ColumnLike) -> Column:
    """Return the key without its version suffix."""
    return F.substring(key, 1, F.length(key) - 8)


def has_type_and_rank(key: ColumnLike, edge_type: int, edge_rank: int) -> Column:
    """Check whether this is an edge key with the given type and rank, without decoding it."""
    expected_bytes = F.concat(_encode_edge_type(edge_type), to_little_endian(edge_rank))
    return is_edge(key) & (_slice_key(key, TYPE_AT, 12) == expected_bytes)


def replace_key_partition(key: ColumnLike, part: ColumnLike) -> Column:
    """Return the key with its partition replaced."""
    return F.concat(key_header(part), _slice_key(key, OWNER_AT, EDGE_KEY_BYTES))


def replace_key_endpoints(
    key: ColumnLike, part: ColumnLike, owner: ColumnLike, dst: ColumnLike
) -> Column:
    """Return the key with its partition, owner and (for edge keys) destination replaced."""
    middle_bytes = _slice_key(key, TYPE_AT, DST_AT - TYPE_AT)
    suffix = F.when(
        is_edge(key), F.concat(to_little_endian(dst), version_bytes(key))
    ).otherwise(F.lit(b""))
    return F.concat(key_header(part), to_little_endian(owner), middle_bytes, suffix)


def key_error_reason(key: ColumnLike, owner: ColumnLike, layout: Layout) -> Column:
    """Return the reason a key is invalid (``length``, ``partition`` or ``type``), or null if it is valid.

    A key is valid if a loader could have produced it for this layout. ``owner`` must be the key's ``key_owner``.
    """
    high_byte = _type_high_byte(key)
    is_tag = high_byte < F.lit(b"\x40")
    has_edge_bit = high_byte.between(F.lit(b"\x40"), F.lit(b"\x7f")) | (
        high_byte >= F.lit(b"\xc0")
    )
    is_reserved = _slice_key(key, TYPE_AT, 4).isin(
        b"\x00\x00\x00\x40", b"\x00\x00\x00\xc0"
    )
    return first_match(
        [
            (~F.coalesce(has_valid_key_length(key), F.lit(False)), "length"),
            (~is_in_partition(key, layout.partition_of(owner)), "partition"),
            (
                F.when(is_vertex(key), ~is_tag).otherwise(~has_edge_bit | is_reserved),
                "type",
            ),
        ]
    )


def _slice_key(key: ColumnLike, offset: int, width: int) -> Column:
    return F.substring(key, offset + 1, width)


def _type_high_byte(key: ColumnLike) -> Column:
    return _slice_key(key, TYPE_AT + 3, 1)


def _encode_edge_type(edge_type: ColumnLike) -> Column:
    return to_little_endian(as_column(edge_type).bitwiseOR(EDGE_BIT), 4)
