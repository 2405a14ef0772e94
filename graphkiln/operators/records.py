"""Encode edge and vertex DataFrames as binary records, and decode them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphkiln.functions import keys
from graphkiln.functions.columns import ColumnLike
from graphkiln.layout import Layout, LayoutError
from graphkiln.operators.checks import input_row, with_validation_result
from graphkiln.operators.graph import EDGE_FIELDS, VERTEX_FIELDS, with_reverse_edges
from graphkiln.operators.placement import assign_partition, assign_shard
from graphkiln.operators.props import pack_props
from graphkiln.operators.skew import dedup_by_min

PLACED_COLUMNS = ("part", "shard", "key", "value")

_PARTITION_COUNTS_METADATA_KEY = "graphkiln.partitions"


def encode_edge_keys(edges: DataFrame, layout: Layout) -> DataFrame:
    """Add ``part`` and the 40-byte ``key`` to an edge DataFrame."""
    return assign_partition(edges, layout, "src").withColumn(
        "key", keys.encode_edge_key("part", *EDGE_FIELDS)
    )


def encode_vertex_keys(vertices: DataFrame, layout: Layout) -> DataFrame:
    """Add ``part`` and the 24-byte ``key`` to a vertex DataFrame."""
    return assign_partition(vertices, layout, "vid").withColumn(
        "key", keys.encode_vertex_key("part", *VERTEX_FIELDS)
    )


def edge_records(
    edges: DataFrame, layout: Layout, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a forward and a reverse record per edge, with ``part`` and ``shard``. Properties are serialized once."""
    encoded = encode_edge_keys(
        with_reverse_edges(_pack_props_if_present(edges)), layout
    )
    return assign_shard(encoded, layout, "src").select(*PLACED_COLUMNS, *extra_cols)


def vertex_records(
    vertices: DataFrame, layout: Layout, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one record per vertex row, with ``part`` and ``shard``."""
    encoded = encode_vertex_keys(_pack_props_if_present(vertices), layout)
    return assign_shard(encoded, layout, "vid").select(*PLACED_COLUMNS, *extra_cols)


def dedup_keys(
    records: DataFrame, order_by: Sequence[ColumnLike] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by full key, keeping the first record by ``order_by``, then by value bytes. Values are never merged.

    Records that differ in the ``within`` columns belong to different exports and are deduplicated separately.
    """
    other_cols = [
        name for name in records.columns if name not in ("key", "value", *within)
    ]
    return dedup_by_min(records, ["key", *within], ["value", *other_cols], order_by)


def with_partition_counts(records: DataFrame, counts: Iterable[int]) -> DataFrame:
    """Store the partition counts that the keys were encoded for in the ``key`` column's metadata."""
    return records.withMetadata("key", {_PARTITION_COUNTS_METADATA_KEY: sorted(counts)})


def check_keys(records: DataFrame, layout: Layout) -> DataFrame:
    """Validate record keys and add the owner ``vid``. A row's reason says why its key is invalid.

    Raises :class:`LayoutError` if the metadata shows that the keys were encoded for a different partition count.
    """
    if mismatched := set(
        records.schema["key"].metadata.get(_PARTITION_COUNTS_METADATA_KEY, ())
    ) - {layout.partitions}:
        raise LayoutError(
            f"the records were written for {min(mismatched)} partitions, not {layout.partitions}"
        )
    with_owner = records.select("*", input_row(), keys.key_owner("key").alias("vid"))
    return with_validation_result(
        with_owner, keys.key_error_reason("key", "vid", layout), F.hex("key")
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``kind`` (vertex, edge or other, by key length) and the owner ``vid``, which is null for other."""
    owner = F.when(keys.has_valid_key_length("key"), keys.key_owner("key"))
    return records.withColumns({"kind": keys.key_kind("key"), "vid": owner})


def decode_edge_keys(records: DataFrame) -> DataFrame:
    """Decode each key into ``part, src, edge_type, edge_rank, dst, version``. A non-edge key fails the job."""
    fields = {
        "part": keys.key_partition("_key"),
        "src": keys.key_owner("_key"),
        "edge_type": keys.key_type("_key"),
        "edge_rank": keys.key_rank("_key"),
        "dst": keys.key_dst("_key"),
        "version": keys.key_version("_key"),
    }
    return (
        records.withColumn("_key", _require_key_length(keys.EDGE_KEY_BYTES))
        .withColumns(fields)
        .drop("_key")
    )


def decode_vertex_keys(records: DataFrame) -> DataFrame:
    """Decode each key into ``part, vid, tag_id, version``. A non-vertex key fails the job."""
    fields = {
        "part": keys.key_partition("_key"),
        "vid": keys.key_owner("_key"),
        "tag_id": keys.key_tag("_key"),
        "version": keys.key_version("_key"),
    }
    return (
        records.withColumn("_key", _require_key_length(keys.VERTEX_KEY_BYTES))
        .withColumns(fields)
        .drop("_key")
    )


def decode_mixed_keys(records: DataFrame) -> DataFrame:
    """Decode valid vertex and edge keys into ``kind, vid, type_id, edge_rank, dst, version``.

    ``type_id`` is the tag id or the signed edge type. ``edge_rank`` and ``dst`` are null for vertices.
    """
    fields = {
        "type_id": keys.key_type("key"),
        "edge_rank": F.when(keys.is_edge("key"), keys.key_rank("key")),
        "dst": F.when(keys.is_edge("key"), keys.key_dst("key")),
        "version": keys.key_version("key"),
    }
    return classify_records(records).withColumns(fields)


def _pack_props_if_present(df: DataFrame) -> DataFrame:
    return pack_props(df) if "props" in df.columns else df


def _require_key_length(length: int) -> Column:
    message = F.format_string(f"expected a key of {length} bytes, not %s", F.hex("key"))
    return F.when(F.length("key") == length, F.col("key")).otherwise(
        F.raise_error(message)
    )
