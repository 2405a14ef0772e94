"""Change feeds: timestamped edge and vertex changes that may be late, duplicated or malformed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphkiln.functions.columns import first_match
from graphkiln.functions.dates import epoch_micros
from graphkiln.functions.integers import descending_sort_key, unsigned_sort_key
from graphkiln.functions.keys import is_valid_edge_type, is_valid_tag_id
from graphkiln.functions.props import PROP_TYPES
from graphkiln.functions.values import (
    convert_raw_values,
    serialize_props_by_position,
    deserialize_props_as_text,
)
from graphkiln.operators.checks import (
    REASON,
    VALIDATION_COLUMNS,
    input_row,
    with_validation_result,
)
from graphkiln.operators.graph import (
    EDGE_FIELDS,
    EDGE_IDENTITY,
    VERTEX_FIELDS,
    with_version,
)
from graphkiln.operators.skew import LookupTable, dedup_by_min

EDGE_FEED_SCHEMA = (
    "change_id long, src long, edge_type int, edge_rank long, dst long, changed_at string, "
    "props struct<name: string, cnt: long>, arrived_at timestamp_ntz"
)
VERTEX_FEED_SCHEMA = (
    "change_id long, vid long, tag_id long, changed_at string, prop_values array<string>, "
    "arrived_at timestamp_ntz"
)

_ORDERING_COLUMNS = ("change_id", "epoch_seconds", "arrived_micros")


def check_edge_changes(changes: DataFrame) -> DataFrame:
    """Validate edge changes and return checked rows with ``change_id``, ``epoch_seconds`` and ``arrived_micros``.

    Null properties are filled with defaults. The reject reasons are ``null_key``, ``type_range`` and ``date``.
    """
    reason = first_match(
        _key_error_cases(EDGE_IDENTITY, is_valid_edge_type("edge_type"))
    )
    props = F.struct(
        F.coalesce("props.name", F.lit(PROP_TYPES["string"].default)).alias("name"),
        F.coalesce("props.cnt", F.lit(PROP_TYPES["int"].default)).alias("cnt"),
    )
    checked = with_validation_result(
        _with_time_columns(changes), reason, _change_label()
    )
    return checked.select(
        *EDGE_FIELDS, props.alias("props"), *_ORDERING_COLUMNS, *VALIDATION_COLUMNS
    )


def check_vertex_changes(changes: DataFrame, tag_schemas: DataFrame) -> DataFrame:
    """Validate vertex changes, converting raw values according to the tag's schema and serializing them to ``value``.

    The reject reasons are those for edges, followed by ``unknown_tag``, ``arity`` and ``value``. When the reason is
    ``value``, ``bad_prop_no`` is the 1-based position of the first value that fails to convert.
    """
    with_types = _prop_types_lookup(tag_schemas).join(
        _with_time_columns(changes), "tag_id", "left"
    )
    converted = with_types.withColumn(
        "converted", convert_raw_values("prop_values", "prop_types")
    )
    parsed = converted.withColumn(
        "bad_prop_no", F.array_position(F.transform("converted", F.isnull), True)
    )
    error_cases = [
        *_key_error_cases(("vid", "tag_id"), is_valid_tag_id("tag_id")),
        (F.col("prop_types").isNull(), "unknown_tag"),
        (~F.array_size("prop_values").eqNullSafe(F.array_size("prop_types")), "arity"),
        (F.col("bad_prop_no") > 0, "value"),
    ]
    return with_validation_result(
        parsed, first_match(error_cases), _change_label()
    ).select(
        "vid",
        F.col("tag_id").try_cast("int").alias("tag_id"),
        "version",
        serialize_props_by_position("converted", "prop_types").alias("value"),
        *_ORDERING_COLUMNS,
        F.when(F.col(REASON) == "value", F.col("bad_prop_no"))
        .cast("int")
        .alias("bad_prop_no"),
        *VALIDATION_COLUMNS,
    )


def deduplicate_edge_changes(edges: DataFrame) -> DataFrame:
    """Deduplicate valid edge changes by key, keeping the highest ``change_id`` for each edge and timestamp."""
    return dedup_by_min(
        edges, EDGE_FIELDS, ["props"], [descending_sort_key("change_id")]
    )


def deduplicate_vertex_changes(vertices: DataFrame) -> DataFrame:
    """Deduplicate valid vertex changes by key, keeping the highest ``change_id`` for each vertex, tag and timestamp."""
    return dedup_by_min(
        vertices, VERTEX_FIELDS, ["value"], [descending_sort_key("change_id")]
    )


def latest_edges(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid change for each edge, breaking timestamp ties by the highest ``change_id``.

    The columns in ``within``, such as the edge's partition, are kept as additional grouping keys.
    """
    newest_first = [unsigned_sort_key("version"), descending_sort_key("change_id")]
    return dedup_by_min(
        edges,
        [*EDGE_IDENTITY, *within],
        ["version", "change_id", "props"],
        newest_first,
    )


def explode_vertex_props(vertices: DataFrame, tag_schemas: DataFrame) -> DataFrame:
    """Explode serialized vertices into one row per property, with a 1-based ``prop_no`` and a value column per type.

    A vertex without properties produces a single row with ``prop_no`` 0.
    """
    with_types = _prop_types_lookup(tag_schemas).join(vertices, "tag_id", "left")
    exploded = with_types.select(
        "*",
        F.posexplode_outer(deserialize_props_as_text("value")).alias("_index", "_text"),
    )
    type_name = F.get("prop_types", F.col("_index"))

    def cast_if_stored_as(storage_type: str) -> Column:
        type_names = [
            name
            for name, prop_type in PROP_TYPES.items()
            if prop_type.stored_as == storage_type
        ]
        return F.when(type_name.isin(type_names), F.col("_text").cast(storage_type))

    columns = {
        "prop_no": F.coalesce(F.col("_index") + 1, F.lit(0)),
        "long_value": cast_if_stored_as("long"),
        "double_value": cast_if_stored_as("double"),
        "bool_value": cast_if_stored_as("boolean"),
        "string_value": cast_if_stored_as("string"),
    }
    return exploded.withColumns(columns).drop("prop_types", "_index", "_text")


def _prop_types_lookup(tag_schemas: DataFrame) -> LookupTable:
    return LookupTable(tag_schemas.select("tag_id", "prop_types"), "tag_id")


def _with_time_columns(changes: DataFrame) -> DataFrame:
    arrived_micros = epoch_micros("arrived_at", changes.schema["arrived_at"].dataType)
    return with_version(
        changes.select("*", input_row(), arrived_micros.alias("arrived_micros")),
        "changed_at",
    )


def _key_error_cases(
    key_columns: Sequence[str], type_in_range: Column
) -> list[tuple[Column, str]]:
    null_cases = [(F.col(name).isNull(), "null_key") for name in key_columns]
    return [
        *null_cases,
        (~type_in_range, "type_range"),
        (F.col("version").isNull(), "date"),
    ]


def _change_label() -> Column:
    return F.concat(F.lit("change "), F.col("change_id").cast("string"))
