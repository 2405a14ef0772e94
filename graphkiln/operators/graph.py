"""Map source DataFrames to edge and vertex DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from graphkiln.functions.columns import ColumnLike, as_column, quoted_col, first_match
from graphkiln.functions.dates import UNDATED_VERSION, epoch_seconds, version_at
from graphkiln.functions.hashing import hashed_id
from graphkiln.functions.keys import is_valid_edge_type, is_valid_tag_id
from graphkiln.functions.props import SchemaError, coerce, get_type_family, widen
from graphkiln.operators.checks import (
    INPUT_ROW,
    VALIDATION_COLUMNS,
    input_row,
    with_validation_result,
)
from graphkiln.operators.props import PropSchema, get_column_type

EDGE_IDENTITY = ("src", "edge_type", "edge_rank", "dst")
EDGE_FIELDS = (*EDGE_IDENTITY, "version")
VERTEX_FIELDS = ("vid", "tag_id", "version")


@dataclass(frozen=True, kw_only=True, eq=False)
class _Mapping:
    """Options shared by edge and vertex mappings. A key field may be a column name, a Column or a constant.

    props
        The property columns in order, each with its declared type. If given as a plain list, the columns keep their
        source types, with numbers widened to 64 bits. In that case there are no defaults, and nulls fail validation.
    date_props
        The property columns that hold compact dates, to be stored as epoch seconds.
    version, dated_by
        The record version, or alternatively a column of compact dates to derive it from.
    sequenced_by
        An integer column used for deduplication. Among rows with the same key, the one with the highest value is kept.
    zone
        The time zone of all compact dates.
    natural_keys
        Whether vertices are identified by string or binary natural keys, which are hashed to ids.
    """

    props: PropSchema | Sequence[str] = field(default_factory=dict)
    date_props: Sequence[str] = ()
    version: ColumnLike = UNDATED_VERSION
    dated_by: str | None = None
    sequenced_by: str | None = None
    zone: str = "UTC"
    natural_keys: bool = False


@dataclass(frozen=True, eq=False)
class EdgeMapping(_Mapping):
    """Mapping from a source row to an edge."""

    src: ColumnLike
    dst: ColumnLike
    edge_type: ColumnLike = 1
    edge_rank: ColumnLike = 0

    identity = EDGE_IDENTITY
    id_fields = ("src", "dst")


@dataclass(frozen=True, eq=False)
class VertexMapping(_Mapping):
    """Mapping from a source row to one tag of a vertex."""

    vid: ColumnLike
    tag_id: ColumnLike = 1

    identity = ("vid", "tag_id")
    id_fields = ("vid",)


def to_edges(df: DataFrame, mapping: EdgeMapping) -> DataFrame:
    """Map rows to edges and validate them.

    An invalid row's reason names its first field that is null, out of range or cannot be converted.
    """
    return hash_natural_keys(apply_mapping(df, mapping), mapping)


def to_vertices(df: DataFrame, mapping: VertexMapping) -> DataFrame:
    """Map rows to vertices and validate them.

    An invalid row's reason names its first field that is null, out of range or cannot be converted.
    """
    return hash_natural_keys(apply_mapping(df, mapping), mapping)


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and the reverse edge stored by its destination, with endpoints swapped and type negated."""
    forward = F.struct("src", "edge_type", "dst")
    reverse = F.struct(
        F.col("dst").alias("src"),
        F.negative("edge_type").alias("edge_type"),
        F.col("src").alias("dst"),
    )
    other_cols = [
        name for name in edges.columns if name not in ("src", "edge_type", "dst")
    ]
    return edges.select(F.inline(F.array(forward, reverse)), *other_cols).select(
        *edges.columns
    )


def distinct_vertex_ids(vertices: DataFrame) -> DataFrame:
    """Return the distinct, non-null values of ``vid``."""
    return vertices.select("vid").dropna().distinct()


def with_epoch_seconds(df: DataFrame, date_column: str, zone: str = "UTC") -> DataFrame:
    """Add ``epoch_seconds`` from a column of compact dates. It is null where the date cannot be parsed."""
    return df.withColumn("epoch_seconds", epoch_seconds(date_column, zone))


def with_version(df: DataFrame, date_column: str, zone: str = "UTC") -> DataFrame:
    """Add ``epoch_seconds`` and the newest-first ``version`` from a column of compact dates."""
    return with_epoch_seconds(df, date_column, zone).withColumn(
        "version", version_at("epoch_seconds")
    )


def hash_natural_keys(df: DataFrame, mapping: EdgeMapping | VertexMapping) -> DataFrame:
    """Replace any natural keys in the output of ``apply_mapping`` with hashed vertex ids."""
    return df.withColumns(
        {name: hashed_id(name) for name in mapping.id_fields if mapping.natural_keys}
    )


def apply_mapping(df: DataFrame, mapping: EdgeMapping | VertexMapping) -> DataFrame:
    """Map rows to edges or vertices and validate them, leaving natural keys unhashed.

    The result includes ``sequence`` if the mapping sets ``sequenced_by``.
    """
    source_cols = {name: as_column(getattr(mapping, name)) for name in mapping.identity}
    source_cols["version"] = as_column(mapping.dated_by or mapping.version)
    if mapping.sequenced_by:
        source_cols["sequence"] = as_column(mapping.sequenced_by)
    natural_key_fields = mapping.id_fields if mapping.natural_keys else ()
    text_fields = [*natural_key_fields, *(["version"] if mapping.dated_by else [])]
    for column in df.select(
        *[value.alias(name) for name, value in source_cols.items()]
    ).schema:
        expected = "text" if column.name in text_fields else "integer"
        if get_type_family(column.dataType) != expected:
            raise SchemaError(
                f"{column.name} must be {expected}, not {column.dataType.simpleString()}"
            )

    key_cols = [
        (
            value
            if name in natural_key_fields
            else _cast_key_field(name, value, mapping)
        ).alias(name)
        for name, value in source_cols.items()
    ]
    props = F.struct(
        *[_convert_prop(df, name, mapping).alias(name) for name in mapping.props]
    )
    raw_keys = F.struct(*[value.alias(name) for name, value in source_cols.items()])
    parsed = df.select(
        *key_cols, props.alias("props"), raw_keys.alias("given"), input_row()
    )

    fields_to_check = [
        (name, F.col(name), F.col("given")[name]) for name in source_cols
    ]
    fields_to_check += [
        (name, F.col("props")[name], F.col(INPUT_ROW)[name]) for name in mapping.props
    ]
    reason = first_match((value.isNull(), name) for name, value, _ in fields_to_check)
    detail = first_match(
        (value.isNull(), raw.cast("string")) for _, value, raw in fields_to_check
    )
    return with_validation_result(parsed, reason, detail).select(
        *source_cols, "props", *VALIDATION_COLUMNS
    )


def _cast_key_field(name: str, value: Column, mapping: _Mapping) -> Column:
    """Cast a key field to its storage type, returning null if the value cannot be encoded in the key."""
    if name == "edge_type":
        return F.when(is_valid_edge_type(value), value.try_cast("int"))
    if name == "tag_id":
        return F.when(is_valid_tag_id(value), value.try_cast("int"))
    if name == "version" and mapping.dated_by:
        return version_at(epoch_seconds(value.cast("string"), mapping.zone))
    return value.cast("long")


def _convert_prop(df: DataFrame, name: str, mapping: _Mapping) -> Column:
    raw = quoted_col(name)
    is_declared = isinstance(mapping.props, Mapping)
    if name not in mapping.date_props:
        source_type = get_column_type(df, name)
        return (
            coerce(raw, source_type, mapping.props[name])
            if is_declared
            else widen(raw, source_type)
        )
    seconds = epoch_seconds(raw.cast("string"), mapping.zone)
    if not is_declared:
        return seconds
    return F.when(
        raw.isNull() | seconds.isNotNull(),
        coerce(seconds, LongType(), mapping.props[name]),
    )
