"""Queries for property validation, type coercion and date parsing, mainly on the accounts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.functions.values import serialize_props, deserialize_props
from graphkiln.operators import graph, props
from graphkiln.operators.checks import REASON, accepted
from graphkiln.queries import tables
from graphkiln.queries.results import as_hex

PROPOSED_SCHEMAS = (
    (
        ["verified", "login_days", "points", "trust", "balance", "bio", "legacy_code"],
        ["bool", "int", "timestamp", "float", "double", "string", "string"],
    ),
    (["points", "handle"], ["INT", "String"]),
    (["login_days", "trust"], ["int", "double"]),
    (["verified", "tier"], ["bool", "int"]),
    (["verified", "points"], ["bool"]),
)

_INTEGRAL_COLUMNS = ("verified", "tier", "area_code", "login_days", "points")


def validate_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each account against five proposed schemas, without type coercion."""
    results = props.validate_props(
        tables.read(spark, data_dir, "accounts"), *PROPOSED_SCHEMAS
    )
    return results.select("account_no", "declaration", "verdict", "prop_index")


def widen_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize accounts with no null properties without a declared schema, and return the deserialized values."""
    numeric_columns = [*_INTEGRAL_COLUMNS, "trust", "balance"]
    columns = [*numeric_columns, "handle", "legacy_code"]
    widened = accepted(
        props.widen_props(tables.read(spark, data_dir, "accounts"), columns)
    )
    serialized = widened.select(
        "account_no", serialize_props(F.struct(*columns)).alias("value")
    )
    deserialized = serialized.withColumn(
        "props", deserialize_props("value", widened.select(*columns).schema)
    )
    flattened = deserialized.select("account_no", "props.*")
    return flattened.select(
        "account_no",
        *numeric_columns,
        as_hex("handle"),
        F.hex("legacy_code").alias("code_hex"),
    )


def fill_prop_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in five account columns with the defaults for their declared types."""
    prop_types = {
        "verified": "bool",
        "login_days": "int",
        "points": "timestamp",
        "balance": "double",
        "bio": "string",
    }
    filled = props.fill_prop_defaults(
        tables.read(spark, data_dir, "accounts"), prop_types
    )
    return filled.select("account_no", *prop_types)


def coerce_bool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the boolean and integer account columns to ``bool``."""
    return _coerce_account_columns(spark, data_dir, "bool", *_INTEGRAL_COLUMNS).select(
        "account_no", *_INTEGRAL_COLUMNS
    )


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce boolean, integer, string and binary account columns to ``int``."""
    coerced = _coerce_account_columns(
        spark, data_dir, "int", *_INTEGRAL_COLUMNS, "quota_text", "legacy_code"
    )
    return coerced.select(
        "account_no",
        *_INTEGRAL_COLUMNS,
        F.col("quota_text").alias("quota"),
        *_code_and_ok_columns(),
    )


def coerce_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce numeric, string and binary account columns to ``double``."""
    numeric_columns = ("tier", "login_days", "points", "trust", "balance")
    coerced = _coerce_account_columns(
        spark, data_dir, "double", *numeric_columns, "rate_text", "legacy_code"
    )
    return coerced.select(
        "account_no",
        *numeric_columns,
        F.col("rate_text").alias("rate"),
        *_code_and_ok_columns(),
    )


def coerce_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce numeric, string and binary account columns to ``string``."""
    columns = ("tier", "points", "trust", "balance", "bio")
    coerced = _coerce_account_columns(
        spark, data_dir, "string", *columns, "legacy_code"
    )
    return coerced.select(
        "account_no", *columns, F.hex("legacy_code").alias("code_hex")
    )


def pack_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce four properties of each account and return the serialized value as hex."""
    prop_types = {
        "verified": "bool",
        "points": "int",
        "login_days": "string",
        "legacy_code": "string",
    }
    mapping = graph.VertexMapping("account_no", props=prop_types)
    vertices = accepted(
        graph.to_vertices(tables.read(spark, data_dir, "accounts"), mapping)
    )
    return props.pack_props(vertices).select("vid", as_hex("value"))


def fill_empty_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the pending records with the serialized empty property set."""
    return props.fill_empty_values(tables.read_pending_records(spark, data_dir)).select(
        as_hex("key"), as_hex("value")
    )


def with_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the accounts' mixed-precision ``joined_at`` dates to epoch seconds and versions."""
    versioned = graph.with_version(
        tables.read(spark, data_dir, "accounts"), "joined_at"
    )
    return versioned.select("account_no", "epoch_seconds", "version")


def with_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each edge change's version from ``changed_at``. Versions sort newest first."""
    versioned = graph.with_version(
        tables.read(spark, data_dir, "edge_changes"), "changed_at"
    )
    return versioned.select("change_id", "changed_at", "version")


def _coerce_account_columns(
    spark: SparkSession, data_dir: str, target_type: str, *columns: str
) -> DataFrame:
    return props.coerce_props(
        tables.read(spark, data_dir, "accounts"), dict.fromkeys(columns, target_type)
    )


def _code_and_ok_columns() -> list[Column]:
    return [F.col("legacy_code").alias("code"), F.isnull(REASON).alias("ok")]
