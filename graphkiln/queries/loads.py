"""Queries that bulk load the source tables and read back the resulting exports."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.functions.values import deserialize_props_as_text
from graphkiln.layout import Layout
from graphkiln.operators.changes import explode_vertex_props
from graphkiln.operators.checks import BadRowError, rejected
from graphkiln.operators.graph import (
    EDGE_FIELDS,
    EDGE_IDENTITY,
    EdgeMapping,
    VertexMapping,
)
from graphkiln.operators.props import build_prop_schema
from graphkiln.operators.records import decode_mixed_keys, decode_vertex_keys
from graphkiln.operators.skew import LookupTable
from graphkiln.plans import loads
from graphkiln.queries import tables
from graphkiln.queries.results import (
    POSITION_COLUMNS,
    SIMPLE_EDGE_COLUMNS,
    VERSIONED_EDGE_COLUMNS,
    QueryRun,
)
from graphkiln.queries.tables import SHARDED_LAYOUT, UNSHARDED_LAYOUT
from graphkiln.sources import export
from graphkiln.sources.edge_list import parse_edge_lines
from graphkiln.sources.replay import write_lines


def bulk_load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load edge-list text files into an export with forward and reverse edges, rejecting malformed lines."""
    run = QueryRun(spark)
    input_path = _write_line_files(tables.read(spark, data_dir, "edge_lines"), run)
    loads.bulk_load_edges(
        spark, input_path, run.output, UNSHARDED_LAYOUT, rejects=run.rejects
    )
    return run.edges().select(*SIMPLE_EDGE_COLUMNS)


def bulk_load_edges_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of two fail-fast loads: one of all edge lists, and one of files with no malformed lines."""
    lines = tables.read(spark, data_dir, "edge_lines")
    malformed_files = QueryRun(spark).save(
        rejected(parse_edge_lines(lines)).select("file_name").distinct()
    )
    clean_lines = LookupTable(malformed_files, "file_name").join(
        lines, "file_name", "left_anti"
    )
    return _try_strict_load("all", lines).union(_try_strict_load("clean", clean_lines))


def bulk_load_versioned_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every type, rank and timestamped version in the edge feed, rejecting invalid changes."""
    run = QueryRun(spark)
    changes = tables.read(spark, data_dir, "edge_changes")
    loads.bulk_load_versioned_edges(
        changes, run.output, SHARDED_LAYOUT, rejects=run.rejects
    )
    return run.edges().select(*VERSIONED_EDGE_COLUMNS)


def bulk_load_ranged_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge feed into files with disjoint key ranges, each sized at one record per 200 distinct changes."""
    run = QueryRun(spark)
    changes = tables.read(spark, data_dir, "edge_changes")
    layout = Layout.ranged(
        100, max(1, math.ceil(changes.select("change_id").distinct().count() / 200))
    )
    loads.bulk_load_ranged_edges(
        changes, run.output, layout.partitions, layout.file_records, rejects=run.rejects
    )
    return run.edges().select(
        "part", _file_no_column(layout), "pos", "key_hex", *EDGE_FIELDS, "props.*"
    )


def bulk_load_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vertex feed using each tag's schema, and return one row per property of each record."""
    run = QueryRun(spark)
    changes, schemas = (
        tables.read(spark, data_dir, name) for name in ("vertex_changes", "tag_schemas")
    )
    loads.bulk_load_vertices(
        changes, schemas, run.output, SHARDED_LAYOUT, rejects=run.rejects
    )
    props = explode_vertex_props(decode_vertex_keys(run.export()), schemas)
    value_columns = ["long_value", "double_value", "bool_value", "string_value"]
    return props.select(
        *POSITION_COLUMNS, "vid", "tag_id", "version", "prop_no", *value_columns
    )


def bulk_load_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vertex and edge feeds into one export, co-locating each vertex's tags and edges."""
    run = QueryRun(spark)
    inputs = [
        tables.read(spark, data_dir, name)
        for name in ("vertex_changes", "edge_changes", "tag_schemas")
    ]
    loads.bulk_load_graph(*inputs, run.output, SHARDED_LAYOUT, rejects=run.rejects)
    prop_count = F.array_size(deserialize_props_as_text("value")).alias("prop_count")
    return decode_mixed_keys(run.export()).select(
        *POSITION_COLUMNS, "kind", "vid", "type_id", prop_count
    )


def bulk_load_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts, devices and the logins between them, hashing handles and device keys to IDs."""
    run = QueryRun(spark)
    accounts, logins = (
        tables.read(spark, data_dir, name) for name in ("accounts", "device_logins")
    )
    login_mapping = EdgeMapping(
        "handle",
        "device_key",
        props={"channel": "string"},
        dated_by="login_at",
        natural_keys=True,
    )
    inputs = {
        "accounts": (
            accounts.select("account_no", "handle"),
            VertexMapping("handle", tag_id=1, natural_keys=True),
        ),
        "devices": (logins, VertexMapping("device_key", tag_id=2, natural_keys=True)),
        "logins": (logins, login_mapping),
    }
    loads.bulk_load_tables(inputs, run.output, SHARDED_LAYOUT, rejects=run.rejects)
    return run.mixed("channel string").select(
        *POSITION_COLUMNS, "vid", "type_id", "version", "dst", "props.*"
    )


def bulk_load_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts as vertices with an explicit schema, rejecting rows that fail type conversion."""
    run = QueryRun(spark)
    accounts = tables.read(spark, data_dir, "accounts").withColumnsRenamed(
        {
            "tier": "has_tier",
            "quota_text": "quota",
            "rate_text": "rate",
            "legacy_code": "code",
            "joined_at": "joined",
        }
    )
    props_schema = build_prop_schema(
        [
            "verified",
            "has_tier",
            "points",
            "quota",
            "trust",
            "rate",
            "login_days",
            "code",
            "joined",
        ],
        [
            "bool",
            "bool",
            "int",
            "int",
            "double",
            "double",
            "string",
            "string",
            "timestamp",
        ],
    )
    mapping = VertexMapping(
        "account_no", tag_id=1, props=props_schema, date_props=["joined"]
    )
    loads.bulk_load_table(
        accounts, mapping, run.output, UNSHARDED_LAYOUT, rejects=run.rejects
    )
    vertices = run.mixed(
        "verified boolean, has_tier boolean, points long, quota long, trust double, rate double, "
        "login_days string, code binary, joined long"
    )
    result_df = vertices.select("part", "pos", "key_hex", "vid", "props.*")
    return result_df.withColumn("code", F.hex("code")).withColumnRenamed(
        "code", "code_hex"
    )


def bulk_load_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts and the edge feed using their source column types, rejecting rows with a null property."""
    run = QueryRun(spark)
    account_props = [
        "verified",
        "tier",
        "area_code",
        "login_days",
        "trust",
        "legacy_code",
    ]
    accounts = tables.read(spark, data_dir, "accounts").select(
        "account_no", *account_props
    )
    changes = tables.read(spark, data_dir, "edge_changes").select(
        "change_id", *EDGE_IDENTITY, "changed_at", "props.*"
    )
    edge_mapping = EdgeMapping(
        "src",
        "dst",
        "edge_type",
        "edge_rank",
        props=["name", "cnt"],
        dated_by="changed_at",
        sequenced_by="change_id",
    )
    inputs = {
        "accounts": (accounts, VertexMapping("account_no", props=account_props)),
        "edges": (changes, edge_mapping),
    }
    loads.bulk_load_tables(inputs, run.output, SHARDED_LAYOUT, rejects=run.rejects)
    records = run.mixed(
        "verified boolean, tier long, area_code long, login_days long, trust double, legacy_code binary, "
        "name string, cnt long"
    )
    result_df = records.select(*POSITION_COLUMNS, "kind", "props.*")
    return result_df.withColumn("legacy_code", F.hex("legacy_code")).withColumnRenamed(
        "legacy_code", "code_hex"
    )


def bulk_load_table_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the line items as supplier-to-part edges."""
    run = QueryRun(spark)
    line_items = tables.read(spark, data_dir, "lineitem").select(
        "l_orderkey",
        "l_suppkey",
        "l_partkey",
        F.col("l_returnflag").alias("name"),
        F.col("l_linenumber").alias("cnt"),
    )
    mapping = EdgeMapping(
        "l_suppkey", "l_partkey", props={"name": "string", "cnt": "int"}
    )
    loads.bulk_load_table(
        line_items, mapping, run.output, UNSHARDED_LAYOUT, rejects=run.rejects
    )
    return run.edges().select(*SIMPLE_EDGE_COLUMNS)


def bulk_load_relational_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers, orders and parts as one graph.

    Keys overlap across tables, so each key is prefixed with its table name before hashing.
    """

    def read_with_amount(
        table_name: str, amount_column: str, *key_columns: str
    ) -> DataFrame:
        return tables.read(spark, data_dir, table_name).select(
            *key_columns, F.col(amount_column).alias("amount")
        )

    def prefix_key(table_name: str, key_column: str) -> Column:
        return F.concat(F.lit(f"{table_name}:"), F.col(key_column).cast("string"))

    customers = read_with_amount("customer", "c_acctbal", "c_custkey")
    orders = read_with_amount("orders", "o_totalprice", "o_orderkey", "o_custkey")
    parts = read_with_amount("part", "p_retailprice", "p_partkey")
    line_items = read_with_amount(
        "lineitem", "l_quantity", "l_orderkey", "l_partkey", "l_linenumber"
    )
    options = {"props": {"amount": "double"}, "natural_keys": True}
    placed_mapping = EdgeMapping(
        prefix_key("customer", "o_custkey"),
        prefix_key("orders", "o_orderkey"),
        1,
        **options,
    )
    contains_mapping = EdgeMapping(
        prefix_key("orders", "l_orderkey"),
        prefix_key("part", "l_partkey"),
        2,
        "l_linenumber",
        **options,
    )
    inputs = {
        "customers": (
            customers,
            VertexMapping(prefix_key("customer", "c_custkey"), 1, **options),
        ),
        "orders": (
            orders,
            VertexMapping(prefix_key("orders", "o_orderkey"), 2, **options),
        ),
        "parts": (parts, VertexMapping(prefix_key("part", "p_partkey"), 3, **options)),
        "placed": (orders, placed_mapping),
        "contains": (line_items, contains_mapping),
    }
    run = QueryRun(spark)
    loads.bulk_load_tables(inputs, run.output, SHARDED_LAYOUT, rejects=run.rejects)
    return run.mixed("amount double").select(
        *POSITION_COLUMNS, "vid", "type_id", "props.*"
    )


def write_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pre-encoded records, rejecting invalid keys."""
    return _load_pending(spark, data_dir, SHARDED_LAYOUT).records()


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pre-encoded records and list the files with their record counts and sizes."""
    return export.export_manifest(
        spark, _load_pending(spark, data_dir, SHARDED_LAYOUT).output
    ).drop("file")


def range_split_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pre-encoded records as up to four evenly sized files per partition, with disjoint key ranges."""
    layout = Layout(100, 4, file_records=1)
    records = _load_pending(spark, data_dir, layout).records()
    return records.select(
        "key_hex", "value_hex", "part", _file_no_column(layout), "pos"
    )


def replace_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge lists, overwrite the export using fewer partitions, and list the remaining shards."""
    run = QueryRun(spark)
    input_path = _write_line_files(tables.read(spark, data_dir, "edge_lines"), run)
    loads.bulk_load_edges(
        spark, input_path, run.output, SHARDED_LAYOUT, rejects=run.rejects
    )
    loads.bulk_load_edges(
        spark, input_path, run.output, Layout(64), rejects=run.rejects, replace=True
    )
    return run.shards()


def _file_no_column(layout: Layout) -> Column:
    return (F.col("shard") % layout.sub_partitions).alias("file_no")


def _write_line_files(lines: DataFrame, run: QueryRun) -> str:
    write_lines(lines, run.child("lines"))
    return run.child("lines")


def _load_pending(spark: SparkSession, data_dir: str, layout: Layout) -> QueryRun:
    run = QueryRun(spark)
    loads.bulk_load_records(
        tables.read_pending_records(spark, data_dir),
        run.output,
        layout,
        rejects=run.rejects,
    )
    return run


def _try_strict_load(run_name: str, lines: DataFrame) -> DataFrame:
    spark, error_message = lines.sparkSession, None
    run = QueryRun(spark)
    try:
        loads.bulk_load_edges(
            spark, _write_line_files(lines, run), run.output, UNSHARDED_LAYOUT
        )
    except BadRowError as exc:
        error_message = str(exc)
    record_count = run.export().count() if export.is_complete(spark, run.output) else 0
    return lines.agg(
        F.count_distinct("file_name").alias("files"), F.count("*").alias("lines")
    ).select(
        F.lit(run_name).alias("run"),
        "*",
        F.lit("failed" if error_message else "loaded").alias("outcome"),
        F.lit(record_count).cast("long").alias("records"),
        F.lit(error_message).cast("string").alias("error"),
    )
