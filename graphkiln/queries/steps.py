"""Queries that expose the output of individual load steps and their inverses, for tracing a record through a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.functions.dates import version_micros
from graphkiln.functions.keys import is_edge, is_vertex
from graphkiln.operators import graph, placement, records
from graphkiln.operators.checks import accepted
from graphkiln.operators.graph import EDGE_FIELDS, VERTEX_FIELDS
from graphkiln.operators.props import fill_empty_values
from graphkiln.operators.stored import filter_valid_records
from graphkiln.queries import tables
from graphkiln.queries.results import POSITION_COLUMNS, QueryRun, as_hex
from graphkiln.queries.tables import SHARDED_LAYOUT
from graphkiln.sources import edge_list
from graphkiln.sources.export import write_export
from graphkiln.sources.replay import write_lines

_STORED_ROW_COLUMNS = ("load_no", "folder_no", "file_no", "row_no")


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse edge list text files into vertex ids and typed properties, one row per valid line."""
    input_dir = QueryRun(spark).child("lines")
    write_lines(tables.read(spark, data_dir, "edge_lines"), input_dir)
    return accepted(edge_list.read_edge_list(spark, input_dir)).select(
        "src", "dst", "props.*"
    )


def to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map line items to order-to-part edges, using the line number as the edge rank."""
    prop_types = {"l_quantity": "double", "l_returnflag": "string"}
    mapping = graph.EdgeMapping(
        "l_orderkey", "l_partkey", 2, "l_linenumber", props=prop_types
    )
    return accepted(
        graph.to_edges(tables.read(spark, data_dir, "lineitem"), mapping)
    ).select(*EDGE_FIELDS, "props.*")


def with_reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward and reverse edge for each valid edge change."""
    return graph.with_reverse_edges(
        tables.read_valid_edge_changes(spark, data_dir)
    ).select("change_id", *EDGE_FIELDS, "props.*")


def assign_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage partition of each account."""
    accounts = tables.read(spark, data_dir, "accounts")
    return placement.assign_partition(accounts, SHARDED_LAYOUT, "account_no").select(
        "account_no", "part"
    )


def assign_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard of the forward record for each valid edge change."""
    edges = tables.read_valid_edge_changes(spark, data_dir)
    return placement.assign_shard(edges, SHARDED_LAYOUT, "src").select(
        "change_id", "src", "shard"
    )


def encode_edge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary key of each valid edge change as hex."""
    encoded = records.encode_edge_keys(
        tables.read_valid_edge_changes(spark, data_dir), SHARDED_LAYOUT
    )
    return encoded.select("change_id", "part", as_hex("key"))


def encode_vertex_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary key of each valid vertex change as hex."""
    encoded = records.encode_vertex_keys(
        tables.read_valid_vertex_changes(spark, data_dir), SHARDED_LAYOUT
    )
    return encoded.select("change_id", "part", as_hex("key"))


def decode_edge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored edge keys into columns."""
    decoded = records.decode_edge_keys(
        tables.read_stored_records(spark, data_dir).filter(is_edge("key"))
    )
    return decoded.select(*_STORED_ROW_COLUMNS, "part", *EDGE_FIELDS)


def decode_vertex_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored vertex keys into columns, and convert each version to epoch microseconds."""
    decoded = records.decode_vertex_keys(
        tables.read_stored_records(spark, data_dir).filter(is_vertex("key"))
    )
    return decoded.select(
        *_STORED_ROW_COLUMNS,
        "part",
        *VERTEX_FIELDS,
        version_micros("version").alias("epoch_micros"),
    )


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pending record as a vertex or an edge, and extract the id of its owning vertex."""
    return records.classify_records(
        tables.read_pending_records(spark, data_dir)
    ).select(as_hex("key"), "kind", "vid")


def dedup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the pending records by key, keeping the minimum value."""
    return records.dedup_keys(
        fill_empty_values(tables.read_pending_records(spark, data_dir))
    ).select(as_hex("key"), as_hex("value"))


def cluster_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the valid, deduplicated pending records by shard, and count records and tasks per shard."""
    clustered = placement.cluster_by_shard(
        _place_pending_records(spark, data_dir), SHARDED_LAYOUT
    )
    by_shard = clustered.withColumn("task", F.spark_partition_id()).groupBy(
        "part", "shard"
    )
    return by_shard.agg(
        F.count("*").alias("records"), F.count_distinct("task").alias("tasks")
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid, deduplicated pending records sorted by key within each shard, and return their positions."""
    run = QueryRun(spark)
    write_export(_place_pending_records(spark, data_dir), run.output, SHARDED_LAYOUT)
    return run.export().select(*POSITION_COLUMNS)


def _place_pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_records = filter_valid_records(
        tables.read_pending_records(spark, data_dir), SHARDED_LAYOUT
    ).select("key", "value")
    return placement.place_by_key(
        records.dedup_keys(fill_empty_values(valid_records)), SHARDED_LAYOUT
    )
