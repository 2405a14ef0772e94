"""Readers for the source tables (each a ``<name>.parquet`` file or directory) and layouts of the target store.

=================  ==========================================================================================
edge_lines         ``file_name, line_no, line_text``: archived edge lists, ``src,dst,name,cnt``
edge_changes       the edge change feed
vertex_changes     the change feed of tagged vertices, with raw property values
tag_schemas        ``tag_name, tag_id, prop_types``: the declared property types of each tag
accounts           a typed table of vertices, with the natural key ``handle``
device_logins      ``handle, device_key, login_at, channel``: edges whose endpoints are natural keys
stored_records     ``load_no, folder_no, file_no, row_no, rec_key, rec_value``: records from previous exports
pending_records    ``rec_key, rec_value``: records pre-encoded by callers
vertex_requests    ``request_id, purpose, vid``: vertices to look up, erase or extract
id_dictionary      ``vid, kind, natural_key``: the natural key to vertex id mapping from a previous load
=================  ==========================================================================================

The table load jobs also use the TPC-H tables customer, orders, part and lineitem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.layout import Layout
from graphkiln.operators.changes import check_edge_changes, check_vertex_changes
from graphkiln.operators.checks import accepted
from graphkiln.sources.edge_list import parse_edge_lines

SHARDED_LAYOUT = Layout(100, 4)
UNSHARDED_LAYOUT = Layout(100, 1)

_RECORD_COLUMN_RENAMES = {"rec_key": "key", "rec_value": "value"}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_edge_list_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per valid line of the edge lists."""
    return accepted(parse_edge_lines(read(spark, data_dir, "edge_lines")))


def read_valid_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per valid row of the edge change feed."""
    return accepted(check_edge_changes(read(spark, data_dir, "edge_changes")))


def read_valid_vertex_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex, with serialized properties, per valid row of the vertex change feed."""
    changes = read(spark, data_dir, "vertex_changes")
    schemas = read(spark, data_dir, "tag_schemas")
    return accepted(check_vertex_changes(changes, schemas))


def read_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "stored_records").withColumnsRenamed(
        _RECORD_COLUMN_RENAMES
    )


def read_pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "pending_records").withColumnsRenamed(
        _RECORD_COLUMN_RENAMES
    )


def read_vertex_requests(spark: SparkSession, data_dir: str, purpose: str) -> DataFrame:
    return read(spark, data_dir, "vertex_requests").filter(F.col("purpose") == purpose)
