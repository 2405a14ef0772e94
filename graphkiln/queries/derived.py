"""Queries for derived loads and ID dictionaries: transformed edges, vertex metrics and new vertex IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.operators import ids
from graphkiln.operators.graph import EDGE_FIELDS
from graphkiln.plans import derived
from graphkiln.queries import tables
from graphkiln.queries.results import (
    SIMPLE_EDGE_COLUMNS,
    VERSIONED_EDGE_COLUMNS,
    QueryRun,
)
from graphkiln.queries.tables import SHARDED_LAYOUT, UNSHARDED_LAYOUT

DEGREE_TAG = 20
COMPONENT_TAG = 21
PAGERANK_TAG = 22


def rank_parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid line of the edge lists, ranking parallel edges in input order."""
    run = QueryRun(spark)
    derived.load_ranked_edges(
        tables.read_edge_list_edges(spark, data_dir),
        ["file_name", "line_no"],
        run.output,
        SHARDED_LAYOUT,
    )
    return run.edges().select(*VERSIONED_EDGE_COLUMNS).drop("version")


def sum_parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge lists as a weighted graph, aggregating parallel edges into a line count and summed ``cnt``."""
    run = QueryRun(spark)
    derived.load_weighted_edges(
        tables.read_edge_list_edges(spark, data_dir), run.output, UNSHARDED_LAYOUT
    )
    return run.edges("line_count long, cnt long").select(*SIMPLE_EDGE_COLUMNS)


def cap_supernode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each vertex's 100 most recently changed outgoing edges per type."""
    run = QueryRun(spark)
    derived.load_capped_edges(
        tables.read_valid_edge_changes(spark, data_dir), 100, run.output, SHARDED_LAYOUT
    )
    return run.edges().select(*VERSIONED_EDGE_COLUMNS)


def sample_graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a deterministic 10% sample of the edge feed's vertex pairs for a test store."""
    run = QueryRun(spark)
    derived.load_sampled_edges(
        tables.read_valid_edge_changes(spark, data_dir),
        0.1,
        run.output,
        UNSHARDED_LAYOUT,
    )
    return run.edges().select("key_hex", "part", "pos", *EDGE_FIELDS, "props.*")


def load_degree_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive vertices from the edge lists and load them with their degrees."""
    run = QueryRun(spark)
    derived.load_degree_tags(
        tables.read_edge_list_edges(spark, data_dir),
        DEGREE_TAG,
        run.output,
        UNSHARDED_LAYOUT,
    )
    return _tags(run, "out_degree long, in_degree long, neighbors long")


def load_component_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vertices of the edge lists with their connected component and its size."""
    run = QueryRun(spark)
    derived.load_component_tags(
        tables.read_edge_list_edges(spark, data_dir),
        COMPONENT_TAG,
        run.output,
        UNSHARDED_LAYOUT,
    )
    return _tags(run, "component long, component_size long")


def load_pagerank_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vertices of the edge lists with their PageRank after 20 iterations."""
    run = QueryRun(spark)
    derived.load_pagerank_tags(
        tables.read_edge_list_edges(spark, data_dir),
        PAGERANK_TAG,
        run.output,
        UNSHARDED_LAYOUT,
    )
    return _tags(run, "score double")


def hash_vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dictionary that maps handles and device keys to hashed IDs, and report hash collisions."""
    return _with_hex_keys(
        ids.hash_vertex_ids(
            _read_natural_keys(spark, data_dir), SHARDED_LAYOUT, QueryRun(spark)
        )
    )


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to handles and device keys, and save the dictionary for later loads."""
    run = QueryRun(spark)
    derived.write_dense_ids(
        _read_natural_keys(spark, data_dir), run.output, SHARDED_LAYOUT
    )
    return _with_hex_keys(spark.read.parquet(run.output))


def extend_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new handles and device keys to an existing dictionary, and return each key's old and current ID."""
    run = QueryRun(spark)
    existing_ids = tables.read(spark, data_dir, "id_dictionary")
    derived.write_dense_ids(
        _read_natural_keys(spark, data_dir),
        run.output,
        SHARDED_LAYOUT,
        known=existing_ids,
    )
    old_ids = existing_ids.withColumnRenamed("vid", "old_vid")
    joined_df = spark.read.parquet(run.output).join(
        old_ids, ["kind", "natural_key"], "left"
    )
    return _with_hex_keys(
        joined_df.select("kind", "natural_key", "old_vid", "vid", "part")
    )


def relabel_for_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign the edge lists' vertex IDs so that neighbors tend to share a partition."""
    run = QueryRun(spark)
    derived.write_local_ids(
        tables.read_edge_list_edges(spark, data_dir), run.output, UNSHARDED_LAYOUT
    )
    return spark.read.parquet(run.output).withColumn(
        "old_part", UNSHARDED_LAYOUT.partition_of("vid")
    )


def _tags(run: QueryRun, props_schema: str) -> DataFrame:
    return run.mixed(props_schema).select("part", "pos", "key_hex", "vid", "props.*")


def _read_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts, logins = (
        tables.read(spark, data_dir, name) for name in ("accounts", "device_logins")
    )
    handle_dfs = [accounts.select("handle"), logins.select("handle")]
    return ids.natural_keys(
        {"account": handle_dfs, "device": [logins.select("device_key")]}
    )


def _with_hex_keys(id_dictionary: DataFrame) -> DataFrame:
    return id_dictionary.withColumn(
        "natural_key", F.hex("natural_key")
    ).withColumnRenamed("natural_key", "natural_hex")
