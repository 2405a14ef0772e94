"""Bulk loads that build one export from edge lists, tables, change feeds or pre-encoded records.

All loads handle invalid rows the same way. If a ``rejects`` path is given, invalid rows are written there with
their reject reasons, in one directory per input, and the remaining rows are loaded. Otherwise, the first invalid
row fails the job and nothing is published. An interrupted load can be rerun with the same arguments.

Deduplication runs first, on the narrow rows before reverse edges are added, and uses map-side aggregation. This
keeps a hot key with billions of duplicates from overloading one task, and keeps both directions of an edge
consistent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.functions.integers import descending_sort_key
from graphkiln.functions.values import serialize_props
from graphkiln.layout import Layout
from graphkiln.operators.changes import (
    check_edge_changes,
    check_vertex_changes,
    deduplicate_edge_changes,
    deduplicate_vertex_changes,
)
from graphkiln.operators.checks import VALIDATION_COLUMNS, rejected
from graphkiln.operators.graph import (
    EDGE_FIELDS,
    VERTEX_FIELDS,
    EdgeMapping,
    VertexMapping,
    apply_mapping,
    hash_natural_keys,
)
from graphkiln.operators.props import fill_empty_values
from graphkiln.operators.records import dedup_keys
from graphkiln.operators.shaping import dedup_edges
from graphkiln.operators.skew import dedup_by_min
from graphkiln.plans.job import ExportJob
from graphkiln.sources.edge_list import (
    NAME_AND_COUNT_FORMAT,
    LineFormat,
    number_lines,
    parse_edge_lines,
    read_lines_with_positions,
)
from graphkiln.threads import run_concurrently


def bulk_load_edges(
    spark: SparkSession,
    input_path: str | list[str],
    output: str,
    layout: Layout,
    *,
    line_format: LineFormat = NAME_AND_COUNT_FORMAT,
    rejects: str | None = None,
    replace: bool = False,
) -> None:
    """Load edge-list text files, deduplicating each edge by keeping the line with the smallest property values.

    Malformed lines are rejected with their ``file_name`` and ``line_no``.
    """
    with ExportJob(spark, output, layout, rejects, replace) as job:
        checked_df = parse_edge_lines(
            read_lines_with_positions(spark, input_path), line_format
        ).drop("line_text")
        edges = job.admit(
            checked_df,
            "lines",
            bad_rows=lambda df: number_lines(rejected(df), among=df),
        )
        job.finish(edges=dedup_edges(job.expect(edges)))


def bulk_load_tables(
    tables: Mapping[str, tuple[DataFrame, EdgeMapping | VertexMapping]],
    output: str,
    layout: Layout,
    *,
    rejects: str | None = None,
    replace: bool = False,
) -> None:
    """Load named tables, each with its column mapping, as one graph.

    Rows are deduplicated by key. The row with the highest value in its mapping's sequence column is kept, with ties
    broken by the smallest property values.
    """
    if not tables:
        raise ValueError("a load needs at least one input")
    checked_dfs = {
        name: apply_mapping(*table_and_mapping)
        for name, table_and_mapping in tables.items()
    }
    spark = next(iter(checked_dfs.values())).sparkSession
    with ExportJob(spark, output, layout, rejects, replace) as job:
        valid_dfs = run_concurrently(
            spark, *[partial(job.admit, df, name) for name, df in checked_dfs.items()]
        )
        edge_dfs, vertex_dfs = [], []
        for df, (_, mapping) in zip(valid_dfs, tables.values()):
            is_edge = isinstance(mapping, EdgeMapping)
            # A fact table repeats each vertex many times, so deduplicate first to hash each natural key only once.
            unhashed_df = (
                df.distinct()
                if mapping.natural_keys and not is_edge and not mapping.props
                else df
            )
            (edge_dfs if is_edge else vertex_dfs).append(
                job.expect(hash_natural_keys(unhashed_df, mapping))
            )
        job.finish(
            edges=_dedup_and_pack(edge_dfs, EDGE_FIELDS),
            vertices=_dedup_and_pack(vertex_dfs, VERTEX_FIELDS),
        )


def bulk_load_table(
    table: DataFrame,
    mapping: EdgeMapping | VertexMapping,
    output: str,
    layout: Layout,
    *,
    rejects: str | None = None,
    replace: bool = False,
) -> None:
    """Load one table as edges or as vertices."""
    bulk_load_tables(
        {"rows": (table, mapping)}, output, layout, rejects=rejects, replace=replace
    )


def bulk_load_versioned_edges(
    edge_changes: DataFrame,
    output: str,
    layout: Layout,
    *,
    rejects: str | None = None,
    replace: bool = False,
) -> None:
    """Load every version in an edge change feed."""
    with ExportJob(edge_changes.sparkSession, output, layout, rejects, replace) as job:
        job.finish(edges=_prepare_edge_feed(job, edge_changes))


def bulk_load_ranged_edges(
    edge_changes: DataFrame,
    output: str,
    partitions: int,
    file_records: int,
    *,
    rejects: str | None = None,
    replace: bool = False,
) -> None:
    """Load an edge change feed into files of ``file_records`` records with disjoint key ranges.

    This spreads a supernode's edges across multiple files.
    """
    layout = Layout.ranged(partitions, file_records)
    bulk_load_versioned_edges(
        edge_changes, output, layout, rejects=rejects, replace=replace
    )


def bulk_load_vertices(
    vertex_changes: DataFrame,
    tag_schemas: DataFrame,
    output: str,
    layout: Layout,
    *,
    rejects: str | None = None,
    replace: bool = False,
) -> None:
    """Load every version in a vertex change feed, casting raw values according to each tag's schema."""
    with ExportJob(
        vertex_changes.sparkSession, output, layout, rejects, replace
    ) as job:
        job.finish(vertices=_prepare_vertex_feed(job, vertex_changes, tag_schemas))


def bulk_load_graph(
    vertex_changes: DataFrame,
    edge_changes: DataFrame,
    tag_schemas: DataFrame,
    output: str,
    layout: Layout,
    *,
    rejects: str | None = None,
    replace: bool = False,
) -> None:
    """Load the vertex and edge change feeds into one export, co-locating each vertex's tags and edges."""
    spark = edge_changes.sparkSession
    with ExportJob(spark, output, layout, rejects, replace) as job:
        edges, vertices = run_concurrently(
            spark,
            partial(_prepare_edge_feed, job, edge_changes),
            partial(_prepare_vertex_feed, job, vertex_changes, tag_schemas),
        )
        job.finish(edges=edges, vertices=vertices)


def bulk_load_records(
    records: DataFrame,
    output: str,
    layout: Layout,
    *,
    rejects: str | None = None,
    replace: bool = False,
) -> None:
    """Load pre-encoded ``key, value`` rows, rejecting those whose key is invalid for the layout.

    Null values are replaced with the empty value. For duplicate keys, the smallest value is kept.
    """
    with ExportJob(records.sparkSession, output, layout, rejects, replace) as job:
        valid_df = job.admit_records(records, "records").select("key", "value")
        job.write(dedup_keys(fill_empty_values(valid_df)), sized_by=valid_df)


def _prepare_edge_feed(job: ExportJob, changes: DataFrame) -> DataFrame:
    checked_df = check_edge_changes(changes).select(
        *EDGE_FIELDS, "props", "change_id", *VALIDATION_COLUMNS
    )
    return deduplicate_edge_changes(job.expect(job.admit(checked_df, "edges")))


def _prepare_vertex_feed(
    job: ExportJob, changes: DataFrame, tag_schemas: DataFrame
) -> DataFrame:
    checked_df = check_vertex_changes(changes, tag_schemas).select(
        *VERTEX_FIELDS, "value", "change_id", *VALIDATION_COLUMNS
    )
    return deduplicate_vertex_changes(job.expect(job.admit(checked_df, "vertices")))


def _dedup_and_pack(
    dfs: Sequence[DataFrame], key_columns: Sequence[str]
) -> DataFrame | None:
    """Deduplicate DataFrames with any mix of property schemas in one shuffle, then serialize the properties.

    Each schema gets its own column so that properties are still compared as typed values.
    """
    if not dfs:
        return None
    column_by_schema: dict[str, str] = {}
    renamed_dfs = []
    for df in dfs:
        column = column_by_schema.setdefault(
            df.schema["props"].dataType.simpleString(), f"props{len(column_by_schema)}"
        )
        renamed_dfs.append(df.withColumnRenamed("props", column))
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        renamed_dfs,
    )
    sequence_order = (
        [F.isnull("sequence"), descending_sort_key("sequence")]
        if "sequence" in union_df.columns
        else []
    )
    deduped_df = dedup_by_min(
        union_df, key_columns, list(column_by_schema.values()), sequence_order
    )
    return deduped_df.select(
        *key_columns,
        F.coalesce(
            *[serialize_props(column) for column in column_by_schema.values()]
        ).alias("value"),
    )
