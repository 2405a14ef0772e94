"""Jobs that write derived data: transformed edges, vertex metric tags and ID mapping tables.

Edge inputs must contain only valid rows, such as the result of ``accepted(read_edge_list(...))``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphkiln.functions.dates import UNDATED_VERSION
from graphkiln.functions.keys import MAX_TYPE_ID
from graphkiln.layout import Layout
from graphkiln.operators import analytics, ids, locality, shaping
from graphkiln.operators.changes import deduplicate_edge_changes, latest_edges
from graphkiln.plans.job import ExportJob
from graphkiln.sources.outputs import resolve_table_save_mode, write_table
from graphkiln.storage import Workspace


def load_ranked_edges(
    edges: DataFrame,
    input_order: Sequence[str],
    output: str,
    layout: Layout,
    *,
    replace: bool = False,
) -> None:
    """Load each row as a separate edge, ranking parallel edges by ``input_order``, which must be a unique key."""
    with ExportJob(edges.sparkSession, output, layout, replace=replace) as job:
        job.finish(
            edges=shaping.rank_parallel_edges(
                job.expect(job.reads(edges)), input_order, job.work
            )
        )


def load_weighted_edges(
    edges: DataFrame,
    output: str,
    layout: Layout,
    *,
    weight: str = "cnt",
    replace: bool = False,
) -> None:
    """Load parallel edges aggregated into one edge with their count and the sum of their ``weight`` property."""
    with ExportJob(edges.sparkSession, output, layout, replace=replace) as job:
        job.finish(edges=shaping.sum_parallel_edges(job.expect(edges), weight))


def load_capped_edges(
    changes: DataFrame,
    limit: int,
    output: str,
    layout: Layout,
    *,
    replace: bool = False,
) -> None:
    """Load each vertex's ``limit`` most recently changed outgoing edges per type, in both directions."""
    with ExportJob(changes.sparkSession, output, layout, replace=replace) as job:
        job.finish(
            edges=shaping.cap_outgoing_edges(latest_edges(job.expect(changes)), limit)
        )


def load_sampled_edges(
    changes: DataFrame,
    fraction: float,
    output: str,
    layout: Layout,
    *,
    seed: int = 0,
    replace: bool = False,
) -> None:
    """Load a deterministic sample of vertex pairs with all their types, ranks and versions, for a test store."""
    with ExportJob(changes.sparkSession, output, layout, replace=replace) as job:
        job.finish(
            edges=deduplicate_edge_changes(
                job.expect(shaping.sample_pairs(changes, fraction, seed))
            )
        )


def load_degree_tags(
    edges: DataFrame, tag_id: int, output: str, layout: Layout, *, replace: bool = False
) -> None:
    """Load each edge endpoint as a vertex with ``out_degree``, ``in_degree`` and ``neighbors``."""
    with _create_tag_export_job(edges, tag_id, output, layout, replace) as job:
        job.finish(
            vertices=_metrics_to_vertices(analytics.vertex_degrees(edges), tag_id)
        )


def load_component_tags(
    edges: DataFrame, tag_id: int, output: str, layout: Layout, *, replace: bool = False
) -> None:
    """Load each edge endpoint as a vertex with its ``component`` and ``component_size``."""
    with _create_tag_export_job(edges, tag_id, output, layout, replace) as job:
        job.finish(
            vertices=_metrics_to_vertices(
                analytics.connected_components(job.reads(edges), job.work), tag_id
            )
        )


def load_pagerank_tags(
    edges: DataFrame,
    tag_id: int,
    output: str,
    layout: Layout,
    *,
    iterations: int = 20,
    replace: bool = False,
) -> None:
    """Load each edge endpoint as a vertex with its PageRank ``score``."""
    with _create_tag_export_job(edges, tag_id, output, layout, replace) as job:
        job.finish(
            vertices=_metrics_to_vertices(
                analytics.pagerank(job.reads(edges), job.work, iterations), tag_id
            )
        )


def write_dense_ids(
    key_references: DataFrame,
    output: str,
    layout: Layout,
    *,
    known: DataFrame | None = None,
    replace: bool = False,
) -> None:
    """Write the ID mapping ``kind, natural_key, vid, part``, extending the existing ``known`` mapping if given."""
    for df in (key_references, key_references if known is None else known):
        resolve_table_save_mode(df, output, replace)
    with Workspace(key_references.sparkSession) as work:
        write_table(
            ids.assign_dense_ids(key_references, layout, work, known),
            output,
            replace=replace,
        )


def write_local_ids(
    edges: DataFrame,
    output: str,
    layout: Layout,
    *,
    tolerance: float = locality.DEFAULT_TOLERANCE,
    replace: bool = False,
) -> None:
    """Write an ID mapping ``vid, new_vid, part`` that co-locates adjacent vertices. Apply it with ``relabel_edges``.

    Iteration continues while a pass makes more than a ``tolerance`` fraction of the edges partition-local.
    """
    resolve_table_save_mode(edges, output, replace)
    with Workspace(edges.sparkSession) as work:
        write_table(
            locality.relabel_for_locality(edges, layout, work, tolerance=tolerance),
            output,
            replace=replace,
        )


def _create_tag_export_job(
    edges: DataFrame, tag_id: int, output: str, layout: Layout, replace: bool
) -> ExportJob:
    if not 0 <= tag_id <= MAX_TYPE_ID:
        raise ValueError(f"tag_id must be between 0 and {MAX_TYPE_ID}, not {tag_id}")
    return ExportJob(edges.sparkSession, output, layout, replace=replace)


def _metrics_to_vertices(metrics: DataFrame, tag_id: int) -> DataFrame:
    props = F.struct(*metrics.drop("vid").columns).alias("props")
    return metrics.select(
        "vid",
        F.lit(tag_id).alias("tag_id"),
        F.lit(UNDATED_VERSION).alias("version"),
        props,
    )
