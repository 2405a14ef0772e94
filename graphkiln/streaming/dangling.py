"""Buffer streamed edges until both of their endpoint vertices have arrived.

The job maintains three tables under its output directory:

``known``
    each vertex with the earliest arrival time of its valid changes
``held``
    the edge changes that are still missing an endpoint
``released``
    all other edge changes, with ``released_micros``: the latest arrival time among the edge and its two endpoints

State lives in tables rather than keyed stream state because one missing high-degree vertex could block a large share
of all edges. A held edge is re-evaluated only when one of its endpoints arrives, and ``held`` is rewritten only when
an edge is removed from it.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphkiln.functions.dates import utc_day
from graphkiln.operators.changes import check_edge_changes, check_vertex_changes
from graphkiln.operators.graph import EDGE_FIELDS
from graphkiln.operators.skew import LookupTable, dedup_by_min
from graphkiln.sources.export import is_complete
from graphkiln.storage import Workspace
from graphkiln.streaming.runner import (
    validate_batch,
    multiplex_streams,
    demultiplex_batch,
    start,
)
from graphkiln.streaming.tables import COMPACT_EVERY, PartitionedTable, UpsertTable

_EDGE_COLUMNS = (*EDGE_FIELDS, "props", "arrived_micros")
_HELD_SCHEMA = (
    "change_id long, src long, edge_type int, edge_rank long, dst long, version long, "
    "props struct<name: string, cnt: long>, arrived_micros long"
)
_RELEASED_SCHEMA = f"{_HELD_SCHEMA}, released_micros long, arrival_day date"
_VERTEX_BUCKETS = 16


def stream_hold_dangling_edges(
    vertex_changes: DataFrame,
    edge_changes: DataFrame,
    tag_schemas: DataFrame,
    output: str,
    checkpoint: str,
    *,
    rejects: str | None = None,
    interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Route edge changes to ``<output>/released`` or ``<output>/held``. Held edges never expire.

    Invalid changes go to ``<rejects>/edges`` and ``<rejects>/vertices``, or fail the stream if ``rejects`` is not set.
    """
    known_table, held_table, released_table = _open_state_tables(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        edges = validate_batch(
            check_edge_changes(demultiplex_batch(batch_df, "edge")),
            rejects,
            "edges",
            batch_id,
        )
        checked_vertices = check_vertex_changes(
            demultiplex_batch(batch_df, "vertex"), tag_schemas
        )
        vertices = validate_batch(checked_vertices, rejects, "vertices", batch_id)
        with Workspace(spark) as workspace:
            arrivals = workspace.save(
                _get_earliest_arrivals(
                    vertices.select("vid", F.col("arrived_micros").alias("since"))
                )
            )
            known_table.upsert(arrivals, batch_id, f"{checkpoint}/known", compact_every)
            affected_dfs = _find_affected_edges(
                held_table.read_unchecked(spark),
                released_table.files.read_unchecked(spark),
                arrivals,
                workspace,
            )
            candidates_df = workspace.save(_deduplicate_changes([edges, *affected_dfs]))
            evaluated_df = workspace.save(
                _with_release_time(
                    candidates_df, known_table.files.read(spark), workspace
                )
            )

            # Write released before held: a failure in between can duplicate an edge until the retry, but never lose it.
            is_released = F.col("released_micros").isNotNull()
            is_new_or_earlier = F.isnull("released_before") | (
                F.col("released_micros") < F.col("released_before")
            )
            released_df = evaluated_df.filter(is_released & is_new_or_earlier).drop(
                "released_before", "was_held"
            )
            updates_df = released_df.withColumn(
                "arrival_day", utc_day("arrived_micros")
            )
            released_table.upsert(
                updates_df, batch_id, f"{checkpoint}/released", compact_every
            )
            _update_held_edges(held_table, evaluated_df, batch_id, f"{checkpoint}/held")

    changes = multiplex_streams(vertex=vertex_changes, edge=edge_changes)
    return start(
        changes, process_batch, output, checkpoint, interval=interval, rejects=rejects
    )


def read_edge_statuses(spark: SparkSession, output: str) -> DataFrame:
    """Return all edge changes processed so far, each with a ``status`` of ``released`` or ``held``."""
    _, held_table, released_table = _open_state_tables(output)
    held_df = held_table.read(spark).withColumn("status", F.lit("held"))
    released_df = (
        released_table.read(spark)
        .drop("arrival_day")
        .withColumn("status", F.lit("released"))
    )
    return released_df.unionByName(held_df, allowMissingColumns=True)


def _open_state_tables(
    output: str,
) -> tuple[UpsertTable, PartitionedTable, UpsertTable]:
    known_table = PartitionedTable(
        f"{output}/known", "vid long, since long, bucket int", ["bucket"]
    )
    held_table = PartitionedTable(f"{output}/held", _HELD_SCHEMA, [])
    released_table = PartitionedTable(
        f"{output}/released", _RELEASED_SCHEMA, ["arrival_day"]
    )
    return (
        UpsertTable(known_table, _get_earliest_arrivals),
        held_table,
        UpsertTable(released_table, _earliest_release),
    )


def _get_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    earliest_df = arrivals.groupBy("vid").agg(F.min("since").alias("since"))
    return earliest_df.withColumn(
        "bucket", F.pmod(F.xxhash64("vid"), F.lit(_VERTEX_BUCKETS)).cast("int")
    )


def _find_affected_edges(
    held_df: DataFrame,
    released_df: DataFrame,
    arrivals: DataFrame,
    workspace: Workspace,
) -> list[DataFrame]:
    """Return held edges with an endpoint in ``arrivals``, and released edges whose release time may move earlier.

    An in-order stream has none of the latter, and file statistics let Spark confirm that without reading any rows.
    """
    min_arrival, arrival_count = arrivals.agg(F.min("since"), F.count("*")).first()
    release_time = F.col("released_micros")
    endpoint_arrival = F.least("src_since", "dst_since")
    delayed_df = released_df.filter(
        (release_time > F.lit(min_arrival)) & (release_time > F.col("arrived_micros"))
    )
    arrival_lookup = LookupTable(
        arrivals.select("vid", "since"), row_count=arrival_count, work=workspace
    )
    affected_held_df = arrival_lookup.join_each(held_df, ["src", "dst"], "left").filter(
        endpoint_arrival.isNotNull()
    )
    affected_released_df = arrival_lookup.join_each(
        delayed_df, ["src", "dst"], "left"
    ).filter(endpoint_arrival < release_time)
    return [affected_held_df.withColumn("was_held", F.lit(True)), affected_released_df]


def _deduplicate_changes(dfs: list[DataFrame]) -> DataFrame:
    """Deduplicate new, held and released edge changes, adding ``was_held`` and the nullable ``released_before``."""
    combined_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    prior_state_aggs = F.min("released_micros").alias("released_before"), (
        F.count("was_held") > 0
    ).alias("was_held")
    return combined_df.groupBy("change_id", *_EDGE_COLUMNS).agg(*prior_state_aggs)


def _update_held_edges(
    held_table: PartitionedTable, evaluated_df: DataFrame, batch_id: int, journal: str
) -> None:
    """Delete released edges from the held table and insert dangling edges that are not already in it."""
    spark = evaluated_df.sparkSession
    change_struct = F.struct("change_id", *_EDGE_COLUMNS).alias("change")
    is_released = F.col("released_micros").isNotNull()
    was_held = F.col("was_held")
    existing_df = held_table.read_unchecked(spark).select(change_struct)
    deletes_df = evaluated_df.filter(is_released & was_held).select(change_struct)
    dangling_df = evaluated_df.filter(~is_released & ~was_held).select(change_struct)
    # Semi-join first so that a small batch can be joined without shuffling the held table.
    inserts_df = dangling_df.join(
        existing_df.join(dangling_df, "change", "left_semi"), "change", "left_anti"
    )
    # If a failure left the table partially written, the rewrite restores it from the journal.
    if is_complete(spark, held_table.path) and deletes_df.isEmpty():
        held_table.append(inserts_df.select("change.*"))
    else:
        held_table.rewrite(
            existing_df.join(deletes_df, "change", "left_anti")
            .union(inserts_df)
            .select("change.*"),
            batch_id,
            journal,
        )


def _with_release_time(
    edges: DataFrame, known_vertices: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add ``released_micros``, null if an endpoint is missing. Only the endpoints of these edges are aggregated."""
    max_endpoints = 2 * edges.count()
    endpoint_lookup = LookupTable(
        edges.select(F.explode(F.array("src", "dst")).alias("vid")).distinct(),
        row_count=max_endpoints,
        work=workspace,
    )
    earliest_df = _get_earliest_arrivals(
        endpoint_lookup.join(known_vertices, "vid", "left_semi")
    ).select("vid", "since")
    joined_df = LookupTable(
        earliest_df, row_count=max_endpoints, work=workspace
    ).join_each(edges, ["src", "dst"], "left")
    both_known = F.col("src_since").isNotNull() & F.col("dst_since").isNotNull()
    release_time = F.when(
        both_known, F.greatest("arrived_micros", "src_since", "dst_since")
    )
    return joined_df.select(*edges.columns, release_time.alias("released_micros"))


def _earliest_release(rows: DataFrame) -> DataFrame:
    return dedup_by_min(
        rows, ["change_id", "arrival_day"], ["released_micros", *_EDGE_COLUMNS]
    )
