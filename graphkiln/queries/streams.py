"""Queries that run the streaming jobs over a replay of the archived feeds.

Input files arrive in several batches. After each batch the job starts, processes all available data and stops, so
every batch after the first also resumes from the checkpoint. Keyed tables are compacted on the last batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphkiln.operators.graph import EDGE_IDENTITY
from graphkiln.queries import tables
from graphkiln.queries.results import SIMPLE_EDGE_COLUMNS, QueryRun, as_hex
from graphkiln.queries.tables import UNSHARDED_LAYOUT
from graphkiln.sources.replay import StreamReplay
from graphkiln.streaming import dangling, exports, latest_edges, traffic
from graphkiln.streaming.runner import (
    read_edge_change_stream,
    read_line_stream,
    read_vertex_change_stream,
)

NUM_BATCHES = 3


def stream_load_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load edge list files incrementally as they arrive, and return the final export."""
    run = QueryRun(spark)
    lines = tables.read(spark, data_dir, "edge_lines")
    replay = StreamReplay(
        lines, ["file_name", "line_no"], NUM_BATCHES, run, "lines", as_text=True
    )
    job_args = (
        read_line_stream(spark, replay.inbox),
        run.output,
        run.checkpoint,
        UNSHARDED_LAYOUT,
    )
    _run_replays(
        lambda: exports.stream_load_edge_files(*job_args, rejects=run.rejects), replay
    )
    return run.edges().select(*SIMPLE_EDGE_COLUMNS)


def stream_latest_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edge change feed, and return the latest version of each edge in both directions."""
    run = QueryRun(spark)
    replay = _create_feed_replay(spark, data_dir, "edge_changes", run)
    job_args = (
        read_edge_change_stream(spark, replay.inbox),
        run.output,
        run.checkpoint,
        UNSHARDED_LAYOUT,
    )
    _run_replays(
        lambda: latest_edges.stream_latest_edges(
            *job_args, rejects=run.rejects, compact_every=NUM_BATCHES
        ),
        replay,
    )
    edges = latest_edges.read_latest_edges(spark, run.output)
    return edges.select(*EDGE_IDENTITY, "part", "version", "change_id", "props.*")


def stream_daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vertex and edge change feeds into one export per arrival day, and summarise the output files."""
    run = QueryRun(spark)
    replays, inputs = _create_vertex_and_edge_replays(spark, data_dir, run)
    job_args = (*inputs, run.output, run.checkpoint, UNSHARDED_LAYOUT)
    _run_replays(
        lambda: exports.stream_daily_exports(*job_args, rejects=run.rejects), *replays
    )
    summary = exports.daily_export_summary(spark, run.output)
    arrival_day = F.col("arrival_day").cast("string")
    return summary.select(
        arrival_day,
        "part",
        "vertex_records",
        "edge_records",
        as_hex("first_key"),
        as_hex("last_key"),
    )


def stream_partition_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edge change feed, and return hourly counts of total and late records per partition."""
    run = QueryRun(spark)
    replay = _create_feed_replay(spark, data_dir, "edge_changes", run)
    job_args = (
        read_edge_change_stream(spark, replay.inbox),
        run.output,
        run.checkpoint,
        UNSHARDED_LAYOUT,
    )
    _run_replays(
        lambda: traffic.stream_partition_traffic(*job_args, compact_every=NUM_BATCHES),
        replay,
    )
    return traffic.read_partition_traffic(spark, run.output)


def stream_hold_dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both change feeds, and return each edge change as released (with the time) or held for a missing vertex."""
    run = QueryRun(spark)
    replays, inputs = _create_vertex_and_edge_replays(spark, data_dir, run)
    options = {"rejects": run.rejects, "compact_every": NUM_BATCHES}
    _run_replays(
        lambda: dangling.stream_hold_dangling_edges(
            *inputs, run.output, run.checkpoint, **options
        ),
        *replays,
    )
    return dangling.read_edge_statuses(spark, run.output).select(
        "change_id", "src", "dst", "status", "released_micros"
    )


def _create_feed_replay(
    spark: SparkSession, data_dir: str, table_name: str, run: QueryRun
) -> StreamReplay:
    arrival_order = ["arrived_at", "change_id", "_metadata.row_index"]
    return StreamReplay(
        tables.read(spark, data_dir, table_name),
        arrival_order,
        NUM_BATCHES,
        run,
        table_name,
    )


def _create_vertex_and_edge_replays(
    spark: SparkSession, data_dir: str, run: QueryRun
) -> tuple[list[StreamReplay], list[DataFrame]]:
    """Return the vertex and edge replays, and the job inputs: vertex stream, edge stream and tag schemas."""
    vertex_replay = _create_feed_replay(spark, data_dir, "vertex_changes", run)
    edge_replay = _create_feed_replay(spark, data_dir, "edge_changes", run)
    streams = [
        read_vertex_change_stream(spark, vertex_replay.inbox),
        read_edge_change_stream(spark, edge_replay.inbox),
    ]
    return [vertex_replay, edge_replay], [
        *streams,
        tables.read(spark, data_dir, "tag_schemas"),
    ]


def _run_replays(
    start_job: Callable[[], StreamingQuery], *replays: StreamReplay
) -> None:
    for _ in range(NUM_BATCHES):
        for replay in replays:
            replay.deliver()
        start_job().awaitTermination()
