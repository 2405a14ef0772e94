"""Streaming jobs that maintain an incremental export of edge lists and daily exports of the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from graphkiln.functions.dates import utc_day
from graphkiln.functions.integers import descending_sort_key
from graphkiln.functions.values import deserialize_props
from graphkiln.layout import Layout
from graphkiln.operators.changes import check_edge_changes, check_vertex_changes
from graphkiln.operators.records import edge_records, vertex_records
from graphkiln.operators.shaping import dedup_edges
from graphkiln.sources.edge_list import (
    NAME_AND_COUNT_FORMAT,
    LineFormat,
    parse_edge_lines,
)
from graphkiln.sources.export import summarise_files
from graphkiln.streaming.runner import (
    validate_batch,
    multiplex_streams,
    demultiplex_batch,
    start,
)
from graphkiln.streaming.tables import ExportTable, PartitionedTable

_DAILY_SCHEMA = (
    "key binary, value binary, change_id long, arrival_day date, part int, shard int"
)
_DAILY_PARTITION_COLUMNS = ("arrival_day", "part", "shard")


def stream_load_edge_files(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    layout: Layout,
    *,
    line_format: LineFormat = NAME_AND_COUNT_FORMAT,
    rejects: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of edge-list lines into one export that always matches a bulk load of the lines seen so far.

    Malformed lines go to ``<rejects>/lines/batch=N``, or fail the stream if ``rejects`` is not set.
    """
    _require_fixed_shards(layout)
    export_table = ExportTable(
        output,
        "key binary, value binary, part int, shard int",
        ["part", "shard"],
        layout,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        edges = validate_batch(
            parse_edge_lines(batch_df, line_format), rejects, "lines", batch_id
        )
        props_ascending = [deserialize_props("value", edges.schema["props"].dataType)]
        export_table.absorb(
            edge_records(dedup_edges(edges), layout),
            batch_id,
            f"{checkpoint}/log",
            props_ascending,
        )

    return start(
        lines, merge_batch, output, checkpoint, interval=interval, rejects=rejects
    )


def stream_daily_exports(
    vertex_changes: DataFrame,
    edge_changes: DataFrame,
    tag_schemas: DataFrame,
    output: str,
    checkpoint: str,
    layout: Layout,
    *,
    rejects: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain an export at ``<output>/arrival_day=yyyy-MM-dd`` for each UTC day on which changes arrived.

    Each day is deduplicated by key, keeping the highest ``change_id`` and its properties. Invalid changes go to
    ``<rejects>/edges`` and ``<rejects>/vertices``, or fail the stream if ``rejects`` is not set.
    """
    _require_fixed_shards(layout)
    change_id_descending = [descending_sort_key("change_id")]
    daily_table = ExportTable(output, _DAILY_SCHEMA, _DAILY_PARTITION_COLUMNS, layout)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        def validate_and_add_day(checked_df: DataFrame, feed_name: str) -> DataFrame:
            return validate_batch(checked_df, rejects, feed_name, batch_id).withColumn(
                "arrival_day", utc_day("arrived_micros")
            )

        edges = validate_and_add_day(
            check_edge_changes(demultiplex_batch(batch_df, "edge")), "edges"
        )
        vertices = validate_and_add_day(
            check_vertex_changes(demultiplex_batch(batch_df, "vertex"), tag_schemas),
            "vertices",
        )
        passthrough_cols = ["change_id", "arrival_day"]
        records = edge_records(edges, layout, passthrough_cols).union(
            vertex_records(vertices, layout, passthrough_cols)
        )
        daily_table.absorb(
            records, batch_id, f"{checkpoint}/log", change_id_descending, distinct=False
        )

    changes = multiplex_streams(vertex=vertex_changes, edge=edge_changes)
    return start(
        changes, merge_batch, output, checkpoint, interval=interval, rejects=rejects
    )


def daily_export_summary(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per day and shard of the daily exports, with record counts by kind and the key range."""
    return summarise_files(
        PartitionedTable(output, _DAILY_SCHEMA, _DAILY_PARTITION_COLUMNS).read(spark),
        *_DAILY_PARTITION_COLUMNS,
    )


def _require_fixed_shards(layout: Layout) -> None:
    if layout.file_records is not None:
        raise ValueError(
            "a stream needs shards that stay put between batches; leave file_records unset"
        )
