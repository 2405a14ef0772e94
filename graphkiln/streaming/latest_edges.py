"""Maintain a bidirectional table of the latest version of each edge from the edge change stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from graphkiln.layout import Layout
from graphkiln.operators.changes import check_edge_changes, latest_edges
from graphkiln.operators.graph import with_reverse_edges
from graphkiln.operators.placement import assign_partition
from graphkiln.streaming.runner import validate_batch, start
from graphkiln.streaming.tables import COMPACT_EVERY, PartitionedTable, UpsertTable

_SCHEMA = (
    "src long, edge_type int, edge_rank long, dst long, version long, change_id long, "
    "props struct<name: string, cnt: long>, part int"
)


def stream_latest_edges(
    edge_changes: DataFrame,
    output: str,
    checkpoint: str,
    layout: Layout,
    *,
    rejects: str | None = None,
    interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Upsert each batch into a table partitioned by ``part``. A late-arriving change never replaces a newer version.

    The table is the only state. Invalid changes go to ``<rejects>/edges``, or fail the stream if ``rejects`` is not set.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_edges(
            validate_batch(check_edge_changes(batch_df), rejects, "edges", batch_id)
        )
        updates_df = assign_partition(with_reverse_edges(latest_df), layout, "src")
        _table(output).upsert(
            updates_df, batch_id, f"{checkpoint}/journal", compact_every
        )

    return start(
        edge_changes,
        upsert_batch,
        output,
        checkpoint,
        interval=interval,
        rejects=rejects,
    )


def read_latest_edges(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest version of each edge in both directions. Filters on ``part`` or ``src`` are pushed down."""
    return _table(output).read(spark)


def _table(output: str) -> UpsertTable:
    return UpsertTable(
        PartitionedTable(output, _SCHEMA, ["part"]),
        partial(latest_edges, within=["part"]),
    )
