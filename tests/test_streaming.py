"""Tests for streaming jobs, covering restarts, mid-batch crashes and out-of-order data."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from graphkiln import IncompleteExportError, Layout, bulk_load_edges, read_export
from graphkiln.operators.changes import EDGE_FEED_SCHEMA, VERTEX_FEED_SCHEMA
from graphkiln.settings import SORT_ROWS_CONF
from graphkiln.streaming import tables
from graphkiln.streaming.dangling import read_edge_statuses, stream_hold_dangling_edges
from graphkiln.streaming.exports import stream_daily_exports, stream_load_edge_files
from graphkiln.streaming.latest_edges import read_latest_edges, stream_latest_edges
from graphkiln.streaming.runner import (
    read_edge_change_stream,
    read_line_stream,
    read_vertex_change_stream,
)
from graphkiln.streaming.tables import PartitionedTable
from graphkiln.streaming.traffic import read_partition_traffic, stream_partition_traffic
from tests import model
from tests.support import (
    executed_plans,
    read_export_files,
    read_export_records,
    find_concatenated_shards,
    collect_rows,
    settings,
)

LAYOUT = Layout(100)
DAY_SECONDS = 86_400


class ChangeFeeds:
    """File-based edge and vertex change streams that tests append to between job runs."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        for name in ("edges", "vertices"):
            (folder / name).mkdir()
        self.edges = read_edge_change_stream(spark, str(folder / "edges"))
        self.vertices = read_vertex_change_stream(spark, str(folder / "vertices"))
        self.tags = spark.createDataFrame(
            [(1, ["int"])], "tag_id long, prop_types array<string>"
        )
        self.checkpoint = str(folder / "checkpoint")

    def edge(self, change_id, src, dst, changed_at="1970", name="", arrived=0):
        self._drop(
            "edges",
            EDGE_FEED_SCHEMA,
            (change_id, src, 1, 0, dst, changed_at, (name, 0)),
            arrived,
        )

    def vertex(self, change_id, vid, value="0", arrived=0):
        self._drop(
            "vertices",
            VERTEX_FEED_SCHEMA,
            (change_id, vid, 1, "1970", [value]),
            arrived,
        )

    def _drop(self, feed_name, schema, fields, arrived):
        row = (*fields, datetime(1970, 1, 1) + timedelta(seconds=arrived))
        self.spark.createDataFrame([row], schema).write.mode("append").parquet(
            str(self.folder / feed_name)
        )


@pytest.fixture
def feeds(spark, tmp_path):
    return ChangeFeeds(spark, tmp_path)


def crash_while_publishing(monkeypatch, run_job, table_name):
    """Run a job and inject a crash after old files are deleted but before new ones exist, or right after an append."""
    original_write = PartitionedTable._write

    def failing_write(table, df, mode, **options):
        if Path(table.path).name != table_name or mode == "append":
            original_write(table, df, mode, **options)
        else:
            for file in Path(table.path).rglob("*.parquet"):
                file.unlink()
        if Path(table.path).name == table_name:
            raise OSError("the process died")

    def failing_publish(df, path, *args, **options):
        for part, shard in df.select("part", "shard").distinct().collect():
            for file in Path(path).glob(f"part={part}/shard={shard}/*.parquet"):
                file.unlink()
        raise OSError("the process died")

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "_write", failing_write)
        patch.setattr(tables, "publish", failing_publish)
        with pytest.raises(StreamingQueryException, match="the process died"):
            run_job()


def test_streaming_load_matches_bulk_load_after_crash_recovery(
    spark, tmp_path, out, monkeypatch
):
    input_dir = tmp_path / "inbox"
    rejects = str(tmp_path / "rejects")
    input_dir.mkdir()

    def run():
        lines = read_line_stream(spark, str(input_dir), max_files=1)
        stream_load_edge_files(
            lines, out, str(tmp_path / "checkpoint"), Layout(4), rejects=rejects
        ).awaitTermination()

    (input_dir / "a.txt").write_text("0,1,m,10\n2,3,m,1\nheader\n")
    (input_dir / "b.txt").write_text("only,bad\n")
    run()
    (input_dir / "c.txt").write_text("0,1,m,9\n2,3,z,0\nheader\n")
    crash_while_publishing(monkeypatch, run, "out")
    with pytest.raises(IncompleteExportError):
        read_export(spark, out)
    run()

    unchanged_files = sorted(Path(out, "part=4").rglob("*.parquet"))
    (input_dir / "d.txt").write_text("4,5,m,1\n")
    run()
    bulk_load_edges(
        spark,
        str(input_dir),
        str(tmp_path / "bulk"),
        Layout(4),
        rejects=str(tmp_path / "bulk-rejects"),
    )
    assert read_export_files(out) == read_export_files(tmp_path / "bulk")
    assert sorted(Path(out, "part=4").rglob("*.parquet")) == unchanged_files
    rejected_rows = spark.read.parquet(f"{rejects}/lines").collect()
    assert sorted(row.line_text for row in rejected_rows) == [
        "header",
        "header",
        "only,bad",
    ]


@pytest.mark.parametrize(("sort_rows", "hubs"), [(10, ["shard=0"]), (10**6, [])])
def test_streamed_supernode_is_sorted_in_chunks_when_batches_skip_shards(
    spark, tmp_path, out, sort_rows, hubs
):
    input_dir, layout = tmp_path / "inbox", Layout(10)
    input_dir.mkdir()
    for name, dst_ids in (("a.txt", range(2, 600, 2)), ("b.txt", range(400, 1000, 2))):
        (input_dir / name).write_text("".join(f"0,{dst},{name},1\n" for dst in dst_ids))
    with settings(spark, {SORT_ROWS_CONF: str(sort_rows)}):
        lines = read_line_stream(spark, str(input_dir), max_files=1)
        stream_load_edge_files(
            lines, out, f"{out}/_checkpoint", layout
        ).awaitTermination()
    bulk_load_edges(spark, str(input_dir), str(tmp_path / "bulk"), layout)
    assert find_concatenated_shards(out) == hubs
    assert sorted(collect_rows(read_export(spark, out))) == sorted(
        collect_rows(read_export(spark, str(tmp_path / "bulk")))
    )


def test_batch_logs_new_records_then_rewrites_each_affected_shard_once(
    spark, tmp_path, out
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("a.txt", "b.txt"):
        (input_dir / name).write_text(f"0,1,{name},1\n")
        with executed_plans(spark) as plans:
            stream_load_edge_files(
                read_line_stream(spark, str(input_dir)), out, f"{out}-state", Layout(4)
            ).awaitTermination()
    log_plan, export_plan = [plan for plan in plans if "InsertInto" in plan]
    assert (
        "Scan parquet" not in log_plan
        and export_plan.count("Exchange") == 1
        and "Aggregate" not in export_plan
    )


@pytest.mark.parametrize(("sort_rows", "hubs"), [(1, ["shard=0"]), (10**6, [])])
def test_daily_export_aggregates_duplicate_keys_only_in_hot_shards(
    spark, feeds, out, sort_rows, hubs
):
    for change_id in (1, 3, 2):
        feeds.edge(change_id, 0, 0, name=f"change {change_id}")
    with settings(spark, {SORT_ROWS_CONF: str(sort_rows)}), executed_plans(
        spark
    ) as plans:
        stream_daily_exports(
            feeds.vertices, feeds.edges, feeds.tags, out, feeds.checkpoint, LAYOUT
        ).awaitTermination()
    day_path = f"{out}/arrival_day=1970-01-01"
    assert (
        list(read_export_records(day_path).values())
        == [b'{"name":"change 3","cnt":0}'] * 2
    )
    assert find_concatenated_shards(day_path) == hubs
    assert sum("SortAggregate" in plan for plan in plans) == len(hubs)


def test_batch_can_rewrite_one_day_fully_and_another_partially(spark, feeds, out):
    def run():
        inputs = (feeds.vertices, feeds.edges, feeds.tags)
        with settings(spark, {SORT_ROWS_CONF: "1"}):
            stream_daily_exports(
                *inputs, out, feeds.checkpoint, Layout(2)
            ).awaitTermination()

    feeds.edge(1, 0, 1, arrived=0)
    feeds.edge(2, 0, 1, arrived=DAY_SECONDS)
    run()
    feeds.edge(3, 0, 2, arrived=0)
    feeds.edge(4, 0, 3, arrived=DAY_SECONDS)
    run()
    daily_exports = [
        read_export_files(f"{out}/arrival_day=1970-01-0{day}") for day in (1, 2)
    ]
    assert [
        [len(files[part_shard]) for part_shard in sorted(files)]
        for files in daily_exports
    ] == [[3, 1], [2, 2]]


def test_new_stream_raises_if_output_folder_is_in_use(spark, feeds, out):
    spark.range(1).write.parquet(out)
    with pytest.raises(FileExistsError):
        stream_latest_edges(feeds.edges, out, feeds.checkpoint, LAYOUT)
    with pytest.raises(FileExistsError):
        stream_latest_edges(
            feeds.edges, f"{out}-new", feeds.checkpoint, LAYOUT, rejects=out
        )


def test_invalid_row_fails_stream_without_rejects_path(feeds, out):
    feeds.edge(1, 1, 2, changed_at="soon")
    with pytest.raises(StreamingQueryException, match=r"bad input row \(date\)"):
        stream_latest_edges(
            feeds.edges, out, feeds.checkpoint, LAYOUT
        ).awaitTermination()


def test_out_of_order_change_does_not_overwrite_newer_change(spark, feeds, out):
    new = (5, "2024", "new")
    old = (9, "1965", "old")
    tie = (6, "202401", "same time")
    for (change_id, changed_at, name), expected_id, stored_count in [
        (new, 5, 2),
        (old, 5, 4),
        (tie, 6, 2),
        (new, 6, 4),
    ]:
        feeds.edge(change_id, 1, 2, changed_at, name)
        stream_latest_edges(
            feeds.edges, out, feeds.checkpoint, LAYOUT, compact_every=3
        ).awaitTermination()
        latest_df = read_latest_edges(spark, out).select(
            "src", "edge_type", "part", "change_id"
        )
        assert sorted(collect_rows(latest_df)) == [
            (1, 1, 2, expected_id),
            (2, -1, 3, expected_id),
        ]
        assert spark.read.parquet(out).count() == stored_count


def test_late_rows_are_merged_into_their_daily_export(spark, feeds, out):
    def run():
        stream_daily_exports(
            feeds.vertices, feeds.edges, feeds.tags, out, feeds.checkpoint, LAYOUT
        ).awaitTermination()

    feeds.vertex(2, 7, "20", arrived=DAY_SECONDS - 1)
    feeds.vertex(3, 7, "30", arrived=DAY_SECONDS)
    run()
    feeds.vertex(1, 7, "10", arrived=0)
    feeds.vertex(4, 7, "40", arrived=DAY_SECONDS)
    run()
    key = model.vertex_key(7, 1, model.version(0))
    assert read_export_records(f"{out}/arrival_day=1970-01-01") == {key: b'{"p1":20}'}
    assert collect_rows(read_export(spark, f"{out}/arrival_day=1970-01-02")) == [
        (8, 7, 0, key, b'{"p1":40}')
    ]


def test_traffic_counts_are_idempotent_across_redeliveries_and_batch_replays(
    spark, feeds, out, tmp_path
):
    def run(checkpoint):
        stream_partition_traffic(
            feeds.edges, out, checkpoint, LAYOUT
        ).awaitTermination()

    feeds.edge(1, 5, 5, "19691231235959", arrived=3599)
    run(feeds.checkpoint)
    feeds.edge(1, 5, 5, "19691231235959", arrived=3599)
    feeds.edge(2, 5, 6, "19691231235959", arrived=3600)
    run(feeds.checkpoint)

    # Omitting the last commit from the checkpoint makes the stream replay a batch whose output was already written.
    def ignore_last_commit(folder, names):
        return {"1", ".1.crc"} if Path(folder).name == "commits" else ()

    run(
        shutil.copytree(
            feeds.checkpoint, str(tmp_path / "before-commit"), ignore=ignore_last_commit
        )
    )
    assert sorted(collect_rows(read_partition_traffic(spark, out))) == [
        (-3600, 6, 3, 1),
        (-3600, 7, 1, 1),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("crashing_table", "compact_every"),
    [("known", 2), ("released", 1), ("released", 9), ("held", 9)],
)
def test_edges_are_held_until_vertices_arrive_despite_crash(
    spark, feeds, out, monkeypatch, crashing_table, compact_every
):
    def run():
        inputs = (feeds.vertices, feeds.edges, feeds.tags)
        stream_hold_dangling_edges(
            *inputs, out, feeds.checkpoint, compact_every=compact_every
        ).awaitTermination()
        return sorted(
            collect_rows(
                read_edge_statuses(spark, out).select(
                    "change_id", "status", "released_micros"
                )
            )
        )

    feeds.edge(1, 10, 11, arrived=5)
    feeds.edge(2, 10, 12, arrived=5)
    feeds.vertex(1, 10, arrived=1)
    assert run() == [(1, "held", None), (2, "held", None)]

    feeds.vertex(1, 10, arrived=1)
    feeds.vertex(2, 11, arrived=9)
    crash_while_publishing(monkeypatch, run, crashing_table)
    assert run() == [(1, "released", 9_000_000), (2, "held", None)]

    feeds.vertex(3, 11, arrived=7)
    feeds.edge(2, 10, 12, arrived=5)
    assert run() == [(1, "released", 7_000_000), (2, "held", None)]


def test_late_vertex_appends_only_edges_with_changed_release_time(spark, feeds, out):
    def run_and_collect_released():
        stream_hold_dangling_edges(
            feeds.vertices, feeds.edges, feeds.tags, out, feeds.checkpoint
        ).awaitTermination()
        return sorted(
            collect_rows(
                spark.read.parquet(f"{out}/released").select(
                    "change_id", "released_micros"
                )
            )
        )

    feeds.edge(1, 10, 10, arrived=5)
    feeds.edge(2, 10, 11, arrived=5)
    feeds.vertex(1, 10, arrived=9)
    feeds.vertex(2, 11, arrived=9)
    assert run_and_collect_released() == [(1, 9_000_000), (2, 9_000_000)]
    feeds.vertex(3, 99, arrived=1)
    feeds.vertex(4, 10, arrived=7)
    assert run_and_collect_released() == [
        (1, 7_000_000),
        (1, 9_000_000),
        (2, 9_000_000),
    ]


def test_held_edges_are_not_rewritten_until_one_is_released(
    spark, feeds, out, monkeypatch, either_scale
):
    def run():
        stream_hold_dangling_edges(
            feeds.vertices, feeds.edges, feeds.tags, out, feeds.checkpoint
        ).awaitTermination()
        return sorted(
            row.change_id for row in spark.read.parquet(f"{out}/held").collect()
        )

    feeds.edge(1, 10, 11)
    assert run() == [1]
    initial_files = set(Path(out, "held").glob("*.parquet"))

    feeds.edge(1, 10, 11)
    feeds.edge(2, 12, 13)
    feeds.vertex(1, 12)
    crash_while_publishing(monkeypatch, run, "held")
    assert initial_files <= set(Path(out, "held").glob("*.parquet"))
    assert run() == [1, 2]

    feeds.vertex(2, 13)
    assert run() == [1]
