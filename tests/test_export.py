"""Tests for writing, overwriting, retrying and reading exports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from graphkiln import (
    BadRowError,
    EdgeMapping,
    IncompleteExportError,
    Layout,
    VertexMapping,
    bulk_load_table,
    export_manifest,
    read_export,
)
from graphkiln.operators.placement import assign_key_ranges, place_by_key
from graphkiln.settings import SORT_ROWS_CONF
from graphkiln.sources import export
from graphkiln.sources.export import prepare_for_write, publish, write_export
from graphkiln.sources.outputs import write_table
from tests import model
from tests.support import (
    MANY_TASKS_SETTINGS,
    executed_plans,
    read_export_files,
    read_export_records,
    find_concatenated_shards,
    collect_rows,
    settings,
)


def make_records_df(spark, vids, partitions):
    rows = [(model.vertex_key(vid, 1, partitions=partitions), b"{}") for vid in vids]
    return spark.createDataFrame(rows, "key binary, value binary")


def test_read_export_returns_partition_shard_and_position(spark, out):
    write_export(make_records_df(spark, range(-300, 300), 3), out, Layout(3, 2))
    files = read_export_files(out)
    expected = [
        (*part_shard, pos, *record)
        for part_shard, records in files.items()
        for pos, record in enumerate(records)
    ]
    assert len(files) == 6 and sorted(collect_rows(read_export(spark, out))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "setting",
    ["spark.sql.optimizer.plannedWrite.enabled", "spark.sql.adaptive.enabled"],
)
@pytest.mark.parametrize("state", ["true", "false"])
def test_single_file_is_sorted_regardless_of_planner_settings(
    spark, out, setting, state
):
    with settings(spark, {setting: state}):
        bulk_load_table(spark.range(-700, 700), VertexMapping("id"), out, Layout(1))
    assert len(read_export_files(out)[1, 0]) == 1400


def test_file_is_sorted_with_constant_vertex_id(spark, out, either_scale):
    bulk_load_table(
        spark.range(1, 2000).toDF("tag"), VertexMapping(5, "tag"), out, Layout(4)
    )
    assert len(read_export_files(out)[2, 1]) == 1999


def test_write_fills_nulls_and_rejects_duplicate_keys_and_missing_value_column(
    spark, tmp_path, out, either_scale
):
    records_df = make_records_df(spark, range(0, 400, 4), 4).withColumn(
        "value", F.lit(None).cast("binary")
    )
    write_export(records_df, out, Layout(4))
    assert set(read_export_records(out).values()) == {b"{}"}
    with pytest.raises((PySparkException, Py4JJavaError), match="is repeated"):
        write_export(
            records_df.union(records_df.limit(1)), str(tmp_path / "repeated"), Layout(4)
        )
    assert not export.is_complete(spark, str(tmp_path / "repeated"))
    with pytest.raises(ValueError, match="need a value"):
        write_export(records_df.drop("value"), str(tmp_path / "bare"), Layout(4))


def test_empty_export_is_valid(spark, out):
    write_export(make_records_df(spark, [], 3), out, Layout(3))
    assert (
        read_export_files(out),
        read_export(spark, out).count(),
        export_manifest(spark, out).count(),
    ) == ({}, 0, 0)


def test_session_settings_do_not_split_files_or_leave_stale_partitions(spark, out):
    write_export(make_records_df(spark, range(50), 5), out, Layout(5, 2))
    conflicting_settings = {
        "spark.sql.files.maxRecordsPerFile": "3",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.maxConcurrentOutputFileWriters": "1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conflicting_settings):
        write_export(make_records_df(spark, range(50), 2), out, Layout(2), replace=True)
    assert {
        part_shard: len(records)
        for part_shard, records in read_export_files(out).items()
    } == {(1, 0): 25, (2, 1): 25}
    assert sorted(entry.name for entry in Path(out).glob("part=*")) == [
        "part=1",
        "part=2",
    ]


def test_partition_mismatch_fails_before_writing(spark, out):
    with pytest.raises(PySparkException, match="does not belong in partition"):
        write_export(make_records_df(spark, [7], 5), out, Layout(3))
    assert not Path(out).exists()


def test_existing_export_is_not_overwritten_by_default(spark, out):
    write_export(make_records_df(spark, [1], 3), out, Layout(3))
    with pytest.raises(FileExistsError):
        write_export(make_records_df(spark, [2], 3), out, Layout(3))
    assert list(read_export_files(out)) == [(2, 1)]


@pytest.mark.parametrize(
    "stranger",
    ["notes.txt", "part=1/part-00000-a.parquet", "part-00000-a.parquet", "day=1/x"],
)
def test_directory_with_unrelated_files_is_not_overwritten(spark, out, stranger):
    unrelated_file = Path(out, stranger)
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="not part of an earlier output"):
        write_export(make_records_df(spark, [1], 3), out, Layout(3), replace=True)
    assert unrelated_file.read_text() == "keep me"


def test_side_output_overwrites_only_previous_side_output(spark, tmp_path):
    side_output_path, export_path, unrelated_path = (
        str(tmp_path / name) for name in ("own", "export", "foreign")
    )
    write_table(spark.range(5), side_output_path)
    write_export(make_records_df(spark, [1], 3), export_path, Layout(3))
    spark.range(5).write.parquet(unrelated_path)

    write_table(spark.range(1), side_output_path, replace=True)
    assert spark.read.parquet(side_output_path).count() == 1
    for path in (export_path, unrelated_path):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), path, replace=True)


def test_bad_row_preserves_existing_export(spark, out):
    bulk_load_table(spark.range(3), VertexMapping("id"), out, Layout(2))
    original_files = read_export_files(out)
    null_id_df = spark.createDataFrame([(5,), (None,)], "id long")
    with pytest.raises(BadRowError):
        bulk_load_table(null_id_df, VertexMapping("id"), out, Layout(2), replace=True)
    assert read_export_files(out) == original_files


def test_load_can_be_retried_after_write_failure(spark, out):
    layout = Layout(20)
    records_df = make_records_df(spark, range(200), 20)
    failing_value = F.when(F.col("part") == 20, F.raise_error("disk full")).otherwise(
        F.col("value")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        publish(
            prepare_for_write(place_by_key(records_df, layout), layout).withColumn(
                "value", failing_value
            ),
            out,
            "append",
        )
    with pytest.raises(IncompleteExportError):
        read_export(spark, out)
    write_export(records_df, out, layout, replace=True)
    assert read_export_records(out) == dict(collect_rows(records_df))


def test_rerun_cleans_up_partial_output_of_killed_load(spark, out):
    # Simulate the partial output of a process killed during its commit.
    for stale_file in (
        "_temporary/0/task_1/part=1/shard=0/part-00000-a.parquet",
        "part=9/shard=8/part-00001-a.parquet",
    ):
        Path(out, stale_file).parent.mkdir(parents=True)
        Path(out, stale_file).write_bytes(b"PAR1")
    with pytest.raises(IncompleteExportError):
        read_export(spark, out)
    write_export(make_records_df(spark, range(4), 2), out, Layout(2), replace=True)
    assert sorted(read_export_files(out)) == [(1, 0), (2, 1)]


def test_manifest_reports_file_sizes(spark, out):
    write_export(make_records_df(spark, range(80), 2), out, Layout(2))
    for row in export_manifest(spark, out).collect():
        (file,) = Path(out, f"part={row.part}", f"shard={row.shard}").glob("*.parquet")
        assert (row.records, row.payload_bytes, row.payload_size) == (
            40,
            1040,
            "1.016 kB",
        )
        assert row.file_bytes == file.stat().st_size and row.file.endswith(file.name)


def test_key_ranges_split_supernode_evenly_across_files(spark, tmp_path, either_scale):
    star_df = spark.range(60_000).select(
        F.lit(0).alias("hub"), (F.col("id") % 50 * 3 + 1).alias("leaf"), "id"
    )
    for name, df in (("one", star_df), ("two", star_df.repartition(3))):
        bulk_load_table(
            df,
            EdgeMapping("hub", "leaf", 1, "id"),
            str(tmp_path / name),
            Layout(3, 50, 10_000),
        )
    files = read_export_files(tmp_path / "one")
    assert files == read_export_files(tmp_path / "two")
    assert sorted(files) == [(1, shard) for shard in range(6)] + [
        (2, shard) for shard in range(50, 56)
    ]
    assert all(len(records) == 10_000 for records in files.values())
    keys = [key for part_shard in sorted(files) for key, _ in files[part_shard]]
    assert len(keys) == 120_000 and keys == sorted(keys)


def test_key_range_plan_size_is_independent_of_file_count(spark, tmp_path):
    def count_plan_lines(file_records):
        with executed_plans(spark) as plans:
            path = str(tmp_path / str(file_records))
            bulk_load_table(
                spark.range(400),
                VertexMapping("id"),
                path,
                Layout.ranged(2, file_records),
            )
        assert len(read_export_files(path)) == 400 // file_records
        return sum(plan.count("\n") for plan in plans)

    assert count_plan_lines(200) == count_plan_lines(2)


def test_large_partition_is_split_evenly_at_high_parallelism(spark, work):
    layout = Layout(1, 4, file_records=1)
    with settings(spark, MANY_TASKS_SETTINGS):
        placed_df = work.save(
            place_by_key(make_records_df(spark, range(100), 1), layout)
        )
        assignments = sorted(
            collect_rows(
                assign_key_ranges(placed_df, layout, work).select("key", "shard")
            )
        )
    assert [shard for _, shard in assignments] == [i // 25 for i in range(100)]


def test_key_range_assignment_computes_partition_counts_once(spark, work):
    layout = Layout(1, 4, file_records=1)
    placed_df = work.save(
        place_by_key(make_records_df(spark, range(-200, 200), 1), layout)
    )
    with executed_plans(spark) as plans:
        assignments = sorted(
            collect_rows(
                assign_key_ranges(placed_df, layout, work).select("key", "shard")
            )
        )
    assert [shard for _, shard in assignments] == [i // 100 for i in range(400)]
    assert (
        sum(plan.count("BroadcastExchange") for plan in plans) == 1
        and "Aggregate" not in plans[-1]
    )


def load_star_graph(spark, path, sort_rows, **options):
    """Load a star graph whose hub has 20,000 edges and accounts for half of the exported records."""
    star_df = spark.range(1, 20_001).select(F.lit(0).alias("hub"), "id")
    with settings(spark, {SORT_ROWS_CONF: str(sort_rows)}):
        bulk_load_table(
            star_df,
            EdgeMapping("hub", "id", props={"id": "int"}),
            str(path),
            Layout(10, 2),
            **options,
        )


@pytest.mark.parametrize("name", ["plain", "\u00e9 e\u0301%20#"])
def test_chunked_sort_of_skewed_shard_matches_single_sort(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(export, "_LARGE_FILE_BYTES", 20_000)
    with settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        load_star_graph(spark, tmp_path / "whole", sort_rows=10**6)
        load_star_graph(spark, tmp_path / name, sort_rows=100)
    assert (
        find_concatenated_shards(tmp_path / "whole"),
        find_concatenated_shards(tmp_path / name),
    ) == ([], ["shard=0"])
    assert read_export_files(tmp_path / name) == read_export_files(tmp_path / "whole")
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    writers_and_codecs = {
        (footer.created_by[:10], footer.row_group(0).column(0).compression)
        for footer in footers
    }
    assert writers_and_codecs == {("parquet-mr", "ZSTD")}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        spark_results = [
            sorted(collect_rows(read_export(spark, str(tmp_path / dir_name))))
            for dir_name in (name, "whole")
        ]
    assert spark_results[0] == spark_results[1]


def test_chunks_with_multiple_splits_are_concatenated_in_order(spark, out):
    with settings(
        spark,
        {"parquet.block.size": "20000", "spark.sql.files.maxPartitionBytes": "8000"},
    ):
        load_star_graph(spark, out, sort_rows=100)
    assert len(read_export_records(out)) == 40_000 and find_concatenated_shards(
        out
    ) == ["shard=0"]


def test_balanced_shards_are_not_treated_as_skewed_at_high_parallelism(spark, out):
    with settings(
        spark, {SORT_ROWS_CONF: "1", "spark.sql.shuffle.partitions": "32"}
    ), executed_plans(spark) as plans:
        bulk_load_table(spark.range(4000), VertexMapping("id"), out, Layout(4))
    assert (
        find_concatenated_shards(out) == []
        and sum("InsertInto" in plan for plan in plans) == 1
    )


@pytest.mark.parametrize("sort_rows", [100, 10**6])
def test_interrupted_load_completes_when_retried_with_same_arguments(
    spark, tmp_path, out, monkeypatch, sort_rows
):
    def load(rejects="rejects"):
        load_star_graph(spark, out, sort_rows, rejects=str(tmp_path / rejects))

    write_table(spark.range(1), str(tmp_path / "others" / "rows"))
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(export, "publish_hubs", lambda *args: 1 / 0)
            load()
        assert list(Path(out).rglob("*.parquet")) and not export.is_complete(spark, out)
    with pytest.raises(FileExistsError, match="others"):
        load(rejects="others")
    load()
    assert len(read_export_records(out)) == 40_000
    with pytest.raises(FileExistsError):
        load()
    load_star_graph(spark, out, sort_rows, replace=True)
    assert len(read_export_records(out)) == 40_000


@pytest.mark.parametrize(
    "entries", [["_temporary/0/x"], ["part=1/shard=0/x"], ["_STARTED", "notes.txt"]]
)
def test_load_without_replace_overwrites_only_its_own_partial_output(
    spark, out, entries
):
    for entry in entries:
        Path(out, entry).parent.mkdir(parents=True, exist_ok=True)
        Path(out, entry).touch()
    with pytest.raises(FileExistsError):
        bulk_load_table(spark.range(3), VertexMapping("id"), out, Layout(2))
    assert all(Path(out, entry).exists() for entry in entries)
