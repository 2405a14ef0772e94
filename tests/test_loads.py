"""Tests for bulk loads that verify the exported files."""

import json
import random
from datetime import datetime
from pathlib import Path

import pytest

from graphkiln import (
    BadRowError,
    EdgeMapping,
    IncompleteExportError,
    Layout,
    LineFormat,
    SchemaError,
    VertexMapping,
    accepted,
    bulk_load_edges,
    bulk_load_records,
    bulk_load_table,
    bulk_load_tables,
    read_edge_list,
    read_export,
)
from graphkiln.operators.changes import EDGE_FEED_SCHEMA
from graphkiln.plans.derived import load_ranked_edges
from graphkiln.plans.loads import bulk_load_graph, bulk_load_ranged_edges
from graphkiln.queries import audits_sql, tables
from tests import model
from tests.support import (
    MANY_TASKS_SETTINGS,
    read_export_files,
    read_export_records,
    collect_rows,
    run_sql,
    settings,
)

# The names and malformed lines are synthetic test data.
SMALL_GRAPH = ["1,2,bob,4", "1,2,alice,3", "256,2,carol,5", "4,4,loop,1", "-1,2,,7"]
MALFORMED_LINES = {
    "": "fields",
    "1,2,a": "fields",
    "1,2,a,": "fields",
    "src,dst,name,cnt": "src",
    "18446744073709551615,2,a,3": "src",
    "1, 2,a,3": "dst",
    "1,2,a,3.0": "cnt",
}


def write_text_file(folder: Path, lines, name="edges.txt") -> str:
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(folder / name)


def encode_props(**props) -> bytes:
    return json.dumps(props, separators=(",", ":")).encode()


def test_small_graph_produces_expected_files(spark, tmp_path, out):
    def make_record(src, edge_type, dst, name, cnt):
        return model.edge_key(src, edge_type, 0, dst, partitions=2), encode_props(
            name=name, cnt=cnt
        )

    bulk_load_edges(spark, write_text_file(tmp_path, SMALL_GRAPH), out, Layout(2, 2))
    assert read_export_files(out) == {
        (1, 0): [
            make_record(256, 1, 2, "carol", 5),
            make_record(4, 1, 4, "loop", 1),
            make_record(4, -1, 4, "loop", 1),
        ],
        (1, 1): [
            make_record(2, -1, 256, "carol", 5),
            make_record(2, -1, 1, "alice", 3),
            make_record(2, -1, -1, "", 7),
        ],
        (2, 2): [make_record(1, 1, 2, "alice", 3)],
        (2, 3): [make_record(-1, 1, 2, "", 7)],
    }


def test_export_is_independent_of_line_order(spark, tmp_path):
    rng = random.Random(7)
    lines = [
        f"{rng.randrange(5)},{rng.randrange(5)},{rng.choice('ab')},{rng.randint(-20, 20)}"
        for _ in range(300)
    ]
    bulk_load_edges(
        spark, write_text_file(tmp_path, lines), str(tmp_path / "one"), Layout(3)
    )
    paths = [
        write_text_file(tmp_path, lines[::-2], "odd.txt"),
        write_text_file(tmp_path, lines[::2] * 2, "even.txt"),
    ]
    bulk_load_edges(spark, paths, str(tmp_path / "two"), Layout(3))
    assert read_export_files(tmp_path / "one") == read_export_files(tmp_path / "two")


def test_loads_custom_line_formats(spark, tmp_path):
    weighted = LineFormat({"weight": "double"}, edge_type=9, edge_rank=-2, version=77)
    path = write_text_file(tmp_path, ["1,2,.5\r"])
    for name, line_format, value in [
        ("a", weighted, encode_props(weight=0.5)),
        ("b", LineFormat({}, 9, -2, 77), b"{}"),
    ]:
        bulk_load_edges(
            spark, path, str(tmp_path / name), Layout(100), line_format=line_format
        )
        keys = [model.edge_key(1, 9, -2, 2, 77), model.edge_key(2, -9, -2, 1, 77)]
        assert read_export_records(tmp_path / name) == dict.fromkeys(keys, value)


@pytest.mark.parametrize("edge_type", [0, -1, 2**30])
def test_reserved_edge_types_raise(edge_type):
    with pytest.raises(ValueError):
        LineFormat(edge_type=edge_type)


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_strict_load_fails_on_malformed_line_and_leaves_no_output(
    spark, tmp_path, out, line
):
    with pytest.raises(BadRowError) as exc_info:
        bulk_load_edges(
            spark,
            write_text_file(tmp_path, [*SMALL_GRAPH, line, "7,8,z,1"]),
            out,
            Layout(2),
        )
    assert str(exc_info.value) == f"bad input row ({MALFORMED_LINES[line]}): '{line}'"
    assert not list(Path(out).rglob("*"))
    with pytest.raises(IncompleteExportError):
        read_export(spark, out)


def test_malformed_lines_are_quarantined_with_file_name_and_reason(
    spark, tmp_path, out
):
    path = write_text_file(tmp_path, [*MALFORMED_LINES, "1,2,a,,extra"])
    bulk_load_edges(spark, path, out, Layout(2), rejects=str(tmp_path / "rejects"))
    rejected_rows = spark.read.parquet(str(tmp_path / "rejects" / "lines")).collect()
    assert {
        row.line_text: row.reject_reason for row in rejected_rows
    } == MALFORMED_LINES
    assert all(row.file_name.endswith("edges.txt") for row in rejected_rows)
    assert (
        list(read_export_records(out).values()) == [encode_props(name="a", cnt=0)] * 2
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, out, work):
    lines = [
        f"1,2,a,{line_no}" if line_no % 7 else f"bad {line_no}"
        for line_no in range(1, 301)
    ]
    files = [write_text_file(tmp_path, lines, name) for name in ("a.txt", "b.txt")]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        bulk_load_edges(
            spark,
            files,
            str(tmp_path / "plain"),
            Layout(100),
            rejects=str(tmp_path / "rejects"),
        )
        load_ranked_edges(
            accepted(read_edge_list(spark, files, work=work)),
            ["file_name", "line_no"],
            out,
            Layout(100),
        )
    rejected_df = spark.read.parquet(str(tmp_path / "rejects" / "lines")).select(
        "line_no", "line_text"
    )
    assert sorted(collect_rows(rejected_df)) == sorted(
        [(line_no, f"bad {line_no}") for line_no in range(7, 301, 7)] * 2
    )
    counts = [line_no for line_no in range(1, 301) if line_no % 7] * 2
    ranked = read_export_records(out)
    assert all(
        ranked[model.edge_key(1, 1, rank, 2)] == encode_props(name="a", cnt=cnt)
        for rank, cnt in enumerate(counts)
    )


def test_undeclared_properties_are_widened_and_non_nullable(spark, tmp_path, out):
    rows = [(1, 7, 0.5, 1, None), (1, 9, 0.25, 2, None), (1, None, 0.5, 3, None)]
    df = spark.createDataFrame(
        rows, "id long, tier byte, trust float, change long, at timestamp"
    )
    with pytest.raises(SchemaError, match="timestamp value cannot be a property"):
        bulk_load_table(df, VertexMapping("id", props=["at"]), out, Layout(100))
    mapping = VertexMapping("id", props=["tier", "trust"], sequenced_by="change")
    bulk_load_table(df, mapping, out, Layout(100), rejects=str(tmp_path / "rejects"))
    assert read_export_records(out) == {
        model.vertex_key(1, 1): encode_props(tier=9, trust=0.25)
    }
    assert collect_rows(spark.read.parquet(str(tmp_path / "rejects" / "rows"))) == [
        (*rows[2], "tier")
    ]


@pytest.mark.parametrize("output", [None, "", "  "])
def test_load_requires_output_path(spark, tmp_path, output):
    with pytest.raises(ValueError, match="no output path"):
        bulk_load_edges(
            spark,
            write_text_file(tmp_path, SMALL_GRAPH),
            output,
            Layout(2),
            rejects=str(tmp_path / "rejects"),
        )
    assert not (tmp_path / "rejects").exists()


def test_maps_edge_type_rank_and_date_from_columns(spark, tmp_path, out):
    valid_row = (1, 2, 3, 4, "1970010100", "x")
    invalid_rows = [
        (None, 2, 3, 4, "1970", "x"),
        (1, 2, 2**32 + 1, 4, "1970", "x"),
        (1, 2, 3, None, "1970", "x"),
    ]
    invalid_rows.append((1, 2, 3, 4, "soon", "x"))
    df = spark.createDataFrame(
        [valid_row, *invalid_rows], "a int, b long, t long, r int, d string, s string"
    )
    mapping = EdgeMapping(
        "a", "b", "t", "r", dated_by="d", zone="+01:00", props={"s": "string"}
    )
    bulk_load_table(df, mapping, out, Layout(100), rejects=str(tmp_path / "rejects"))
    keys = [
        model.edge_key(1, 3, 4, 2, model.version(-3600)),
        model.edge_key(2, -3, 4, 1, model.version(-3600)),
    ]
    assert read_export_records(out) == dict.fromkeys(keys, encode_props(s="x"))
    reasons = collect_rows(
        spark.read.parquet(str(tmp_path / "rejects" / "rows")).select("reject_reason")
    )
    assert sorted(reasons) == [("edge_rank",), ("edge_type",), ("src",), ("version",)]


def test_supports_arbitrary_source_column_names(spark, tmp_path, out):
    names = [
        "reason",
        "source",
        "props",
        "value",
        "key",
        "version",
        "with.dot",
        "with space",
    ]
    df = spark.createDataFrame([(1, *names), (None, *names)], ["given", *names])
    mapping = VertexMapping("given", props=dict.fromkeys(names, "string"))
    bulk_load_table(df, mapping, out, Layout(100), rejects=str(tmp_path / "rejects"))
    assert read_export_records(out) == {
        model.vertex_key(1, 1): encode_props(**{name: name for name in names})
    }
    assert collect_rows(spark.read.parquet(str(tmp_path / "rejects" / "rows"))) == [
        (None, *names, "vid")
    ]


@pytest.mark.parametrize(
    "mapping",
    [
        VertexMapping("name"),
        VertexMapping("score"),
        VertexMapping("id", natural_keys=True),
        VertexMapping("id", props={"score": "int"}),
        VertexMapping("id", props={"score": "float"}),
        EdgeMapping("id", "id", dated_by="score"),
    ],
)
def test_mapping_incompatible_with_schema_raises(spark, out, mapping):
    with pytest.raises(SchemaError):
        bulk_load_table(
            spark.createDataFrame([], "id long, name string, score double"),
            mapping,
            out,
            Layout(2),
        )


def test_tables_with_different_schemas_load_into_one_export(spark, out):
    people_df = spark.createDataFrame([("ann", 10), ("ann", 9)], "name string, age int")
    places_df = spark.createDataFrame([(b"\xff", "ann")], "code binary, founder string")
    sources = {
        "people": (
            people_df,
            VertexMapping("name", 1, props={"age": "int"}, natural_keys=True),
        ),
        "places": (places_df, VertexMapping("code", 2, natural_keys=True)),
        "founded": (
            places_df,
            EdgeMapping(
                "founder", "code", 5, props={"founder": "string"}, natural_keys=True
            ),
        ),
    }
    bulk_load_tables(sources, out, Layout(100, 2))
    ann_vid = model.murmur64a(b"ann")
    place_vid = model.murmur64a(b"\xff")
    assert read_export_records(out) == {
        model.vertex_key(ann_vid, 1): encode_props(age=9),
        model.vertex_key(place_vid, 2): b"{}",
        model.edge_key(ann_vid, 5, 0, place_vid): encode_props(founder="ann"),
        model.edge_key(place_vid, -5, 0, ann_vid): encode_props(founder="ann"),
    }


def test_invalid_vertex_and_edge_changes_are_quarantined(
    spark, awkward_dir, tmp_path, out
):
    input_dfs = [
        tables.read(spark, awkward_dir, name)
        for name in ("vertex_changes", "edge_changes", "tag_schemas")
    ]
    with pytest.raises(BadRowError, match="change -?[0-9]+"):
        bulk_load_graph(*input_dfs, out, Layout(3))
    bulk_load_graph(*input_dfs, out, Layout(3), rejects=str(tmp_path / "rejects"))
    rejected_changes = {
        (feed, row.change_id, row.reject_reason)
        for feed, folder in (("edge", "edges"), ("vertex", "vertices"))
        for row in spark.read.parquet(str(tmp_path / "rejects" / folder)).collect()
    }
    assert rejected_changes == {
        row[:3]
        for row in collect_rows(run_sql(audits_sql.UNUSABLE_CHANGES, awkward_dir))
    }


def test_pre_encoded_records_are_deduplicated_by_min_value(spark, tmp_path, out):
    key_1 = model.vertex_key(1, 1)
    key_2 = model.vertex_key(1, 2)
    invalid_key = model.vertex_key(105, 1, partitions=64)
    rows = [
        (key_1, None),
        (key_1, b"\xff"),
        (key_2, None),
        (key_2, b""),
        (invalid_key, b"{}"),
    ]
    records_df = spark.createDataFrame(rows, "key binary, value binary")
    with pytest.raises(BadRowError, match="partition"):
        bulk_load_records(records_df, out, Layout(100))
    bulk_load_records(records_df, out, Layout(100), rejects=str(tmp_path / "rejects"))
    assert read_export_files(out) == {(2, 1): [(key_1, b"{}"), (key_2, b"")]}
    assert collect_rows(spark.read.parquet(str(tmp_path / "rejects" / "records"))) == [
        (invalid_key, b"{}", "partition")
    ]


def test_supernode_is_split_by_key_range_at_high_parallelism(spark, out):
    changes = [
        (dst, 0, 1, 0, dst, "2024", ("", 0), datetime(2024, 1, 1))
        for dst in range(1, 200, 2)
    ]
    with settings(spark, MANY_TASKS_SETTINGS):
        bulk_load_ranged_edges(
            spark.createDataFrame(changes, EDGE_FEED_SCHEMA), out, 2, 40
        )
    files = [records for _, records in sorted(read_export_files(out).items())]
    keys = [key for records in files for key, _ in records]
    assert [len(records) for records in files] == [40, 40, 20] * 2 and keys == sorted(
        keys
    )
