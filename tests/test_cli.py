"""End-to-end CLI tests covering loading, maintenance and export verification."""

import pytest

from graphkiln.cli import main
from tests import model
from tests.support import read_export_records


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "edges.txt").write_text("1,2,a,3\n2,3,b,4\n3,4,c,5\n")
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_load_maintain_and_verify(spark, run, tmp_path, capsys):
    spark.createDataFrame([(1,)], "vid long").write.parquet(str(tmp_path / "ids"))
    assert run("load-edges @inbox --output @old --layout 4x2 --version 9") == 0
    assert (
        run(
            "follow-edges @inbox --output @new --layout 4x2 --checkpoint @state --props label:string"
        )
        == 0
    )
    assert run("compact @old @new --output @compact --layout 4x2") == 0
    assert (
        run("extract @compact --vertices @ids --hops 2 --output @near --layout 4x2")
        == 0
    )
    assert run("erase @near --vertices @ids --output @erased --layout 4x2") == 0
    assert run("reshard @erased --old-layout 4x2 --output @final --layout 100") == 0
    expected_keys = [model.edge_key(2, 1, 0, 3), model.edge_key(3, -1, 0, 2)]
    assert read_export_records(tmp_path / "final") == dict.fromkeys(
        expected_keys, b'{"label":"b"}'
    )

    assert run("manifest @final") == 0
    assert [line.split("\t")[:3] for line in capsys.readouterr().out.splitlines()] == [
        ["3", "2", "1"],
        ["4", "3", "1"],
    ]
    assert run("verify @final --layout 100") == 0
    assert run("verify @final --layout 2") == 1


def test_detects_and_repairs_missing_reverse_edge(spark, run, tmp_path):
    records_df = spark.createDataFrame(
        [(model.edge_key(1, 1, 0, 2), b"{}")], "key binary, value binary"
    )
    records_df.write.parquet(str(tmp_path / "records"))
    assert run("load-records @records --output @lopsided --layout 100") == 0
    assert run("verify @lopsided --layout 100") == 1
    assert run("repair @lopsided --output @patch --layout 100") == 0
    assert run("merge @patch --records @records --output @whole --layout 100") == 0
    assert run("verify @whole --layout 100") == 0


def test_migrates_and_rekeys_export(spark, run, tmp_path):
    spark.createDataFrame([(1, 7)], "vid long, new_vid long").write.parquet(
        str(tmp_path / "ids")
    )
    assert run("load-edges @inbox --output @old --layout 100") == 0
    assert (
        run(
            "migrate @old --output @new --layout 100 --old-props cnt:int --new-props cnt:double"
        )
        == 0
    )
    assert run("rekey @new --new-ids @ids --output @final --layout 100") == 0
    assert (
        read_export_records(tmp_path / "final")[model.edge_key(2, -1, 0, 7)]
        == b'{"cnt":3.0}'
    )


def test_loads_tables_and_change_feeds(spark, run, tmp_path, awkward_dir):
    spark.createDataFrame(
        [("a", "b", 5, "1970")], "x string, y string, n int, d string"
    ).write.parquet(f"{tmp_path}/t")
    common_args = "@t --layout 100 --natural-keys"
    assert (
        run(
            f"load-vertex-table {common_args} --output @v --vid x --tag-id 3 --dated-by d --props n:double"
        )
        == 0
    )
    assert (
        run(
            f"load-edge-table {common_args} --output @e --src x --dst y --edge-type 2 --rank-by n"
        )
        == 0
    )
    src = model.murmur64a(b"a")
    dst = model.murmur64a(b"b")
    assert read_export_records(tmp_path / "v") == {
        model.vertex_key(src, 3, model.version(0)): b'{"n":5.0}'
    }
    assert set(read_export_records(tmp_path / "e")) == {
        model.edge_key(src, 2, 5, dst),
        model.edge_key(dst, -2, 5, src),
    }

    feeds = {
        "--vertices": "vertex_changes",
        "--edges": "edge_changes",
        "--tag-schemas": "tag_schemas",
    }
    input_args = " ".join(
        f"{option} {awkward_dir}/{table}.parquet" for option, table in feeds.items()
    )
    assert (
        run(
            f"load-feeds {input_args} --output @graph --layout 2x3 --file-records 100 --rejects @rejects"
        )
        == 0
    )
    assert run("verify @graph --layout 2x3 --file-records 100") == 0


def test_failures_print_one_line_error(run, capsys):
    assert run("load-edges @inbox --output @out --layout 4 --props weight:double") == 1
    assert capsys.readouterr().err == "graphkiln: bad input row (weight): '1,2,a,3'\n"
    assert run("load-edges @inbox --output @inbox --layout 4 --replace") == 1
    assert "will not be replaced" in capsys.readouterr().err
    assert run("load-edges @nowhere --output @out --layout 4") == 1
    assert "nowhere" in capsys.readouterr().err


@pytest.mark.parametrize(
    "options",
    ["--layout 4", "--output @o --layout 0", "--output @o --layout 4 --props a:float"],
)
def test_invalid_arguments_exit_with_usage_error(run, options):
    with pytest.raises(SystemExit) as exc_info:
        run(f"load-edges @inbox {options}")
    assert exc_info.value.code == 2
