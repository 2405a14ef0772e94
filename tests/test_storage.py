"""Tests that workspaces are created in the shared folder and clean up only their own files."""

from types import SimpleNamespace

import pytest

from graphkiln.storage import Folder, Workspace, get_shared_folder


def make_stub_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(master))


def test_workspace_is_removed_on_failure_without_affecting_others(spark, work):
    with pytest.raises(ZeroDivisionError), Workspace(spark) as failed_workspace:
        failed_workspace.save(spark.range(3))
        raise ZeroDivisionError
    assert failed_workspace.path.startswith(get_shared_folder(spark))
    assert not Folder(spark, failed_workspace.path).exists() and work.exists()


def test_advance_retains_only_latest_state(spark, work):
    state_df = work.save(spark.range(3))
    for _ in range(3):
        state_df = work.advance(state_df, state_df.selectExpr("id * 2 AS id"))
    assert (
        sorted(row.id for row in state_df.collect()) == [0, 8, 16]
        and len(work.names()) == 1
    )


def test_discard_raises_for_table_not_saved_by_workspace(spark, work, out):
    spark.range(3).write.parquet(out)
    with pytest.raises(KeyError):
        work.discard(spark.read.parquet(out))


def test_rename_does_not_overwrite_existing_entry(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.mark("a", "first")
    folder.mark("b", "second")
    folder.rename("a", "c")
    with pytest.raises(OSError, match="cannot rename"):
        folder.rename("b", "c")
    assert {name: folder.read_mark(name) for name in folder.names()} == {
        "b": "second",
        "c": "first",
    }
