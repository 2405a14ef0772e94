"""Test helpers for comparing results and inspecting output files without Spark."""

from __future__ import annotations

import contextlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from graphkiln.settings import BROADCAST_ROWS_CONF, GROUP_ROWS_CONF, SORT_ROWS_CONF

LARGE_SCALE_SETTINGS = {
    GROUP_ROWS_CONF: "8",
    SORT_ROWS_CONF: "1",
    BROADCAST_ROWS_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Force even small groups to be split, with the shuffle parallelism of a large cluster.
MANY_TASKS_SETTINGS = {GROUP_ROWS_CONF: "8", "spark.sql.shuffle.partitions": "600"}

# Spark settings used when running queries against each test dataset.
SETTINGS_BY_TABLES = {
    "sample": {},
    "awkward": {
        **LARGE_SCALE_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {},
}


@contextlib.contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def apply(spark, column_fn, values, data_type: str) -> list:
    """Apply a column function to each value and return the results as a list."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(df["x"])).collect()]


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order.

    Rows are compared by repr, so NaN matches NaN and -0.0 differs from 0.0.
    """
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = Counter(map(repr, collect_rows(actual_table)))
    expected_rows = Counter(map(repr, collect_rows(expected)))
    assert (
        sorted(actual_rows - expected_rows),
        sorted(expected_rows - actual_rows),
    ) == ([], [])


def read_export_files(path: str) -> dict[tuple[int, int], list[tuple[bytes, bytes]]]:
    """Validate the export's structure and return the records of each (partition, shard) in file order."""
    root = Path(path)
    assert sorted(entry.name for entry in root.glob("_*")) == ["_SUCCESS"]
    assert not [entry for entry in root.glob(".*") if entry.is_dir()]
    records_by_shard = {}
    for shard_dir in root.glob("part=*/shard=*"):
        (file,) = shard_dir.glob("[!.]*")
        records = collect_rows(pq.ParquetFile(file).read(columns=["key", "value"]))
        keys = [key for key, _ in records]
        assert keys and keys == sorted(set(keys))
        records_by_shard[int(shard_dir.parent.name[5:]), int(shard_dir.name[6:])] = (
            records
        )
    return records_by_shard


def read_export_records(path: str) -> dict[bytes, bytes]:
    return {
        key: value
        for records in read_export_files(path).values()
        for key, value in records
    }


def find_concatenated_shards(path: str) -> list[str]:
    """Return the shard directories whose file was concatenated from sorted chunks.

    Spark names these files with ``-c000`` rather than ``.c000``.
    """
    return sorted(
        file.parent.name for file in Path(path).glob("part=*/shard=*/part-*-c000.*")
    )


@contextlib.contextmanager
def executed_plans(spark):
    """Capture the final physical plan of each query executed in the block.

    The yielded list is populated on exit and holds the plan trees without per-node details.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    spark.range(1).collect()
    baseline_id = get_executions().last().executionId()
    yield plans
    for execution_id in range(
        baseline_id + 1, get_executions().last().executionId() + 1
    ):
        plan_tree = (
            status_store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .partition("\n\n")[0]
        )
        plans.append(plan_tree.partition("== Initial Plan ==")[0])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
