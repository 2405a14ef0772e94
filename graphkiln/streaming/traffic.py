"""Compute hourly write volume and late-record counts per storage partition from the edge change stream."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphkiln.functions.dates import MICROS_PER_SECOND, utc_day
from graphkiln.layout import Layout
from graphkiln.operators.changes import check_edge_changes
from graphkiln.operators.checks import accepted
from graphkiln.streaming.runner import start
from graphkiln.streaming.tables import COMPACT_EVERY, PartitionedTable, UpsertTable

HOUR_SECONDS = 3600

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def compute_partition_traffic(
    edge_changes: DataFrame, layout: Layout, late_after: int = HOUR_SECONDS
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame into ``hour_start, part, records, late_records``.

    Each valid change counts once per endpoint. A change is late if it arrived more than ``late_after`` seconds after
    its event time.
    """
    event_seconds = F.col("epoch_seconds")
    changes = accepted(check_edge_changes(edge_changes)).select(
        "change_id",
        (event_seconds - F.pmod(event_seconds, F.lit(HOUR_SECONDS))).alias(
            "hour_start"
        ),
        layout.partition_of("src").alias("src_part"),
        layout.partition_of("dst").alias("dst_part"),
        (
            F.col("arrived_micros") > (event_seconds + late_after) * MICROS_PER_SECOND
        ).alias("is_late"),
    )
    records = changes.dropDuplicates(["change_id"]).withColumn(
        "part", F.explode(F.array("src_part", "dst_part"))
    )
    return records.groupBy("hour_start", "part").agg(
        F.count("*").alias("records"), F.count_if("is_late").alias("late_records")
    )


def stream_partition_traffic(
    edge_changes: DataFrame,
    output: str,
    checkpoint: str,
    layout: Layout,
    *,
    late_after: int = HOUR_SECONDS,
    interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain the result of ``compute_partition_traffic`` in a table partitioned by year.

    A change may be redelivered at any time, so every change id stays in the state store. The query uses the
    disk-backed RocksDB state store unless the session already configures one.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumn(
            "year", F.year(utc_day(F.col("hour_start") * MICROS_PER_SECOND))
        )
        _table(output).upsert(
            updates_df, batch_id, f"{checkpoint}/journal", compact_every
        )

    traffic_df = compute_partition_traffic(edge_changes, layout, late_after)
    with _use_rocksdb_state_store(edge_changes.sparkSession):
        return start(
            traffic_df,
            upsert_batch,
            output,
            checkpoint,
            interval=interval,
            output_mode="update",
        )


def read_partition_traffic(spark: SparkSession, output: str) -> DataFrame:
    return _table(output).read(spark).drop("year")


def _table(output: str) -> UpsertTable:
    def get_latest_counts(df: DataFrame) -> DataFrame:
        # Counts never decrease, so the maximum is the latest value.
        return df.groupBy("year", "hour_start", "part").agg(
            F.max("records").alias("records"),
            F.max("late_records").alias("late_records"),
        )

    schema = "hour_start long, part int, records long, late_records long, year int"
    return UpsertTable(PartitionedTable(output, schema, ["year"]), get_latest_counts)


@contextlib.contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to RocksDB. A query copies the session config at startup, so it can be unset afterwards."""
    overrides = (
        {}
        if any(spark.conf.get(key, None) for key in _ROCKSDB_STATE_STORE_CONF)
        else _ROCKSDB_STATE_STORE_CONF
    )
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)
