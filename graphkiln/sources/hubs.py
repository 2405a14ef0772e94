"""Parallel sorting of skewed shards that would otherwise be stragglers, such as the shard of a supernode.

The shard is range-partitioned by key, and each task sorts one range and saves it as a chunk. A shard must still be
a single file, so one task then streams the chunks in order to Spark's writer, without sorting or spilling.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphkiln.functions.columns import ColumnLike
from graphkiln.layout import Layout
from graphkiln.operators.placement import enforce_placement, sort_by_key
from graphkiln.settings import sort_rows, get_shuffle_task_count
from graphkiln.storage import Workspace, estimate_input_bytes

_INPUT_BYTES_PER_ROW = 128
# With this many chunks, sorting takes far less time than the final single-file write.
_CHUNKS_PER_SKEWED_SHARD = 64


def find_skewed_shards(
    placed: DataFrame, layout: Layout, within: Sequence[str] = ()
) -> list[str]:
    """Return the partition paths of shards that exceed both the sort limit and twice their export's mean shard size.

    The row count is skipped if the input is too small to contain a skewed shard.
    """
    if estimate_input_bytes(placed) <= sort_rows(placed) * _INPUT_BYTES_PER_ROW:
        return []
    shard_counts = placed.groupBy(*within, "part", "shard").count()
    large_shard = F.when(
        F.col("count") > sort_rows(placed),
        F.struct("count", _shard_path(within).alias("folder")),
    )
    export_stats = shard_counts.groupBy(*within).agg(
        F.sum("count").alias("total"), F.collect_list(large_shard).alias("large")
    )
    skewed_df = export_stats.select("total", F.inline("large")).filter(
        F.col("count") > 2 * F.col("total") / layout.shards
    )
    return sorted(row.folder for row in skewed_df.collect())


def exclude_skewed_shards(
    placed: DataFrame, skewed_shards: list[str], within: Sequence[str] = ()
) -> DataFrame:
    return (
        placed.filter(~_shard_path(within).isin(skewed_shards))
        if skewed_shards
        else placed
    )


def sort_skewed_shards(
    placed: DataFrame,
    skewed_shards: list[str],
    layout: Layout,
    workspace: Workspace,
    within: Sequence[str] = (),
    tie_breakers: Sequence[ColumnLike] = (),
) -> dict[str, DataFrame]:
    """Return a single-partition DataFrame sorted by key for each non-empty skewed shard, indexed by partition path."""
    if not skewed_shards:
        return {}
    spark = placed.sparkSession
    path = workspace.child("pieces")
    partition_cols = [*within, "part", "shard"]
    records = workspace.save(
        enforce_placement(
            placed.filter(_shard_path(within).isin(skewed_shards)), layout
        )
    )
    num_tasks = min(
        get_shuffle_task_count(placed), _CHUNKS_PER_SKEWED_SHARD * len(skewed_shards)
    )
    partitioned_df = records.withColumn(
        "key", F.col("key").cast("string")
    ).repartitionByRange(num_tasks, *partition_cols, "key")
    sort_by_key(partitioned_df, within, tie_breakers).write.option(
        "maxRecordsPerFile", 0
    ).partitionBy(*partition_cols).parquet(path)
    workspace.discard(records)

    saved_df = spark.read.schema(records.schema).parquet(path)
    chunks = (
        saved_df.groupBy(_shard_path(within).alias("folder"), "_metadata.file_name")
        .count()
        .collect()
    )
    chunks.sort(key=lambda chunk: (chunk.folder, int(chunk.file_name.split("-")[1])))
    reader = spark.read.schema(records.drop(*partition_cols).schema)
    return {
        folder: _union_in_order(
            [
                (reader.parquet(f"{path}/{folder}/{name}"), count)
                for _, name, count in shard_chunks
            ]
        )
        for folder, shard_chunks in itertools.groupby(
            chunks, key=lambda chunk: chunk.folder
        )
    }


def partition_path(columns: Sequence[str]) -> Column:
    """Return each row's Hive-style partition path, such as ``part=1/shard=0``."""
    return F.concat_ws(
        "/",
        *[F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in columns],
    )


def _shard_path(within: Sequence[str]) -> Column:
    return partition_path([*within, "part", "shard"])


def _union_in_order(chunks: list[tuple[DataFrame, int]]) -> DataFrame:
    """Concatenate ``(file scan, row count)`` pairs into a single partition, preserving their order.

    Spark reads a union in order but does not guarantee it, so each row is checked against its expected position.
    """
    offsets = itertools.accumulate((count for _, count in chunks), initial=0)
    indexed_dfs = [
        df.withColumn("_place", F.col("_metadata.row_index") + offset)
        for (df, _), offset in zip(chunks, offsets)
    ]
    combined_df = (
        reduce(DataFrame.union, indexed_dfs)
        .coalesce(1)
        .withColumn("_arrival", F.monotonically_increasing_id())
    )
    order_check = F.when(F.col("_arrival") == F.col("_place"), True).otherwise(
        F.raise_error("pieces came out of order")
    )
    return combined_df.filter(order_check).drop("_place", "_arrival")
