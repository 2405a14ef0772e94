"""Assign records to partitions and shards, repartition them by shard, and sort each shard by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphkiln.functions.columns import ColumnLike, as_column
from graphkiln.functions.integers import divide
from graphkiln.functions.keys import has_valid_key_length, is_in_partition, key_owner
from graphkiln.layout import Layout
from graphkiln.operators.skew import LookupTable, apply_skew_aware_window
from graphkiln.settings import get_shuffle_task_count
from graphkiln.storage import Workspace


def assign_partition(df: DataFrame, layout: Layout, owner: ColumnLike) -> DataFrame:
    """Add ``part``, the partition of the owning vertex. An edge is owned by its ``src``."""
    return df.withColumn("part", layout.partition_of(owner))


def assign_shard(df: DataFrame, layout: Layout, owner: ColumnLike) -> DataFrame:
    """Add ``shard``, which identifies the output file of the owning vertex."""
    return df.withColumn("shard", layout.shard_of(owner))


def place_by_key(records: DataFrame, layout: Layout) -> DataFrame:
    """Add ``part`` and ``shard`` to records, based on the owner vertex id encoded in each key."""
    with_owner = records.withColumn("_owner", key_owner("key"))
    return assign_shard(
        assign_partition(with_owner, layout, "_owner"), layout, "_owner"
    ).drop("_owner")


def assign_key_ranges(df: DataFrame, layout: Layout, work: Workspace) -> DataFrame:
    """Reassign ``shard`` so that each partition's records fill its files sequentially in key order.

    Range boundaries come from exact row numbers, so they are deterministic. The input is scanned several times; pass
    a materialized DataFrame.
    """
    sizes = work.save(df.groupBy("part").agg(F.count("*").alias("_records")))
    max_size = sizes.agg(F.zeroifnull(F.max("_records"))).first()[0]
    records = _cast_keys_to_string(df)
    capacity = F.lit(layout.file_records)
    if max_size > layout.sub_partitions * layout.file_records:
        records = LookupTable(sizes, "part", layout.partitions, work).join(
            records, "part"
        )
        capacity = F.greatest(
            F.ceil(F.col("_records") / layout.sub_partitions), capacity
        )
    numbered = apply_skew_aware_window(
        records, ["part"], ["key"], largest_group=max_size, work=work
    )
    shard = (F.col("part") - 1) * layout.sub_partitions + divide(
        F.col("position") - 1, capacity
    )
    return numbered.withColumns(
        {"shard": shard.cast("int"), "key": F.col("key").cast("binary")}
    ).select(df.columns)


def enforce_placement(df: DataFrame, layout: Layout) -> DataFrame:
    """Fail the job if a key is malformed or would be written to a file of the wrong partition.

    ``part`` is recomputed from the validated ``shard``. Otherwise Catalyst could fold it to a constant, and would
    then replace the sort by key with the file writer's own sort by partition directory.
    """
    is_valid_shard = layout.partition_of_shard("shard") == F.col("part")
    is_valid = (
        has_valid_key_length("key") & is_in_partition("key", "part") & is_valid_shard
    )
    message = F.format_string(
        "key %s does not belong in partition %d, shard %d",
        F.hex("key"),
        "part",
        "shard",
    )
    validated = df.withColumn(
        "shard", F.when(is_valid, F.col("shard")).otherwise(F.raise_error(message))
    )
    return validated.withColumn("part", layout.partition_of_shard("shard"))


def cluster_by_shard(
    df: DataFrame, layout: Layout, within: Sequence[str] = ()
) -> DataFrame:
    """Repartition so that each shard is in a single task, ``_task``. The ``within`` columns identify separate exports.

    A large cluster runs one task per shard. On a small one, each task gets an equal, contiguous range of shards, so
    that most partition directories are written by one task and committed with one rename.
    """
    num_tasks = (
        get_shuffle_task_count(df)
        if within
        else min(get_shuffle_task_count(df), layout.shards)
    )
    if within or layout.file_records:
        # Hash the shard: key ranges leave regular gaps in the shard numbers, which would leave tasks idle.
        task_id = F.pmod(F.hash(*within, "shard"), num_tasks)
    else:
        task_id = divide(F.col("shard").cast("long") * num_tasks, layout.shards)
    return df.withColumn("_task", task_id.cast("int")).repartitionById(
        num_tasks, "_task"
    )


def sort_by_key(
    clustered: DataFrame,
    within: Sequence[str] = (),
    dedup_order: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Sort each shard by strictly ascending, unsigned key bytes. Ids are little-endian, so this is not numeric order.

    For duplicate keys, the first record by ``dedup_order`` is kept. If no order is given, a duplicate fails the job.
    The deduplication window reuses the existing partitioning, and a single sort serves both the window and the output.
    """
    sort_cols = [*within, "part", "shard", "key"]
    task_cols = [name for name in clustered.columns if name == "_task"]
    window = Window.partitionBy(*sort_cols, *task_cols).orderBy(
        *map(as_column, dedup_order or ["key"])
    )
    numbered = _cast_keys_to_string(clustered).withColumn(
        "_nth", F.row_number().over(window)
    )
    deduped = numbered.filter(
        F.when(
            F.col("_nth") > 1, F.lit(False) if dedup_order else _raise_duplicate_key()
        ).otherwise(True)
    )
    return (
        deduped.sortWithinPartitions(*sort_cols)
        .withColumn("key", F.col("key").cast("binary"))
        .drop("_nth", "_task")
    )


def _cast_keys_to_string(records: DataFrame) -> DataFrame:
    """Cast keys to strings, which also sort bytewise. Spark compares strings in place but copies binary values."""
    return records.withColumn("key", F.col("key").cast("string"))


def _raise_duplicate_key() -> Column:
    return F.raise_error(F.format_string("key %s is repeated", F.hex("key")))
