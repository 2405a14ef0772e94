"""Distributed earliest-deadline-first (EDF) scheduling of single-slot jobs, without iterating over the slots.

The set of slots used by the ``k`` highest-priority jobs is independent of their relative order and of all other jobs.
It consists of the slots in which at least one of them is pending, which can be derived from a running sum of releases
minus slots. Jobs are therefore split by priority into *subgroups*, and each slot is assigned to the first subgroup
that can use it. Each subgroup and its slots then form a *group* that is split recursively, down to one job and slot.

Groups are processed in parallel. Large groups are also partitioned into time *windows*, each of which depends only on
the backlog carried over from earlier windows. The result is identical to filling the slots sequentially.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphkiln.llm.tables import create_literal_df
from graphkiln.settings import get_shuffle_task_count
from graphkiln.storage import Workspace

# Each group is split into 2 ** _PART_BITS subgroups. Split point k separates subgroups k and k + 1.
_PART_BITS = 4
_SPLIT_POINTS = range(2**_PART_BITS - 1)


def earliest_deadline_first(
    jobs_df: DataFrame, horizon: int, tiebreak_col: str, workspace: Workspace
) -> DataFrame:
    """Assign each job a ``slot`` based on its ``release`` and ``deadline``. All jobs must fit before slot ``horizon``.

    Jobs with the same deadline must have distinct values in ``tiebreak_col``; the lowest value takes priority.
    """
    ranked_df = _rank_by_deadline(jobs_df, tiebreak_col, workspace)
    num_tasks = get_shuffle_task_count(jobs_df)
    slots_df = (
        jobs_df.sparkSession.range(horizon)
        .select(F.lit(0).cast("long"), "id")
        .toDF("group", "time")
    )
    checkpoint_df = None
    # Unused slots end up in the last group, whose id exceeds every job's rank.
    for subgroup_bits in reversed(range(0, horizon.bit_length(), _PART_BITS)):
        is_large_group = 2 ** (subgroup_bits + _PART_BITS) > horizon / num_tasks
        assigned_df = _distribute_slots(
            ranked_df,
            slots_df,
            subgroup_bits,
            math.ceil(horizon / (4 * num_tasks)) if is_large_group else None,
        )
        slots_df = checkpoint_df = (
            workspace.save(assigned_df)
            if checkpoint_df is None
            else workspace.advance(checkpoint_df, assigned_df)
        )
    return ranked_df.join(slots_df.toDF("urgency", "slot"), "urgency").drop("urgency")


def _rank_by_deadline(
    jobs_df: DataFrame, tiebreak_col: str, workspace: Workspace
) -> DataFrame:
    """Add ``urgency``, the 0-based global rank by deadline. Each task numbers one range partition."""
    sorted_df = jobs_df.repartitionByRange(
        get_shuffle_task_count(jobs_df), "deadline", tiebreak_col
    ).sortWithinPartitions("deadline", tiebreak_col)
    indexed_df = workspace.save(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("range").agg(F.min("serial"), F.count("*")).collect()
    )
    start_ranks = itertools.accumulate(
        (row_count for _, _, row_count in partition_stats), initial=0
    )
    offsets = [
        (partition_id, start_rank - min_serial)
        for (partition_id, min_serial, _), start_rank in zip(
            partition_stats, start_ranks
        )
    ]
    with_offsets_df = indexed_df.join(
        F.broadcast(
            create_literal_df(jobs_df.sparkSession, offsets, "range int, move long")
        ),
        "range",
    )
    return with_offsets_df.select(
        *jobs_df.columns, (F.col("serial") + F.col("move")).alias("urgency")
    )


def _distribute_slots(
    jobs_df: DataFrame, slots_df: DataFrame, subgroup_bits: int, window_size: int | None
) -> DataFrame:
    """Reassign each ``(group, time)`` slot to the subgroup of ``2 ** subgroup_bits`` jobs that uses it."""
    releases_df = jobs_df.groupBy(
        F.shiftright("urgency", subgroup_bits + _PART_BITS).alias("group"),
        F.col("release").alias("time"),
        (F.shiftright("urgency", subgroup_bits) % 2**_PART_BITS).alias("part"),
    ).count()
    window_id = (
        F.call_function("div", F.col("time"), F.lit(window_size))
        if window_size
        else F.lit(0)
    )
    events_df = releases_df.unionByName(
        slots_df.withColumns({"part": F.lit(0), "count": F.lit(-1)})
    )

    # The balance at a split point is the running count of jobs released in the subgroups before it, minus the slots.
    window_spec = Window.partitionBy("group", "window").orderBy(
        "time", F.desc("count"), "part"
    )
    running_frame, preceding_frame = (
        window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (0, -1)
    )
    balances_df = events_df.withColumn("window", window_id).withColumns(
        {
            f"balance{split}": F.sum(_backlog_delta(split)).over(running_frame)
            for split in _SPLIT_POINTS
        }
    )
    running_min_df = balances_df.withColumns(
        {
            f"low{split}": F.min(f"balance{split}").over(preceding_frame)
            for split in _SPLIT_POINTS
        }
    )
    if window_size:
        running_min_df = running_min_df.join(
            _compute_window_backlog(balances_df), ["group", "window"]
        )

    def is_assigned_after_split(split: int) -> Column:
        backlog = F.col(f"waiting{split}") if window_size else F.lit(0)
        return (F.col(f"balance{split}") < F.least(f"low{split}", -backlog)).cast(
            "long"
        )

    subgroup_id = sum(
        map(is_assigned_after_split, _SPLIT_POINTS), F.shiftleft("group", _PART_BITS)
    )
    return running_min_df.filter(F.col("count") < 0).select(
        subgroup_id.alias("group"), "time"
    )


def _compute_window_backlog(balances_df: DataFrame) -> DataFrame:
    """Count the pending jobs before each split point at the start of each group's time windows."""
    window_stats_df = balances_df.groupBy("group", "window").agg(
        *(
            F.sum(_backlog_delta(split)).alias(f"change{split}")
            for split in _SPLIT_POINTS
        ),
        *(F.min(f"balance{split}").alias(f"low{split}") for split in _SPLIT_POINTS),
    )
    preceding_frame = (
        Window.partitionBy("group")
        .orderBy("window")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_balances_df = window_stats_df.withColumns(
        {
            f"start{split}": F.zeroifnull(F.sum(f"change{split}").over(preceding_frame))
            for split in _SPLIT_POINTS
        }
    )

    def compute_backlog(split: int) -> Column:
        start_balance = F.col(f"start{split}")
        return (
            start_balance
            - F.least(
                F.min(start_balance + F.col(f"low{split}")).over(preceding_frame),
                F.lit(0),
            )
        ).alias(f"waiting{split}")

    return start_balances_df.select(
        "group", "window", *map(compute_backlog, _SPLIT_POINTS)
    )


def _backlog_delta(split: int) -> Column:
    return F.when(F.col("part") <= split, F.col("count")).otherwise(0)
