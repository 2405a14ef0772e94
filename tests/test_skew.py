"""Tests that skew-aware operators return exact results and distribute hot keys across tasks."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from graphkiln.operators.ids import number_rows
from graphkiln.operators.skew import (
    LookupTable,
    skew_aware_join,
    fits_broadcast,
    dedup_by_min,
    apply_skew_aware_window,
)
from graphkiln.settings import (
    BROADCAST_BYTES_CONF,
    BROADCAST_ROWS_CONF,
    GROUP_ROWS_CONF,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    MANY_TASKS_SETTINGS,
    executed_plans,
    get_physical_plan,
    collect_rows,
    settings,
)

NO_AQE_SETTINGS = {
    **LARGE_SCALE_SETTINGS,
    GROUP_ROWS_CONF: "500",
    "spark.sql.adaptive.enabled": "false",
}


def skewed_df(spark):
    """Return 30,000 rows, a third of which have the hot key 0."""
    return spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"), "id"
    )


def max_hot_key_task_share(df):
    per_task_df = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_if(F.col("k") == 0))
    )
    counts = [count for _, count in per_task_df.collect()]
    return max(counts) / sum(counts)


def test_dedup_by_min_breaks_ties_by_value_columns(spark):
    df = spark.createDataFrame(
        [(1, 5, "b"), (1, 5, "a"), (1, 6, "A"), (2, 9, "z")],
        "k int, turn int, text string",
    )
    assert sorted(collect_rows(dedup_by_min(df, ["k"], ["text"], ["turn"]))) == [
        (1, "a"),
        (2, "z"),
    ]


def test_skew_aware_window_matches_reference_implementation(spark, either_scale):
    rng = random.Random(8)
    sort_keys = {
        (rng.choice([b"", b"hot", b"hot", rng.randbytes(1)]), rng.choice("aé"), i)
        for i in range(-400, 400)
    }
    rows = [
        (*sort_key, rng.choice([None, 1, 2]), rng.randrange(5))
        for sort_key in sort_keys
    ]
    df = spark.createDataFrame(
        rows, "g binary, major string, minor long, v int, w long"
    )
    actual_df = apply_skew_aware_window(
        df, ["g"], ["major", "minor"], previous=["v"], following=["v"], running=["w"]
    )

    expected = []
    for _, group in itertools.groupby(
        sorted(rows, key=lambda row: row[:3]), key=lambda row: row[0]
    ):
        group = list(group)
        values, sums = [None, *(row[3] for row in group), None], list(
            itertools.accumulate(row[4] for row in group)
        )
        expected += [
            (*row, i + 1, values[i], values[i + 2], sums[i])
            for i, row in enumerate(group)
        ]
    assert actual_df.columns == [
        *df.columns,
        "position",
        "previous_v",
        "following_v",
        "running_w",
    ]
    assert sorted(collect_rows(actual_df), key=lambda row: row[:3]) == expected


def test_skew_aware_window_distributes_hot_key(spark):
    with settings(spark, NO_AQE_SETTINGS):
        numbered_df = apply_skew_aware_window(skewed_df(spark), ["k"], ["id"])
        correct_df = numbered_df.filter(
            F.col("position")
            == F.when(F.col("k") == 0, F.col("id") / 3 + 1).otherwise(1)
        )
        assert correct_df.count() == 30_000
        assert max_hot_key_task_share(correct_df) < 0.4


def test_skew_aware_window_searches_range_boundaries_once_at_minimal_depth(spark, work):
    df = spark.range(1, 101).withColumn("k", F.col("id") % 1)
    with settings(spark, MANY_TASKS_SETTINGS):
        numbered_df = apply_skew_aware_window(df, ["k"], ["id"], work=work)
        # 100 rows yield six range boundaries, so the binary search takes three steps.
        assert get_physical_plan(numbered_df).count("element_at") == 3
        assert sorted(collect_rows(numbered_df)) == [(i, 0, i) for i in range(1, 101)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, either_scale, how):
    edges = [(src, dst) for src in [1, 2, None] * 40 + [3, 4] for dst in (1, 9, None)]
    facts_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(edges)], "id int, src long, dst long"
    )
    dim_df = spark.createDataFrame(
        [(1, "hot"), (3, "cold"), (9, "dst only"), (10, "unused")],
        "vid long, text string",
    )
    expected = facts_df.join(dim_df.toDF("src", "src_text"), "src", how).join(
        dim_df.toDF("dst", "dst_text"), "dst", how
    )
    actual = LookupTable(dim_df).join_each(facts_df, ["src", "dst"], how)
    assert actual.columns == expected.columns and collect_rows(
        actual.orderBy("id")
    ) == collect_rows(expected.orderBy("id"))


def test_lookup_distributes_hot_key_without_broadcasting_large_table(spark):
    with settings(spark, NO_AQE_SETTINGS):
        joined_df = LookupTable(spark.range(30_000).toDF("vid")).join(
            skewed_df(spark), "k"
        )
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert joined_df.count() == 30_000
        assert max_hot_key_task_share(joined_df) < 0.4


def test_lookup_broadcasts_small_table(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            LookupTable(spark.range(10).toDF("vid")).join(skewed_df(spark), "k")
        )


def test_lookup_does_not_broadcast_large_compressible_table(spark, work):
    dim_df = work.save(
        spark.range(30_000).select(F.col("id").alias("vid"), F.lit(7).alias("label"))
    )
    with settings(spark, {BROADCAST_ROWS_CONF: "1000"}), executed_plans(spark) as plans:
        assert (
            LookupTable(dim_df, work=work).join(skewed_df(spark), "k").count() == 30_000
        )
    assert not any("Broadcast" in plan for plan in plans)


def test_fits_broadcast_enforces_byte_limit(spark):
    with settings(spark, {BROADCAST_BYTES_CONF: "1000"}):
        assert [
            fits_broadcast(spark.range(3).select(F.repeat(F.lit("x"), n)))
            for n in (10, 400)
        ] == [True, False]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_standard_join_and_distributes_hot_key(spark, how):
    right_df = spark.range(0, 30_000, 2).select(
        F.col("id").alias("k"), (-F.col("id")).alias("v")
    )
    with settings(spark, NO_AQE_SETTINGS):
        joined_df = skew_aware_join(
            skewed_df(spark), right_df, ["k"], how, spread_by=["id"]
        )
        assert collect_rows(joined_df.orderBy("id")) == collect_rows(
            skewed_df(spark).join(right_df, "k", how).orderBy("id")
        )
        assert max_hot_key_task_share(joined_df) < 0.4


def test_key_at_ten_times_group_limit_is_split_in_large_table(spark, work):
    key = F.when(F.col("id") % 20_000 == 0, 0).otherwise(F.col("id"))
    df = spark.range(20_000_000).select(key.alias("k"), "id")
    with settings(spark, {**NO_AQE_SETTINGS, GROUP_ROWS_CONF: "100"}):
        with executed_plans(spark) as sampling_plans:
            joined_df = LookupTable(spark.range(10).toDF("vid"), work=work).join(
                df, "k"
            )
            numbered_df = apply_skew_aware_window(df, ["k"], ["id"], work=work).filter(
                F.col("position") > 0
            )
        assert not any("TakeOrdered" in plan for plan in sampling_plans)
        for result_df in (joined_df, numbered_df):
            assert max_hot_key_task_share(result_df.filter(F.col("k") <= 0)) < 0.6


def test_row_numbers_are_consecutive_and_groups_are_contiguous(spark, either_scale):
    df = spark.range(2000).select((F.col("id") % 40).alias("k"), "id")
    numbered_rows = sorted(
        collect_rows(
            number_rows(df, together=["k"], order=["k", "id"]).select("position", "k")
        )
    )
    assert [position for position, _ in numbered_rows] == list(range(1, 2001))
    assert len(list(itertools.groupby(k for _, k in numbered_rows))) == 40
