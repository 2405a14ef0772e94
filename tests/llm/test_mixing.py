"""Tests for Pfair source mixing, compared with a sequential slot-by-slot scheduler."""

import heapq
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from graphkiln.llm import queries
from graphkiln.llm.mixing import (
    build_fixed_shares,
    mix_sources,
    schedule_sources,
    compute_temperature_shares,
)
from tests.llm.support import read_sample_rows
from tests.support import get_physical_plan, collect_rows, settings


def make_corpus_df(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


def make_shares_df(spark, shares):
    return spark.createDataFrame(list(shares), "source string, share long")


def reference_mixing_order(shares: dict, block_counts: dict) -> list[str]:
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    order, slot_counts = [], Counter()
    while True:
        released = [
            source
            for source, weight in weights.items()
            if math.floor(slot_counts[source] / weight) <= len(order)
        ]
        source = min(
            released,
            key=lambda source: (
                math.ceil((slot_counts[source] + 1) / weights[source]),
                source,
            ),
        )
        if slot_counts[source] == block_counts[source]:
            return order
        order.append(source)
        slot_counts[source] += 1


def assert_within_one_block(stream):
    weights = {row.source: row.target_weight for row in stream}
    slot_counts = Counter()
    slots = sorted({(row.slot, row.source) for row in stream})
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    for slot, source in slots:
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - weight * (slot + 1)) < 1 - 1e-9
            for name, weight in weights.items()
        )


@pytest.mark.parametrize(
    "shares",
    [{"a": 7, **dict.fromkeys("bcdefg", 1)}, {"a": 31, "b": 17, "c": 2}, {"a": 1}],
)
def test_schedule_is_earliest_deadline_first_with_lag_under_one_block(
    spark, work, shares
):
    sizes = {source: 100 + 50 * share for source, share in shares.items()}
    rows = schedule_sources(
        make_corpus_df(spark, sizes),
        make_shares_df(spark, shares.items()),
        work,
        block_size=3,
    ).collect()
    stream = sorted((row for row in rows if row.selected), key=lambda row: row.position)
    block_counts = {source: math.ceil(size / 3) for source, size in sizes.items()}
    assert list(
        {row.slot: row.source for row in stream}.values()
    ) == reference_mixing_order(shares, block_counts)
    assert len({row.position for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert_within_one_block(stream)


def test_output_depends_on_seed_but_not_on_partitioning(spark, work):
    docs_df = make_corpus_df(spark, {"a": 300, "b": 100})
    shares_df = build_fixed_shares(spark, {"a": 0.5, "b": 0.5})
    stream = collect_rows(mix_sources(docs_df, shares_df, work))
    assert [source for _, source in stream] == ["a", "b"] * 100 + ["a"]
    assert stream != collect_rows(mix_sources(docs_df, shares_df, work, seed=1))
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert stream == collect_rows(
            mix_sources(docs_df.repartition(5), shares_df, work)
        )


def test_skewed_source_is_ranked_across_multiple_partitions(spark, work):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        docs_df = spark.range(20_000).select(
            F.col("id").alias("doc_id"), F.lit("hot").alias("source")
        )
        scheduled_df = schedule_sources(
            work.save(docs_df), build_fixed_shares(spark, {"hot": 1}), work
        )
        exchanges = re.findall(
            r"Exchange hashpartitioning\(_source#\d+, _bits",
            get_physical_plan(scheduled_df),
        )
        partition_counts = (
            scheduled_df.groupBy(F.spark_partition_id()).agg(F.count("slot")).collect()
        )
    assert max(count for _, count in partition_counts) < 0.3 * 20_000
    assert (
        len(exchanges) == 2
    ), "the documents and the table of ranges are each shuffled once"


def test_temperature_shares_downsample_only_the_large_source(spark):
    docs_df = make_corpus_df(spark, {"large": 900, "small": 100, None: 25})
    assert dict(collect_rows(compute_temperature_shares(docs_df))) == {
        "large": 684,
        "small": 100,
        None: 25,
    }
    assert dict(collect_rows(compute_temperature_shares(docs_df, temperature=1))) == {
        "large": 900,
        "small": 100,
        None: 25,
    }


def test_every_source_gets_its_quota_in_large_corpus(spark, work):
    sizes = {"hot": 30_000, "a": 6_001, "b": 6_002, "small": 31, "lone": 3}
    docs_df = make_corpus_df(spark, sizes)
    shares_df = compute_temperature_shares(docs_df, block_size=4)
    stream = (
        schedule_sources(docs_df, shares_df, work, block_size=4)
        .filter("selected")
        .collect()
    )
    scale = sum(sizes.values()) / sum(map(math.sqrt, sizes.values()))
    quotas = {
        source: math.ceil(min(size, scale * math.sqrt(size)) / 4)
        for source, size in sizes.items()
    }
    assert Counter(row.source for row in stream if row.source != "hot") == Counter(
        sizes | {"hot": 0}
    )
    period = sum(quotas.values())
    assert (
        Counter({row.slot: row.source for row in stream if row.slot < period}.values())
        == quotas
    )
    assert {row.source: row.target_weight for row in stream} == {
        name: n / period for name, n in quotas.items()
    }
    assert_within_one_block(stream)


def test_many_tiny_sources_are_scheduled_individually(spark, work):
    sizes = {"large": 5_000, "medium": 700} | {
        f"tiny{i}": 1 + i % 7 for i in range(300)
    }
    docs_df = make_corpus_df(spark, sizes)
    period = sum(sizes.values())
    rows = schedule_sources(
        docs_df, compute_temperature_shares(docs_df, temperature=1), work
    ).collect()
    assert len(rows) == period and all(row.selected for row in rows)
    blocks_by_release = defaultdict(list)
    ready_queue = []
    for row in rows:
        weight = Fraction(sizes[row.source], period)
        assert row.target_weight == float(weight)
        assert (row.release, row.deadline) == (
            math.floor(row.block / weight),
            math.ceil((row.block + 1) / weight),
        )
        blocks_by_release[row.release].append((row.deadline, row.source, row.slot))
    for slot in range(period):
        for block in blocks_by_release[slot]:
            heapq.heappush(ready_queue, block)
        deadline, _, assigned_slot = heapq.heappop(ready_queue)
        assert assigned_slot == slot < deadline


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, work):
    input_rows = [
        (1, None, "x", 5),
        (1, None, "x", 5),
        (None, "a", None, 6),
        (None, "a", "y", 7),
        (2, "unlisted", "z", 8),
    ]
    docs_df = spark.createDataFrame(
        input_rows, "doc_id long, source string, Slot string, _rank int"
    )
    shares_df = make_shares_df(
        spark, [(None, 2), ("a", 1), ("a", 1), ("absent", 9), ("unlisted", None)]
    )
    result_df = (
        schedule_sources(docs_df, shares_df, work)
        .orderBy("slot")
        .select("source", "slot", "target_weight", "selected")
    )
    assert collect_rows(result_df) == [
        ("unlisted", None, 0.0, False),
        *[(s, i, 0.5, True) for i, s in enumerate([None, "a"] * 2)],
    ]
    assert Counter(collect_rows(mix_sources(docs_df, shares_df, work))) == Counter(
        input_rows[:4]
    )
    assert collect_rows(mix_sources(docs_df, shares_df.limit(0), work)) == []
    assert (
        collect_rows(
            schedule_sources(
                docs_df.limit(0), compute_temperature_shares(docs_df.limit(0)), work
            )
        )
        == []
    )


def test_supports_period_much_longer_than_corpus(spark, work):
    shares = {"a": 7 * 10**17 + 1, "b": 2 * 10**17, "c": 10**17}
    sizes = {"a": 40, "b": 9, "c": 6}
    stream = collect_rows(
        mix_sources(
            make_corpus_df(spark, sizes), make_shares_df(spark, shares.items()), work
        )
    )
    assert [source for _, source in stream] == reference_mixing_order(shares, sizes)


def test_mixes_sample_data_without_python_udfs(spark, sample_dir):
    result_df = queries.source_schedule(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "ExistingRDD" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc["doc_id"] for doc in read_sample_rows(sample_dir, "documents")
    )
    assert_within_one_block([row for row in rows if row.selected])
