"""Tests for near-duplicate detection, compared with brute-force pairwise Jaccard similarity."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphkiln.llm import linking, queries
from graphkiln.llm.linking import find_components_within_groups, label_components
from graphkiln.llm.minhash import SignatureTest, SimilarityConfig
from graphkiln.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from graphkiln.settings import BROADCAST_ROWS_CONF, SORT_ROWS_CONF
from tests.llm.support import generate_text, read_sample_rows
from tests.support import collect_rows, settings


def shingles(text) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(texts: dict, threshold: str) -> list[tuple]:
    shingle_sets, labels = {key: shingles(text) for key, text in texts.items()}, {
        key: key for key in texts
    }
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if shingles_a and len(shingles_a & shingles_b) >= Fraction(threshold) * len(
            shingles_a | shingles_b
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return sorted(
        (key, len(shingle_sets[key]), labels[key], key == labels[key]) for key in texts
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def window(start: int, size: int, prefix: str = "w") -> str:
    """Return a text with ``size`` consecutive shingles, starting at shingle index ``start``."""
    return " ".join(f"{prefix}{i}" for i in range(start, start + size + 4))


@pytest.mark.parametrize("block_rows", [8, 512])
def test_groups_match_brute_force_regardless_of_block_size(spark, work, block_rows):
    rng = random.Random(11)
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "É b",
        "é b",
        "a\xa0b",
        "a " * 5,
        "a " * 90,
    ]
    texts += [generate_text(seed) for seed in range(20)] + [generate_text(0)] * 30
    texts += [
        apply_random_edits(generate_text(1, 150), rng.choice([1, 2, 2, 3, 4]), rng)
        for _ in range(100)
    ]
    texts += [
        generate_text(2, 100) + " " + generate_text(100 + i, rng.randrange(5, 30))
        for i in range(60)
    ]
    texts += [window(6 * i, 100) for i in range(40)]
    texts += [
        window(0, 100, "at"),
        window(0, 85, "at"),
        window(0, 1000, "below"),
        window(0, 849, "below"),
    ]
    texts += [
        generate_text(3, 60_000),
        apply_random_edits(generate_text(3, 60_000), 100, rng),
    ]
    texts_by_id = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    docs_df = spark.createDataFrame(
        list(texts_by_id.items()), "doc_id long, text string"
    )
    with settings(spark, {BROADCAST_ROWS_CONF: "0"} if block_rows == 8 else {}):
        rows = collect_rows(
            find_near_duplicates(
                docs_df, work, SimilarityConfig(0.85), block_rows=block_rows
            )
        )
    assert sorted(rows) == brute_force_near_duplicates(texts_by_id, "0.85")


def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    config = SimilarityConfig(0.8)

    def count_retained_pairs(shared_shingles: int) -> int:
        count = 0
        for trial in range(300):
            texts = [
                window(0, size, f"t{trial}_").encode()
                for size in (100, shared_shingles)
            ]
            signature_test = SignatureTest(
                config, [{"signature": config.sketch(text)[2]} for text in texts]
            )
            count += len(signature_test(0, np.array([1])))
        return count

    assert (count_retained_pairs(80), count_retained_pairs(50)) == (300, 0)
    assert (
        SimilarityConfig(0.8, miss_probability=0.01).least_matches
        > config.least_matches
    )


def test_signature_match_counts_have_binomial_mean_and_bounded_variance():
    config = SimilarityConfig()
    sketches = [
        [config.sketch(window(0, size, f"t{i}_").encode()) for size in (200, 160)]
        for i in range(1500)
    ]
    match_counts = [
        sum(a == b for a, b in zip(left[2], right[2])) for left, right in sketches
    ]
    assert (
        np.mean(match_counts) == pytest.approx(256 * 0.8, abs=1)
        and np.var(match_counts) < 1.15 * 256 * 0.8 * 0.2
    )


def test_skewed_group_is_processed_in_bounded_blocks(spark, work):
    def make_match_all(members):
        assert len(members) < 200
        return lambda index, candidates: candidates

    columns = {
        "group": F.lit(0),
        "anchor": F.lit(7),
        "blocks": F.lit(100).cast("long"),
        "load": F.lit(0.01),
    }
    components_df = find_components_within_groups(
        spark.range(10_000).toDF("node").withColumns(columns), make_match_all, work
    )
    assert collect_rows(components_df.groupBy("component").count()) == [(0, 10_000)]


def test_merges_components_across_partitions(spark, work):
    edges_df = spark.createDataFrame(
        [(i, i + 3) for i in range(60)], "src long, dst long"
    )
    with settings(spark, {SORT_ROWS_CONF: "20"}):
        assert sorted(collect_rows(label_components(edges_df, work))) == [
            (i, i % 3) for i in range(63)
        ]


def test_small_edge_list_is_reduced_within_its_input_partitions(
    spark, work, monkeypatch
):
    original_connected_components = linking.connected_components
    partition_ids = set()

    def spy_connected_components(star_edges_df, work):
        partition_ids.update(
            partition_id
            for (partition_id,) in star_edges_df.select(
                F.spark_partition_id()
            ).collect()
        )
        return original_connected_components(star_edges_df, work)

    monkeypatch.setattr(linking, "connected_components", spy_connected_components)
    edges_df = spark.range(60, numPartitions=4).select(
        F.col("id").alias("src"), (F.col("id") + 3).alias("dst")
    )
    assert sorted(collect_rows(label_components(edges_df, work))) == [
        (i, i % 3) for i in range(63)
    ]
    assert len(partition_ids) == 4


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, work):
    input_rows = [
        (None, generate_text(1), 0),
        (None, generate_text(1), 0),
        (1, generate_text(1), 1),
        (1, generate_text(1), 1),
        (2, generate_text(1), 2),
    ]
    input_rows += [
        (2, generate_text(2), 3),
        (3, generate_text(2) + " more", 4),
        (4, None, 5),
        (5, None, None),
    ]
    docs_df = spark.createDataFrame(
        input_rows, "doc_id long, text string, kept int"
    ).withColumn("_listed", F.lit("x"))
    groups_df = find_near_duplicates(docs_df, work).orderBy("doc_id")
    assert [row.component_id for row in groups_df.collect()] == [
        None,
        None,
        1,
        1,
        1,
        1,
        1,
        4,
        5,
    ]
    deduplicated_df = drop_near_duplicates(docs_df, work).orderBy("doc_id")
    assert collect_rows(deduplicated_df) == [
        (*input_rows[i], "x") for i in (0, 1, 2, 7, 8)
    ]
    assert collect_rows(drop_near_duplicates(docs_df.limit(0), work)) == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    assert sorted(
        collect_rows(queries.near_duplicate_groups(spark, sample_dir))
    ) == brute_force_near_duplicates(texts, "0.85")
