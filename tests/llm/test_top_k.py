"""Tests for histogram-based top-k selection, compared with a brute-force sort of all scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from graphkiln.llm import queries
from graphkiln.llm.top_k import quantized, top_k
from tests.llm.support import read_sample_rows
from tests.support import apply, collect_rows


def brute_force_top_k(
    query_vectors: dict, candidate_vectors: dict, k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidate_vectors.items()
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(results)


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


@pytest.mark.parametrize(
    ("largest", "k", "bin_bits"),
    [(1, 5, 2), (1000, 1, 8), (5, 200, 12), (2**29, 3, 16)],
)
def test_tiled_multi_pass_selection_matches_brute_force(
    spark, work, largest, k, bin_bits
):
    rng = random.Random(8)
    lengths = {i: rng.choice([0, 3, 4, 4, 4]) for i in range(-20, 70)}
    vectors = {
        i: [rng.randint(-largest, largest) for _ in range(length)]
        for i, length in lengths.items()
    }
    vectors |= {i: [largest] * 4 for i in range(100, 150)}
    query_vectors = {i: vector for i, vector in vectors.items() if i % 3 == 0}
    input_dfs = table(spark, query_vectors.items()), table(spark, vectors.items())
    result_df = top_k(*input_dfs, k, work, block_rows=30, bin_bits=bin_bits)
    assert sorted(collect_rows(result_df)) == brute_force_top_k(
        query_vectors, vectors, k
    )


def test_quantization_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    assert apply(spark, quantized, vectors, "array<float>") == [
        [128, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, work):
    vectors_df = table(
        spark,
        [
            (1, [2]),
            (1, [2]),
            (2, [9]),
            (2, [3]),
            (None, [5]),
            (3, None),
            (4, [1, None]),
        ],
    )
    vectors_df = vectors_df.withColumns(
        {"id": F.lit("x"), "score": F.lit(None), "rank": F.lit(0)}
    )
    assert sorted(collect_rows(top_k(vectors_df, vectors_df, 5, work))) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]
    single_id_df = vectors_df.filter(F.col("vec_id") == 1)
    assert collect_rows(
        top_k(single_id_df, single_id_df, 5, work, skip_own_id=False)
    ) == [(1, 1, 1, 4)]
    for queries_df, candidates_df in (
        (vectors_df.limit(0), vectors_df),
        (vectors_df, vectors_df.limit(0)),
        (single_id_df, single_id_df),
    ):
        assert collect_rows(top_k(queries_df, candidates_df, 5, work)) == []


def test_rejects_vectors_whose_scores_could_overflow(spark, work):
    large_values_df = table(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="too large"):
        top_k(large_values_df, large_values_df, 1, work)


def test_sample_data_matches_brute_force(spark, sample_dir):
    embeddings = read_sample_rows(sample_dir, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in embeddings
    }
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(collect_rows(result_df)) == brute_force_top_k(
        {i: v for i, v in vectors.items() if i % 50 == 0}, vectors, 5
    )
