"""Tests for connected components, PageRank, locality, ID mapping, edge shaping and sizing on synthetic graphs."""

import math
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from graphkiln import Layout
from graphkiln.operators import analytics, ids, locality, shaping, sizing
from tests import model
from tests.model import LONG_MAX, LONG_MIN
from tests.support import MANY_TASKS_SETTINGS, executed_plans, collect_rows, settings


def make_edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def with_constant_fields(pairs_df):
    return pairs_df.withColumns(
        {"edge_type": F.lit(1), "edge_rank": F.lit(0), "version": F.lit(0).cast("long")}
    )


def test_connected_components_with_long_path_hub_and_self_loops(
    spark, work, either_scale
):
    rng = random.Random(9)
    path = rng.sample(range(1000, 9000), 300)
    pairs = [
        *zip(path, path[1:]),
        *((LONG_MAX, leaf) for leaf in range(200)),
        (5, LONG_MIN),
        (-4, -4),
        (7, 7),
    ]
    pairs += [
        (rng.randrange(10_000, 10_400), rng.randrange(10_000, 10_400))
        for _ in range(220)
    ]
    actual = collect_rows(
        analytics.connected_components(make_edges_df(spark, pairs * 2), work)
    )
    assert sorted(actual) == sorted(
        (vid, *component)
        for vid, component in model.connected_components(pairs).items()
    )


def test_pagerank_with_hub_sinks_self_loops_and_duplicate_edges(
    spark, work, either_scale
):
    pairs = [
        *((0, leaf) for leaf in range(1, 150)),
        *((leaf, -1) for leaf in range(1, 150, 2)),
        (3, 3),
        (3, 0),
        (3, 0),
    ]
    scores = dict(
        collect_rows(
            analytics.pagerank(
                make_edges_df(spark, [*pairs, (LONG_MIN, 0)]), work, iterations=7
            )
        )
    )
    assert scores == pytest.approx(
        model.pagerank([*pairs, (LONG_MIN, 0)], 7), rel=1e-12, abs=0
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_relabelling_colocates_communities_on_held_out_edges(spark, work):
    rng, layout = random.Random(10), Layout(8)
    communities = [
        [model.to_signed_int64(rng.getrandbits(64)) for _ in range(20)]
        for _ in range(48)
    ]
    vertices = [vertex for community in communities for vertex in community]
    pairs = [
        tuple(rng.sample(community, 2)) for community in communities for _ in range(100)
    ]
    pairs += [tuple(rng.sample(vertices, 2)) for _ in range(200)] + [
        (v, vertices[0]) for v in vertices[::6]
    ]
    rng.shuffle(pairs)
    covering_pairs = [
        pair
        for community in communities
        for pair in zip(community[::2], community[1::2])
    ]
    held_out_pairs = pairs[:1000]
    training_pairs = pairs[1000:] + covering_pairs

    mapping_df = work.save(
        locality.relabel_for_locality(
            make_edges_df(spark, training_pairs), layout, work
        )
    )
    rerun_mapping_df = locality.relabel_for_locality(
        make_edges_df(spark, training_pairs[::-1] * 2), layout, work
    )
    assert sorted(collect_rows(mapping_df)) == sorted(collect_rows(rerun_mapping_df))
    assert max(Counter(row.part for row in mapping_df.collect()).values()) <= math.ceil(
        1.05 * 960 / 8
    )
    relabelled = collect_rows(
        locality.relabel_edges(make_edges_df(spark, held_out_pairs), mapping_df)
    )
    assert (
        len(relabelled) == 1000
        and sum(src % 8 == dst % 8 for src, dst in relabelled) > 850
    )


def test_relabelling_iterates_while_gain_exceeds_tolerance(spark, work):
    ring_df = make_edges_df(
        spark,
        [
            (i * 37 % 401, (i + step) * 37 % 401)
            for i in range(401)
            for step in (1, 2, 3)
        ],
    )

    def count_local_edges(tolerance):
        mapping_df = locality.relabel_for_locality(
            ring_df, Layout(4), work, levels=1, tolerance=tolerance
        )
        return sum(
            src % 4 == dst % 4
            for src, dst in collect_rows(locality.relabel_edges(ring_df, mapping_df))
        )

    assert count_local_edges(tolerance=1) < count_local_edges(tolerance=0.02)


def test_hub_relabelling_is_independent_of_parallelism(spark, work):
    star_df = make_edges_df(spark, [(0, leaf) for leaf in range(1, 100)])

    def compute_mapping():
        return sorted(
            collect_rows(
                locality.relabel_for_locality(
                    star_df, Layout(25), work, levels=1, tolerance=1
                )
            )
        )

    expected = compute_mapping()
    with settings(spark, MANY_TASKS_SETTINGS):
        assert compute_mapping() == expected
    assert len({new_vid for _, new_vid, _ in expected}) == 100


def test_extra_relabelling_passes_add_no_broadcasts(spark, work):
    ring_df = make_edges_df(
        spark, [(i, (i + step) % 40) for i in range(40) for step in (1, 2)]
    )

    def count_plans_and_broadcasts(tolerance):
        with executed_plans(spark) as plans:
            locality.relabel_for_locality(
                ring_df, Layout(2), work, slack=0.5, levels=0, tolerance=tolerance
            )
        return len(plans), sum(plan.count("BroadcastExchange") for plan in plans)

    short_run = count_plans_and_broadcasts(tolerance=1)
    long_run = count_plans_and_broadcasts(tolerance=0.02)
    assert short_run[0] < long_run[0] and short_run[1] == long_run[1]


def test_relabelling_fails_on_unmapped_vertex(spark):
    mapping_df = spark.createDataFrame([(1, 10)], "vid long, new_vid long")
    with pytest.raises(PySparkException, match="vertex 2 is not in the dictionary"):
        locality.relabel_edges(make_edges_df(spark, [(1, 2)]), mapping_df).collect()


def test_dense_ids_are_deterministic_and_extend_existing_mapping(spark, work):
    def build_mapping(names, existing_df=None):
        keys_df = ids.natural_keys(
            {
                "user": [
                    spark.createDataFrame([(name,) for name in names], "name string")
                ]
            }
        )
        return work.save(ids.assign_dense_ids(keys_df, Layout(10), work, existing_df))

    names = [f"user{i}" for i in range(300)]
    initial_df = build_mapping([*names, None])
    assert sorted(collect_rows(initial_df)) == sorted(
        collect_rows(build_mapping(names[::-1] * 2))
    )
    extended_rows = collect_rows(
        build_mapping([*names[:10], "", "new"], existing_df=initial_df)
    )
    assert set(collect_rows(initial_df)) < set(extended_rows) and sorted(
        row[2] for row in extended_rows
    ) == list(range(1, 303))


def test_reports_natural_key_hash_collisions(spark, work):
    def invert_mix(word):
        inverse = pow(0xC6A4A7935BD1E995, -1, 2**64)
        word = word * inverse % 2**64
        return ((word ^ word >> 47) * inverse % 2**64).to_bytes(8, "little")

    # Flipping the top bit of two consecutive mixed words cancels out, so these keys collide for any seed.
    colliding_keys = [
        invert_mix(1) + invert_mix(2),
        invert_mix(1 + 2**63) + invert_mix(2 + 2**63),
    ]
    keys_df = spark.createDataFrame(
        [(key,) for key in [*colliding_keys, colliding_keys[0], b"alone"]],
        "natural_key binary",
    )
    result_df = ids.hash_vertex_ids(keys_df, Layout(10), work).select(
        "natural_key", "uses", "keys_with_vid"
    )
    assert set(collect_rows(result_df)) == {
        (colliding_keys[0], 2, 2),
        (colliding_keys[1], 1, 2),
        (b"alone", 1, 1),
    }


@pytest.mark.parametrize("pushed_down_limit", ["1000", "2"])
def test_cap_outgoing_edges_keeps_latest(spark, either_scale, pushed_down_limit):
    edges = [(1, 1, 0, dst, model.version(dst // 2)) for dst in range(-40, 4)] + [
        (1, 2, 0, 9, model.version(-99))
    ]
    edges_df = spark.createDataFrame(
        edges, "src long, edge_type int, edge_rank long, dst long, version long"
    )
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": pushed_down_limit}
    ):
        assert sorted(
            row.dst for row in shaping.cap_outgoing_edges(edges_df, 5).collect()
        ) == [-2, 0, 1, 2, 3, 9]


def test_sampling_is_unbiased_for_hubs_and_evenly_spaced_ids(spark):
    pairs_df = spark.range(200_000).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("src"), "id"
    )
    sample_df = shaping.sample_pairs(pairs_df.withColumn("dst", F.col("id") * 100), 0.1)
    for (count,) in collect_rows(
        sample_df.groupBy(F.col("src") == 7).count().select("count")
    ):
        assert abs(count - 10_000) <= 1.5 * math.sqrt(100_000)


def test_size_estimates_are_accurate_for_large_partitions(spark):
    pairs_df = spark.range(600_000).select(
        (F.col("id") % 100_000).alias("src"), (F.col("id") % 300_000).alias("dst")
    )
    for _, *estimates in collect_rows(
        sizing.estimate_export_size(with_constant_fields(pairs_df), Layout(4))
    ):
        assert estimates == [
            300_000,
            pytest.approx(150_000, rel=0.05),
            pytest.approx(75_000, rel=0.05),
        ]


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        ([(2, 0), (0, 3), (1, 1)], (42, 26)),
        ([(2, 0), (5, 0)], (42, 0)),
        ([(1, 2), (2, 4)], (18.8, 37.6)),
        ([], (0, 0)),
    ],
)
def test_fit_record_bytes_returns_minimum_norm_solution(spark, files, expected):
    records = [
        (1, 1, file_no, bytes(key_length), b"{}")
        for file_no, (num_edges, num_vertices) in enumerate(files)
        for key_length in [40] * num_edges + [24] * num_vertices + [7]
    ]
    records_df = spark.createDataFrame(
        records, "load_no long, folder_no int, file_no int, key binary, value binary"
    )
    assert sizing.fit_record_bytes(records_df) == pytest.approx(expected)
