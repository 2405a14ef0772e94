"""Tests for partition layouts and for key encoding, decoding and validation."""

import random

import pytest
from pyspark.errors import PySparkException

from graphkiln import Layout, rejected
from graphkiln.operators import records
from graphkiln.operators.graph import EDGE_FIELDS, VERTEX_FIELDS
from tests import model
from tests.model import EXTREME_IDS, LONG_MAX, LONG_MIN
from tests.support import apply, collect_rows

EDGE_SCHEMA = "src long, edge_type int, edge_rank long, dst long, version long"


def generate_ids(count):
    rng = random.Random(1)
    return EXTREME_IDS + [
        model.to_signed_int64(rng.getrandbits(rng.choice([8, 33, 64])))
        for _ in range(count)
    ]


def test_partition_and_shard_match_known_values(spark):
    layout = Layout(100, 4)
    ids = [0, 1, 99, 100, 101, 258, -1, LONG_MAX, LONG_MIN]
    assert apply(spark, layout.partition_of, ids, "long") == [
        1,
        2,
        100,
        1,
        2,
        59,
        16,
        8,
        9,
    ]
    assert apply(spark, layout.shard_of, ids, "long") == [
        0,
        4,
        396,
        1,
        5,
        234,
        60,
        30,
        34,
    ]


@pytest.mark.parametrize(
    ("partitions", "subs"), [(1, 1), (7, 3), (256, 2), (2**23 - 1, 256), (1, 2**31 - 1)]
)
def test_partition_and_shard_treat_ids_as_unsigned(spark, partitions, subs):
    layout = Layout(partitions, subs)
    ids = generate_ids(300)
    assert apply(spark, layout.partition_of, ids, "long") == [
        model.partition(vid, partitions) for vid in ids
    ]
    assert apply(spark, layout.shard_of, ids, "long") == [
        model.shard(vid, partitions, subs) for vid in ids
    ]


@pytest.mark.parametrize(
    "arguments", [(0, 1), (2**23, 1), (1, 0), (2**22, 2**9), (1, 1, 0)]
)
def test_rejects_invalid_layouts(arguments):
    with pytest.raises(ValueError):
        Layout(*arguments)


def test_parses_layout_from_string():
    assert [Layout.parse("100x4"), Layout.parse("64")] == [
        Layout(100, 4),
        Layout(64, 1),
    ]
    with pytest.raises(ValueError):
        Layout.parse("100*4")


def test_encoded_keys_match_known_values(spark):
    edges_df = spark.createDataFrame(
        [(258, -1, 0, -1, 0), (1, 1, 5, 2, 9221787115254775807)], EDGE_SCHEMA
    )
    vertices_df = spark.createDataFrame(
        [(-1, 2, 0)], "vid long, tag_id int, version long"
    )
    encoded_dfs = [
        records.encode_edge_keys(edges_df, Layout(100)),
        records.encode_vertex_keys(vertices_df, Layout(100)),
    ]
    assert [row.key for df in encoded_dfs for row in df.collect()] == [
        bytes.fromhex(
            "013B0000 0201000000000000 FFFFFFFF 0000000000000000 FFFFFFFFFFFFFFFF 0000000000000000"
        ),
        bytes.fromhex(
            "01020000 0100000000000000 01000040 0500000000000000 0200000000000000 7FFA5E85AF08FFFF"
        ),
        bytes.fromhex("01100000 FFFFFFFFFFFFFFFF 02000000 0000000000000000"),
    ]


@pytest.mark.parametrize("partitions", [100, 2**23 - 1])
def test_edge_keys_match_reference_and_round_trip(spark, partitions):
    rng, ids = random.Random(2), generate_ids(200)
    edge_types = [
        sign * magnitude for sign in (1, -1) for magnitude in (1, 255, 256, 2**30 - 1)
    ]
    edges = [
        (rng.choice(ids), rng.choice(edge_types), *rng.choices(ids, k=3))
        for _ in range(2000)
    ]
    keys_df = records.encode_edge_keys(
        spark.createDataFrame(edges, EDGE_SCHEMA), Layout(partitions)
    ).select("key")
    assert collect_rows(
        records.decode_edge_keys(keys_df).select("key", "part", *EDGE_FIELDS)
    ) == [
        (model.edge_key(*edge, partitions), model.partition(edge[0], partitions), *edge)
        for edge in edges
    ]


def test_vertex_keys_match_reference_and_round_trip(spark):
    rng, ids = random.Random(3), generate_ids(200)
    vertices = [
        (rng.choice(ids), rng.choice([0, 1, 256, 2**30 - 1]), rng.choice(ids))
        for _ in range(1000)
    ]
    vertices_df = spark.createDataFrame(vertices, "vid long, tag_id int, version long")
    decoded_df = records.decode_vertex_keys(
        records.encode_vertex_keys(vertices_df, Layout(100)).select("key")
    )
    assert collect_rows(decoded_df.select("key", *VERTEX_FIELDS)) == [
        (model.vertex_key(*vertex), *vertex) for vertex in vertices
    ]


@pytest.mark.parametrize(
    ("decode", "length"),
    [(records.decode_edge_keys, 24), (records.decode_vertex_keys, 40)],
)
def test_decoding_wrong_key_type_fails(spark, decode, length):
    with pytest.raises(PySparkException, match="expected a key of"):
        decode(spark.createDataFrame([(bytes(length),)], "key binary")).select(
            "version"
        ).collect()


def test_invalid_keys_are_rejected_with_reason(spark):
    edge_key = model.edge_key(5, 1, 0, 6)
    expected_reasons = {
        None: "length",
        edge_key[:39]: "length",
        model.edge_key(105, 1, 0, 6, partitions=64): "partition",
        b"\x02" + edge_key[1:]: "partition",
        model.edge_key(5, 0, 0, 6): "type",
        model.edge_key(5, -(2**30), 0, 6): "type",
        edge_key[:15] + b"\x00" + edge_key[16:]: "type",
        model.vertex_key(5, 2**30): "type",
        model.vertex_key(5, -1): "type",
    }
    valid_keys = [
        edge_key,
        model.edge_key(5, 1 - 2**30, 0, 6),
        model.vertex_key(5, 0),
        model.vertex_key(-5, 2**30 - 1),
    ]
    keys_df = spark.createDataFrame(
        [(key,) for key in [*expected_reasons, *valid_keys]], "key binary"
    )
    assert (
        dict(collect_rows(rejected(records.check_keys(keys_df, Layout(100)))))
        == expected_reasons
    )
