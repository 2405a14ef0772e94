"""Pure-Python reference implementations of the store's rules, used as test oracles for the Spark code."""

from __future__ import annotations

import struct
from collections import Counter, defaultdict

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
EXTREME_IDS = [
    0,
    1,
    -1,
    4,
    255,
    256,
    258,
    2**31,
    2**32,
    -(2**32),
    0xA9C3,
    LONG_MIN,
    LONG_MAX,
]


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def partition(vid: int, partitions: int = 100) -> int:
    return vid % 2**64 % partitions + 1


def shard(vid: int, partitions: int = 100, shards_per_partition: int = 4) -> int:
    return (
        shards_per_partition * (partition(vid, partitions) - 1)
        + vid % 2**64 % (partitions * shards_per_partition) // partitions
    )


def version(epoch_seconds: int) -> int:
    return to_signed_int64(LONG_MAX - epoch_seconds * 1_000_000)


def edge_key(
    src: int,
    edge_type: int,
    rank: int,
    dst: int,
    version: int = 0,
    partitions: int = 100,
) -> bytes:
    prefix = struct.pack(
        "<iqiqq",
        partition(src, partitions) * 256 + 1,
        src,
        edge_type | 2**30,
        rank,
        dst,
    )
    return prefix + struct.pack(">q", version)


def vertex_key(vid: int, tag_id: int, version: int = 0, partitions: int = 100) -> bytes:
    return struct.pack(
        "<iqi", partition(vid, partitions) * 256 + 1, vid, tag_id
    ) + struct.pack(">q", version)


def murmur64a(data: bytes) -> int:
    def multiply(value: int) -> int:
        return value * 0xC6A4A7935BD1E995 % 2**64

    state = 0xC70F6907 ^ multiply(len(data))
    for start in range(0, len(data), 8):
        word = int.from_bytes(data[start : start + 8], "little")
        if start + 8 <= len(data):
            word = multiply(multiply(word) ^ multiply(word) >> 47)
        state = multiply(state ^ word)
    state = multiply(state ^ state >> 47)
    return to_signed_int64(state ^ state >> 47)


def connected_components(pairs) -> dict[int, tuple[int, int]]:
    """Map each vertex to the minimum vertex ID and the size of its connected component."""
    neighbours = defaultdict(set)
    for src, dst in pairs:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for vertex in neighbours:
        if vertex in components:
            continue
        members, frontier = set(), {vertex}
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbours[v] for v in frontier)) - members
        components |= dict.fromkeys(members, (min(members), len(members)))
    return components


def pagerank(pairs, iterations: int) -> dict[int, float]:
    pairs = set(pairs)
    out_degrees = Counter(src for src, _ in pairs)
    vertices = {vertex for pair in pairs for vertex in pair}
    scores = {vertex: 1 / len(vertices) for vertex in vertices}
    for _ in range(iterations):
        dangling_mass = sum(
            score for vertex, score in scores.items() if vertex not in out_degrees
        )
        new_scores = {
            vertex: (0.15 + 0.85 * dangling_mass) / len(vertices) for vertex in vertices
        }
        for src, dst in pairs:
            new_scores[dst] += 0.85 * scores[src] / out_degrees[src]
        scores = new_scores
    return scores
