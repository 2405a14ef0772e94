"""Find connected components of a relation restricted to groups, without materializing all pairs.

Groups are split into *blocks* small enough for one task. Each task tests only pairs that are not yet connected and
emits a spanning forest, so a block of near duplicates costs one test and one edge per member. The group's *anchor* node
is replicated to every block of a large group to connect the blocks. Members still outside their group's largest
component are then tested against all of the group's blocks, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphkiln.llm.tables import limit_arrow_batches
from graphkiln.operators.analytics import connected_components
from graphkiln.operators.skew import skew_aware_join
from graphkiln.settings import sort_rows, get_shuffle_task_count
from graphkiln.storage import Workspace

_LINK_SCHEMA = "src long, dst long"

# Takes a block's members and returns a function mapping (member index, candidate indices) to the matching candidates.
TestFactory = Callable[[Sequence[dict]], Callable[[int, np.ndarray], np.ndarray]]


def find_components_within_groups(
    members: DataFrame, test_factory: TestFactory, work: Workspace
) -> DataFrame:
    """Return ``node, component`` for every linked node. The component ID is the smallest node ID in the component.

    ``members`` has one row per ``group`` and ``node``, with ``load`` (the fraction of a block the node occupies),
    the group's ``anchor`` and number of ``blocks``, and any additional columns the test requires.
    """
    limit_arrow_batches(members.sparkSession)
    payload_cols = [
        name
        for name in members.columns
        if name not in ("group", "load", "anchor", "blocks")
    ]
    is_anchor = F.col("node") == F.col("anchor")
    block_ids = F.when(is_anchor, _numbers(F.lit(0), F.col("blocks"))).otherwise(
        F.array(_assign_block(F.col("blocks")))
    )
    assigned = members.withColumn("block", F.explode(block_ids))
    blocks = assigned.groupBy("group", "block").agg(
        _collect_members(payload_cols, F.col("node")).alias("first")
    )
    links = work.save(
        blocks.select("first").mapInArrow(
            lambda batches: _find_links_in_tiles(batches, test_factory), _LINK_SCHEMA
        )
    )
    components = label_components(links, work)

    tiles = _build_residual_tiles(
        members.filter(F.col("blocks") > 1), components, payload_cols, work
    )
    if tiles is None:
        return components
    residual_links = work.save(
        tiles.mapInArrow(
            lambda batches: _find_links_in_tiles(batches, test_factory), _LINK_SCHEMA
        )
    )
    return label_components(residual_links.union(components), work)


def label_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Return ``node, component`` for every endpoint of the ``src, dst`` edges.

    Each task contracts its partition's edges into star graphs, one bounded chunk at a time. The stars may overlap and
    are merged with joins.
    """
    chunk_rows = sort_rows(links)
    stars = links.mapInArrow(
        lambda batches: map(_contract_to_stars, _chunk_batches(batches, chunk_rows)),
        _LINK_SCHEMA,
    )
    return work.save(
        connected_components(stars, work).select(
            F.col("vid").alias("node"), "component"
        )
    )


def _build_residual_tiles(
    members: DataFrame, components: DataFrame, payload_cols: list[str], work: Workspace
) -> DataFrame | None:
    """Build *tiles* (block pairs) that pair each block of residual members with itself and every later block.

    Residual members are those outside their group's largest component. Returns None if there are none.
    """
    if members.isEmpty():
        return None
    labelled = members.drop("blocks").join(components, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    component_loads = labelled.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    group_stats = component_loads.groupBy("group").agg(
        F.max(F.struct("load", "component")).alias("main"),
        F.sum("load").alias("load"),
        F.count("*").alias("parts"),
    )
    residual_block_count = F.greatest(
        F.ceil(F.col("load") - F.col("main.load")), F.lit(1)
    )
    disconnected_groups = work.save(
        group_stats.filter(F.col("parts") > 1).select(
            "group",
            F.col("main.component").alias("main"),
            residual_block_count.alias("stray_blocks"),
            (residual_block_count + F.ceil("main.load")).alias("blocks"),
        )
    )
    if disconnected_groups.isEmpty():
        return None

    block = F.col("block")
    n_residual = F.col("stray_blocks")
    n_blocks = F.col("blocks")
    in_main = F.col("component") == F.col("main")
    assigned = skew_aware_join(
        labelled, disconnected_groups, ["group"], spread_by=["node"]
    ).withColumn(
        "block",
        F.when(in_main, n_residual + _assign_block(n_blocks - n_residual)).otherwise(
            _assign_block(n_residual)
        ),
    )
    blocks = assigned.groupBy("group", block, n_residual, n_blocks).agg(
        _collect_members(payload_cols, F.col("component")).alias("members")
    )
    partner_ids = F.when(block < n_residual, _numbers(F.lit(0), n_blocks)).otherwise(
        _numbers(F.lit(0), n_residual)
    )
    replicated = blocks.select(
        "group", block, "members", F.explode(partner_ids).alias("partner")
    )
    tile_key = F.struct(
        "group",
        F.least(block, "partner").alias("low"),
        F.greatest(block, "partner").alias("high"),
    )
    is_first = block <= F.col("partner")
    keyed = replicated.select(
        tile_key.alias("tile"), is_first.alias("is_first"), "members"
    )
    sides = [
        F.first(F.when(F.col("is_first") == side, F.col("members")), ignorenulls=True)
        for side in (True, False)
    ]
    tiles = keyed.repartition(get_shuffle_task_count(members), "tile").groupBy("tile")
    return tiles.agg(sides[0].alias("first"), sides[1].alias("second")).drop("tile")


def _assign_block(count: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node"), count)


def _numbers(start: Column, end: Column) -> Column:
    return F.sequence(start.cast("long"), end - 1)


def _collect_members(payload_cols: list[str], component: Column) -> Column:
    return F.collect_list(F.struct(*payload_cols, component.alias("component")))


def _find_links_in_tiles(
    batches: Iterator[pa.RecordBatch], test_factory: TestFactory
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = set()
        for tile in batch.to_pylist():
            links.update(
                _find_spanning_links(
                    tile["first"], tile.get("second") or [], test_factory
                )
            )
        yield _make_link_batch(*np.array(list(links), np.int64).reshape(-1, 2).T)


def _find_spanning_links(
    first: list[dict], second: list[dict], test_factory: TestFactory
) -> Iterator[tuple[int, int]]:
    """Return edges that merge the members' existing components, testing pairs within one block or across two."""
    members = first + second
    initial_labels = np.array([member["component"] for member in members], np.int64)
    labels = initial_labels.copy()
    find_matches = test_factory(members)
    for idx in range(len(first)):
        start = len(first) if second else idx + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[idx])
        if len(candidates) and len(matches := find_matches(idx, candidates)):
            merged_labels = np.append(labels[matches], labels[idx])
            labels[(labels[:, None] == merged_labels).any(axis=1)] = merged_labels.min()
    changed = labels != initial_labels
    return zip(initial_labels[changed].tolist(), labels[changed].tolist())


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group batches into chunks, yielding each chunk as soon as it reaches ``chunk_rows`` rows."""
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        row_count += batch.num_rows
        if row_count >= chunk_rows:
            yield chunk
            chunk, row_count = [], 0
    if row_count:
        yield chunk


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Link each endpoint to the smallest node in its local component, using root hooking and pointer jumping."""
    endpoints = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    nodes, edge_index = np.unique(
        np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
    )
    edge_index = edge_index.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edge_index.size:
        np.minimum.at(roots, edge_index.max(axis=0), edge_index.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edge_index = roots[edge_index]
        edge_index = edge_index[:, edge_index[0] != edge_index[1]]
    return _make_link_batch(nodes, nodes[roots])


def _make_link_batch(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"src": src, "dst": dst})
