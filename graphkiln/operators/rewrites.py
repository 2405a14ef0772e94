"""Derive the records of a new export from stored records. Every result has unique keys and is ready to write.

Stored and pending records must be valid and include their owner ``vid``, as returned by
``graphkiln.operators.stored.filter_valid_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphkiln.functions import keys
from graphkiln.layout import Layout
from graphkiln.operators.graph import distinct_vertex_ids, with_reverse_edges
from graphkiln.operators.placement import assign_partition, assign_shard
from graphkiln.operators.props import fill_empty_values
from graphkiln.operators.records import PLACED_COLUMNS, encode_edge_keys
from graphkiln.operators.skew import LookupTable, build_ordering_struct
from graphkiln.operators.stored import (
    get_live_records,
    load_precedence_order,
    pair_edge_directions,
    split_version,
    with_other_endpoint,
)
from graphkiln.storage import Workspace


def upsert_records(stored: DataFrame, pending: DataFrame) -> DataFrame:
    """Upsert pending records into the live records. The pending value takes precedence on a matching key.

    ``outcome`` is ``inserted``, ``kept``, ``updated`` or ``unchanged``. Both sides are deduplicated and matched in a
    single shuffle.
    """
    old_df = stored.select(
        "key", build_ordering_struct(["value"], load_precedence_order()).alias("old")
    )
    new_df = fill_empty_values(pending).select("key", F.col("value").alias("new"))
    combined = old_df.unionByName(new_df, allowMissingColumns=True)
    matched = combined.groupBy("key").agg(
        F.min("old")["value"].alias("old"), F.min("new").alias("new")
    )

    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(new != old, "updated")
    )
    return matched.select(
        "key",
        F.coalesce(new, old).alias("value"),
        outcome.otherwise("unchanged").alias("outcome"),
    )


def get_changed_records(stored: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the pending records that change the latest value of a vertex or edge.

    ``reason`` is ``new`` for an identity that is not stored, ``newer`` for a later version with a different value,
    and ``replaced`` for the latest stored version with a different value.
    """
    stored_version = build_ordering_struct(
        ["age", "value"], ["age", *load_precedence_order()]
    ).alias("old")
    pending_version = F.struct("age", "value").alias("new")
    old_df = split_version(stored).select("identity", stored_version)
    new_df = split_version(fill_empty_values(pending)).select(
        "identity", pending_version
    )
    combined = old_df.unionByName(new_df, allowMissingColumns=True)
    latest = combined.groupBy("identity").agg(
        F.min("old").alias("old"), F.min("new").alias("new")
    )

    old, new = F.col("old"), F.col("new")
    is_changed = old.isNull() | (
        (new["age"] <= old["age"]) & (new["value"] != old["value"])
    )
    reason = (
        F.when(old.isNull(), "new")
        .when(new["age"] < old["age"], "newer")
        .otherwise("replaced")
    )
    return latest.filter(new.isNotNull() & is_changed).select(
        F.concat("identity", new["age"]).alias("key"),
        new["value"].alias("value"),
        reason.alias("reason"),
    )


def compact_records(stored: DataFrame) -> DataFrame:
    """Return the latest record for each identity, with its number of ``dropped_versions``."""
    versions = split_version(get_live_records(stored)).groupBy("identity")
    latest = versions.agg(
        F.min(F.struct("age", "value")).alias("newest"),
        (F.count("*") - 1).alias("dropped_versions"),
    )
    return latest.select(
        F.concat("identity", "newest.age").alias("key"),
        "newest.value",
        "dropped_versions",
    )


def reshard_records(
    stored: DataFrame, old_layout: Layout, new_layout: Layout
) -> DataFrame:
    """Recompute the key, partition and shard of each live record for ``new_layout``, and add its ``old_part``."""
    live = get_live_records(stored, carry=["vid"])
    sharded = assign_shard(assign_partition(live, new_layout, "vid"), new_layout, "vid")
    rekeyed = sharded.withColumns(
        {
            "key": keys.replace_key_partition("key", "part"),
            "old_part": old_layout.partition_of("vid"),
        }
    )
    return rekeyed.select(*PLACED_COLUMNS, "old_part")


def remove_vertex_records(
    stored: DataFrame, vertices: DataFrame, work: Workspace
) -> DataFrame:
    """Return the live records whose owner and destination are both absent from the ``vid`` column of ``vertices``."""
    deleted_ids = LookupTable(distinct_vertex_ids(vertices), work=work)
    with_endpoints = with_other_endpoint(stored)
    return get_live_records(
        deleted_ids.join_each(with_endpoints, ["vid", "far_end"], "left_anti")
    )


def build_reverse_edge_patch(stored: DataFrame, layout: Layout) -> DataFrame:
    """Build the patch records that, when loaded last, give every edge both directions with the forward value.

    ``reason`` is ``missing_forward``, ``missing_reverse`` or ``value_differs``.
    """
    forward = F.col("forward")
    reverse = F.col("reverse")
    mismatched = pair_edge_directions(stored).filter(~forward.eqNullSafe(reverse))
    reason = F.when(forward.isNull(), "missing_forward").when(
        reverse.isNull(), "missing_reverse"
    )
    to_repair = with_reverse_edges(mismatched).filter(
        (F.col("edge_type") > 0) == forward.isNull()
    )
    patch = to_repair.withColumns(
        {
            "value": F.coalesce(forward, reverse),
            "reason": reason.otherwise("value_differs"),
        }
    )
    return assign_shard(encode_edge_keys(patch, layout), layout, "src").select(
        *PLACED_COLUMNS, "reason"
    )


def get_neighbourhood_records(
    stored: DataFrame, seeds: DataFrame, max_hops: int, work: Workspace
) -> DataFrame:
    """Return the live records of the subgraph induced by the vertices within ``max_hops`` forward edges of a seed.

    ``hops`` is the distance from the nearest seed to the record's owner.
    """
    with_endpoints = with_other_endpoint(stored)
    edges = (
        with_endpoints.filter(keys.is_edge("key") & ~keys.is_reverse("key"))
        .select("vid", "far_end")
        .distinct()
    )
    reachable = LookupTable(
        _breadth_first_search(
            work.save(edges), distinct_vertex_ids(seeds), max_hops, work
        ),
        work=work,
    )
    subgraph = reachable.join_each(
        with_endpoints, ["vid", "far_end"]
    ).withColumnRenamed("vid_hops", "hops")
    return get_live_records(subgraph, carry=["hops"])


def _breadth_first_search(
    edges: DataFrame, seeds: DataFrame, max_hops: int, work: Workspace
) -> DataFrame:
    visited = work.save(seeds.withColumn("hops", F.lit(0)))
    for hops in range(1, max_hops + 1):
        frontier = visited.filter(F.col("hops") == hops - 1).select("vid")
        frontier_size = frontier.count()
        if not frontier_size:
            break
        out_edges = LookupTable(frontier, row_count=frontier_size, work=work).join(
            edges, "vid", "left_semi"
        )
        neighbors = out_edges.select(
            F.col("far_end").alias("vid"), F.lit(hops).alias("hops")
        )
        visited = work.advance(
            visited,
            visited.union(neighbors).groupBy("vid").agg(F.min("hops").alias("hops")),
        )
    return visited
