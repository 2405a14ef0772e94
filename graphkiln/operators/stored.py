"""Resolve the records of multiple exports into the state that a store would expose.

Each valid key has one *live* record: the one from the most recent load, regardless of its folder or file. Older
versions are also live. The *latest* record of an identity is its live record with the smallest key.

Each deduplication here is a single aggregation. Filter the valid records first to reduce its cost: any predicate
on the key alone can be pushed below the selection of live records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphkiln.functions import keys
from graphkiln.functions.integers import descending_sort_key
from graphkiln.layout import Layout
from graphkiln.operators.checks import accepted
from graphkiln.operators.graph import EDGE_FIELDS
from graphkiln.operators.records import check_keys
from graphkiln.operators.skew import dedup_by_min, build_ordering_struct


def load_precedence_order() -> list[Column]:
    """Return the sort order for stored rows with the same key. The first row is the live record."""
    return [
        descending_sort_key("load_no"),
        F.col("folder_no"),
        F.col("file_no"),
        F.col("row_no"),
    ]


def filter_valid_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Return the records with a valid key, adding the owner vertex as ``vid``."""
    return accepted(check_keys(records, layout))


def with_other_endpoint(valid_records: DataFrame) -> DataFrame:
    """Add ``far_end``: the destination for an edge record, or the owner vertex for a vertex record."""
    return valid_records.withColumn(
        "far_end",
        F.when(keys.is_edge("key"), keys.key_dst("key")).otherwise(F.col("vid")),
    )


def get_live_records(valid_records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return ``key, value`` and the ``carry`` columns of the live record for each key."""
    return dedup_by_min(
        valid_records, ["key"], ["value", *carry], load_precedence_order()
    )


def get_latest_records(valid_records: DataFrame) -> DataFrame:
    """Return ``key, value`` of the latest live record for each identity."""
    latest = dedup_by_min(
        split_version(valid_records),
        ["identity"],
        ["age", "value"],
        ["age", *load_precedence_order()],
    )
    return latest.select(F.concat("identity", "age").alias("key"), "value")


def split_version(records: DataFrame) -> DataFrame:
    """Split the key into ``identity`` and ``age``, the version bytes, which sort the latest version first."""
    return records.withColumns(
        {"identity": keys.key_identity("key"), "age": keys.version_bytes("key")}
    )


def pair_edge_directions(
    valid_records: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one forward-oriented row per edge version, with its live ``forward`` and ``reverse`` values or null."""
    is_reverse = keys.is_reverse("key")
    edge_records = valid_records.filter(keys.is_edge("key")).withColumn(
        "other", keys.key_dst("key")
    )
    normalized = edge_records.withColumns(
        {
            "src": F.when(is_reverse, F.col("other")).otherwise(F.col("vid")),
            "edge_type": F.abs(keys.key_type("key")),
            "edge_rank": keys.key_rank("key"),
            "dst": F.when(is_reverse, F.col("vid")).otherwise(F.col("other")),
            "version": keys.key_version("key"),
        }
    )
    ranked_value = build_ordering_struct(["value"], load_precedence_order())
    return normalized.groupBy(*EDGE_FIELDS, *within).agg(
        F.min(F.when(~is_reverse, ranked_value))["value"].alias("forward"),
        F.min(F.when(is_reverse, ranked_value))["value"].alias("reverse"),
    )
