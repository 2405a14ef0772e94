"""Build dictionaries that map natural keys to vertex ids."""

from __future__ import annotations

import itertools
import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphkiln.functions.hashing import hashed_id
from graphkiln.layout import Layout
from graphkiln.operators.placement import assign_partition
from graphkiln.operators.skew import apply_skew_aware_window
from graphkiln.storage import Workspace

_NUM_BUCKETS = 4096


def natural_keys(columns_by_kind: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """Return ``kind, natural_key`` for every non-null value in the single-column string or binary DataFrames."""
    key_dfs = [
        df.toDF("natural_key").select(
            F.lit(kind).alias("kind"), F.col("natural_key").cast("binary")
        )
        for kind, dfs in columns_by_kind.items()
        for df in dfs
    ]
    return reduce(DataFrame.union, key_dfs).dropna()


def hash_vertex_ids(keys_df: DataFrame, layout: Layout, work: Workspace) -> DataFrame:
    """Return each distinct ``natural_key`` with its hashed ``vid``. ``keys_with_vid`` above 1 marks a collision."""
    key_counts = keys_df.groupBy("natural_key").agg(F.count("*").alias("uses"))
    dictionary = work.save(key_counts.withColumn("vid", hashed_id("natural_key")))
    vid_counts = dictionary.groupBy("vid").agg(F.count("*").alias("keys_with_vid"))
    flagged = dictionary.join(
        vid_counts.filter(F.col("keys_with_vid") > 1), "vid", "left"
    ).fillna({"keys_with_vid": 1})
    return assign_partition(flagged, layout, "vid").select(
        "natural_key", "vid", "part", "uses", "keys_with_vid"
    )


def assign_dense_ids(
    keys_df: DataFrame,
    layout: Layout,
    work: Workspace,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive ids to the distinct ``kind, natural_key`` pairs.

    The ids are deterministic, cannot collide, and are evenly distributed across partitions. Keys in ``existing``, the
    dictionary from a previous load, keep their ids, and new ids start after the highest existing one.
    """
    key_cols = ["kind", "natural_key"]
    new_keys = keys_df.select(*key_cols).distinct()
    max_id = 0
    if existing is not None:
        new_keys = new_keys.join(existing, key_cols, "left_anti")
        max_id = existing.agg(F.max("vid")).first()[0] or 0
    numbered = number_rows(work.save(new_keys), together=key_cols, order=key_cols)
    dictionary = numbered.select(*key_cols, (F.col("position") + max_id).alias("vid"))
    if existing is not None:
        dictionary = dictionary.union(existing.select(*key_cols, "vid"))
    return assign_partition(dictionary, layout, "vid")


def number_rows(
    df: DataFrame, together: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a deterministic ``position`` from 1 to the row count, without a global sort.

    Rows are hashed on the ``together`` columns into a fixed number of buckets. Within a bucket they are numbered by
    ``order``, which must be unique, and then offset by the total row count of the preceding buckets.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.hash(*together), F.lit(_NUM_BUCKETS)))
    sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = list(
        itertools.accumulate(
            (sizes.get(bucket, 0) for bucket in range(_NUM_BUCKETS)), initial=0
        )
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<long>"), F.col("_bucket")
    )
    numbered = apply_skew_aware_window(
        bucketed, ["_bucket"], order, largest_group=max(sizes.values(), default=0)
    )
    return numbered.withColumn("position", offset + F.col("position")).drop("_bucket")
