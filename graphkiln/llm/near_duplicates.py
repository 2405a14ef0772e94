"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

1. Sketch every text and collapse texts with identical shingle sets into one *node*.
2. Bucket nodes by the bands of their signatures. Within each bucket, the Bayesian test prunes pairs that are unlikely
   to be similar, and the remaining pairs connect the nodes into *clusters*. Only signatures are shuffled.
3. Co-locate each cluster's texts, once, and verify the remaining pairs on their full shingle sets.

No step materializes all pairs in a group or holds more than two of its blocks in a task; see :mod:`.linking`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphkiln.functions.columns import quoted_col, unique_column_name
from graphkiln.llm.linking import find_components_within_groups, label_components
from graphkiln.llm.minhash import ExactJaccardTest, SignatureTest, SimilarityConfig
from graphkiln.llm.tables import make_arrow_udf, text_or_empty
from graphkiln.operators.skew import skew_aware_join
from graphkiln.settings import get_max_broadcast_rows
from graphkiln.storage import Workspace

# Shingle budget per row of a block. Longer texts count as more than one row, so their blocks hold fewer rows.
_SHINGLES_PER_ROW = 2000


def find_near_duplicates(
    docs: DataFrame,
    work: Workspace,
    similarity: SimilarityConfig | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Return ``key, n_shingles, component_id, kept`` for each row. Keys must be integers.

    ``component_id`` is the smallest key in the row's connected component of similar texts, and the row with that key is
    marked ``kept``. Every match is verified exactly, and the false-negative rate is bounded by ``similarity``, which
    defaults to five-word shingles and a threshold of 0.8. ``block_rows`` limits how much of one group a task holds and
    does not affect the result.

    Texts are never truncated. Null or blank texts have no shingles and match nothing. Rows with a null key also match
    nothing and get a null component. Both are kept. Rows that share a key are treated as one document with the matches
    of all its texts, and each gets an output row. Empty input gives empty output. Other columns are not read.
    """
    if block_rows < 2:
        raise ValueError(f"block_rows must be at least 2, not {block_rows}")
    similarity = similarity or SimilarityConfig()
    texts = docs.select(
        quoted_col(key).cast("long").alias("id"),
        text_or_empty(text).cast("binary").alias("text"),
    )
    sketch_udf = make_arrow_udf(
        docs.sparkSession,
        similarity.sketch,
        "n_shingles long, digest binary, signature binary",
    )
    sketches = work.save(
        texts.select("id", sketch_udf("text").alias("sketch")).select("id", "sketch.*")
    )

    is_eligible = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "signature")]
    by_digest = sketches.filter(is_eligible).groupBy("digest")
    nodes = work.save(
        by_digest.agg(
            F.min("id").alias("node"), F.max("id").alias("last"), *sketch_aggs
        )
    )

    buckets = work.save(_build_bucket_members(nodes, similarity, block_rows, work))
    collision_counts = work.save(
        buckets.groupBy("node").agg(F.sum("company").alias("company"))
    )
    candidate_nodes = work.save(
        _prefilter_for_join(
            nodes.select("node", "n_shingles", "signature"), collision_counts, "node"
        ).join(collision_counts, "node")
    )
    candidates = buckets.drop("company").join(
        candidate_nodes.select("node", "signature"), "node"
    )
    clusters = find_components_within_groups(
        candidates, partial(SignatureTest, similarity), work
    )
    cluster_members = work.save(
        _build_cluster_members(clusters, candidate_nodes, texts, block_rows, work)
    )
    components = find_components_within_groups(
        cluster_members, partial(ExactJaccardTest, similarity), work
    )

    duplicated_nodes = nodes.filter(F.col("node") != F.col("last")).select(
        "digest", "node"
    )
    exact_matches = skew_aware_join(
        sketches.filter(is_eligible).select("id", "digest"),
        duplicated_nodes,
        ["digest"],
        spread_by=["id"],
    )
    labels = label_components(
        components.toDF("src", "dst").union(
            work.save(exact_matches.select("id", "node"))
        ),
        work,
    )
    component = F.coalesce("component", "id")
    return (
        sketches.select("id", "n_shingles")
        .join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(key),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    work: Workspace,
    similarity: SimilarityConfig | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, preserving the input schema.

    Rows that share a kept key are deduplicated to the one whose text sorts first. All rows with a null key are kept.
    """
    join_key = unique_column_name(docs, "listed")
    row_number_col = unique_column_name(docs, "nth")
    results = find_near_duplicates(docs, work, similarity, key=key, text=text).toDF(
        join_key, "size", "component", "kept"
    )
    key_counts = (
        results.filter(F.col(join_key).isNotNull()).groupBy(join_key, "kept").count()
    )
    flagged_keys = work.save(key_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    join_condition = quoted_col(key) == F.col(join_key)
    join_hint = (
        "broadcast"
        if _is_broadcastable(flagged_keys.select(join_key))
        else "shuffle_hash"
    )
    unique_docs = docs.join(
        flagged_keys.select(join_key).hint(join_hint), join_condition, "left_anti"
    )
    duplicate_keys = flagged_keys.filter("kept").select(join_key)
    if duplicate_keys.isEmpty():
        return unique_docs
    dedup_window = Window.partitionBy(quoted_col(key)).orderBy(
        quoted_col(text).asc_nulls_last()
    )
    ranked = docs.join(
        duplicate_keys.hint(join_hint), join_condition, "left_semi"
    ).withColumn(row_number_col, F.row_number().over(dedup_window))
    return unique_docs.union(
        ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )


def _build_bucket_members(
    nodes: DataFrame, similarity: SimilarityConfig, block_rows: int, work: Workspace
) -> DataFrame:
    """Return the members of every LSH bucket with more than one node.

    Buckets with identical membership, which near duplicates often produce, are deduplicated. ``company`` is the
    collision count: the bucket's size summed over all bands that produced it.
    """
    band_size = similarity.band_rows
    band_starts = range(1, similarity.hashes - band_size + 2, band_size)
    band_hashes = F.array(
        *[
            F.xxhash64(F.lit(start), F.substring("signature", start, band_size))
            for start in band_starts
        ]
    )
    entries = nodes.select("node", F.explode(band_hashes).alias("group"))
    bucket_stats = entries.groupBy("group").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
        F.min("node").alias("anchor"),
    )
    by_membership = bucket_stats.filter(F.col("size") > 1).groupBy(
        "size", "roster", "anchor"
    )
    buckets = by_membership.agg(
        F.min("group").alias("group"), F.sum("size").alias("company")
    )
    block_count = F.ceil(F.col("size") / block_rows).alias("blocks")
    buckets = work.save(buckets.select("group", "anchor", "company", block_count))

    # Only multi-block buckets need salting, and there are few of them.
    large_buckets = buckets.filter(F.col("blocks") > 1).select(
        "group", F.col("blocks").alias("salts")
    )
    with_salt_counts = skew_aware_join(
        _prefilter_for_join(entries, buckets, "group"),
        large_buckets,
        ["group"],
        "left",
        spread_by=["node"],
    )
    salted_entries = with_salt_counts.select(
        "node",
        "group",
        F.pmod(F.xxhash64("node"), F.coalesce("salts", F.lit(1))).alias("salt"),
    )
    replicated_buckets = buckets.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    return (
        salted_entries.join(replicated_buckets, ["group", "salt"])
        .drop("salt")
        .withColumn("load", F.lit(1 / block_rows))
    )


def _build_cluster_members(
    clusters: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    block_rows: int,
    work: Workspace,
) -> DataFrame:
    """Return cluster members with their texts. The anchor has the most LSH collisions, so is likely the original."""
    load = F.greatest(F.lit(1.0), F.col("n_shingles") / _SHINGLES_PER_ROW) / block_rows
    cluster_nodes = clusters.withColumnRenamed("component", "group").join(nodes, "node")
    members = work.save(cluster_nodes.withColumn("load", load).drop("n_shingles"))
    group_stats = members.groupBy("group").agg(
        F.max(F.struct("company", "node")).node.alias("anchor"),
        F.ceil(F.sum("load")).alias("blocks"),
    )
    enriched_members = skew_aware_join(
        members.drop("company"), work.save(group_stats), ["group"], spread_by=["node"]
    )
    member_texts = _prefilter_for_join(
        texts.withColumnRenamed("id", "node"), clusters, "node"
    )
    # Deduplicate identical rows, which would otherwise all hash to the same block.
    return member_texts.join(enriched_members.hint("shuffle_hash"), "node").distinct()


def _prefilter_for_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Drop rows with no match in ``other_df`` ahead of a join, if its keys are few enough to broadcast."""
    keys = other_df.select(key)
    return (
        df.join(F.broadcast(keys), key, "left_semi") if _is_broadcastable(keys) else df
    )


def _is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a single column of longs is small enough to broadcast. The row limit also bounds its byte size."""
    return keys.count() <= get_max_broadcast_rows(keys)
