"""Audits that check whether stored files can be ingested and whether they contain the expected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphkiln.functions import keys
from graphkiln.functions.columns import with_pushdown_barrier, first_match
from graphkiln.functions.dates import UNDATED_VERSION
from graphkiln.functions.integers import to_big_endian
from graphkiln.functions.values import EMPTY_VALUE
from graphkiln.layout import Layout
from graphkiln.operators.reading import with_name_and_count
from graphkiln.operators.records import classify_records
from graphkiln.operators.skew import dedup_by_min, apply_skew_aware_window
from graphkiln.operators.stored import (
    get_live_records,
    load_precedence_order,
    pair_edge_directions,
    filter_valid_records,
)
from graphkiln.storage import Workspace

FOLDER_ID_COLUMNS = ("load_no", "folder_no")
FILE_ID_COLUMNS = (*FOLDER_ID_COLUMNS, "file_no")

# Sweep-line event order for equal keys: range start, then records, then range end, so both bounds are inclusive.
_OPENS, _RECORD, _CLOSES = 0, 1, 2


def check_placement(stored: DataFrame, layout: Layout) -> DataFrame:
    """Return rows whose key, folder or file does not match the partition or shard of their owner vertex.

    ``problem`` names the first failed check. In a layout split by key range, the owner does not determine the file,
    so ``expected_shard`` is null.
    """
    placements = classify_records(stored).withColumns(
        {
            "key_part": F.when(
                keys.has_valid_key_length("key"), keys.key_partition("key")
            ),
            "expected_part": layout.partition_of("vid"),
            "expected_shard": (
                layout.shard_of("vid")
                if layout.file_records is None
                else F.lit(None).cast("int")
            ),
        }
    )
    problem = first_match(
        [
            (F.col("vid").isNull(), "key_length"),
            (F.col("key_part") != F.col("expected_part"), "key_partition"),
            (F.col("folder_no") != F.col("expected_part"), "wrong_folder"),
            (F.col("file_no") != F.col("expected_shard"), "wrong_file"),
        ]
    )
    violations = placements.withColumn(
        "problem", with_pushdown_barrier(problem)
    ).filter(F.col("problem").isNotNull())
    return violations.select(
        *FILE_ID_COLUMNS,
        "row_no",
        "problem",
        "key_part",
        "expected_part",
        "expected_shard",
    )


def verify_export_order(stored: DataFrame) -> DataFrame:
    """Return one row per file, marked ``ok`` if its keys strictly increase, have valid lengths and share a partition."""
    windowed = apply_skew_aware_window(
        stored.select(*FILE_ID_COLUMNS, "row_no", "key"),
        FILE_ID_COLUMNS,
        ["row_no"],
        previous=["key"],
    )
    key = F.col("key")
    previous_key = F.col("previous_key")
    file_stats = windowed.groupBy(*FILE_ID_COLUMNS).agg(
        F.count("*").alias("records"),
        F.count_if(key == previous_key).alias("repeats"),
        F.count_if(key < previous_key).alias("inversions"),
        F.min(F.when(key <= previous_key, F.col("row_no"))).alias("first_bad_row"),
        F.count_if(~keys.has_valid_key_length(key)).alias("bad_lengths"),
        F.count_distinct(
            F.when(keys.has_valid_key_length(key), keys.key_partition(key))
        ).alias("key_parts"),
    )
    is_ok = (
        F.col("first_bad_row").isNull()
        & (F.col("bad_lengths") == 0)
        & (F.col("key_parts") == 1)
    )
    return file_stats.withColumn("ok", is_ok)


def check_reverse_edges(stored: DataFrame, layout: Layout) -> DataFrame:
    """Count edges whose forward and reverse values match, differ or are missing, per load and edge type."""
    forward = F.col("forward")
    reverse = F.col("reverse")
    edges = pair_edge_directions(
        filter_valid_records(stored, layout), within=["load_no"]
    )
    return edges.groupBy("load_no", "edge_type").agg(
        F.count_if(forward == reverse).alias("matched"),
        F.count_if(forward != reverse).alias("value_differs"),
        F.count_if(reverse.isNull()).alias("missing_reverse"),
        F.count_if(forward.isNull()).alias("missing_forward"),
    )


def find_overlapping_files(
    stored: DataFrame, layout: Layout, work: Workspace
) -> DataFrame:
    """Find pairs of files in the same folder whose ranges of valid keys overlap.

    Returns ``file_a, file_b``, the shared range ``from_key, to_key``, and its record count, ``records_inside``. The
    count comes from ranking the bounds among each file's keys, which avoids replicating records for every pair.
    """
    key_counts = work.save(
        filter_valid_records(stored, layout)
        .groupBy(*FILE_ID_COLUMNS, "key")
        .agg(F.count("*").alias("copies"))
    )
    key_ranges = work.save(
        key_counts.groupBy(*FILE_ID_COLUMNS).agg(
            F.min("key").alias("from_key"), F.max("key").alias("to_key")
        )
    )
    overlaps = work.save(_find_overlapping_pairs(key_ranges))

    pair = F.struct("file_a", "file_b", "from_key", "to_key").alias("pair")
    overlaps_by_file = overlaps.select(
        "*", pair, F.explode(F.array("file_a", "file_b")).alias("file_no")
    )
    boundary_events = _build_range_events(overlaps_by_file).select(
        *FILE_ID_COLUMNS, "key", "event", "pair", F.lit(0).alias("copies")
    )
    events = boundary_events.unionByName(
        key_counts.withColumn("event", F.lit(_RECORD)), allowMissingColumns=True
    )
    running_counts = apply_skew_aware_window(
        events, FILE_ID_COLUMNS, ["key", "event"], running=["copies"], work=work
    )
    running_counts = running_counts.filter(F.col("event") != _RECORD)

    signed_count = F.when(F.col("event") == _OPENS, -F.col("running_copies")).otherwise(
        F.col("running_copies")
    )
    overlap_counts = running_counts.groupBy(*FOLDER_ID_COLUMNS, "pair").agg(
        F.sum(signed_count).alias("records_inside")
    )
    return overlap_counts.select(*FOLDER_ID_COLUMNS, "pair.*", "records_inside")


def compute_export_statistics(stored: DataFrame, layout: Layout) -> DataFrame:
    """Compute exact counts of live records, identities, owner vertices and bytes per tag and signed edge type.

    Values are reduced to their lengths before the first shuffle, and each level is rolled up from the one below.
    """
    value_metrics = {
        "value_bytes": F.length("value").cast("long"),
        "is_empty": F.col("value") == F.lit(EMPTY_VALUE),
    }
    live_records = dedup_by_min(
        filter_valid_records(stored, layout).withColumns(value_metrics),
        ["key"],
        list(value_metrics),
        load_precedence_order(),
    )
    identity_stats = live_records.groupBy(
        keys.key_identity("key").alias("identity"), keys.key_kind("key").alias("kind")
    ).agg(
        F.count("*").alias("records"),
        F.sum(F.length("key") + F.col("value_bytes")).alias("payload_bytes"),
        F.max("value_bytes").alias("max_value_bytes"),
        F.count_if("is_empty").alias("empty_values"),
    )
    record_count = F.sum("records").alias("records")
    size_aggs = [
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("max_value_bytes").alias("max_value_bytes"),
        F.sum("empty_values").alias("empty_values"),
    ]
    by_owner = identity_stats.groupBy(
        "kind", keys.key_type("identity").alias("type_id"), keys.key_owner("identity")
    )
    owner_stats = by_owner.agg(
        record_count, F.count("*").alias("identities"), *size_aggs
    )
    return owner_stats.groupBy("kind", "type_id").agg(
        record_count,
        F.sum("identities").alias("identities"),
        F.count("*").alias("owners"),
        *size_aggs,
    )


def reconcile_source_with_store(
    source_edges: DataFrame,
    stored: DataFrame,
    layout: Layout,
    edge_type: int = 1,
    edge_rank: int = 0,
    version: int = UNDATED_VERSION,
) -> DataFrame:
    """Return the ``src, dst`` pairs that differ between an edge list and the stored edges of one type, rank and version.

    ``status`` is ``missing`` (only in the source), ``extra`` (only in the store), ``unreadable`` (the stored value
    cannot be decoded) or ``different`` (the stored value matches none of the pair's ``source_lines``).
    """
    in_scope = keys.has_type_and_rank("key", edge_type, edge_rank) & (
        keys.version_bytes("key") == to_big_endian(version)
    )
    stored_edges = with_name_and_count(
        get_live_records(filter_valid_records(stored.filter(in_scope), layout))
    )
    columns = ["src", "dst", "props.name", "props.cnt"]
    combined = source_edges.select(*columns, F.lit(False).alias("is_stored")).union(
        stored_edges.select(*columns, F.lit(True))
    )
    variants = combined.groupBy("src", "dst", "name", "cnt").agg(
        F.count_if(~F.col("is_stored")).alias("lines"),
        F.bool_or("is_stored").alias("is_stored"),
    )
    pairs = variants.groupBy("src", "dst").agg(
        F.sum("lines").alias("source_lines"),
        F.bool_or("is_stored").alias("is_stored"),
        F.bool_or(F.col("name").isNull()).alias("is_unreadable"),
        F.bool_or(F.col("is_stored") & (F.col("lines") > 0)).alias("agrees"),
    )
    status = (
        F.when(~F.col("is_stored"), "missing")
        .when(F.col("source_lines") == 0, "extra")
        .when(F.col("is_unreadable"), "unreadable")
        .otherwise("different")
    )
    return pairs.filter(~F.col("agrees")).select(
        "src", "dst", status.alias("status"), "source_lines"
    )


def reconcile_load_counts(
    source_edges: DataFrame, export: DataFrame, layout: Layout
) -> DataFrame:
    """Compare the number of records emitted by the source edges with the number in the export, per partition."""
    endpoints = source_edges.select(F.explode(F.array("src", "dst")).alias("vid"))
    emitted_counts = endpoints.groupBy(layout.partition_of("vid").alias("part")).agg(
        F.count("*").alias("emitted")
    )
    written_counts = export.groupBy("part").agg(
        F.count_if(~keys.is_reverse("key")).alias("forward_written"),
        F.count_if(keys.is_reverse("key")).alias("reverse_written"),
        F.count_distinct(keys.key_owner("key")).alias("owners"),
    )
    partitions = export.sparkSession.range(1, layout.partitions + 1).select(
        F.col("id").cast("int").alias("part")
    )
    counts = (
        partitions.join(emitted_counts, "part", "left")
        .join(written_counts, "part", "left")
        .fillna(0)
    )
    dropped = F.col("emitted") - F.col("forward_written") - F.col("reverse_written")
    return counts.select(
        "part",
        "emitted",
        "forward_written",
        "reverse_written",
        dropped.alias("dropped"),
        "owners",
    )


def _build_range_events(key_ranges: DataFrame) -> DataFrame:
    """Explode each range into a start event and an end event, with the corresponding bound as ``key``."""
    events = [
        F.struct(F.col(bound).alias("key"), F.lit(event).alias("event"))
        for bound, event in (("from_key", _OPENS), ("to_key", _CLOSES))
    ]
    return key_ranges.select("*", F.inline(F.array(*events)))


def _find_overlapping_pairs(key_ranges: DataFrame) -> DataFrame:
    """Pair each file with the files that start within its key range. The sweep never generates non-overlapping pairs."""
    events = _build_range_events(key_ranges).withColumn(
        "opened", (F.col("event") == _OPENS).cast("long")
    )
    running_counts = apply_skew_aware_window(
        events, FOLDER_ID_COLUMNS, ["key", "event", "file_no"], running=["opened"]
    )
    ranked_files = running_counts.groupBy(
        *FOLDER_ID_COLUMNS, F.struct("file_no", "from_key", "to_key").alias("file")
    ).agg(
        F.min("running_opened").alias("nth"),
        F.max("running_opened").alias("last_partner"),
    )
    earlier_files = ranked_files.filter(F.col("last_partner") > F.col("nth")).select(
        *FOLDER_ID_COLUMNS,
        F.col("file").alias("earlier"),
        F.explode(F.sequence(F.col("nth") + 1, "last_partner")).alias("nth"),
    )
    return earlier_files.join(ranked_files, [*FOLDER_ID_COLUMNS, "nth"]).select(
        *FOLDER_ID_COLUMNS,
        F.least("earlier.file_no", "file.file_no").alias("file_a"),
        F.greatest("earlier.file_no", "file.file_no").alias("file_b"),
        "file.from_key",
        F.least("earlier.to_key", "file.to_key").alias("to_key"),
    )
