"""Read and write exports: a folder per partition, and one Parquet file of strictly ascending keys per non-empty shard.

::

    <export>/part=1/shard=0/part-....parquet
    <export>/part=1/shard=1/part-....parquet
    <export>/part=2/shard=4/part-....parquet
    <export>/_SUCCESS

Files contain ``key`` and ``value``. Some jobs add annotation columns (``notes``) that explain why a record was
included. ``_SUCCESS`` is written last and stores the layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.functions.columns import ColumnLike
from graphkiln.functions.keys import is_edge, is_vertex
from graphkiln.functions.numbers import readable_size
from graphkiln.layout import Layout
from graphkiln.operators.checks import reporting_bad_rows
from graphkiln.operators.placement import (
    assign_key_ranges,
    cluster_by_shard,
    place_by_key,
    enforce_placement,
    sort_by_key,
)
from graphkiln.operators.props import fill_empty_values
from graphkiln.operators.records import with_partition_counts
from graphkiln.sources.hubs import (
    find_skewed_shards,
    sort_skewed_shards,
    exclude_skewed_shards,
)
from graphkiln.sources.outputs import (
    SUCCESS_MARKER,
    MARK_SUCCESS_OPTION,
    STARTED_MARKER,
    resolve_table_save_mode,
)
from graphkiln.storage import Folder, Workspace, estimate_input_bytes
from graphkiln.threads import run_concurrently

UPDATING_MARKER = "_UPDATING"

WRITE_OPTIONS = {
    # Write one file per shard, regardless of the session config.
    "maxRecordsPerFile": "0",
    # Keys are unique, so Parquet would build a dictionary only to discard it.
    "parquet.enable.dictionary#key": "false",
    # An export can span several commits, so the success marker is written explicitly after the last one.
    MARK_SUCCESS_OPTION: "false",
}

_LARGE_FILE_BYTES = 8 * 2**20


class IncompleteExportError(FileNotFoundError):
    """Raised when a path does not contain a complete export."""


@reporting_bad_rows()
def write_export(
    records: DataFrame,
    path: str,
    layout: Layout,
    *,
    replace: bool = False,
    sized_by: DataFrame | None = None,
) -> None:
    """Write ``key, value`` records as an export. Nulls become the empty value; duplicate keys fail the job.

    If ``part`` and ``shard`` are missing, they are derived from the key. With ``replace``, an existing export at the
    path is fully overwritten, regardless of its layout.

    For large inputs, rows are first counted per shard to detect skew. If the records are expensive to compute, pass
    ``sized_by`` to count instead: a DataFrame with at least one row per record and the same shard assignment.
    """
    if "value" not in records.columns:
        raise ValueError("the records of an export need a value column")
    mode = resolve_table_save_mode(records, path, replace, is_export=True)
    export_folder = Folder(records.sparkSession, path)
    placed = _ensure_placed(fill_empty_values(records), layout)
    with Workspace(records.sparkSession) as workspace:
        if layout.file_records:
            placed, skewed_shards = (
                assign_key_ranges(
                    workspace.save(enforce_placement(placed, layout)), layout, workspace
                ),
                [],
            )
        else:
            skewed_shards = find_skewed_shards(
                placed if sized_by is None else _ensure_placed(sized_by, layout), layout
            )
        sorted_shards = sort_skewed_shards(placed, skewed_shards, layout, workspace)
        publish(
            prepare_for_write(exclude_skewed_shards(placed, skewed_shards), layout),
            path,
            mode,
        )
        with export_folder.marked_until_done(STARTED_MARKER):
            publish_hubs(sorted_shards, path)
            export_folder.mark(SUCCESS_MARKER, str(layout))


def prepare_for_write(
    placed: DataFrame,
    layout: Layout,
    within: Sequence[str] = (),
    tie_breakers: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Validate shard assignments, cluster the records by shard, and sort them by key without duplicates.

    To write several exports at once, pass the partition columns that identify each export in ``within``.
    """
    return sort_by_key(
        cluster_by_shard(enforce_placement(placed, layout), layout, within),
        within,
        tie_breakers,
    )


def publish(
    sorted_df: DataFrame,
    path: str,
    mode: str,
    within: Sequence[str] = (),
    overwrite: str = "static",
) -> None:
    """Write prepared records. They are already ordered by the partition columns, so the writer adds no extra sort."""
    writer = sorted_df.write.mode(mode).options(
        **WRITE_OPTIONS, partitionOverwriteMode=overwrite
    )
    writer.partitionBy(*within, "part", "shard").parquet(path)


def publish_hubs(sorted_shards: dict[str, DataFrame], path: str) -> None:
    """Write each skewed shard to its folder under ``path``, using the same writer and options as the other shards."""

    def write_shard(shard_path: str) -> None:
        sorted_shards[shard_path].write.mode("overwrite").options(
            **WRITE_OPTIONS
        ).parquet(f"{path}/{shard_path}")

    if sorted_shards:
        spark = next(iter(sorted_shards.values())).sparkSession
        run_concurrently(
            spark, *[partial(write_shard, shard_path) for shard_path in sorted_shards]
        )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path has been fully written and no update is in progress."""
    folder = Folder(spark, path)
    return folder.has(SUCCESS_MARKER) and not folder.has(UPDATING_MARKER)


def read_stored_layout(spark: SparkSession, path: str) -> Layout | None:
    """Return the partition and shard layout of a complete export, or None for a legacy export that does not store it."""
    marker_text = Folder(spark, path).read_mark(SUCCESS_MARKER)
    return Layout.parse(marker_text) if marker_text[:1].isdigit() else None


def read_export(spark: SparkSession, path: str, notes: str | None = None) -> DataFrame:
    """Read a complete export as ``part, shard, pos, key, value``, where ``pos`` is the row index within the file.

    ``notes`` is the DDL schema of any additional columns to read, such as ``"reason string"``.
    """
    df = _scan_export(spark, path, notes)
    data_columns = [name for name in df.columns if name not in ("part", "shard")]
    columns = [
        "part",
        "shard",
        F.col("_metadata.row_index").alias("pos"),
        *data_columns,
    ]
    if estimate_input_bytes(df) <= _LARGE_FILE_BYTES:
        return df.select(columns)
    # Many small files inflate Spark's split size. Scan large files separately so a supernode's file uses all cores.
    is_large = F.col("_metadata.file_size") > _LARGE_FILE_BYTES
    return (
        df.filter(is_large).select(columns).union(df.filter(~is_large).select(columns))
    )


def read_exports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union exports, given oldest first, into one DataFrame of stored records with a 1-based ``load_no``.

    The result carries the exports' partition counts, so a job configured with a different count rejects it.
    """
    column_mapping = {"part": "folder_no", "shard": "file_no", "pos": "row_no"}
    export_dfs = [
        read_export(spark, path).select(
            F.lit(load_no).cast("long").alias("load_no"), "*"
        )
        for load_no, path in enumerate(paths, start=1)
    ]
    partition_counts = {
        layout.partitions
        for path in paths
        if (layout := read_stored_layout(spark, path))
    }
    return with_partition_counts(
        reduce(DataFrame.unionByName, export_dfs).withColumnsRenamed(column_mapping),
        partition_counts,
    )


def export_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per export file with its record count, payload size and size on disk."""
    by_file = _scan_export(spark, path).groupBy(
        "part",
        "shard",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_bytes"),
    )
    file_stats = by_file.agg(
        F.count("*").alias("records"),
        F.sum(F.length("key") + F.length("value")).alias("payload_bytes"),
    )
    return file_stats.select(
        "part",
        "shard",
        "records",
        "payload_bytes",
        readable_size("payload_bytes").alias("payload_size"),
        "file_bytes",
        readable_size("file_bytes").alias("file_size"),
        "file",
    )


def summarise_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per export shard with its file count, record counts by kind and key range."""
    return summarise_files(_scan_export(spark, path), "part", "shard")


def summarise_files(scan_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Aggregate a scan of export files into file count, record counts by kind and key range per partition folder."""
    file_stats = scan_df.groupBy(*partition_cols, "_metadata.file_name").agg(
        F.count("*").alias("records"),
        F.count_if(is_vertex("key")).alias("vertex_records"),
        F.count_if(is_edge("key")).alias("edge_records"),
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
    )
    return file_stats.groupBy(*partition_cols).agg(
        F.count("*").alias("files"),
        *[
            F.sum(name).alias(name)
            for name in ("records", "vertex_records", "edge_records")
        ],
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
    )


def _ensure_placed(records: DataFrame, layout: Layout) -> DataFrame:
    return records if "shard" in records.columns else place_by_key(records, layout)


def _scan_export(spark: SparkSession, path: str, notes: str | None = None) -> DataFrame:
    if not is_complete(spark, path):
        raise IncompleteExportError(f"{path} holds no finished export")
    schema = ", ".join(
        filter(None, ["key binary, value binary", notes, "part int, shard int"])
    )
    return spark.read.schema(schema).parquet(path)
