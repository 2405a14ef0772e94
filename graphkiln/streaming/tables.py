"""Fault-tolerant Parquet tables that are updated by micro-batches.

A batch may be replayed after a failure. Every table therefore has an idempotent ``combine`` step that deduplicates
its rows by key, so processing the same rows twice does not change the result.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.layout import Layout
from graphkiln.operators.records import dedup_keys
from graphkiln.operators.skew import skew_aware_join, dedup_by_min
from graphkiln.sources.export import (
    UPDATING_MARKER,
    IncompleteExportError,
    prepare_for_write,
    is_complete,
    publish,
    publish_hubs,
)
from graphkiln.sources.hubs import (
    find_skewed_shards,
    partition_path,
    sort_skewed_shards,
    exclude_skewed_shards,
)
from graphkiln.sources.outputs import SUCCESS_MARKER, write_table
from graphkiln.storage import Folder, ScratchFolder, Workspace

Transform = Callable[[DataFrame], DataFrame]

COMPACT_EVERY = 16


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by the integer or date columns listed in ``folders``.

    Spark replaces overwritten partitions one at a time, so a crash mid-commit could lose one. The new contents are
    therefore written to a journal first, and a replayed batch publishes its journal entry if one exists.
    """

    path: str
    schema: str
    folders: Sequence[str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last completed batch."""
        if not is_complete(spark, self.path):
            raise IncompleteExportError(
                f"{self.path} has not been written yet, or is being updated"
            )
        return self.read_unchecked(spark)

    def read_unchecked(self, spark: SparkSession) -> DataFrame:
        """Read the table without checking that it is complete. Intended for the job that writes it."""
        Folder(spark, self.path).create()
        return spark.read.schema(self.schema).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        with _mark_updating(rows.sparkSession, [self.path]):
            self._write(self._balanced(rows), "append")

    def merge(
        self, rows: DataFrame, batch_id: int, journal: str, combine: Transform
    ) -> None:
        """Merge ``rows`` into the table, overwriting only the affected partitions."""
        spark = rows.sparkSession
        with _cached(rows):
            merged_df = combine(
                rows.unionByName(self._in_folders_of(rows, self._touched(rows)))
            )
            with _journaled(merged_df, journal, batch_id) as staged_df, _mark_updating(
                spark, [self.path]
            ):
                self._write(
                    self._balanced(staged_df),
                    "overwrite",
                    partitionOverwriteMode="dynamic",
                )

    def rewrite(self, rows: DataFrame, batch_id: int, journal: str) -> None:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        with _journaled(rows, journal, batch_id) as staged_df, _mark_updating(
            rows.sparkSession, [self.path]
        ):
            self._write(staged_df, "overwrite", partitionOverwriteMode="static")

    def _touched(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(*self.folders).distinct()

    def _in_folders_of(
        self,
        batch_df: DataFrame,
        affected_partitions: DataFrame,
        rows: DataFrame | None = None,
    ) -> DataFrame:
        """Filter this table, or ``rows`` with the same schema, to the partitions affected by a batch.

        Only the distinct values of each partition column are collected. They are used to prune file listing and reads.
        """
        spark = batch_df.sparkSession
        partition_values = dict(
            zip(
                self.folders,
                affected_partitions.agg(*map(F.collect_set, self.folders)).first(),
            )
        )
        if rows is None:
            top_level_dirs = {
                f"{self.folders[0]}={value}"
                for value in partition_values[self.folders[0]]
            }
            existing_paths = [
                f"{self.path}/{name}"
                for name in Folder(spark, self.path).names()
                if name in top_level_dirs
            ]
            if not existing_paths:
                return batch_df.limit(0)
            rows = (
                spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*existing_paths)
            )
        for name, values in partition_values.items():
            rows = rows.filter(F.col(name).isin(values))
        # ``shard`` determines ``part``; any other two partition columns must also match in combination.
        if len(partition_values.keys() - {"part"}) > 1:
            rows = skew_aware_join(
                rows, affected_partitions, self.folders, spread_by=rows.columns[:1]
            )
        return rows

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance to avoid small files and split large partitions. Requires AQE, which stateful queries disable."""
        aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        return rows.hint("rebalance", *self.folders) if aqe_enabled else rows

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        rows.write.mode(mode).options(**options).partitionBy(*self.folders).parquet(
            self.path
        )


@dataclass(frozen=True)
class ExportTable(PartitionedTable):
    """A table whose last two partition columns are ``part`` and ``shard``: one export, or one per parent partition.

    Affected shards are overwritten in place, using a single shuffle and sort that also deduplicate by key.
    Their new contents are not journaled. Instead, each batch's records go to a write-ahead log, from which the shards
    are rebuilt if a crash occurs while Spark is replacing them.
    """

    layout: Layout

    def absorb(
        self,
        records: DataFrame,
        batch_id: int,
        log_path: str,
        precedence: Sequence[Column],
        *,
        distinct: bool = True,
    ) -> None:
        """Upsert records into their shards, keeping the existing or new record that sorts first by ``precedence``.

        Set ``distinct`` to False if the records may have duplicate keys. Skewed shards are then deduplicated first, so
        the duplicates of a hot key never land in one task. In other shards the sort drops duplicates at no extra cost.
        """
        spark = records.sparkSession
        parent_cols = self.folders[:-2]
        entry_path = f"{log_path}/batch={batch_id}"
        if not is_complete(spark, entry_path):
            write_table(records, entry_path, replace=True)
        batch_df = spark.read.schema(self.schema).parquet(entry_path)
        affected_partitions, order = self._touched(batch_df), [
            *precedence,
            F.col("value"),
        ]
        with Workspace(spark) as workspace:
            # Materialize the affected partitions only for multi-export tables, which read them more than once.
            affected_partitions = (
                workspace.save(affected_partitions)
                if parent_cols
                else affected_partitions
            )
            if Folder(spark, self.path).has(UPDATING_MARKER):
                log_df = spark.read.schema(self.schema).parquet(log_path).drop("batch")
                merged_df = dedup_keys(
                    self._in_folders_of(batch_df, affected_partitions, log_df),
                    precedence,
                    parent_cols,
                )
            else:
                merged_df = batch_df.unionByName(
                    self._in_folders_of(batch_df, affected_partitions)
                )

            export_dirs = (
                [
                    name
                    for name, in affected_partitions.select(partition_path(parent_cols))
                    .distinct()
                    .collect()
                ]
                if parent_cols
                else []
            )
            skewed_shards = find_skewed_shards(merged_df, self.layout, parent_cols)
            sort_input_df = merged_df if distinct else self._reduced(merged_df, order)
            sorted_skewed_shards = sort_skewed_shards(
                sort_input_df, skewed_shards, self.layout, workspace, parent_cols, order
            )
            non_skewed_df = prepare_for_write(
                exclude_skewed_shards(merged_df, skewed_shards, parent_cols),
                self.layout,
                parent_cols,
                order,
            )
            with _mark_updating(
                spark,
                [self.path, *(f"{self.path}/{name}" for name in export_dirs)],
                str(self.layout),
            ):
                publish(
                    non_skewed_df,
                    self.path,
                    "overwrite",
                    parent_cols,
                    overwrite="dynamic",
                )
                publish_hubs(sorted_skewed_shards, self.path)

    def _reduced(self, records: DataFrame, order: Sequence[Column]) -> DataFrame:
        """Deduplicate by key. Also grouping by partition lets Spark push partition filters below the aggregation."""
        group_cols = [*self.folders, "key"]
        value_cols = [name for name in records.columns if name not in group_cols]
        return dedup_by_min(records, group_cols, value_cols, order).select(
            *records.columns
        )


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with the batch size rather than the table size.

    Batches are appended alongside the rows they supersede, and ``read`` deduplicates by key. Periodically, a batch
    compacts its affected partitions instead of appending.
    """

    files: PartitionedTable
    combine: Transform

    def read(self, spark: SparkSession) -> DataFrame:
        return self.combine(self.files.read(spark))

    def upsert(
        self, rows: DataFrame, batch_id: int, journal: str, compact_every: int
    ) -> None:
        if (batch_id + 1) % compact_every:
            self.files.append(rows)
        else:
            self.files.merge(rows, batch_id, journal, self.combine)


@contextlib.contextmanager
def _mark_updating(
    spark: SparkSession, paths: Sequence[str], layout: str = ""
) -> Iterator[None]:
    """Mark the directories as updating so that readers reject them until the block succeeds."""
    folders = [Folder(spark, path) for path in paths]
    with contextlib.ExitStack() as stack:
        for folder in folders:
            stack.enter_context(folder.marked_until_done(UPDATING_MARKER))
        yield
        for folder in folders:
            folder.mark(SUCCESS_MARKER, layout)


@contextlib.contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Persist a reused DataFrame within the block. Lineage is kept, so losing an executor only causes recomputation."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextlib.contextmanager
def _journaled(rows: DataFrame, journal: str, batch_id: int) -> Iterator[DataFrame]:
    """Yield a durable copy of the rows, reusing a complete journal entry from a failed attempt at this batch."""
    spark = rows.sparkSession
    prefix = f"batch-{batch_id}-"
    attempt_paths = [
        f"{journal}/{name}"
        for name in Folder(spark, journal).names()
        if name.startswith(prefix)
    ]
    if complete_paths := [path for path in attempt_paths if is_complete(spark, path)]:
        yield spark.read.schema(rows.schema).parquet(complete_paths[0])
        return
    entry = ScratchFolder(spark, journal, prefix)
    write_table(rows, entry.path)
    yield spark.read.schema(rows.schema).parquet(entry.path)
    entry.remove()
