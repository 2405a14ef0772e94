"""Shared logic for export jobs: reserving the output path, quarantining invalid rows and supporting reruns."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graphkiln.layout import Layout
from graphkiln.operators.checks import (
    accepted,
    as_bad_row_error,
    rejected,
    require_valid,
    prune_valid_row_details,
)
from graphkiln.operators.placement import assign_partition, assign_shard
from graphkiln.operators.records import check_keys, edge_records, vertex_records
from graphkiln.sources.export import publish, write_export
from graphkiln.sources.outputs import (
    STARTED_MARKER,
    require_path,
    resolve_save_mode,
    resolve_table_save_mode,
    write_table,
)
from graphkiln.storage import Folder, Workspace, estimate_input_bytes

# A Parquet row group is read by a single task, so an input that could fit in one is staged as several small files.
_ROW_GROUP_BYTES = 128 << 20
_SHORT_FILE_ROWS = 25_000


class ExportJob:
    """Context manager for one run of an export job. The output path is validated before any work starts.

    The output gets a started marker, plus one marker for each rejects table that the job begins to write.
    A failed run can be retried with the same call, which overwrites only the incomplete output and those tables.
    Multiple inputs can be validated concurrently, each from its own thread.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        layout: Layout,
        rejects: str | None = None,
        replace: bool = False,
    ) -> None:
        self._spark = spark
        self._layout = layout
        self._rejects = rejects
        self._replace = replace
        self._mode = resolve_save_mode(spark, output, replace, is_export=True)
        self._output = Folder(spark, output)
        self._marks: set[str] = set()
        self._owners: list[DataFrame] = []

    def __enter__(self) -> ExportJob:
        self.work = Workspace(self._spark)
        if not self._replace:
            existing_markers = [
                name for name in self._output.names() if name.startswith(STARTED_MARKER)
            ]
            if self._mode == "overwrite":
                empty_df = self._spark.range(0).select(
                    "id", F.lit(0).alias("part"), F.lit(0).alias("shard")
                )
                publish(empty_df, self._output.path, "overwrite")
            for name in (STARTED_MARKER, *existing_markers):
                self._mark(name)
        return self

    def __exit__(self, kind: type | None, exc: BaseException | None, _: object) -> None:
        self.work.remove()
        bad_row_error = as_bad_row_error(exc)
        # A job that fails input or argument validation has written nothing that a retry would need to overwrite.
        is_validation_error = isinstance(
            bad_row_error or exc, (ValueError, FileExistsError, AnalysisException)
        )
        if exc is None or is_validation_error and self._marks == {STARTED_MARKER}:
            for name in self._marks:
                self._output.unmark(name)
        if bad_row_error:
            raise bad_row_error from exc

    def reads(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, raising an error if it reads from the output that this job will overwrite."""
        if self._replace:
            resolve_table_save_mode(df, self._output.path, replace=True, is_export=True)
        return df

    def admit(
        self,
        checked_df: DataFrame,
        input_name: str,
        bad_rows: Callable[[DataFrame], DataFrame] = rejected,
    ) -> DataFrame:
        """Return the valid edges or vertices of one input.

        If a rejects path is set, the input is parsed once into a narrow staging table that is reused for the rejects,
        shard sizing and the load. ``bad_rows`` selects the rows to quarantine from that table.
        """
        self.reads(checked_df)
        if self._rejects is None:
            return require_valid(checked_df)
        staged_df = self._narrow_copy(checked_df)
        self.set_aside(bad_rows(staged_df), input_name)
        return accepted(staged_df)

    def admit_records(
        self, records: DataFrame, input_name: str, layout: Layout | None = None
    ) -> DataFrame:
        """Return the records with valid keys, with their owner ``vid``. The check is cheap, so nothing is staged."""
        checked_df = check_keys(self.reads(records), layout or self._layout)
        if self._rejects is None:
            return require_valid(checked_df)
        self.set_aside(rejected(checked_df), input_name)
        return accepted(checked_df)

    def set_aside(self, rejected_df: DataFrame, name: str) -> None:
        """Write rejected rows to the table ``name`` under the rejects path."""
        path = f"{require_path(self._rejects)}/{name}"
        marker = f"{STARTED_MARKER}-{hashlib.sha256(Folder(self._spark, path).uri().encode()).hexdigest()[:32]}"
        can_overwrite = self._replace or marker in self._marks
        if not can_overwrite:
            resolve_save_mode(self._spark, path, replace=False)
            self._mark(marker)
        write_table(rejected_df, path, replace=can_overwrite)

    def expect(self, df: DataFrame) -> DataFrame:
        """Register edges or vertices for shard sizing, since they are cheaper to scan than the derived records."""
        id_cols = ["src", "dst"] if "src" in df.columns else ["vid"]
        self._owners.append(df.select(F.explode(F.array(*id_cols)).alias("vid")))
        return df

    def finish(
        self, edges: DataFrame | None = None, vertices: DataFrame | None = None
    ) -> None:
        """Write edges, in both directions, and vertices. Neither input may contain duplicate keys."""
        record_dfs = [edge_records(edges, self._layout)] if edges is not None else []
        record_dfs += (
            [vertex_records(vertices, self._layout)] if vertices is not None else []
        )
        if not record_dfs:
            raise ValueError("a load needs at least one input")
        sized_by = None
        if self._owners:
            owner_ids = reduce(DataFrame.union, self._owners)
            sized_by = assign_shard(
                assign_partition(owner_ids, self._layout, "vid"), self._layout, "vid"
            )
        self.write(reduce(DataFrame.unionByName, record_dfs), sized_by)

    def write(self, records: DataFrame, sized_by: DataFrame | None = None) -> None:
        """Write ``key, value`` records to the job's output using ``write_export``."""
        write_export(
            records,
            self._output.path,
            self._layout,
            replace=self._replace,
            sized_by=sized_by,
        )

    def _narrow_copy(self, checked_df: DataFrame) -> DataFrame:
        """Stage a pruned copy of the input.

        Parquet cannot store empty structs, such as one with no properties, so they are dropped and added back.
        """
        empty_struct_cols = [
            field.name for field in checked_df.schema if field.dataType == StructType()
        ]
        options = (
            {"maxRecordsPerFile": _SHORT_FILE_ROWS}
            if estimate_input_bytes(checked_df) < _ROW_GROUP_BYTES
            else {}
        )
        return self.work.save(
            prune_valid_row_details(checked_df).drop(*empty_struct_cols), **options
        ).withColumns(dict.fromkeys(empty_struct_cols, F.struct()))

    def _mark(self, name: str) -> None:
        self._output.mark(name)
        self._marks.add(name)
