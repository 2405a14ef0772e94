"""Safety checks applied to every output path before writing.

This module never deletes files directly. Existing output is replaced only through Spark's overwrite mode, only when
the caller requests it or reruns an incomplete job, and only if the folder contents show that this library wrote it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from graphkiln.operators.checks import accepted, rejected, require_valid
from graphkiln.storage import Folder

MARK_SUCCESS_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
SUCCESS_MARKER = "_SUCCESS"
STARTED_MARKER = "_STARTED"

_TABLE_OWNERSHIP_MARKER = "_GRAPHKILN"
_TEMPORARY_FOLDER = "_temporary"
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_UPDATING|_STARTED.*|_GRAPHKILN|_temporary|\.spark-staging-.*|\..*\.crc"
)
_STARTED_MARKER_PATTERN = re.compile(r"\.?_STARTED.*")
_TABLE_FILE_PATTERN = re.compile(r"part-[0-9]{5,}-.*")
_PARTITION_FOLDER_PATTERN = re.compile(r"part=[0-9]+")
_SHARD_FOLDER_PATTERN = re.compile(r"shard=[0-9]+")


def require_path(path: str | None) -> str:
    if not path or not path.strip():
        raise ValueError("no output path was given")
    return path


def resolve_save_mode(
    spark: SparkSession, path: str, replace: bool, *, is_export: bool = False
) -> str:
    """Return the Spark save mode for a path, or raise if writing there could cause data loss.

    A new path or an empty folder is always allowed. Any other folder is overwritten only if it contains nothing but
    a previous output of the same kind, and either ``replace`` is set or that output is an incomplete export.
    """
    folder = Folder(spark, require_path(path))
    names = folder.names()
    if not names or not replace and all(map(_STARTED_MARKER_PATTERN.fullmatch, names)):
        return "append" if folder.exists() else "errorifexists"
    if not (
        replace or is_export and STARTED_MARKER in names and SUCCESS_MARKER not in names
    ):
        raise FileExistsError(
            f"{path} is not empty; choose a new path or ask to replace it"
        )

    is_owned_table = _TABLE_OWNERSHIP_MARKER in names or _TEMPORARY_FOLDER in names
    for name in names:
        is_owned = (
            _is_partition_folder(folder, name)
            if is_export
            else is_owned_table and _TABLE_FILE_PATTERN.fullmatch(name)
        )
        if not (is_owned or _METADATA_FILE_PATTERN.fullmatch(name)):
            raise FileExistsError(
                f"{path} will not be replaced: {name} is not part of an earlier output"
            )
    return "overwrite"


def resolve_table_save_mode(
    df: DataFrame, path: str, replace: bool, *, is_export: bool = False
) -> str:
    """Like ``resolve_save_mode``, but also refuse to overwrite the DataFrame's own input files."""
    mode = resolve_save_mode(df.sparkSession, path, replace, is_export=is_export)
    if mode == "overwrite" and Folder(df.sparkSession, path).holds_any(df.inputFiles()):
        raise FileExistsError(f"{path} will not be replaced: the job reads from it")
    return mode


def create_writer(
    df: DataFrame, path: str, replace: bool, *, is_export: bool = False
) -> DataFrameWriter:
    """Create a writer that uses the mode from ``resolve_table_save_mode`` and writes a success marker on commit."""
    mode = resolve_table_save_mode(df, path, replace, is_export=is_export)
    options = {"partitionOverwriteMode": "static", MARK_SUCCESS_OPTION: "true"}
    return df.write.mode(mode).options(**options)


def write_table(
    df: DataFrame, path: str, *, file_format: str = "parquet", replace: bool = False
) -> None:
    """Write a plain table, such as a report or rejected rows, with a marker identifying it as this library's output."""
    create_writer(df, path, replace).format(file_format).save(path)
    Folder(df.sparkSession, path).mark(_TABLE_OWNERSHIP_MARKER)


def admit(
    validated_df: DataFrame, rejects_path: str | None, name: str, replace: bool = False
) -> DataFrame:
    """Return the valid rows. Invalid rows are written to ``<rejects_path>/<name>``, or fail the job if no path is set."""
    if rejects_path is None:
        return require_valid(validated_df)
    write_table(
        rejected(validated_df), f"{require_path(rejects_path)}/{name}", replace=replace
    )
    return accepted(validated_df)


def _is_partition_folder(export_folder: Folder, name: str) -> bool:
    return bool(_PARTITION_FOLDER_PATTERN.fullmatch(name)) and all(
        map(_SHARD_FOLDER_PATTERN.fullmatch, export_folder.names(name))
    )
