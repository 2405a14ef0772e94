"""Helpers for reading file streams and starting ``foreachBatch`` queries on them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from graphkiln.operators.changes import EDGE_FEED_SCHEMA, VERTEX_FEED_SCHEMA
from graphkiln.sources.edge_list import select_lines
from graphkiln.sources.outputs import admit, require_path
from graphkiln.storage import Folder


def read_line_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from the text files in a directory, reading at most ``max_files`` files per micro-batch."""
    return select_lines(_create_stream_reader(spark, max_files).text(path))


def read_edge_change_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream edge changes from the Parquet files in a directory."""
    return (
        _create_stream_reader(spark, max_files).schema(EDGE_FEED_SCHEMA).parquet(path)
    )


def read_vertex_change_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream vertex changes from the Parquet files in a directory."""
    return (
        _create_stream_reader(spark, max_files).schema(VERTEX_FEED_SCHEMA).parquet(path)
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so that they share micro-batches and a checkpoint. Split a batch with ``demultiplex_batch``."""
    wrapped_streams = [
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), wrapped_streams
    )


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    return batch_df.filter(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")


def validate_batch(
    checked_df: DataFrame, rejects: str | None, feed_name: str, batch_id: int
) -> DataFrame:
    """Return the valid rows of a batch. Rejected rows overwrite a per-batch directory, so retries are idempotent."""
    return admit(checked_df, rejects, f"{feed_name}/batch={batch_id}", replace=True)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    checkpoint: str,
    *,
    interval: str | None,
    rejects: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. Batches overwrite their output, so a new query needs new or empty directories."""
    spark = stream.sparkSession
    checkpoint_location = f"{require_path(checkpoint)}/progress"
    for path in filter(None, [require_path(output), rejects]):
        if (
            Folder(spark, path).names()
            and not Folder(spark, checkpoint_location).exists()
        ):
            raise FileExistsError(
                f"{path} is not empty, and {checkpoint} holds no stream that wrote it"
            )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_location).start()


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
