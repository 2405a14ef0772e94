"""WARC archives (ISO 28500): write pages with revisit records for duplicates, and read archives in parallel splits.

A task that starts in the middle of an archive cannot rely on a record's magic bytes, since a payload may contain them
or embed an entire archive. The reader therefore verifies record boundaries first. Each task lists the *candidate*
records in its split, along with the next-record offset that each one implies. Pointer jumping from the start of the
file then identifies the reachable candidates, and only those are read.
"""

from __future__ import annotations

import gzip
import math
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from graphkiln.functions.columns import quoted_col, unique_column_name
from graphkiln.llm.tables import make_arrow_udf
from graphkiln.llm.warc_split import ArchiveSplit
from graphkiln.operators.skew import skew_aware_join
from graphkiln.sources.outputs import SUCCESS_MARKER, MARK_SUCCESS_OPTION
from graphkiln.storage import Folder, Workspace
from graphkiln.threads import run_concurrently

_BATCH_BYTES = 4 << 20
_GZIP_LEVEL = 6
_RECORD_END = "\r\n\r\n"
_KEY_HEADER = "WARC-Source-Key"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CANDIDATE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "jump": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    work: Workspace,
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
    compress: bool = False,
) -> None:
    """Write one record per row to a new directory, as one WARC 1.1 file per task, followed by a ``_SUCCESS`` marker.

    Files use the ``.warc`` extension. With ``compress`` they use ``.warc.gz``, and each record is a separate gzip
    member so that the files remain splittable.

    The payload may be text (encoded as UTF-8) or binary. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the row with the smallest key becomes a ``response``, and the others become ``revisit`` records that refer to it.
    Duplicates are found by grouping digests rather than payloads.

    A null payload is written as empty, and payloads are never truncated. The header for a null URL or key is omitted,
    and line breaks in either are percent-encoded. A row with a null key is always a response and is never referenced.
    Duplicate rows produce duplicate records. Empty input produces an empty archive. Other columns are not read.
    """
    payload_bytes = F.coalesce(quoted_col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(
        quoted_col(key).alias("key"),
        quoted_col(url).alias("url"),
        payload_bytes.alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))

    is_dedup_eligible = F.col("key").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    digests = work.save(rows.where(is_dedup_eligible).select("key", "digest"))
    groups = digests.groupBy("digest").agg(
        F.min("key").alias("original"), F.max("key").alias("last")
    )
    originals = work.save(groups.where(F.col("original") != F.col("last")).drop("last"))
    duplicates = skew_aware_join(digests, originals, ["digest"], spread_by=["key"])
    revisits = work.save(duplicates.where(F.col("key") != F.col("original")).distinct())

    record = _format_record(fetched_at or datetime.now(timezone.utc))
    _write_records(
        rows.join(revisits, ["key", "digest"], "left").select(record.alias("record")),
        path,
        compress,
    )


def read_warc(
    spark: SparkSession,
    path: str | list[str],
    work: Workspace,
    *,
    split_bytes: int = 32 << 20,
    strict: bool = True,
) -> DataFrame:
    """Read uncompressed or per-record gzipped WARC archives from any file system that PyArrow supports.

    Columns: ``file, offset, record_type, record_id, refers_to, url, key``, all ``headers`` keyed by lowercase name,
    ``http_head``, and ``payload``: the raw, undecoded content block without its HTTP status line and headers. Missing
    headers are null, and repeated headers take their last value. Empty files and directories yield no records.

    If the record chain is broken, the read fails and reports the file and offset; with ``strict=False`` the rest of
    that file is skipped. Each task holds one split of ``split_bytes`` and one batch of records in memory.
    """
    if split_bytes < 1:
        raise ValueError(f"split_bytes must be at least 1, not {split_bytes}")
    listing = spark.read.format("binaryFile").load(path).where(F.col("length") > 0)
    files = work.save(
        listing.select(F.col("_metadata.file_path").alias("file"), "length")
    )
    split_count = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = files.agg(F.sum(split_count), F.max(split_count)).first()
    num_partitions = total_splits or 1

    split_starts = files.select(
        "file", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    )
    candidates = split_starts.repartition(num_partitions).mapInArrow(
        lambda batches: _scan_candidates(batches, split_bytes),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    offsets = _resolve_split_offsets(
        files, work.save(candidates), max_splits or 1, work
    )
    first_offsets = offsets.groupBy("file", F.floor(F.col("offset") / split_bytes)).agg(
        F.min("offset").alias("offset")
    )
    records = (
        first_offsets.select("file", "offset")
        .repartition(num_partitions)
        .mapInArrow(
            lambda batches: _read_records(batches, split_bytes, strict),
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )
    header_names = {
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "refers_to": "WARC-Refers-To",
        "url": "WARC-Target-URI",
        "key": _KEY_HEADER,
    }
    fields = [
        F.try_element_at("headers", F.lit(header.lower())).alias(name)
        for name, header in header_names.items()
    ]
    return records.select("file", "offset", *fields, "headers", "http_head", "payload")


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``: a struct of the referenced response's ``columns`` for revisit records, and null otherwise.

    ``records`` is scanned several times, so select only the columns you need and materialize it first.
    """
    join_key = unique_column_name(records, "target")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = (
        records.drop("original")
        .where(is_revisit)
        .withColumn(join_key, F.col("refers_to"))
    )
    responses = records.where(~is_revisit).withColumn(join_key, F.col("record_id"))
    referenced = responses.join(revisits.select(join_key).distinct(), join_key)
    originals = referenced.groupBy(join_key).agg(
        F.min(F.struct(*columns)).alias("original")
    )
    resolved = skew_aware_join(
        revisits, originals, [join_key], "left", spread_by=["record_id"]
    ).drop(join_key)
    return (
        records.drop("original")
        .where(~is_revisit)
        .unionByName(resolved, allowMissingColumns=True)
    )


def _write_records(records: DataFrame, path: str, compress: bool) -> None:
    """Write records with Spark's text writer, which copies bytes verbatim. The line separator ends each record."""
    spark, record, line_sep, extension = (
        records.sparkSession,
        F.col("record"),
        _RECORD_END,
        ".warc",
    )
    if compress:
        record, line_sep, extension = (
            make_arrow_udf(spark, _gzip_without_last_byte, "binary")(record),
            "\0",
            ".warc.gz",
        )
    writer = records.select(record.cast("string")).write.option(
        MARK_SUCCESS_OPTION, "false"
    )
    writer.text(path, compression="none", lineSep=line_sep)
    folder = Folder(spark, path)
    stems = [
        name.removesuffix(".txt") for name in folder.names() if name.endswith(".txt")
    ]
    run_concurrently(
        spark,
        *[partial(folder.rename, f"{stem}.txt", stem + extension) for stem in stems],
    )
    folder.mark(SUCCESS_MARKER)


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is 0 below 16 MB. If that byte
    is nonzero, an empty member is appended first.
    """
    member = gzip.compress(record + _RECORD_END.encode(), _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _format_record(fetched_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("key"),
        "WARC-Date": F.lit(
            fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        "WARC-Target-URI": _escape_newlines("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        _KEY_HEADER: _escape_newlines("key"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http_head) + F.length(body)).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_head).cast(
            "binary"
        ),
        body,
    )


def _record_id(key_col: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same record ID."""
    md5_hex = F.md5(F.concat_ws(" ", F.col(key_col).cast("string"), "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_newlines(name: str) -> Column:
    return F.replace(
        F.replace(F.col(name).cast("string"), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )


def _scan_candidates(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidates with their ``successor`` and ``jump``, the offset where the chain exits the split or breaks."""
    for file, start in _iter_rows(batches):
        with ArchiveSplit(file, start, start + split_bytes) as split:
            offsets, successors = (
                np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
            )
        next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        tail = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            tail = tail[tail]
        yield pa.record_batch(
            [pa.repeat(file, len(offsets)), offsets, successors, successors[tail]],
            _CANDIDATE_SCHEMA,
        )


def _resolve_split_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int, work: Workspace
) -> DataFrame:
    """Return each ``file, offset`` at which the record chain from the start of a file enters a split or breaks.

    Chains are already resolved within each split, so only candidates that are jump targets need to be considered.
    Each iteration doubles the jump length, and with it the portion of the chain known to be reachable.
    """
    join_keys = ["file", "offset"]
    file_starts = files.select("file", F.lit(0).cast("long").alias("offset"))
    jump_targets = (
        candidates.select("file", F.col("jump").alias("offset"))
        .union(file_starts)
        .distinct()
    )
    jumps = candidates.join(jump_targets, join_keys).select(
        *join_keys, "jump", (F.col("offset") == 0).alias("is_reached")
    )
    jumps = work.save(jumps.withColumn("exit", F.col("jump")))
    for _ in range(math.ceil(math.log2(max_splits))):
        reached = jumps.where("is_reached").select(
            "file", F.col("jump").alias("offset"), F.lit(True).alias("arrives")
        )
        next_jumps = jumps.select(
            "file", F.col("offset").alias("jump"), F.col("jump").alias("beyond")
        )
        joined = jumps.join(reached, join_keys, "left").join(
            next_jumps, ["file", "jump"], "left"
        )
        updates = {
            "is_reached": F.coalesce("arrives", "is_reached"),
            "jump": F.coalesce("beyond", "jump"),
        }
        jumps = work.advance(
            jumps, joined.withColumns(updates).drop("arrives", "beyond")
        )
    return file_starts.union(jumps.where("is_reached").select("file", "exit"))


def _read_records(
    batches: Iterator[pa.RecordBatch], split_bytes: int, strict: bool
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for file, start in _iter_rows(batches):
        with ArchiveSplit(
            file, start, (start // split_bytes + 1) * split_bytes
        ) as split:
            for offset, headers, http_head, payload in split.records(strict):
                buffer.append((file, offset, list(headers.items()), http_head, payload))
                buffered_bytes += len(payload) + sum(map(len, headers.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(map(list, zip(*buffer))), _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), _RECORD_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])
