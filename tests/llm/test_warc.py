"""Tests for writing and reading WARC archives. The forged and corrupt archives are synthetic test data."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from graphkiln.llm import queries
from graphkiln.llm.warc import read_warc, resolve_revisits, write_warc
from graphkiln.llm.warc_split import ArchiveSplit
from tests.llm.support import read_sample_rows
from tests.support import collect_rows


def header(content_length: int, kind: str = "resource") -> bytes:
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nX-Note: a\r\n b\r\ncontent-length: {content_length:06}\r\n\r\n".encode()


def record(payload: bytes, kind: str = "resource") -> bytes:
    return header(len(payload), kind) + payload + b"\r\n\r\n"


def make_adversarial_payloads() -> list[bytes]:
    """Return payloads that embed whole archives or forged headers, including one that chains to the next real record."""
    rng = random.Random(10)
    nested_archive = b"".join(record(rng.randbytes(30), "forged") for _ in range(20))
    suffixes = [b"", b"WARC/1.0\r\n", nested_archive, gzip.compress(nested_archive)]
    suffixes += [header(3, "forged") + b"abc", header(10**5, "forged")]
    return [rng.randbytes(rng.randrange(300)) + rng.choice(suffixes) for _ in range(40)]


def expected_records(pages: list[tuple]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    original_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads.items(), reverse=True)
        if len(payload) >= 100
    }
    records = []
    for page_id, payload in sorted(payloads.items()):
        type_and_original = (
            ("response", None)
            if original_ids.get(payload, page_id) == page_id
            else ("revisit", original_ids[payload])
        )
        records.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_original,
            )
        )
    return records


@pytest.mark.parametrize("split_bytes", [1009, 1 << 20])
def test_ignores_forged_records_embedded_in_payloads(
    spark, work, tmp_path, split_bytes
):
    payloads = make_adversarial_payloads()
    (tmp_path / "plain é.warc").write_bytes(b"".join(map(record, payloads)))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(record(payload), 0) for payload in payloads)
    )
    for file in tmp_path.iterdir():
        with ArchiveSplit(file.as_uri(), 0, 1 << 30) as split:
            assert len(list(split.candidates())) > len(payloads)
    (tmp_path / "empty.warc").touch()
    rows = (
        read_warc(spark, str(tmp_path), work, split_bytes=split_bytes)
        .orderBy("file", "offset")
        .collect()
    )
    assert [row.payload for row in rows] == payloads * 2
    assert {(row.record_type, row.headers["x-note"]) for row in rows} == {
        ("resource", "a b")
    }


@pytest.mark.parametrize(
    "damage", [b"junk" + record(b"lost") * 9, record(b"cut off")[:-6]]
)
def test_corrupt_archive_raises_in_strict_mode_and_stops_early_otherwise(
    spark, work, tmp_path, damage
):
    valid_prefix = record(b"kept") * 5
    (tmp_path / "a.warc").write_bytes(valid_prefix + damage)
    with pytest.raises(
        PythonException, match=f"a.warc is damaged.*offset {len(valid_prefix)}"
    ):
        read_warc(spark, str(tmp_path), work).collect()
    recovered_df = read_warc(spark, str(tmp_path), work, split_bytes=300, strict=False)
    assert collect_rows(recovered_df.select("payload")) == [(b"kept",)] * 5


def test_binary_payloads_round_trip_and_urls_cannot_inject_headers(spark, work, out):
    input_rows = [
        (i, "http://a/\r\nWARC-Type: forged", payload)
        for i, payload in enumerate(make_adversarial_payloads())
    ]
    write_warc(
        spark.createDataFrame(input_rows, "page_id long, url string, html binary"),
        out,
        work,
    )
    records_df = read_warc(spark, out, work).select(
        "key", "url", "record_type", "payload"
    )
    assert set(collect_rows(records_df)) == {
        (str(i), "http://a/%0D%0AWARC-Type: forged", "response", data)
        for i, _, data in input_rows
    }
    assert all(
        file.read_bytes().startswith(b"WARC/1.1\r\n")
        for file in Path(out).glob("part-*")
    )


@pytest.mark.parametrize("extension", [".warc", ".warc.gz"])
def test_archives_use_standard_file_names_and_record_framing(
    spark, work, out, extension
):
    payloads = [*make_adversarial_payloads(), b"y" * (17 << 20), b"last"]
    compress = extension.endswith(".gz")
    pages_df = spark.createDataFrame(
        list(enumerate(payloads)), "page_id long, html binary"
    )
    write_warc(
        pages_df.selectExpr("*", "'http://a/' AS url").coalesce(2),
        out,
        work,
        compress=compress,
    )
    files = sorted(Path(out).glob("part-*"))
    assert [file.name.endswith(extension) for file in files] == [True, True] and Path(
        out, "_SUCCESS"
    ).exists()
    content = b"".join(
        gzip.decompress(file.read_bytes()) if compress else file.read_bytes()
        for file in files
    )
    assert content.count(b"WARC/1.1\r\n") == len(payloads) and content.endswith(
        b"last\r\n\r\n"
    )
    records_df = read_warc(
        spark, out, work, split_bytes=files[1].stat().st_size // 2 + 1
    ).orderBy("file", "offset")
    assert collect_rows(records_df.select("payload")) == [
        (payload,) for payload in payloads
    ]


def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, either_scale
):
    htmls = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "y" * 5_000_000,
        "\ufeff\r\n\r\nWARC/1.1\r\n" * 9,
    ]
    pages = [(7 - i, html) for i, html in enumerate(htmls * 3)]
    pages_df = spark.createDataFrame(
        [(i, None, html) for i, html in pages], "page_id long, url string, html string"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted(
        collect_rows(queries.warc_round_trip(spark, str(tmp_path)))
    ) == expected_records(pages)


def test_handles_null_keys_duplicates_column_collisions_and_empty_input(
    spark, work, tmp_path
):
    input_rows = [(key, None, "z" * 100, "x", 0) for key in (None, 1, 1, 2, 2)]
    pages_df = spark.createDataFrame(
        input_rows, "page_id long, url string, html string, digest string, original int"
    )
    write_warc(pages_df, str(tmp_path / "full"), work)
    resolved_df = resolve_revisits(
        work.save(read_warc(spark, str(tmp_path / "full"), work)), ["key"]
    ).orderBy("key")
    expected = [
        (None, "response", None),
        *[("1", "response", None)] * 2,
        *[("2", "revisit", "1")] * 2,
    ]
    assert (
        collect_rows(
            resolved_df.select(
                "key", "record_type", resolved_df.original.key.alias("of")
            )
        )
        == expected
    )
    write_warc(pages_df.limit(0), str(tmp_path / "empty"), work)
    assert collect_rows(read_warc(spark, str(tmp_path / "empty"), work)) == []


def test_sample_data_round_trips(spark, sample_dir):
    pages = [
        (page["page_id"], page["html"])
        for page in read_sample_rows(sample_dir, "pages")
    ]
    assert sorted(
        collect_rows(queries.warc_round_trip(spark, sample_dir))
    ) == expected_records(pages)
