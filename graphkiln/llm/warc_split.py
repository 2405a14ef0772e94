"""Task-side reader for one byte range of a WARC archive: scans for candidate records or reads records sequentially."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs

MAX_HEADER_BYTES = 1 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_INFLATE_CHUNK_BYTES = 1 << 14
_HEADER_PATTERN = re.compile(
    rb"WARC/\d+\.\d+\r\n((?:[^\s:]+:[^\r\n]*\r\n|[ \t][^\r\n]*\r\n)+)\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE | re.MULTILINE
)
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")

Record = tuple[int, dict[str, str], str | None, bytes]


class ArchiveSplit:
    """Reader for the records that start in the byte range ``[start, end)``. A record may extend past ``end``."""

    def __init__(self, uri: str, start: int, end: int) -> None:
        filesystem, path = fs.FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", quote(uri, safe=":/@%"))
        )
        self._uri = uri
        self._file = filesystem.open_input_file(path)
        self._size = self._file.size()
        self._start, self._end = start, min(end, self._size)
        self._is_gzipped = self._file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._bytes = (
            self._file.read_at(self._end - start + MAX_HEADER_BYTES, start)
            if start < self._end
            else b""
        )

    def __enter__(self) -> ArchiveSplit:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for every byte sequence that looks like a complete record."""
        magic = _GZIP_MAGIC if self._is_gzipped else _WARC_MAGIC
        pos = self._bytes.find(magic)
        while 0 <= pos < self._end - self._start:
            if next_offset := self._successor(self._start + pos):
                yield self._start + pos, next_offset
            pos = self._bytes.find(magic, pos + 1)

    def records(self, strict: bool) -> Iterator[Record]:
        """Yield ``(offset, headers, http_head, payload)`` for each record. ``start`` must be a true record boundary."""
        offset = self._start
        while offset < self._end:
            chunks = []
            next_offset = self._successor(offset, chunks)
            if not next_offset:
                if strict:
                    raise ValueError(
                        f"{self._uri} is damaged: no whole WARC record begins at offset {offset}"
                    )
                return
            data = (
                b"".join(chunks)
                if self._is_gzipped
                else self._read(offset, next_offset - offset)
            )
            pos = 0
            while frame := _match_record_header(data, pos):
                header, block_end = frame
                yield offset, *_parse_record(header[1], data[header.end() : block_end])
                pos = block_end + len(_BLANK_LINE)
            offset = next_offset

    def _successor(self, offset: int, chunks: list[bytes] | None = None) -> int | None:
        if self._is_gzipped:
            return self._member_end(offset, chunks)
        frame = _match_record_header(self._bytes, offset - self._start)
        if (
            frame
            and self._read(self._start + frame[1], len(_BLANK_LINE)) == _BLANK_LINE
        ):
            return self._start + frame[1] + len(_BLANK_LINE)
        return None

    def _member_end(self, offset: int, chunks: list[bytes] | None) -> int | None:
        """Return the end offset of a gzip member, or None if it is truncated, corrupt or contains non-WARC data.

        The decompressed content is appended to ``chunks`` if a list is given, and discarded otherwise.
        """
        decompressor = zlib.decompressobj(wbits=31)
        prefix = b""
        while not decompressor.eof:
            compressed = self._read(offset, _INFLATE_CHUNK_BYTES)
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                return None
            prefix += chunk[: len(_WARC_MAGIC) - len(prefix)]
            if not compressed or not _WARC_MAGIC.startswith(prefix):
                return None
            if chunks is not None:
                chunks.append(chunk)
            offset += len(compressed)
        return offset - len(decompressor.unused_data)

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = max(0, min(num_bytes, self._size - offset))
        pos = offset - self._start
        if not num_bytes or pos + num_bytes <= len(self._bytes):
            return self._bytes[pos : pos + num_bytes]
        return self._file.read_at(num_bytes, offset)


def _match_record_header(data: bytes, pos: int) -> tuple[re.Match, int] | None:
    """Return the header match at ``pos`` and the declared end of its content block, or None if there is no match."""
    header = _HEADER_PATTERN.match(data, pos, pos + MAX_HEADER_BYTES)
    length_match = header and _CONTENT_LENGTH_PATTERN.search(header[1])
    return (header, header.end() + int(length_match[1])) if length_match else None


def _parse_record(
    header_lines: bytes, block: bytes
) -> tuple[dict[str, str], str | None, bytes]:
    lines = _HEADER_FOLD_PATTERN.sub(" ", header_lines.decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, block
    http_head, _, payload = block.partition(_BLANK_LINE)
    return headers, http_head.decode("latin-1"), payload
