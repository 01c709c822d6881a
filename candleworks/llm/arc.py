"""Convert legacy ARC crawl archives, versions 1 and 2, to WARC.

An ARC record is a header line, whose fields depend on the version and end with a length, followed
by that many bytes. It has no id, type or digest, so those are derived:

* The file's version block becomes a ``warcinfo`` record, an HTTP or DNS response a ``response``,
  and any other document a ``resource``.
* The id is a deterministic, name-based UUID of the file path and the record offset.
* The 14-digit date is converted to ISO format. An invalid date falls back to the previous record's.

Corrupt input never fails a conversion and is always reported. Lines outside any record, and read
errors that make the rest of a file unreadable, become ``metadata`` records about the file. A record
whose declared length doesn't end at a record boundary is marked as truncated, and any records that
it overlaps are recovered.
"""

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.archive_files import (
    MEMBERS,
    UNREADABLE,
    as_member,
    parse_files,
    write_members,
)
from candleworks.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    IDENTICAL_PAYLOAD_PROFILE,
    warc_digest,
    split_http,
    build_warc_record,
)
from candleworks.operators.joins import LookupTable
from candleworks.scratch import materialize_as_parquet

# Header patterns by version. Version 2 adds result code, checksum, location, offset and file name.
# Old crawlers wrote spaces into URLs and content types, and dates without seconds.
_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>[A-Za-z][-+.\w]*:.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<type>.*?)"
)
_HEADER_PATTERNS = {
    b"1": re.compile(_HEADER_PREFIX_PATTERN + rb" (?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _HEADER_PREFIX_PATTERN + rb" \S+ \S+ \S+ \d+ \S+ (?P<length>\d{1,18})\r?\n"
    ),
}

_TYPE_BY_SCHEME = {"filedesc": "warcinfo", "dns": "response"}

_CAPTURE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "ip": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "is_truncated": pa.bool_(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)

_READ_BYTES = 1 << 16


class _ArcEntry(NamedTuple):
    """A record's header and block, or unparsed bytes outside any record if ``header`` is None."""

    offset: int
    header: re.Match[bytes] | None
    block: bytes
    is_truncated: bool = False


def read_arc(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read ``.arc`` and ``.arc.gz`` files under ``input_dir`` as one WARC-style row per record."""
    return parse_files(
        spark,
        input_dir,
        "arc",
        partial(_parse_captures, with_payloads),
        _CAPTURE_SCHEMA,
    )


def convert_to_warc(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    min_revisit_bytes: int = 100,
    order_by: Column | str = "date",
) -> None:
    """Convert the ARC files under ``arc_dir`` to ``.warc.gz`` files in a new ``warc_dir``.

    Non-truncated responses with payloads of at least ``min_revisit_bytes`` are deduplicated by
    payload digest. The first by ``order_by``, an expression over :func:`read_arc`'s columns with
    nulls last, keeps its payload; ties are broken by file and offset. The duplicates become
    ``revisit`` records.

    The input is read twice: the first pass finds duplicates by shuffling only digests, and the
    second converts each file using its list of duplicates. This keeps each file's records together
    and in order. Empty files and directories produce no records.
    """
    digests = materialize_as_parquet(
        read_arc(spark, arc_dir, with_payloads=False)
        .filter("record_type = 'response' AND NOT is_truncated")
        .filter(F.col("payload_bytes") >= min_revisit_bytes)
        .withColumn("rank", F.coalesce(order_by))
        .select("payload_digest", "rank", "file", "offset", "record_id", "url", "date")
    )
    originals = (
        digests.groupBy("payload_digest")
        .agg(
            F.expr(
                "min(struct(rank IS NULL, rank, file, offset, record_id, url, date)) AS first"
            ),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .selectExpr(
            "payload_digest",
            "struct(first.record_id, first.url, first.date) AS original",
        )
    )
    revisits = (
        LookupTable(originals, ["payload_digest"])
        .attach_to(digests, "record_id")
        .filter("record_id != original.record_id")
        .groupBy(F.col("file").alias("path"))
        .agg(F.collect_list(F.struct("offset", "original")).alias("revisits"))
    )

    def convert_file(
        path: str, stream: BinaryIO, revisits: list[dict] | None
    ) -> Iterator[tuple]:
        original_by_offset = {
            revisit["offset"]: revisit["original"] for revisit in revisits or []
        }
        field_names = _CAPTURE_SCHEMA.names
        for capture in (
            dict(zip(field_names, row)) for row in _parse_captures(True, path, stream)
        ):
            yield as_member(
                _to_warc_record(capture, original_by_offset.get(capture["offset"]))
            )

    members = parse_files(spark, arc_dir, "arc", convert_file, MEMBERS, revisits)
    write_members(members, warc_dir, "warc")


class _ArcReader:
    """Buffered reader for ARC entries. Positions are relative to the first unconsumed byte."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pattern = _HEADER_PATTERNS[b"1"]
        self._ahead, self._offset = bytearray(), 0
        self._error: Exception | None = None

    def entries(self) -> Iterator[_ArcEntry]:
        """Yield entries by declared length, scanning for the next header line after corruption."""
        while True:
            offset, unparsed = self._offset, bytearray()
            while not (header := self._header_at(0)) and (line := self._line_at(0)):
                unparsed += self._take(len(line))
            if self._error and not header:
                unparsed[:0] = (
                    f"\nThe rest of this file is unreadable: {self._error}".encode()
                )
            if unparsed.strip():
                yield _ArcEntry(offset, None, bytes(unparsed))
            if not header:
                return
            yield self._record(header)

    def _record(self, header: re.Match[bytes]) -> _ArcEntry:
        offset = self._offset
        line = self._take(header.end())
        length = int(header["length"])
        if line.startswith(b"filedesc:"):
            self._pattern = _HEADER_PATTERNS.get(self._line_at(0)[:1], self._pattern)
            header = self._pattern.fullmatch(line) or header
        if self._border_from(length) is not None:
            return _ArcEntry(offset, header, self._take(length))
        if (start := self._first_swallowed(length)) is not None:
            return _ArcEntry(
                offset, header, self._take(start).removesuffix(b"\n"), True
            )
        # If the block ends at a line boundary, the corruption is in the data that follows it.
        is_complete = self._line_at(length).isspace() or self._header_at(length)
        return _ArcEntry(offset, header, self._take(length), not is_complete)

    def _first_swallowed(self, length: int) -> int | None:
        """Find the first position in a block from which consecutive valid records reach its end."""
        start, visited = 0, set()
        while start < length and (line := self._line_at(start)):
            pos = start
            while pos not in visited and (header := self._header_at(pos)):
                visited.add(pos)
                pos = self._border_from(pos + header.end() + int(header["length"]))
                if pos is None:
                    break
                if pos >= length or not self._reaches(pos):
                    return start
            start += len(line)
        return None

    def _border_from(self, pos: int) -> int | None:
        """Skip blank lines from ``pos`` and return the position if it is a record start or EOF."""
        if not self._reaches(pos - 1):
            return None
        while (line := self._line_at(pos)).isspace():
            pos += len(line)
        at_line_start = pos == 0 or self._ahead[pos - 1] == ord("\n")
        return pos if not line or (at_line_start and self._header_at(pos)) else None

    def _header_at(self, pos: int) -> re.Match[bytes] | None:
        line = self._line_at(pos)
        # A version block declares its version in the body, but its header always ends in a length.
        return (
            _HEADER_PATTERNS[b"1"] if line.startswith(b"filedesc:") else self._pattern
        ).fullmatch(line)

    def _line_at(self, pos: int) -> bytes:
        search_start = pos
        while self._reaches(search_start):
            if end := self._ahead.find(b"\n", search_start) + 1:
                return bytes(self._ahead[pos:end])
            search_start = len(self._ahead)
        return bytes(self._ahead[pos:])

    def _reaches(self, pos: int) -> bool:
        """Fill the read-ahead buffer and return whether there is a readable byte at ``pos``."""
        try:
            while len(self._ahead) <= pos and not self._error:
                if not (chunk := self._stream.read1(_READ_BYTES)):
                    break
                self._ahead += chunk
        except UNREADABLE as error:
            self._error = error
        return len(self._ahead) > pos

    def _take(self, length: int) -> bytes:
        consumed = bytes(self._ahead[:length])
        del self._ahead[:length]
        self._offset += len(consumed)
        return consumed


def _parse_captures(
    with_payloads: bool, path: str, stream: BinaryIO
) -> Iterator[tuple]:
    date = "1970-01-01T00:00:00Z"
    for offset, header, block, is_truncated in _ArcReader(stream).entries():
        record_type = "metadata"
        url = path
        ip = None
        content_type = "text/plain"
        http_headers, payload = b"", block
        if header:
            digits = header["date"].decode().ljust(14, "0")
            with suppress(ValueError):
                date = f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:14]}').isoformat()}Z"
            url = quote(header["url"], string.punctuation)
            ip = (
                None if header["ip"] in (b"-", b"0.0.0.0") else quote(header["ip"], ":")
            )
            content_type = quote(header["type"], f"{string.punctuation} ")
            record_type = _TYPE_BY_SCHEME.get(url.partition(":")[0], "resource")
            if url.lower().startswith("http") and block.startswith(b"HTTP/"):
                record_type, content_type, (http_headers, payload) = (
                    "response",
                    HTTP_RESPONSE_CONTENT_TYPE,
                    split_http(block),
                )
        yield (
            path,
            offset,
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>",
            record_type,
            url,
            ip,
            date,
            content_type,
            is_truncated,
            len(payload),
            warc_digest(payload),
            http_headers,
            payload if with_payloads else None,
        )


def _to_warc_record(capture: dict, original: dict | None) -> bytes:
    record_type = capture["record_type"]
    has_payload = record_type in ("response", "resource")
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": None if record_type == "warcinfo" else capture["url"],
        "WARC-IP-Address": capture["ip"] if has_payload else None,
        "WARC-Payload-Digest": capture["payload_digest"] if has_payload else None,
        "WARC-Truncated": "unspecified" if capture["is_truncated"] else None,
        "Content-Type": capture["content_type"],
    }
    if original is None:
        return build_warc_record(fields, capture["head"] + capture["payload"])
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return build_warc_record(fields, capture["head"])
