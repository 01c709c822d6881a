"""Serialize WARC 1.1 (ISO 28500) records and read directories of WARC files into a DataFrame."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.archive_files import UNREADABLE, parse_files, read_up_to
from candleworks.operators.joins import skew_join
from candleworks.scratch import materialize_as_parquet

HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")

# Maps ``read_warc`` output columns to WARC header fields.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "ip": "warc-ip-address",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["file", *_HEADER_FIELDS], pa.string())
    | {"head": pa.binary(), "payload": pa.binary()}
)


def warc_digest(content: bytes) -> str:
    """Return the SHA-256 digest of ``content`` in WARC header format."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the terminating blank line, and payload."""
    separator = _BLANK_LINE_PATTERN.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def build_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and adding the block digest and content length."""
    headers = {
        **fields,
        "WARC-Block-Digest": warc_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``directory``, one row per record.

    Each row has the source ``file``, the main header fields as raw strings, the HTTP ``head``, if
    any, and the ``payload``. A malformed record or a SHA-256 block digest mismatch raises an
    error.
    """
    return parse_files(spark, directory, "warc", _rows, _RECORD_SCHEMA)


def resolve_revisits(
    records: DataFrame, capture_id: Column | str = "record_id"
) -> DataFrame:
    """Return full-payload metadata for every response and revisit record from :func:`read_warc`.

    The result has ``capture_id``, evaluated per record; ``payload_bytes``; ``payload_digest``
    without its algorithm prefix; ``record_type``; and ``refers_to``, the capture id of a revisit's
    original response. ``refers_to`` and ``payload_bytes`` are null if that response is not in
    ``records``. Payloads are never shuffled.
    """
    metadata = materialize_as_parquet(
        records.select(
            F.coalesce(capture_id).alias("capture_id"),
            F.expr("bigint(octet_length(payload)) AS payload_bytes"),
            F.expr("substring_index(payload_digest, ':', -1) AS payload_digest"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("holder"),
        )
    )
    responses = metadata.filter("record_type = 'response'")
    revisits = skew_join(
        metadata.filter("record_type = 'revisit'").drop("payload_bytes"),
        responses.selectExpr("holder", "payload_bytes", "capture_id AS refers_to"),
        ["holder"],
        "capture_id",
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("holder")


def _rows(path: str, stream: BinaryIO) -> Iterator[tuple]:
    try:
        for fields, block in _parse_records(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            head, payload = split_http(block) if is_http else (b"", block)
            yield path, *map(fields.get, _HEADER_FIELDS.values()), head, payload
    except (ValueError, KeyError, *UNREADABLE) as error:
        raise ValueError(f"{path} is not a sound WARC file: {error}") from error


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields, name = {}, ""
        while (header_line := stream.readline().decode(errors="replace")).strip():
            if header_line[0] in " \t":
                fields[name] += f" {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = read_up_to(stream, length)
        digest = fields.get("warc-block-digest", "")
        is_sha256_hex = re.fullmatch("sha256:[0-9a-f]{64}", digest)
        if len(block) != length or (is_sha256_hex and digest != warc_digest(block)):
            raise ValueError(f"the block of {fields.get('warc-record-id')} is damaged")
        yield fields, block
