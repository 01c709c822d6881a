"""Tests for ARC-to-WARC conversion. All captures and corrupt records are synthetic."""

import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import AnalysisException, PythonException

from candleworks.llm import archive_files
from candleworks.llm.arc import convert_to_warc, read_arc
from candleworks.llm.warc import read_warc, resolve_revisits, build_warc_record
from candleworks.operators import joins
from tests.comparison import collect_sorted_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload can contain arbitrary bytes, including lines that look like a record header.
PAYLOAD = (
    b"\x00\xff\r\n\r\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 5\n" * 3
)


def record(url, block, date="19961104142103", version=1, content_type="text/html"):
    v2_fields = " 200 0123abcd - 209 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_header_record(version):
    return record(
        "filedesc://crawl.arc", b"%d 0 Tests\nURL ...\n" % version, version=version
    )


@pytest.fixture
def convert(spark, tmp_path):
    def convert_and_read(files):
        (tmp_path / "arc [1]").mkdir()
        for name, content in files.items():
            (tmp_path / "arc [1]" / name).write_bytes(content)
        convert_to_warc(spark, str(tmp_path / "arc [1]"), str(tmp_path / "warc"))
        return read_warc(spark, str(tmp_path / "warc"))

    return convert_and_read


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_converts_v1_and_v2_and_writes_duplicates_as_revisits(
    convert, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    v1_records = [
        make_header_record(1),
        record("http://a.example/late copy", HTTP_HEADER + PAYLOAD, "20010203040506"),
        record(
            "http://a.example/small",
            HTTP_HEADER + b"x" * 99,
            content_type="text/html; charset=x",
        ),
        record("dns:a.example", b"a.example. IN A 192.0.2.1", "199611041421"),
        record("ftp://a.example/file", PAYLOAD, "19961399000000"),
    ]
    v2_records = [
        make_header_record(2),
        record("http://b.example/first", HTTP_HEADER + PAYLOAD, version=2),
        record("http://b.example/small", HTTP_HEADER + b"x" * 99, version=2),
        record("http://b.example/void", HTTP_HEADER, version=2),
    ]
    warc_df = convert(
        {
            "old.arc": b"".join(v1_records),
            "new.arc.gz": b"".join(map(gzip.compress, v2_records)),
        }
    )
    assert collect_sorted_rows(
        warc_df.filter("url IS NOT NULL"), "url", "record_type", "date", "payload"
    ) == [
        (
            "dns:a.example",
            "response",
            "1996-11-04T14:21:00Z",
            b"a.example. IN A 192.0.2.1",
        ),
        ("ftp://a.example/file", "resource", "1996-11-04T14:21:00Z", PAYLOAD),
        ("http://a.example/late%20copy", "revisit", "2001-02-03T04:05:06Z", b""),
        ("http://a.example/small", "response", "1996-11-04T14:21:03Z", b"x" * 99),
        ("http://b.example/first", "response", "1996-11-04T14:21:03Z", PAYLOAD),
        ("http://b.example/small", "response", "1996-11-04T14:21:03Z", b"x" * 99),
        ("http://b.example/void", "response", "1996-11-04T14:21:03Z", b""),
    ]
    rows_by_id = {row["record_id"]: row for row in warc_df.collect()}
    (revisit,) = (row for row in rows_by_id.values() if row["refers_to"])
    assert len(rows_by_id) == 9 and revisit["head"] == HTTP_HEADER
    assert rows_by_id[revisit["refers_to"]]["url"] == "http://b.example/first"
    assert revisit["payload_digest"] == f"sha256:{hashlib.sha256(PAYLOAD).hexdigest()}"


def test_reports_corrupt_data_and_preserves_adjacent_records(convert):
    valid_record = record("http://a.example/", HTTP_HEADER)
    record_to_truncate = record("http://cut.example/", HTTP_HEADER + PAYLOAD)
    warc_df = convert(
        {
            "1.arc": make_header_record(1)
            + b"not a header\n"
            + valid_record
            + record_to_truncate[:-10],
            "2.arc.gz": gzip.compress(make_header_record(1))
            + gzip.compress(valid_record)
            + gzip.compress(record_to_truncate)[:30],
            "3.arc": b"",
        }
    ).filter("record_type != 'warcinfo'")
    assert collect_sorted_rows(
        warc_df, "record_type", "truncated", "substr(payload, 1, 12)"
    ) == [
        ("metadata", None, b"\nThe rest of"),
        ("metadata", None, b"\nnot a heade"),
        ("response", None, b""),
        ("response", None, b""),
        ("response", "unspecified", PAYLOAD[:12]),
    ]


def test_flags_incorrect_length_and_preserves_subsequent_records(spark, tmp_path):
    block = HTTP_HEADER + b"first line\nsecond line"
    valid_records = [
        record(f"http://{n}.example/", HTTP_HEADER + PAYLOAD[: 9 * n]) for n in range(3)
    ]
    length_deltas = [-5, 3, 20, 70, 130, 200, 10**15]
    for delta in length_deltas:
        header_prefix = (
            record("http://wrong.example/", block)
            .partition(b"\n")[0]
            .rpartition(b" ")[0]
        )
        malformed_record = b"%b %d\n%b\n" % (header_prefix, len(block) + delta, block)
        (tmp_path / f"{delta}.arc").write_bytes(
            b"".join([make_header_record(1), malformed_record, *valid_records])
        )
    responses_df = read_arc(spark, str(tmp_path)).filter("record_type = 'response'")
    assert collect_sorted_rows(
        responses_df.groupBy("url", "is_truncated", "payload").count()
    ) == [
        *(
            (f"http://{n}.example/", False, PAYLOAD[: 9 * n], len(length_deltas))
            for n in range(3)
        ),
        ("http://wrong.example/", True, b"first line\nsecond", 1),
        (
            "http://wrong.example/",
            True,
            b"first line\nsecond line",
            len(length_deltas) - 1,
        ),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
@pytest.mark.parametrize("is_streamed", [True, False])
def test_revisits_match_brute_force_and_record_order_is_preserved_per_file(
    convert, tmp_path, monkeypatch, broadcast_bytes, is_streamed
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    if not is_streamed:
        monkeypatch.setattr(archive_files, "_reach_from_tasks", lambda _: None)
    payloads = {
        f"http://{n // 20}.example/{n:02d}": b"%d" % (n % 7) * (98 + n % 3)
        for n in range(60)
    }
    urls_by_file = [
        [url for url in payloads if f"//{file_index}." in url]
        for file_index in range(3)
    ]
    contents = (
        make_header_record(1)
        + b"".join(record(u, HTTP_HEADER + payloads[u]) for u in urls)
        for urls in urls_by_file
    )
    warc_df = convert(
        {f"{file_index}.arc": content for file_index, content in enumerate(contents)}
    )
    expected, first_url_by_payload = [], {}
    for url, payload in payloads.items():
        first_url = (
            first_url_by_payload.setdefault(payload, url)
            if len(payload) >= 100
            else url
        )
        type_and_target = (
            ("response", None) if first_url == url else ("revisit", first_url)
        )
        expected.append(
            (url, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_target)
        )
    assert collect_sorted_rows(resolve_revisits(warc_df, "url")) == expected
    actual_urls_by_file = []
    for file in (tmp_path / "warc").glob("*.warc.gz"):
        preamble, *sections = (
            gzip.decompress(file.read_bytes()).decode().split("WARC-Type: warcinfo")
        )
        assert "WARC-Type" not in preamble
        actual_urls_by_file += [
            re.findall(r"WARC-Target-URI: (\S+)", section) for section in sections
        ]
    assert sorted(actual_urls_by_file) == urls_by_file


def test_writes_one_gzip_member_per_record_including_large_records(convert, tmp_path):
    large_record = record("http://a.example/huge", HTTP_HEADER + b"a" * (17 << 20))
    warc_df = convert(
        {
            "1.arc": make_header_record(1)
            + large_record
            + record("http://a.example/next", HTTP_HEADER)
        }
    )
    assert collect_sorted_rows(
        warc_df.filter("url IS NOT NULL"), "octet_length(payload)"
    ) == [(0,), (17 << 20,)]
    (file,) = (tmp_path / "warc").glob("*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        members.append((decompressor := zlib.decompressobj(31)).decompress(remaining))
        remaining = decompressor.unused_data
    assert [(m[:10], m[-4:]) for m in members if m] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 3


def test_record_ids_are_deterministic_and_output_is_not_overwritten(
    spark, convert, tmp_path
):
    warc_df = convert(
        {"1.arc": make_header_record(1) + record("http://a.example/", HTTP_HEADER) * 2}
    )
    record_ids = collect_sorted_rows(
        read_arc(spark, str(tmp_path / "arc [1]")), "record_id"
    )
    assert (
        collect_sorted_rows(warc_df, "record_id") == record_ids
        and len(set(record_ids)) == 3
    )
    with pytest.raises(AnalysisException, match="already exists"):
        convert_to_warc(spark, str(tmp_path / "arc [1]"), str(tmp_path / "warc"))


def test_empty_directory_produces_no_records(convert):
    assert convert({}).collect() == []


def test_read_warc_validates_block_digests(spark, tmp_path):
    valid_record = build_warc_record({"WARC-Type": "resource"}, b"original")
    (tmp_path / "a.warc").write_bytes(valid_record.replace(b"original", b"tampered"))
    with pytest.raises(PythonException, match="not a sound WARC file"):
        read_warc(spark, str(tmp_path)).collect()
