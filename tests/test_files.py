"""Tests for symbol lists and monthly archives, using real files with synthetic content."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from candleworks.plans.archives import export_archive, query_archive
from candleworks.schemas import CANDLES_SCHEMA, VALUE_COLUMNS, VALUES_DDL
from candleworks.sources import archive as archive_source
from candleworks.sources.archive import read_archive
from candleworks.sources.symbol_lists import read_distinct_symbols, read_symbol_lists
from tests.builders import candle
from tests.comparison import collect_sorted_rows
from tests.made_up_market import FEBRUARY_START, to_arrow_table, write_table
from tests.settings import overridden

DOUBLE_SCHEMA = f"time bigint, {VALUES_DDL}"
INTEGER_SCHEMA = DOUBLE_SCHEMA.replace("double", "bigint")


def test_symbol_lists_use_file_name_and_preserve_order(spark, tmp_path):
    (tmp_path / "my list+1").write_text(
        "Z-USD\r\n\n// x\n  // y\ncbA-USD\t\nZ-USD\n00-USD"
    )
    (tmp_path / "empty").write_text("// nothing yet\n")
    assert collect_sorted_rows(
        read_symbol_lists(spark, str(tmp_path)), "position", "symbol", "list_name"
    ) == [
        (1, "Z-USD", "my list+1"),
        (2, "cbA-USD", "my list+1"),
        (3, "00-USD", "my list+1"),
    ]
    assert read_distinct_symbols(spark, str(tmp_path / "my list+1")).count() == 3


def test_symbol_list_preserves_order_across_partitions(spark, tmp_path):
    symbols = [f"S{i * 7919 % 2000}-USD" for i in range(2000)]
    (tmp_path / "long").write_text("\n".join(symbols * 2))
    with overridden(spark, "spark.sql.files.maxPartitionBytes", 3000):
        symbols_df = read_symbol_lists(spark, str(tmp_path))
    assert collect_sorted_rows(symbols_df, "position", "symbol") == list(
        enumerate(symbols, 1)
    )


def test_listing_finds_all_data_files_with_many_directories_and_special_names(
    spark, tmp_path
):
    symbols = ["_A-USD", ".B-USD", "C:D-USD", *(f"S{i}-USD" for i in range(60))]
    paths = [
        f"/old/data/{symbol}/2024/0{month}.parquet/a"
        for symbol in symbols
        for month in (1, 2)
    ]
    for path in [*paths, "/old/.a.crc", "/old/_temporary/0/a"]:
        write_table(
            tmp_path / path[1:], DOUBLE_SCHEMA, [(FEBRUARY_START, 1, 1, 1, 1, 1)]
        )
    archive = read_archive(spark, str(tmp_path))
    assert collect_sorted_rows(archive.rows, "path") == [
        (path,) for path in sorted(paths)
    ]
    assert archive.other_files.isEmpty()


@pytest.mark.parametrize("named_files", [0, 100])
def test_native_reader_is_used_for_supported_types_and_paths(
    spark, tmp_path, monkeypatch, named_files
):
    original_decode = archive_source._decode_files
    n_decoded = spark.sparkContext.accumulator(0)

    def decode_and_count(*args):
        for batch in original_decode(*args):
            n_decoded.add(len(batch))
            yield batch

    monkeypatch.setattr(archive_source, "MAX_NAMED_FILES", named_files)
    monkeypatch.setattr(
        archive_source, "partial", lambda _, root: partial(decode_and_count, root)
    )
    native_files = [
        "/C %2F+é/a.parquet",
        "/{D,*}[?]\\/a",
        "/x=1/a",
        "/_y=1/a",
        "/E:F/a.parquet",
    ]
    fallback_files = dict.fromkeys(
        ["/_A/a.parquet", "/.B/a", "/G/_a.parquet", "/G/0:0"], DOUBLE_SCHEMA
    )
    fallback_files |= dict.fromkeys(
        ["/H/a.parquet", "/H/_a.parquet", "/C %2F+é/b"], INTEGER_SCHEMA
    )
    for path, schema in (
        dict.fromkeys(native_files, DOUBLE_SCHEMA) | fallback_files
    ).items():
        write_table(
            tmp_path / "a [b]" / path[1:], schema, [(FEBRUARY_START, 1, 1, 1, 2, 1)]
        )
    write_table(tmp_path / "a [b]/H/no rows.parquet", DOUBLE_SCHEMA, [])
    actual = collect_sorted_rows(
        read_archive(spark, f"{tmp_path}/a [b]").rows, "path", "close"
    )
    assert actual == [(path, 2) for path in sorted([*native_files, *fallback_files])]
    assert n_decoded.value == len(fallback_files)


def test_corrupt_row_group_after_valid_rows_raises(spark, tmp_path):
    file = tmp_path / "a.parquet"
    rows = [(FEBRUARY_START + n, 1, 1, 1, 1, 1) for n in range(200)]
    pq.write_table(to_arrow_table(DOUBLE_SCHEMA, rows), file, row_group_size=100)
    content = bytearray(file.read_bytes())
    offset = pq.read_metadata(file).row_group(1).column(0).data_page_offset
    content[offset : offset + 40] = b"\xff" * 40
    file.write_bytes(content)
    with pytest.raises(PythonException, match="a.parquet is no sound Parquet file"):
        read_archive(spark, str(tmp_path))


def test_export_and_query_work_on_hadoop_only_filesystem(
    spark, frame, tmp_path, caplog
):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.made-up.link./old", tmp_path.as_uri())
    archive_uri = "viewfs://made-up/old/archive"
    candles_df = frame(CANDLES_SCHEMA, [candle(FEBRUARY_START, 1.5)])
    for _ in range(2):
        export_archive(candles_df, candles_df, archive_uri)
    write_table(
        tmp_path / "archive/A-USD/a.parquet",
        INTEGER_SCHEMA,
        [(FEBRUARY_START, 2, 2, 2, 2, 1)],
    )
    result_df = query_archive(
        spark, archive_uri, "A-USD", FEBRUARY_START, FEBRUARY_START
    )
    assert collect_sorted_rows(result_df, "close") == [(1.5,), (2,)]
    assert "can't be looked for" in caplog.text


def test_range_query_reads_only_files_of_requested_symbol(spark, tmp_path):
    def query_offsets(symbol, start="2024-02-01", end="2024-02-01T00:01"):
        result_rows = query_archive(spark, str(tmp_path), symbol, start, end).collect()
        return [row["time"] - FEBRUARY_START for row in result_rows]

    rows = [(FEBRUARY_START + seconds, 1, 1, 1, 1, 1) for seconds in (120, 60, 0, -60)]
    write_table(tmp_path / "A-USD/2024/01.parquet/a.parquet", INTEGER_SCHEMA, rows)
    write_table(tmp_path / "A-USD/loose.parquet", DOUBLE_SCHEMA, rows[2:])
    write_table(
        tmp_path / "A-USD/2024/01.parquet/_delta_log/0.parquet", DOUBLE_SCHEMA, rows
    )
    (tmp_path / "B-USD").mkdir()
    (tmp_path / "B-USD/empty.parquet").touch()
    assert query_offsets("A-USD") == [0, 0, 60]
    for symbol in ("_C-USD", ".D:*-USD"):
        write_table(
            tmp_path / symbol / "2024/02.parquet/a.parquet", DOUBLE_SCHEMA, rows
        )
        assert query_offsets(symbol) == [0, 60]
    assert (
        query_offsets("A-USD", end="2024-01-01")
        == query_offsets("A-*")
        == query_offsets(".")
        == []
    )
    with pytest.raises(PythonException, match="empty.parquet"):
        query_offsets("B-USD")


def test_reexport_overwrites_month(spark, frame, tmp_path):
    symbols_df = frame("symbol string", [("A-USD",)] * 2)
    rows = [candle(FEBRUARY_START + 60 * i) for i in (2, 0, 1)] + [
        candle(FEBRUARY_START, symbol="B-USD")
    ]
    export_archive(frame(CANDLES_SCHEMA, rows), symbols_df, str(tmp_path))
    revised_df = frame(
        CANDLES_SCHEMA, [*rows, candle(FEBRUARY_START + 120, None, version=2)]
    )
    with overridden(spark, "spark.sql.parquet.outputTimestampType", "INT96"):
        manifest_df = export_archive(revised_df, symbols_df, str(tmp_path))
    assert collect_sorted_rows(manifest_df) == [
        (
            "A-USD/2024/02.parquet",
            "A-USD",
            3,
            FEBRUARY_START,
            FEBRUARY_START + 120,
            None,
        )
    ]
    (file,) = (path for path in tmp_path.rglob("*") if path.is_file())
    exported_table = pq.ParquetFile(file).read()
    assert exported_table.column_names == ["time", *VALUE_COLUMNS, "timestamp"]
    assert exported_table["time"].to_pylist() == [
        FEBRUARY_START,
        FEBRUARY_START + 60,
        FEBRUARY_START + 120,
    ]
    assert exported_table["timestamp"].type == pa.timestamp("us", tz="UTC")


def test_export_rejects_path_traversal_in_symbol(frame, tmp_path):
    candles_df = frame(CANDLES_SCHEMA, [candle(FEBRUARY_START, symbol="..")])
    with pytest.raises(ValueError, match="name of a folder"):
        export_archive(candles_df, candles_df, str(tmp_path / "export"))
    assert not list(tmp_path.rglob("*.parquet"))


def test_export_rejects_directory_with_external_files(frame, tmp_path):
    external_file = tmp_path / "A-USD/2024/02.parquet/theirs.parquet"
    write_table(external_file, DOUBLE_SCHEMA, [(FEBRUARY_START, 1, 1, 1, 1, 1)])
    candles_df = frame(CANDLES_SCHEMA, [candle(FEBRUARY_START)])
    with pytest.raises(FileExistsError, match="no export wrote"):
        export_archive(candles_df, candles_df, str(tmp_path))
    assert list(external_file.parent.iterdir()) == [external_file]
