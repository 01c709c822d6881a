"""Tests for column expressions on hand-written values. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime
from math import log

import pytest
from pyspark.sql import functions as F

from candleworks.functions import payloads, prices, symbols, times
from tests.made_up_market import FEBRUARY_START


@pytest.fixture
def check(frame):
    """Return a helper asserting that a column expression maps each input to its expected value."""

    def assert_cases(data_type, expression, cases):
        df = frame(f"value {data_type}", [(value,) for value in cases])
        assert dict(df.select("value", expression(F.col("value"))).collect()) == cases

    return assert_cases


def test_parse_iso_defaults_to_utc_without_offset(check):
    valid_cases = {
        "2024-02-01": FEBRUARY_START,
        "2024-02-01Z": FEBRUARY_START,
        "2024-02-01T00:01": FEBRUARY_START + 60,
        "2024-02-01 00:00:07": FEBRUARY_START + 7,
        "2024-02-01T00:00:07.999999999Z": FEBRUARY_START + 7,
        "2024-02-01T05:30:00+05:30": FEBRUARY_START,
        "2024-01-31T19:00:00-0500": FEBRUARY_START,
        "1969-12-31T23:59:59": -1,
    }
    invalid_inputs = [
        None,
        "",
        "2024",
        "2024-2-1",
        "2023-02-29",
        "2024-02-01T24:00:00",
        "now",
    ]
    invalid_inputs += [
        "2024-02-01\n",
        " 2024-02-01",
        "2024-02-01T00:00:00 UTC",
        "٢٠٢٤-02-01",
    ]
    check(
        "string",
        lambda text: F.unix_seconds(times.parse_iso(text)),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.parametrize(
    "given",
    [
        FEBRUARY_START,
        "2024-02-01",
        "2024-02-01T02:00:00+02:00",
        date(2024, 2, 1),
        datetime(2024, 2, 1),
        datetime(2024, 2, 1, tzinfo=UTC),
    ],
)
def test_all_time_input_types_convert_to_same_epoch_seconds(given):
    assert times.to_whole_epoch_seconds(given) == FEBRUARY_START


def test_buckets_are_exact_below_zero_and_beyond_double_precision(check):
    large_value = 2**60 + 7
    check(
        "bigint",
        lambda x: times.bucket_start(x, 60),
        {-61: -120, -60: -60, 59: 0, 60: 60},
    )
    check("bigint", lambda x: times.ceil_to_bucket(x, 60), {-61: -60, 0: 0, 1: 60})
    check(
        "bigint",
        lambda x: times.bucket_number(x, 3),
        {-1: -1, 2: 0, large_value: large_value // 3},
    )


def test_year_month_is_utc_and_out_of_range_times_do_not_raise(check):
    cases = {FEBRUARY_START - 1: 202401, FEBRUARY_START: 202402, -1: 196912, 2**62: 0}
    check("bigint", times.year_month, cases)
    check(
        "bigint",
        lambda x: F.unix_seconds(times.epoch_to_timestamp(x)),
        {FEBRUARY_START: FEBRUARY_START, 2**62: None},
    )


def test_parse_number_rows_accepts_only_well_formed_json_arrays(check):
    invalid_inputs = [
        None,
        "",
        "null",
        "{}",
        "[[1,2",
        "[[1]]]",
        "[[1]] x",
        "[['1']]",
        "[[NaN]]",
        "[[1],]",
    ]
    valid_cases = {" [ ]\n": [], "[[1,2.5,1e-8]]": [[1.0, 2.5, 1e-8]]}
    check(
        "string",
        payloads.parse_number_rows,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_number_rows_nulls_only_invalid_elements(check):
    cases = {
        '[[1,"2",null],7,"[1]",{"a":1},[3]]': [
            [1.0, 2.0, None],
            None,
            None,
            None,
            [3.0],
        ],
        '[[true,"NaN","1d","0x1p3","",[4],"1.2.3",5]]': [[None] * 7 + [5.0]],
    }
    check("string", payloads.parse_number_rows, cases)


def test_log_ratios_stay_finite(check):
    log10_cases = {1e-200: 0.0, 1e-199: 1.0, 1e200: 400.0}
    check(
        "double",
        lambda x: F.rint(prices.log_ratio(x, F.lit(1e-200)) / log(10)),
        log10_cases,
    )


def test_symbol_on_line_trims_whitespace_and_skips_comment_lines(check):
    valid_cases = {
        "\t cbA-USD\xa0\r": "cbA-USD",
        "\u300000-USD": "00-USD",
        "A-USD // x": "A-USD // x",
    }
    check(
        "string",
        symbols.symbol_on_line,
        valid_cases | dict.fromkeys(["", " \r", "// x", "  //A-USD"]),
    )


def test_base_and_quote_assets_require_exactly_one_hyphen(check):
    check(
        "string", symbols.base_asset, {"A-B": "A", "-B": "", "AB": None, "A-B-C": None}
    )
    check(
        "string", symbols.quote_asset, {"A-B": "B", "A-": "", "AB": None, "A-B-C": None}
    )
