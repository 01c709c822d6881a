"""Test JSON validation against Python's parser. All payloads and corruptions are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from candleworks.functions.payloads import parse_json
from candleworks.operators.responses import classify_responses, page_candles
from candleworks.operators.ticker import find_lost_messages, parse_ticks
from candleworks.schemas import API_RESPONSES_SCHEMA, TICKER_MESSAGES_SCHEMA
from tests.builders import make_ticker_message, response
from tests.comparison import collect_sorted_rows
from tests.made_up_market import FEBRUARY_START, utc_datetime

VALID_CANDLE_JSON = f"[{FEBRUARY_START},1,2,1,2,5]"
VALID_TICKER_JSON = make_ticker_message(1, ("A-USD", "2.5"))[3]
JSON_MUTATION_FRAGMENTS = [
    *"[]{},:\"\\ 0-.e\n'",
    "null",
    ',"x":1',
    '"a":1,"a":2',
    "}}",
    '"sealed":',
    "NaN",
    "",
]


def make_messages_df(frame, *payloads):
    return frame(
        TICKER_MESSAGES_SCHEMA,
        [
            (seq, 1, utc_datetime(FEBRUARY_START), payload)
            for seq, payload in enumerate(payloads)
        ],
    )


def is_strict_json(text, expected_type):
    try:
        return isinstance(json.loads(text, parse_constant=int), expected_type)
    except ValueError:
        return False


@pytest.mark.parametrize(
    ("original", "data_type", "kind"),
    [
        (f"[{VALID_CANDLE_JSON},{VALID_CANDLE_JSON}]", "array<array<double>>", list),
        (
            f'[{VALID_CANDLE_JSON},"a\\"b",{{"a":1,"a":[2]}}]',
            "array<array<double>>",
            list,
        ),
        (
            VALID_TICKER_JSON,
            "struct<channel:string,events:array<struct<tickers:array<string>>>>",
            dict,
        ),
    ],
    ids=["page", "page with junk", "frame"],
)
def test_fuzzed_json_validity_matches_python_parser(frame, original, data_type, kind):
    rng, texts = random.Random(0), set()
    while len(texts) < 4000:
        text = original
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(JSON_MUTATION_FRAGMENTS)
                + text[offset + rng.randint(0, 2) :]
            )
        texts.add(text)
    df = frame("text string", [(text,) for text in texts])
    valid_df = df.filter(F.isnotnull(parse_json("text", data_type)))
    accepted = {text for (text,) in valid_df.collect()}
    assert accepted == {text for text in texts if is_strict_json(text, kind)}
    assert len(accepted) > 100


def test_page_parsing_rejects_trailing_text_but_allows_duplicate_keys(frame):
    suffixes = [
        ',"x":1',
        ',"complete":true}<html>',
        "}}",
        f',"payload":[{VALID_CANDLE_JSON}]',
        f",[{VALID_CANDLE_JSON}]",
    ]
    bodies = [
        f'[{VALID_CANDLE_JSON},{{"a":1,"a":2}}]',
        *(f"[{VALID_CANDLE_JSON}]{suffix}" for suffix in suffixes),
    ]
    responses_df = frame(
        API_RESPONSES_SCHEMA, [response(n, body) for n, body in enumerate(bodies)]
    )
    assert [
        outcome for _, outcome in collect_sorted_rows(classify_responses(responses_df))
    ] == ["ok", *["api_failure"] * 5]
    assert collect_sorted_rows(page_candles(responses_df), "version", "time") == [
        (0, FEBRUARY_START)
    ]


def test_ticker_parsing_tolerates_duplicate_keys_with_malformed_entries(frame):
    dirty_payload = VALID_TICKER_JSON.replace(
        '"tickers": [', '"x": 1, "x": 2, "tickers": [7, "{}", '
    )
    ticks_df = parse_ticks(
        make_messages_df(frame, dirty_payload, f'{VALID_TICKER_JSON},"x":1')
    )
    assert collect_sorted_rows(ticks_df, "seq", "pos", "symbol", "price") == [
        (0, 2, "A-USD", 2.5)
    ]


def test_only_json_integers_are_valid_sequence_numbers(frame):
    payloads = (
        f'{{"sequence_num":{sequence_num}}}'
        for sequence_num in (0, '"1"', "2.0", "3e0", "true", 5)
    )
    gaps_df = find_lost_messages(make_messages_df(frame, *payloads))
    assert collect_sorted_rows(gaps_df, "first_missing", "last_missing") == [(1, 4)]
