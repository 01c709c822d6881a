"""Small synthetic landing tables that cover the edge cases their schemas allow.

Values are sampled from short lists so that ties, duplicates and boundary values are common. The
data is skewed: one symbol accounts for about a third of the rows.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from candleworks.market import DAY, GRANULARITIES, HOUR
from candleworks.schemas import LANDED_TABLES

JANUARY_START = 1704067200
FEBRUARY_START = 1706745600
MARCH_START = 1709251200
NOW = 1710460800

BUSY = "ZORVA-USD"
CHAINED_SYMBOLS = ["A-USD", "B-A", "B-C", "D-C", "E-D", "A-E", "USD-JPY", "LOST-ALONE"]
EDGE_CASE_SYMBOLS = [
    "a-USD",
    "007-USD",
    "Ünï-USD",
    "😀-USD",
    "\uffff-USD",
    "TWO-PART-USD",
    "PLAIN",
]
SYMBOLS = [
    BUSY,
    "A-USDT",
    "PEG-USD",
    "X*?[a]{b,c}-USD",
    *CHAINED_SYMBOLS,
    *EDGE_CASE_SYMBOLS,
]
MALFORMED_SYMBOLS = ["", "A/B-USD", "A-USD ", "50%-USD", "k=v:w-USD", "..", "null"]
PATH_UNSAFE_SYMBOLS = [
    "X" * 300 + "-USD",
    "é" * 200,
    "__HIVE_DEFAULT_PARTITION__",
    "nul\0",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def utc_datetime(seconds: int, micros: int = 0) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, UTC) + timedelta(microseconds=micros)


def _random_symbol(rng: random.Random, candidates: list[str] = SYMBOLS) -> str:
    return BUSY if rng.random() < 1 / 3 else rng.choice(candidates)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _random_candle_values(rng: random.Random, price: float) -> list[float | None]:
    values = [price * 0.75, price * 1.25, rng.choice([price, price * 1.125]), price]
    values.append(rng.choice([None, 0.0, 0.5, 2.0, 2.0, 7.0]))
    if rng.random() < 0.06:
        values[rng.randrange(5)] = rng.choice([None, 0.0, -1.0, price * 8])
    return values


def _generate_candles(rng: random.Random) -> list[tuple]:
    trends = [[rng.gauss(0, 0.1) for _ in range(45)] for _ in range(3)]
    rows = []
    for symbol_index, symbol in enumerate(SYMBOLS):
        times = {FEBRUARY_START + 60 * rng.randrange(43 * 1440) for _ in range(110)}
        times |= {
            boundary + offset
            for boundary in (JANUARY_START, MARCH_START)
            for offset in (-120, -60, 0, 60)
        }
        if symbol == BUSY:
            times |= {
                MARCH_START - DAY + 60 * i
                for i in range(1600)
                if i < 1450 or rng.random() < 0.8
            }
        for time in sorted(times):
            trend = trends[symbol_index % 3][max(time - FEBRUARY_START, 0) // DAY]
            price = round(
                64 * math.exp(trend + rng.gauss(0, 0.06)) * (symbol_index + 1)
            )
            values = (
                [1.0] * 5
                if symbol == "PEG-USD"
                else _random_candle_values(rng, float(price))
            )
            rows.append((symbol, 60, time, *values, rng.choice([0, 50, 900])))
            while symbol != "PEG-USD" and rng.random() < 0.15:
                revised_values = rng.choice(
                    [values, _random_candle_values(rng, float(price))]
                )
                rows.append(
                    (
                        symbol,
                        60,
                        time,
                        *revised_values,
                        rng.choice([0, 50, 900, 2**40, 2**62]),
                    )
                )
            if rng.random() < 0.1:
                granularity = rng.choice(GRANULARITIES[1:])
                rows.append(
                    (symbol, granularity, time - time % granularity, *values, 1)
                )
    rows.append(("ONCE-USD", 60, FEBRUARY_START, 1.0, 1.0, 1.0, 1.0, None, 1))
    rows.append(("BLANK-USD", 60, FEBRUARY_START, None, None, None, None, None, 1))
    return _add_duplicates(rng, rows)


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    path_templates = [
        *["data/{}/2023/12.parquet/a.parquet", "data/{}/2024/01.parquet/b"] * 3,
        "/old/2023/x/{}/2023/12.parquet/a.parquet",
        "../{}/2023/13.parquet/a.parquet",
        "data/{}/2023/12 copy/a.parquet",
        "data/{}/2023/12.parquet/_delta_log/0.checkpoint.parquet",
        "{}/2023/12.parquet/a.parquet",
    ]
    rows = []
    for _ in range(300):
        symbol = _random_symbol(rng, ["A-USD", "Ünï-USD", "a b+c%20-USD"])
        step = {"A-USD": HOUR, "Ünï-USD": 45}.get(symbol, 60)
        time = JANUARY_START + step * rng.randrange(-10, 10)
        rows.append(
            (
                rng.choice(path_templates).format(symbol),
                time,
                *_random_candle_values(rng, 8.0),
                utc_datetime(time),
            )
        )
    return _add_duplicates(rng, rows)


def _random_page(rng: random.Random, start: int, bucket_seconds: int) -> str:
    elements = []
    for step in sorted(
        rng.choices(range(-1, 12), k=rng.choice([0, 1, 4, 9])), reverse=True
    ):
        fields = [
            start + step * bucket_seconds,
            *_random_candle_values(rng, rng.choice([8.0, 9.0, 1e-8])),
        ]
        malformed = [
            None,
            [],
            7,
            "x",
            {"a": 1},
            fields[:5],
            [fields[0] + 0.5, *fields[1:]],
        ]
        malformed += [
            [*fields[:5], value] for value in ("NaN", "Infinity", "1d", "", True, [1])
        ]
        parseable = [
            fields,
            fields,
            [str(value) for value in fields],
            [*fields, "extra"],
        ]
        elements.append(rng.choice(malformed if rng.random() < 0.15 else parseable))
    if rng.random() < 0.2:
        rng.shuffle(elements)
    return json.dumps(
        elements * rng.choice([1] * 30 + [40]), indent=rng.choice([None, 1])
    )


def _generate_api_responses(rng: random.Random) -> list[tuple]:
    failures = [(status, None) for status in (None, 204, 400, 404, 429, 500, 503)]
    failures += [(200, "timeout"), (None, "network"), (429, "network")]
    rows = []
    for response_id in sorted(rng.sample(range(1, 2000), 500)):
        symbol = _random_symbol(
            rng, ["A-USD", "B-A", "X*?[a]{b,c}-USD", *MALFORMED_SYMBOLS]
        )
        granularity = (
            rng.choice([60] * 6 + [3600, 45, 0, -60]) if symbol == BUSY else 60
        )
        bucket_seconds = granularity if granularity > 0 else 60
        start = MARCH_START + bucket_seconds * 10 * rng.randrange(-12, 18)
        window = start + rng.choice([0, 0, 1]), start + rng.choice([1, 599, 600, 1800])
        status, error = rng.choice(failures) if rng.random() < 0.4 else (200, None)
        body = _random_page(rng, start, bucket_seconds)
        if rng.random() < 0.15:
            body = rng.choice(
                [None, "", "null", "{}", "<html>", "['a']", body[:-1], body + "]"]
            )
        received_at = utc_datetime(
            MARCH_START + rng.choice([-1, 0, 59, 60, 900, 3599, 3600, 9000])
        )
        received_at += timedelta(microseconds=rng.choice([0, 1, 500_000, 999_999]))
        rows.append(
            (
                response_id,
                symbol,
                granularity,
                *window,
                received_at,
                status,
                error,
                body,
            )
        )
    zeroed_revision = json.dumps([[FEBRUARY_START, 0, 0, 0, 0, 0]])
    rows.append(
        (
            3000,
            "ONCE-USD",
            60,
            FEBRUARY_START,
            FEBRUARY_START,
            utc_datetime(NOW),
            200,
            None,
            zeroed_revision,
        )
    )
    for index, symbol in enumerate(PATH_UNSAFE_SYMBOLS * 2):
        page = json.dumps([[MARCH_START, 1, 9, 2, index + 1, 1]])
        response_id = 3001 + index if index >= len(PATH_UNSAFE_SYMBOLS) else -1 - index
        rows.append(
            (
                response_id,
                symbol,
                60,
                MARCH_START,
                MARCH_START,
                utc_datetime(NOW),
                200,
                None,
                page,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_backfill_requests(rng: random.Random) -> list[tuple]:
    def random_date_string() -> str | None:
        timestamp = utc_datetime(
            MARCH_START + rng.choice([1, 30, 60, HOUR, DAY]) * rng.randrange(-40, 16)
        )
        formats = ["%F", "%FT%T", "%F %T", "%FT%TZ", "%FT%T+05:30", "%F %T-08:00"]
        edge_cases = [
            None,
            None,
            "",
            "2023-02-29",
            "2024",
            "1/2/2024",
            "2999-01-01",
            "2024-03-01\n",
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.1
            else timestamp.strftime(rng.choice(formats))
        )

    granularities = [None, None, 60, 60, *GRANULARITIES, 45, 0]
    rows = [
        (
            request_id,
            _random_symbol(rng, [*SYMBOLS, *MALFORMED_SYMBOLS, None]),
            random_date_string(),
            random_date_string(),
            rng.choice(granularities),
        )
        for request_id in range(200)
    ]
    sub_bucket_request = (200, BUSY, "2024-03-01T00:00:01", "2024-03-01T00:00:59", 60)
    return [*rows, sub_bucket_request, (201, BUSY, "2024-03-01", "2024-03-01", None)]


def _generate_window_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(120):
        start = MARCH_START + rng.choice([1, 60, HOUR]) * rng.randrange(-300, 30)
        end = rng.choice(
            [None, start - 1, start, start + 600, start + 17999, start + 18000, 2**62]
        )
        granularity = rng.choice([60] * 6 + [*GRANULARITIES, 45, 0, -60, 2**31 - 1])
        rows.append(
            (
                request_id,
                _random_symbol(rng, [*SYMBOLS, *MALFORMED_SYMBOLS]),
                granularity,
                start,
                end,
            )
        )
    return rows


def _random_feed_time(rng: random.Random) -> datetime:
    base_time = rng.choice(
        [FEBRUARY_START, MARCH_START, MARCH_START, MARCH_START, NOW - HOUR]
    )
    offset = rng.choice([1, 30, 60, 300, 1800]) * rng.randrange(-4, 5)
    return utc_datetime(base_time + offset, rng.choice([0, 0, 0, 1, -1]))


def _random_ticker_entry(rng: random.Random) -> dict | int | None:
    price = rng.choice(["8", "8.0", 8, "8.125", "8.16", "0.9e1", 9.5, "0", "-1"])
    if rng.random() < 0.1:
        price = rng.choice(
            [None, "", "n/a", "NaN", "-Infinity", "1e999", "8f", True, {"a": 1}]
        )
    entry = {
        "product_id": _random_symbol(rng, ["A-USD", "a-USD", "NEW-USD", "Ünï-USD"]),
        "price": price,
    }
    return rng.choice([None, 5, {"price": "1"}, {"product_id": BUSY}] + [entry] * 20)


def _generate_ticker_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for seq in sorted(rng.sample(range(10_000), 600)):
        events = [
            rng.choice(
                [None, {}]
                + [{"tickers": [_random_ticker_entry(rng) for _ in range(size)]}] * 6
            )
            for size in rng.choices(range(4), k=rng.randrange(4))
        ]
        message = {
            "channel": rng.choice(["ticker"] * 8 + ["Ticker", "heartbeats", None]),
            "timestamp": rng.choice(
                [_random_feed_time(rng).strftime("%FT%T.%fZ")] * 9 + ["soon"]
            ),
            "sequence_num": rng.choice([0, 2**18, 2**40]) + rng.randrange(-40, 40),
            "events": events,
        }
        message.pop(rng.choice([*message] + ["nothing"] * 40), None)
        payload = json.dumps(message)
        if rng.random() < 0.08:
            payload = rng.choice(
                [None, "", "ping", "null", f"[{payload}]", payload[:-1], payload * 2]
            )
        rows.append((seq, rng.randrange(3), _random_feed_time(rng), payload))
    return _add_duplicates(rng, rows)


def _generate_trade_ticks(rng: random.Random) -> list[tuple]:
    prices = [8.0, 8.0, 8.125, 9.0, 9.5, 64.0, 0.0, None]
    sizes = [0.25, 0.5, 1.0, 3.0, 0.0, None]
    rows = [
        (
            seq,
            pos,
            _random_symbol(rng),
            _random_feed_time(rng),
            rng.choice(prices),
            rng.choice(sizes),
        )
        for seq in rng.sample(range(10_000), 900)
        for pos in range(rng.randrange(1, 4))
    ]
    return _add_duplicates(rng, rows)


def _generate_symbol_lines(rng: random.Random) -> list[tuple]:
    whitespace = ["", "", " ", "\t", "\r", "\xa0", "\u3000", "\u2028", "\x85"]
    contents = [
        *SYMBOLS[:-2],
        "NEW-USD",
        "",
        "// B-A",
        "A-USD // kept",
        "in\rside",
        "50%-USD",
    ]
    names = ["main", "main", "main", "Main", "007", "a b+c%/d"]
    return [
        (
            3 * line_id,
            rng.choice(names),
            rng.choice(contents).join(rng.choices(whitespace, k=2)),
        )
        for line_id in range(150)
    ]


def to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table, given a DDL schema of primitive types."""
    fields = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def write_table(path: Path, schema: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(schema, rows), path)


def generate_landing_rows(table_name: str, seed: int = 1) -> list[tuple]:
    """Generate the rows of one landing table, in no particular order."""
    generators = {
        "symbol_lines": _generate_symbol_lines,
        "backfill_requests": _generate_backfill_requests,
        "window_requests": _generate_window_requests,
        "api_responses": _generate_api_responses,
        "candles": _generate_candles,
        "archive_rows": _generate_archive_rows,
        "ticker_messages": _generate_ticker_messages,
        "trade_ticks": _generate_trade_ticks,
    }
    return generators[table_name](random.Random(seed))


def write_landing_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all landing tables to ``output_dir``."""
    for table_name, schema in LANDED_TABLES.items():
        write_table(
            output_dir / f"{table_name}.parquet",
            schema,
            generate_landing_rows(table_name, seed),
        )
