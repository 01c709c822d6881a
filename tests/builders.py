"""Builders for individual landing table rows. All values are synthetic."""

import json

from tests.made_up_market import FEBRUARY_START, utc_datetime


def candle(
    time: int,
    price: float | None = 1.0,
    symbol: str = "A-USD",
    version: int = 1,
    granularity: int = 60,
) -> tuple:
    """Build a candle row with equal OHLC prices."""
    return symbol, granularity, time, price, price, price, price, 1.0, version


def response(
    response_id: int,
    body: list | str | None,
    symbol: str = "A-USD",
    window: tuple[int, int] = (FEBRUARY_START, FEBRUARY_START + 17999),
    status: int | None = 200,
    error: str | None = None,
) -> tuple:
    """Build an API response row for a minute candle request."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    return (
        response_id,
        symbol,
        60,
        *window,
        utc_datetime(FEBRUARY_START),
        status,
        error,
        body_text,
    )


def element(time: int, price: float = 1.0) -> list:
    """Build one element of a response page, with equal OHLC prices."""
    return [time, price, price, price, price, 1]


def make_ticker_message(
    seq: int, *quotes: tuple[str, object], at: int = FEBRUARY_START
) -> tuple:
    """Build a ticker message row with one entry per ``(symbol, price)`` pair."""
    tickers = [{"product_id": symbol, "price": price} for symbol, price in quotes]
    return (
        seq,
        1,
        utc_datetime(at),
        json.dumps({"channel": "ticker", "events": [{"tickers": tickers}]}),
    )


def make_trade(
    seq: int, at: int, price: float = 1, size: float | None = 1, micros: int = 0
) -> tuple:
    """Build an A-USD trade row that is the only trade in its message."""
    return seq, 0, "A-USD", utc_datetime(at, micros), price, size
