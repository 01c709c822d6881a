"""Parse raw responses from the candle API.

A *page* is a response with status 200, no error and a JSON array as its body. Each array element
should be ``[time, low, high, open, close, volume]``. Bodies are parsed in the scan stage and are
never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.columns import with_column_once
from candleworks.functions.payloads import parse_number_rows
from candleworks.functions.times import year_month
from candleworks.market import PAGE_SIZE
from candleworks.schemas import SERIES_KEY, VALUE_COLUMNS

_IS_SUCCESS = "error IS NULL AND status = 200"

_OUTCOME = """CASE
    WHEN error = 'timeout' THEN 'timeout_error'
    WHEN error IS NOT NULL THEN 'api_failure'
    WHEN status = 404 THEN 'not_found'
    WHEN status = 429 THEN 'rate_limited'
    WHEN status >= 500 THEN 'server_error'
    WHEN elements IS NULL THEN 'api_failure'
    WHEN size(elements) = 0 THEN 'no_data'
    ELSE 'ok'
END AS outcome"""

_TIME = "try_cast(get(element, 0) AS bigint)"
_VALUES = {
    name: f"get(element, {index})" for index, name in enumerate(VALUE_COLUMNS, start=1)
}
_IS_VALID_CANDLE = f"{_TIME} = get(element, 0) AND " + " AND ".join(
    f"abs({expr}) < double('Infinity')" for expr in _VALUES.values()
)
_VALID_CANDLES = f"filter(elements, element -> {_IS_VALID_CANDLE})"

_REJECT_REASONS = f"""transform(elements, element -> CASE
    WHEN {_IS_VALID_CANDLE} THEN NULL
    WHEN element IS NULL THEN 'not_a_row'
    WHEN size(element) <= {len(VALUE_COLUMNS)} THEN 'too_few_cells'
    WHEN {_TIME} = get(element, 0) THEN 'bad_value'
    ELSE 'bad_time' END)"""

# Only pages with invalid elements are parsed a second time, to recover those elements' raw text.
_REJECTS = f"""CASE
    WHEN failed THEN array(struct(int(NULL) AS pos, outcome AS reason, body AS content))
    WHEN n_bad > 0 THEN filter(
        zip_with(
            transform({_REJECT_REASONS}, (reason, pos) -> named_struct('pos', pos, 'reason', reason)),
            from_json(body, 'array<string>'),
            (one, text) -> named_struct('pos', one.pos, 'reason', one.reason, 'content', text)),
        one -> one.reason IS NOT NULL)
END"""


def _with_parsed_elements(responses: DataFrame) -> DataFrame:
    """Add a page's ``elements`` as arrays of numbers; null if the response isn't a page."""
    body = F.expr(f"if({_IS_SUCCESS}, body, NULL)")
    return with_column_once(responses, "elements", parse_number_rows(body))


def parse_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Split each response into valid candles and rejected elements, for jobs that need both.

    Each row has the response id, series key, requested ``columns``, ``outcome``, a ``failed`` flag,
    the ``candles`` and ``rejects`` arrays, and the valid and invalid element counts ``n_candles``
    and ``n_bad``. A reject has a ``pos``, raw ``content`` and ``reason``: not_a_row, too_few_cells,
    bad_time or bad_value. A failed response has a single reject containing its outcome and body.
    """
    fields = ", ".join(
        f"{expr} AS {name}" for name, expr in {"time": _TIME, **_VALUES}.items()
    )
    candles_expr = (
        f"coalesce(transform({_VALID_CANDLES}, element -> struct({fields})), array())"
    )
    passthrough_columns = ("response_id", *SERIES_KEY, *columns)
    parsed = _with_parsed_elements(responses).selectExpr(
        *passthrough_columns, _OUTCOME, "body", "elements"
    )
    with_counts = with_column_once(parsed, "candles", F.expr(candles_expr)).selectExpr(
        "*",
        "elements IS NULL AS failed",
        "bigint(size(candles)) AS n_candles",
        "bigint(coalesce(array_size(elements), 0) - size(candles)) AS n_bad",
    )
    return with_counts.withColumn("rejects", F.expr(_REJECTS)).drop("body", "elements")


def explode_candles(pages: DataFrame, *columns: str) -> DataFrame:
    """Explode :func:`parse_responses` output into candle rows whose ``version`` is the response id."""
    # Unlike inline, explode allows nested column pruning when a caller needs only the timestamps.
    candles = pages.selectExpr(
        *SERIES_KEY, "explode(candles) AS candle", "response_id", *columns
    )
    return candles.selectExpr(
        *SERIES_KEY, "candle.*", "response_id AS version", *columns
    )


def classify_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Classify each distinct response, keeping its ``response_id`` and the given ``columns``.

    ``outcome`` is ok, no_data, not_found, rate_limited, server_error, timeout_error or
    api_failure. An error takes precedence over a successful status and valid body.
    """
    return (
        _with_parsed_elements(responses)
        .selectExpr("response_id", *columns, _OUTCOME)
        .distinct()
    )


def get_fetch_attempts(responses: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`classify_responses`, but with only an ``answered`` flag, true for any page, even an empty one."""
    answered_expr = "elements IS NOT NULL AS answered"
    return (
        _with_parsed_elements(responses)
        .selectExpr("response_id", *columns, answered_expr)
        .distinct()
    )


def page_candles(responses: DataFrame) -> DataFrame:
    """Decode pages into candles whose ``version`` is the response id.

    ``pos`` is the element's index in its page. An element without an integer time and five
    finite numbers is skipped. Duplicate responses are not deduplicated.
    """
    return (
        _with_parsed_elements(responses.filter(_IS_SUCCESS))
        .selectExpr(
            *SERIES_KEY, "response_id", "posexplode(elements) AS (pos, element)"
        )
        .filter(_IS_VALID_CANDLE)
        .selectExpr(
            *SERIES_KEY,
            f"{_TIME} AS time",
            *(f"{expr} AS {name}" for name, expr in _VALUES.items()),
            "response_id AS version",
            "pos",
        )
    )


def count_outcomes(responses: DataFrame) -> DataFrame:
    """Count distinct responses, their candles and their invalid rows, per symbol and outcome."""
    response_stats = _with_parsed_elements(responses).selectExpr(
        "response_id",
        "symbol",
        _OUTCOME,
        "coalesce(array_size(elements), 0) AS n_elements",
        f"coalesce(array_size({_VALID_CANDLES}), 0) AS n_good",
    )
    return (
        response_stats.distinct()
        .groupBy("symbol", "outcome")
        .agg(
            F.expr("count(*) AS n_responses"),
            F.expr("sum(n_good) AS n_candles"),
            F.expr("sum(n_elements - n_good) AS n_bad_rows"),
        )
    )


def compute_page_quality(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Compute data quality metrics for each distinct non-empty page against the API contract."""
    pages = (
        _with_parsed_elements(responses.filter(_IS_SUCCESS))
        .filter("array_size(elements) > 0")
        .withColumn("times", F.expr(f"transform({_VALID_CANDLES}, element -> {_TIME})"))
        .withColumn("months", F.transform("times", year_month))
    )
    return pages.selectExpr(
        "response_id",
        "size(elements) AS n_elements",
        "size(elements) - size(times) AS n_bad",
        "size(times) - size(array_distinct(times)) AS n_repeated",
        "size(filter(times, time -> time NOT BETWEEN window_start AND window_end)) AS n_outside",
        "size(array_distinct(months)) AS n_months",
        "times = sort_array(times, false) AS newest_first",
        f"size(elements) > {page_size} AS oversize",
    ).distinct()
