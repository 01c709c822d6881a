"""UTC calendar arithmetic on epoch seconds, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions.columns import ColumnOrName, as_column
from candleworks.market import DAY

TimeLike = str | date | datetime | int

_DATE_PATTERN = r"(\d{4}-\d\d-\d\d)"
_HOUR_MINUTE_PATTERN = r"(\d\d:\d\d)"
_SECONDS_PATTERN = r"(:\d\d(?:\.\d{1,9})?)"
_ZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
_ISO_PATTERN = rf"\A{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}?)?{_ZONE_PATTERN}?\z"
_FULL_ISO_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_ZONE_PATTERN}\z"
)

# Timestamps are stored as 64-bit microseconds, so larger epoch seconds risk overflow.
_MAX_EPOCH_SECONDS = 9_000_000_000_000


def to_epoch_seconds(value: TimeLike) -> float:
    """Convert an ISO string, date or datetime to epoch seconds, assuming UTC if it is naive."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return value.replace(tzinfo=value.tzinfo or UTC).timestamp()


def to_whole_epoch_seconds(value: TimeLike) -> int:
    """Like :func:`to_epoch_seconds`, but rounded down to a whole second."""
    return int(to_epoch_seconds(value) // 1)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO date or date-time as a timestamp, or return null if it is invalid.

    Spark's cast also accepts forms such as ``2024`` and applies the session time zone, so the
    text is validated and normalized first.
    """

    def extract_group(group: int, default: str) -> Column:
        return F.regexp_replace(
            F.regexp_extract(text, _ISO_PATTERN, group), "^$", default
        )

    text = as_column(text)
    normalized = F.concat(
        extract_group(1, ""),
        F.lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    validated = F.when(text.rlike(_FULL_ISO_PATTERN), text).when(
        text.rlike(_ISO_PATTERN), normalized
    )
    return validated.try_cast("timestamp_ltz")


def bucket_start(value: ColumnOrName, width: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return as_column(value) - F.pmod(value, width)


def ceil_to_bucket(value: ColumnOrName, width: Column | int) -> Column:
    """Round ``value`` up to a multiple of ``width``."""
    return as_column(value) + F.pmod(F.negative(value), width)


def bucket_number(value: ColumnOrName, width: Column | int) -> Column:
    """Floor-divide ``value`` by ``width`` using exact integer arithmetic."""
    return F.call_function("div", bucket_start(value, width), F.lit(width))


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if the value is out of range."""
    in_range = as_column(seconds).between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def epoch_to_utc_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(seconds) / DAY).try_cast("int"))


def year_month(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC month, e.g. 202402. Out-of-range values map to 0."""
    day = epoch_to_utc_date(seconds)
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))
