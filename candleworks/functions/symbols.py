"""Parsing of symbols, symbol lists and archive paths. Symbols are always compared verbatim."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions.columns import ColumnOrName, as_column

_SURROUNDING_SPACE_PATTERN = (
    r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)
_ARCHIVE_PATH_PATTERN = r"/[^/]++/\d{4}/\d\d\.parquet/[^/]++\z"


def symbol_on_line(line: ColumnOrName) -> Column:
    """Return the symbol on a line of a list file, or null for a blank line or ``//`` comment."""
    stripped = F.regexp_replace(line, _SURROUNDING_SPACE_PATTERN, "")
    return F.when((stripped != "") & ~stripped.startswith("//"), stripped)


def _asset_at(symbol: ColumnOrName, index: int) -> Column:
    parts = F.split(symbol, "-")
    return F.when(F.size(parts) == 2, F.get(parts, index))


def base_asset(symbol: ColumnOrName) -> Column:
    """Extract ``BASE`` from ``BASE-QUOTE``; null unless the symbol has exactly one hyphen."""
    return _asset_at(symbol, 0)


def quote_asset(symbol: ColumnOrName) -> Column:
    """Extract ``QUOTE`` from ``BASE-QUOTE``; null unless the symbol has exactly one hyphen."""
    return _asset_at(symbol, 1)


def is_archive_path(path: ColumnOrName) -> Column:
    """Check whether a path ends in ``/SYMBOL/YYYY/MM.parquet/FILE``."""
    return as_column(path).rlike(_ARCHIVE_PATH_PATTERN)


def _path_segment_from_end(path: ColumnOrName, position: int) -> Column:
    return F.substring_index(F.substring_index(path, "/", -position), "/", 1)


def symbol_from_path(path: ColumnOrName) -> Column:
    """Extract the symbol from a path that satisfies :func:`is_archive_path`."""
    return _path_segment_from_end(path, 4)


def month_from_path(path: ColumnOrName) -> Column:
    """Extract the month, e.g. 202312, from a path that satisfies :func:`is_archive_path`."""
    return F.concat(
        _path_segment_from_end(path, 3),
        F.substring(_path_segment_from_end(path, 2), 1, 2),
    ).try_cast("int")
