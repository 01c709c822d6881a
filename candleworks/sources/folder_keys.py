"""Path-safe partition keys for arbitrary strings, such as user-entered symbols.

Short strings of safe characters are used as is. Any other string could be too long for a directory
name, contain characters that a file system or locale doesn't support, or be reserved by Spark. Its
key is its SHA-256 digest, prefixed with a marker that no safe string starts with. Distinct strings
therefore get distinct keys of at most 65 characters.
"""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions.columns import ColumnOrName

HASH_MARKER = "~"

_SAFE_KEY_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]{0,63}"


def partition_key_column(column: ColumnOrName) -> Column:
    """Return the partition key for a string column, treating null as the empty string."""
    column = F.coalesce(column, F.lit(""))
    hashed_key = F.concat(F.lit(HASH_MARKER), F.sha2(column, 256))
    return F.when(column.rlike(rf"\A{_SAFE_KEY_PATTERN}\z"), column).otherwise(
        hashed_key
    )


def partition_key_for_text(text: str) -> str:
    """Like :func:`partition_key_column`, but for a Python string."""
    if re.fullmatch(_SAFE_KEY_PATTERN, text):
        return text
    return HASH_MARKER + hashlib.sha256(text.encode()).hexdigest()
