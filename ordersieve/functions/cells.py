"""Strict parsers for string columns. Invalid values become null instead of raising.

Spark's casts accept more than the feeds allow (`NaN`, `1d`, `2024-3-7`, a trailing tab), so each
parser validates the format first and relies on the cast only for range and calendar checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A *+[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _cast_if_matches(name: str, pattern: str, data_type: str) -> Column:
    column = F.col(name)
    return F.when(column.rlike(pattern), column.try_cast(data_type))


def number(name: str) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, fraction and exponent."""
    column = F.col(name)
    value = column.try_cast("double")
    return F.when(column.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(name: str) -> Column:
    """Parse a 64-bit integer: `0042` becomes 42, while `42.0` becomes null."""
    return _cast_if_matches(name, _INTEGER_PATTERN, "bigint")


def real_date(name: str) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return _cast_if_matches(name, _DATE_PATTERN, "date")


def readable_time(name: str) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-dd HH:mm:ss format as `timestamp_ntz`."""
    return _cast_if_matches(name, _TIMESTAMP_PATTERN, "timestamp_ntz")


def _with_locale_independent_collation(text: Column) -> Column:
    """Apply UNICODE collation so non-ASCII case conversion doesn't depend on the system locale."""
    return F.collate(text, "UNICODE")


def normalize_upper(name: str) -> Column:
    """Trim spaces and convert to uppercase."""
    return F.upper(_with_locale_independent_collation(F.trim(name))).cast("string")


def normalize_lower(name: str) -> Column:
    """Trim, collapse repeated spaces and convert to lowercase."""
    return F.lower(
        _with_locale_independent_collation(F.regexp_replace(F.trim(name), " +", " "))
    ).cast("string")


def empty_as_null(column: Column) -> Column:
    """Convert empty strings to null. Strings containing only spaces are preserved."""
    return F.nullif(column, F.lit(""))


def is_blank(name: str) -> Column:
    """Check whether a value is null, empty or contains only spaces."""
    return F.coalesce(F.trim(name) == "", F.lit(True))


def shape(column: Column) -> Column:
    """Return a value's format mask, replacing ASCII digits with `9` and ASCII letters with `a`."""
    return F.regexp_replace(F.regexp_replace(column, "[A-Za-z]", "a"), "[0-9]", "9")
