"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    make_date,
    make_dt_interval,
    month,
    regexp_extract,
    regexp_replace,
    substring,
    unix_seconds,
    when,
    year,
)

UNKNOWN_DATE_KEY = -1

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_TIMESTAMP = rf"\A({_DATE}T{_TIME})(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
_SECONDS_PER_DAY = 86_400


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no 'Z' or offset."""
    local_time = concat(regexp_extract(text, _ISO_TIMESTAMP, 1), lit("Z")).try_cast(
        "timestamp"
    )
    sign = substring(text, -6, 1)
    hours = substring(text, -5, 2).try_cast("int")
    minutes = substring(text, -2, 2).try_cast("int")
    offset = make_dt_interval(hours=hours, mins=minutes)
    return (
        when(sign == "+", local_time - offset)
        .when(sign == "-", local_time + offset)
        .otherwise(local_time)
    )


def parse_date(text: Column) -> Column:
    """Parse 'YYYY-MM-DD', 'YYYY-MM-DD HH:MM:SS[.f]' or 'MM/DD/YYYY' as a date; return null if invalid."""
    iso = regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    return (
        regexp_extract(iso, rf"\A{_DATE}(?: {_TIME})?\z", 0)
        .try_cast("timestamp_ntz")
        .cast("date")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def date_key(date_col: Column | str) -> Column:
    """Convert a date or ``timestamp_ntz`` to a YYYYMMDD integer key, or -1 for null."""
    key = year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    return coalesce(key, lit(UNKNOWN_DATE_KEY)).cast("bigint")


def year_from_key(key: Column) -> Column:
    """Extract YYYY from a date key."""
    return floor(key / 10_000)


def month_from_key(key: Column) -> Column:
    """Extract YYYYMM from a date key."""
    return floor(key / 100)


def date_from_key(key: Column) -> Column:
    """Convert a date key to a date, or null for -1."""
    return when(
        key != UNKNOWN_DATE_KEY,
        make_date(year_from_key(key), month_from_key(key) % 100, key % 100),
    )
