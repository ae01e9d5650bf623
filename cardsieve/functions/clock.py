"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The only timestamp format used in messages and the location store: yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch."""
    return F.unix_seconds(ts)


def period_index(ts: ColumnOrName, length_s: int | Column) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``length_s`` containing ``ts``."""
    return F.floor(epoch_seconds(ts) / length_s)


def period_start(ts: ColumnOrName, length_s: int) -> Column:
    """Truncate ``ts`` to the start of its minute, hour or other fixed-length period."""
    return F.timestamp_seconds(period_index(ts, length_s) * length_s)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, SECONDS_PER_DAY).cast("int"))


def day_number(day: date) -> int:
    """Return days since the Unix epoch, which allows arithmetic beyond the years 1 to 9999."""
    return (day - date(1970, 1, 1)).days


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; return null if invalid."""
    text = as_column(text)
    since_epoch = text.try_cast("timestamp_ntz") - _epoch_ntz()
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.timestamp_seconds(since_epoch.cast("bigint"))
    )


def format_timestamp(ts: ColumnOrName) -> Column:
    """Format ``ts`` in UTC as ``yyyy-MM-dd HH:mm:ss``."""
    return F.timestamp_add("SECOND", epoch_seconds(ts), _epoch_ntz()).cast("string")
