"""Timestamp parsing and epoch conversions.

Epoch conversions compute the UTC calendar date arithmetically, so they do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.util import as_col

# Accepted order timestamp layouts, tried in this order: plain date-time, ISO 8601
# with 'T' and optional fraction and 'Z', and a bare date (midnight).
ORDER_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]['Z']",
    "yyyy-MM-dd",
)

USER_CREATION_FORMAT = "MM-dd-yyyy HH:mm:ss"

MICROS_PER_DAY = 86_400_000_000


def parse_timestamp(c: Column | str, formats: tuple[str, ...] = ORDER_TIMESTAMP_FORMATS) -> Column:
    """First layout that parses wins; text matching none gives NULL, never an error."""
    c = as_col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    return F.try_to_date(as_col(c), fmt)


def epoch_seconds_to_date(c: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(as_col(c) / 86400).cast("int"))


def epoch_micros_to_date(c: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(as_col(c) / MICROS_PER_DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a TIMESTAMP in UTC."""
    micros = F.unix_micros(as_col(ts))
    return epoch_micros_to_date(micros)


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(as_col(d), "MMMM")


def trailing_window(ts: Column | str, as_of: Column, span: str) -> Column:
    """``as_of - span < ts <= as_of``; the lower bound is exclusive."""
    ts = as_col(ts)
    return (ts > as_of - F.expr(f"INTERVAL {span}")) & (ts <= as_of)


def utc_timestamp_lit(value) -> Column:
    """A TIMESTAMP literal; naive datetimes and ISO text are taken as UTC."""
    import datetime as dt

    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)
