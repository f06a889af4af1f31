"""Strict readers for the date and time texts found in clinical deliveries.

Deliveries write times in several ways (UTC ``Z``, numeric offsets, a spaced
form, US dates, garbage).  Every reader here accepts exactly one written form
and yields null for anything else, so a bad value never raises under ANSI mode
and never parses leniently into a wrong date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: yyyy-MM-dd
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
#: yyyy-MM-ddTHH:mm:ssZ
UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
#: yyyy-MM-ddTHH:mm:ss followed by +HH:MM or -HH:MM
OFFSET_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"
#: yyyy-MM-dd HH:mm:ss
SPACED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_date(col: Column | str) -> Column:
    """A real calendar date written exactly as yyyy-MM-dd, else null."""
    c = _c(col)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def date_prefix(col: Column | str) -> Column:
    """The first ten characters read strictly as yyyy-MM-dd, else null."""
    return strict_date(F.substring(_c(col), 1, 10))


def strict_instant(col: Column | str) -> Column:
    """An instant written as yyyy-MM-ddTHH:mm:ss with Z or a ±HH:MM offset, else null."""
    c = _c(col)
    return F.when(
        c.rlike(UTC_PATTERN) | c.rlike(OFFSET_PATTERN),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def spaced_datetime(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c.rlike(SPACED_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def time_format_class(col: Column | str) -> Column:
    """Classify a time text: null, date, utc, offset, spaced or other.

    Date-time classes need a real date and time, so ``2021-02-30`` and
    ``25:00:00`` fall into ``other`` with every unrecognised form.
    """
    c = _c(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(strict_date(c).isNotNull(), F.lit("date"))
        .when(c.rlike(UTC_PATTERN) & strict_instant(c).isNotNull(), F.lit("utc"))
        .when(c.rlike(OFFSET_PATTERN) & strict_instant(c).isNotNull(), F.lit("offset"))
        .when(spaced_datetime(c).isNotNull(), F.lit("spaced"))
        .otherwise(F.lit("other"))
    )


def month_bucket(col: Column | str) -> Column:
    """The first seven characters as written (yyyy-MM), with no parsing or time-zone shift."""
    return F.substring(_c(col), 1, 7)


def year_prefix(col: Column | str) -> Column:
    """The first four characters as an integer when they are four digits, else null."""
    head = F.substring(_c(col), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))
