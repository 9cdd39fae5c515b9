"""Small column expressions shared by the reports.

All are built from Spark's own functions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column | str) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(ts, "yyyy-MM")


def exact_mean(value: Column | str) -> Column:
    """Mean of a decimal or integer column as a double, from its exact sum.

    Summing exactly and dividing once avoids the six-digit rounding of ``avg`` on
    decimals; nulls are ignored and an empty group gives null.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.try_divide(F.sum(value).cast("double"), F.count(value).cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def starts_with(value: Column | str, prefix: str) -> Column:
    """Prefix test that treats a null value as false (for conditions, not scan filters)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.startswith(prefix), F.lit(False))


def calendar_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days between the dates of two timestamps."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def weekday_name(ts: Column | str) -> Column:
    """English day name, 'Monday' ... 'Sunday'."""
    return F.date_format(ts, "EEEE")


def ntz_as_utc(ts: Column | str) -> Column:
    """Read a zoneless timestamp as a UTC instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.date_format(ts, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                            F.minute(ts), seconds, F.lit("UTC"))


def utc_epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant (session time zone does not matter)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(utc_epoch_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of an instant, independent of the session time zone."""
    return F.pmod(F.floor(utc_epoch_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def collated(value: Column | str, collation: str = "UNICODE_CI_AI") -> Column:
    """The column under a collation, so comparisons, grouping and ordering ignore case
    and accents ('UNICODE_CI_AI') or only case ('UNICODE_CI')."""
    value = F.col(value) if isinstance(value, str) else value
    return F.collate(value, collation)


def place_name(value: Column | str) -> Column:
    """A name to group and join places by: case, accents, and white space around it or
    repeated inside don't matter."""
    value = F.col(value) if isinstance(value, str) else value
    return collated(F.trim(F.regexp_replace(value, r"[\s\p{Z}]+", " ")))
