"""Per-row business measures shared by reports, loaders and derivations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day of the calendar the warehouse keys count from.
CALENDAR_START = dt.date(2022, 1, 1)
# Open end of a beneficiary version's validity interval.
OPEN_END = dt.date(9999, 12, 31)
# Reference date for ages in the beneficiary reports.
AGE_AS_OF = dt.date(2024, 12, 31)
# A delivery is late when its delay is above this many days.
LATE_THRESHOLD_DAYS = 3
# Dates after this are treated as data-entry errors by the delivery rules.
MAX_VALID_DATE = dt.date(2026, 12, 31)


def raw_delay_days(actual: Column, planned: Column) -> Column:
    """actual - planned in days; NULL when either is NULL."""
    return F.datediff(actual, planned)


def delay_days(actual: Column, planned: Column) -> Column:
    """actual - planned in days, floored at 0. NULL stays NULL: an undelivered item is not on time."""
    d = F.datediff(actual, planned)
    return F.when(d < 0, F.lit(0)).otherwise(d)


def is_late(delay: Column, threshold: int = LATE_THRESHOLD_DAYS) -> Column:
    """True above the threshold, false at or below it, NULL when the delay is unknown."""
    return delay > F.lit(threshold)


def fiscal_year(date: Column) -> Column:
    """Fiscal years start in July and carry the starting calendar year's number."""
    return F.when(F.month(date) >= 7, F.year(date)).otherwise(F.year(date) - 1).cast("smallint")


def date_key(date: Column, start: dt.date = CALENDAR_START) -> Column:
    """Calendar surrogate key: days since ``start`` plus one (the start itself is 1)."""
    return (F.datediff(date, F.lit(start)) + F.lit(1)).cast("bigint")


def business_id(prefix: str, key: Column, width: int) -> Column:
    """'<prefix>-' and the key zero-padded to at least ``width`` digits; longer keys are kept whole."""
    return F.format_string(f"{prefix}-%0{width}d", key.cast("bigint"))


def age_in_365_day_years(dob: Column, as_of: dt.date | Column = AGE_AS_OF) -> Column:
    """floor(days between birth and ``as_of`` / 365); not calendar age (leap days ignored)."""
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.floor(F.datediff(ref, dob) / F.lit(365)).cast("int")


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal with exactly this wall-clock time, whatever the session's time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
