"""Date and timestamp parsing for hand-typed text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from patitas.functions.numbers import strict

# Accepted date spellings, tried in order. ``try_to_date`` resolves strictly,
# so impossible dates such as 1990-02-30 give NULL.
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "d-MMM-yyyy")

# yyyy-M-d optionally followed by a time of day.
_ISO_WITH_TIME = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def parse_date(c: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Lenient date: the trimmed text in one of ``formats``, else NULL.

    Plain casts accept "2021" or "2021-03" as dates; this does not.
    """
    t = F.trim(c)
    iso = F.regexp_extract(t, _ISO_WITH_TIME, 1)
    candidates = []
    for fmt in formats:
        src = F.when(iso != "", iso) if fmt == "yyyy-M-d" else t
        candidates.append(F.try_to_date(src, fmt))
    return F.coalesce(*candidates)


def as_of_date(as_of: str | dt.date) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def year_gap(earlier: Column, as_of: str | dt.date) -> Column:
    """Calendar-year boundaries crossed from ``earlier`` to ``as_of``."""
    return F.year(as_of_date(as_of)) - F.year(earlier)


def plausible_birth_date(c: Column, as_of: str | dt.date, max_years: int = 100) -> Column:
    """Parsed birth date, NULL when in the future or over ``max_years`` back."""
    d = parse_date(c)
    return F.when((d <= as_of_date(as_of)) & (year_gap(d, as_of) <= max_years), d)


def repair_date(c: Column, as_of: str | dt.date) -> Column:
    """Birth date with month-end repair.

    Unparseable text becomes the last day of the month of its first eight
    characters plus "01" ("2023-02-30" -> 2023-02-28), NULL when that fails
    too; a parseable date after ``as_of`` is NULL. Repaired dates skip the
    future check.
    """
    d = parse_date(c)
    repaired = F.last_day(parse_date(F.concat(F.substring(c, 1, 8), F.lit("01"))))
    return (
        F.when(c.isNotNull() & d.isNull(), repaired)
        .when(d > as_of_date(as_of), F.lit(None).cast("date"))
        .otherwise(d)
    )


def whole_timestamp(c: Column) -> Column:
    """Text as ``timestamp_ntz`` (a date alone is midnight); NULL for part of a date or a time with an offset."""
    t = F.trim(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"), t.try_cast("timestamp_ntz"))


def strict_timestamp(c: Column, what: str) -> Column:
    """``whole_timestamp`` that fails on text it cannot read."""
    return strict(whole_timestamp(c), c, what)


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")
