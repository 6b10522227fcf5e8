"""Date parsing and seasons.

Planting and harvest dates arrive as ``M/D/YYYY`` (no leading zeros needed) or
as ``YYYY-MM-DD``; anything else, and impossible days, become null. Daily
weather carries the day as an integer ``yyyymmdd``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names by number: month % 12 // 3 + 1, so December belongs to the
# winter of its own year.
SEASONS = ("winter", "spring", "summer", "fall")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trial_date(s: Column | str) -> Column:
    """Date from ``M/D/YYYY`` or ``YYYY-MM-DD`` text; null when neither fits."""
    s = _c(s)
    mdy = F.when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                 F.try_to_date(s, "M/d/yyyy"))
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(s, "yyyy-MM-dd"))
    return F.coalesce(mdy, iso)


def parse_yyyymmdd(d: Column | str) -> Column:
    """Calendar day from an integer ``yyyymmdd``; null if it is not a valid day."""
    s = F.lpad(_c(d).cast("string"), 8, "0")
    return F.when(_c(d).between(10000101, 99991231),
                  F.try_to_date(s, "yyyyMMdd"))


def season_number(month: Column) -> Column:
    """1 winter (Dec-Feb), 2 spring, 3 summer, 4 fall."""
    return F.floor((month % 12) / 3).cast("int") + 1


def season_name(month: Column) -> Column:
    """Season name of a month number (December is winter of its own year)."""
    return F.element_at(F.array(*[F.lit(s) for s in SEASONS]), season_number(month))
