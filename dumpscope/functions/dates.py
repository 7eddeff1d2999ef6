"""Column expressions for revision days, dates, ages and recency buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recency bucket labels, youngest first, as the reports print them.
MOST_RECENT = "Most Recent"
TWO_MONTHS = "Two Months old"
FOUR_MONTHS = "Four Months old"
SIX_MONTHS = "Six Months old"
ONE_YEAR = "One Year"
TWO_YEARS = "Two years"
NOT_KNOWN = "Not known"

# Lower age bound in days of each bucket after 'Most Recent' (0-59 days).
BUCKET_STARTS = [(TWO_MONTHS, 60), (FOUR_MONTHS, 120), (SIX_MONTHS, 180), (ONE_YEAR, 365), (TWO_YEARS, 730)]
# Ages from this many days on are 'Not known' under the range rule.
OLDEST_AGE = 1826

RULES = ("ranges", "literal")

# The only limit of the day rule: what the DATE type can hold.
LAST_YEAR = 5_000_000

_DAY_PATTERN = r"^(\d+)-(\d+)-(\d+)"


def revision_day(ts: Column) -> Column:
    """Timestamp text before its first 'T' (all of it when there is none), unvalidated."""
    return F.substring_index(ts, "T", 1)


def revision_date(ts: Column) -> Column:
    """Date of a revision timestamp under the lenient day rule, NULL when invalid.

    The day is the text before the first 'T'; it must begin with digits,
    '-', digits, '-', digits (y, m, d) and anything after is ignored.  The
    date is January 1 of year y plus m-1 months plus d-1 days, so 2024-02-30
    is 2024-03-01 and 2023-2-3 is 2023-02-03.
    """
    day = revision_day(ts)
    parts = [F.regexp_extract(day, _DAY_PATTERN, i) for i in (1, 2, 3)]
    ok = day.rlike(_DAY_PATTERN)
    y, m, d = (p.try_cast("int") for p in parts)
    # a DATE counts days in an int, which ends shortly after year 5,800,000
    valid = ok & (y + m / 12 + d / 365 < LAST_YEAR)
    base = F.make_date(F.when(valid, y), F.lit(1), F.lit(1))
    return F.when(valid, F.date_add(F.add_months(base, m - 1), d - 1))


def age_days(date: Column, as_of) -> Column:
    """Whole days from ``date`` to ``as_of`` (a date, a 'yyyy-MM-dd' string or a Column)."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.datediff(as_of_col, date).cast("int")


def recency_bucket(age: Column, rule: str = "ranges") -> Column:
    """Label an age in days.

    ``ranges``: Most Recent 0-59, Two Months old 60-119, Four Months old
    120-179, Six Months old 180-364, One Year 365-729, Two years 730-1825,
    Not known otherwise.  ``literal``: Most Recent 0-59, the next five labels
    only at exactly 60, 120, 180, 365 and 730 days, Not known otherwise.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    expr = F.when((age >= 0) & (age < BUCKET_STARTS[0][1]), F.lit(MOST_RECENT))
    if rule == "ranges":
        bounds = BUCKET_STARTS + [(None, OLDEST_AGE)]
        for (label, lo), (_, hi) in zip(bounds[:-1], bounds[1:]):
            expr = expr.when((age >= lo) & (age < hi), F.lit(label))
    else:
        for label, at in BUCKET_STARTS:
            expr = expr.when(age == at, F.lit(label))
    return expr.otherwise(F.lit(NOT_KNOWN))
