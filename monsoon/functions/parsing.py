"""Reading delivered text as numbers and dates.

Parsing never raises: a value that does not read cleanly becomes NULL. The patterns are
checked before casting, so the result does not depend on what a cast happens to tolerate
(such as a trailing ``d`` or a truncated fraction).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monsoon.schemas import EXACT

# An optionally signed whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An optionally signed decimal number with an optional exponent (no NaN, no Infinity).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: Column | str) -> Column:
    """Text trimmed of blanks and read as an int; NULL unless it is a whole number in range."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text reads as a finite decimal number."""
    t = F.trim(_col(c))
    v = t.try_cast("double")
    return F.coalesce(t.rlike(DECIMAL_PATTERN) & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False))


def number_text(c: Column | str) -> Column:
    """Text trimmed and read as a finite double; empty, missing, NaN, n/a, - and the like give NULL."""
    t = F.trim(_col(c))
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) != float("inf")), v)


def exact(c: Column | str, kind: str = EXACT.simpleString()) -> Column:
    """A double reading as a decimal; NULL beyond the decimal's range, rounded at its scale.

    Spark converts a double to decimal through its shortest text form, so 25.1 becomes
    exactly 25.100000. Sum readings with ``totals.total``, which also counts what is lost here.
    """
    return _col(c).try_cast(kind)


def date_fields(c: Column | str) -> tuple[Column, Column, Column]:
    """Split ``M/D/YYYY`` at '/' into (year, month, day) ints, with no calendar check.

    A missing field is NULL; so is a field that is not a whole number after trimming.
    ``2/30/2016`` gives (2016, 2, 30); ``2015-01-08`` gives three NULLs.
    """
    text = _col(c)

    def part(n: int) -> Column:
        return integer_text(F.split_part(text, F.lit("/"), F.lit(n)))

    return part(3), part(1), part(2)


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date for (year, month, day) when it is a real calendar date, else NULL.

    ``2/30`` and ``4/31`` are not dates. The branches guard ``make_date``, which rejects
    such values under ANSI mode.
    """
    y, m, d = _col(year), _col(month), _col(day)
    month_ok = y.between(1, 9999) & m.between(1, 12)
    return F.when(
        month_ok & (d >= 1) & (d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))),
        F.make_date(y, m, d),
    )


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar date, whatever the session zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
