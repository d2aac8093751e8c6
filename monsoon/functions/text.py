"""Report text: two-decimal numbers, ordinal months and the report sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_2dp(c: Column | str) -> Column:
    """Exactly two decimals, no digit grouping, ``-`` for negatives.

    Callers round half away from zero first (``functions.rounding``), so the printf-style
    formatting never has to break a tie. NULL stays NULL (the JVM formatter would print
    ``null`` cut to two characters).
    """
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def ordinal_month(month: Column | str) -> Column:
    """``1st``, ``2nd``, ``3rd``, otherwise ``Nth`` (``11th``, ``12th``)."""
    m = _col(month)
    suffix = F.when(m == 1, "st").when(m == 2, "nd").when(m == 3, "rd").otherwise("th")
    return F.concat(m.cast("string"), suffix)


def district_sentence(district, year, month, total, mean) -> Column:
    """``{district} had a total precipitation of {T} hours with a mean temperature of {M} for the {O} month in {year}``."""
    return F.concat(
        _col(district),
        F.lit(" had a total precipitation of "),
        format_2dp(total),
        F.lit(" hours with a mean temperature of "),
        format_2dp(mean),
        F.lit(" for the "),
        ordinal_month(month),
        F.lit(" month in "),
        _col(year).cast("string"),
    )


def wettest_sentence(year, month) -> Column:
    """``{O} month in {year} had the highest total precipitation``."""
    return F.concat(ordinal_month(month), F.lit(" month in "), _col(year).cast("string"), F.lit(" had the highest total precipitation"))


def double_text(c: Column | str) -> Column:
    """A double as the JVM prints it: ``11007.0``, and ``1.2345E7`` from 10^7 upward."""
    return _col(c).cast("double").cast("string")


def text_key(*cols: Column | str, sep: str = ",") -> Column:
    """Unpadded text key of the columns, e.g. ``Alpha,2015,10``, for byte-order sorting."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])
