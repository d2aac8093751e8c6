"""Sums of double readings that neither depend on the order of the rows nor lose any value.

A total is a ``struct<value, exact, rest>``. ``exact`` sums the readings as decimals, which any
order of rows gives alike. ``rest`` is the double sum of what a decimal can't hold: digits past
its scale, and readings beyond its range. It is 0 for ordinary readings. ``value`` is both
together as a double, and comes first, so that totals can be compared and ranked as they are. A
total is NULL if there was nothing to sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monsoon.functions.parsing import exact
from monsoon.schemas import EXACT


def _total(exact_sum: Column, rest: Column) -> Column:
    known = F.coalesce(exact_sum, F.lit(0))
    return F.when(
        rest.isNotNull(),
        F.struct((known.cast("double") + rest).alias("value"), known.alias("exact"), rest.alias("rest")),
    )


def _rest(c: Column, kind: str) -> Column:
    return c - F.coalesce(exact(c, kind).cast("double"), F.lit(0.0))


def total(c: Column | str, kind: str = EXACT.simpleString()) -> Column:
    """Aggregate: the total of the non-NULL values of a double column."""
    c = F.col(c) if isinstance(c, str) else c
    return _total(F.sum(exact(c, kind)), F.sum(_rest(c, kind)))


def repeated(c: Column | str, times: Column) -> Column:
    """The total of ``times`` rows with the same value."""
    c = F.col(c) if isinstance(c, str) else c
    return _total(exact(c) * times.cast("decimal(12,0)"), _rest(c, EXACT.simpleString()) * times)


def sum_totals(name: str) -> Column:
    """Aggregate: the total of totals."""
    return _total(F.sum(f"{name}.exact"), F.sum(f"{name}.rest"))


def minus(a: Column, b: Column) -> Column:
    """The difference of two totals; NULL if either is."""
    return _total(a["exact"] - b["exact"], a["rest"] - b["rest"])
