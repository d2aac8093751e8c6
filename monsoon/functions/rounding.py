"""Exact two-decimal rounding, half away from zero, and means of totals.

Means of one-decimal readings often land exactly on ``x.xx5``; summing doubles in arrival
order and rounding the result would make such ties depend on partitioning. These helpers
work on the exact part of a total (see ``totals``) and whole-number division instead. Totals
with a rest, from readings that no decimal holds, are divided and rounded as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monsoon.schemas import EXACT


def round_2dp(total: Column) -> Column:
    """A total rounded to two decimals half away from zero, as a double."""
    return F.when(total["rest"] == 0, F.round(total["exact"], 2).cast("double")).otherwise(F.round(total["value"], 2))


def mean_2dp(total: Column, count: Column) -> Column:
    """``total / count`` rounded to two decimals half away from zero, as a double.

    With s the sum in millionths and n the count, the mean in hundredths is
    ``sign(s) * floor((2|s| + 10^4 n) / (2 * 10^4 n))``. The floor is taken as
    ``(a - a % b) / b``, which divides exactly, so no intermediate rounding can push a value
    just below a tie over it. NULL when ``count`` is 0.
    """
    scaled = (total["exact"] * F.lit(10**EXACT.scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    a = (F.abs(scaled) * F.lit(2) + n * F.lit(10_000)).cast("decimal(38,0)")
    b = (n * F.lit(20_000)).cast("decimal(38,0)")
    hundredths = ((a - a % b) / b).cast("decimal(38,0)") * F.signum(scaled).cast("decimal(38,0)")
    rounded = F.when(total["rest"] == 0, (hundredths / F.lit(100)).cast("double")).otherwise(F.round(total["value"] / count, 2))
    return F.when(count > 0, rounded)


def mean_rank(total: Column, count: Column) -> Column:
    """``total / count`` for ranking: equal means compare equal whatever their counts.

    A ``struct<beyond, mean>``. Means below 10^18 are told apart by ``mean``, to 19 decimals;
    larger ones by ``beyond``, which is 0 for all others.
    """
    rough = total["value"] / count.cast("double")
    precise = total["exact"].try_cast("decimal(20,6)") / count.cast("decimal(12,0)")
    mean = F.coalesce(F.when(total["rest"] == 0, precise.cast("decimal(38,19)")), rough.try_cast("decimal(38,19)"))
    within = F.abs(rough) < 1e18
    return F.when(
        count > 0,
        F.struct(
            F.when(within, F.lit(0.0)).otherwise(rough).alias("beyond"),
            F.when(within, mean).alias("mean"),
        ),
    )


def mean_double(total: Column, count: Column) -> Column:
    """``total / count`` as a double: one rounding of the exact sum, one IEEE division.

    The result is the same in any engine and for any order of the input rows.
    """
    return F.when(count > 0, total["value"] / count.cast("double"))
