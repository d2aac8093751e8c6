"""The standard normal distribution as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Acklam's rational approximation of the normal quantile, with a relative error below 1.2e-9:
# numerator and denominator for the middle, then for the tails, highest power first.
MIDDLE = (
    [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00],
    [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01, 1.0],
)
TAIL = (
    [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00],
    [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00, 1.0],
)
TAIL_BELOW = 0.02425


def _polynomial(factors: list[float], x: Column) -> Column:
    return reduce(lambda value, factor: value * x + factor, factors[1:], F.lit(factors[0]))


def normal_quantile(p: Column) -> Column:
    """The value that a standard normal variable stays below with probability ``p``, for ``p`` between 0 and 1."""
    q = p - 0.5
    middle = q * _polynomial(MIDDLE[0], q * q) / _polynomial(MIDDLE[1], q * q)
    depth = F.sqrt(-2 * F.log(F.least(p, 1 - p)))
    tail = _polynomial(TAIL[0], depth) / _polynomial(TAIL[1], depth)
    return F.when(F.abs(q) <= 0.5 - TAIL_BELOW, middle).when(q < 0, tail).otherwise(-tail)
