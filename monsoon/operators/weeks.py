"""Week buckets inside a month: calendar weeks, and cyclic 28-row buckets.

Cyclic buckets number rows 0, 1, 2, ... in one sequence over all chosen rows and bucket rank
r as 1 if r % 28 == 0, 2 for 1-7, 3 for 8-14, 4 for 15-21 and 5 for 22-27.

A global ``row_number`` would move every row into one task. Instead, rows are first
collapsed to their distinct sort keys with counts (rows equal in every sort column are
interchangeable for a maximum, and a key can hold any number of them). Inside each group of
the leading order columns, a window over those distinct keys gives each key its first rank;
groups get their starting ranks from a distributed prefix sum. A key holding c rows then
covers ranks [start, start + c), which touch at most 28 residues, and so a known set of
buckets. No step holds more than one group's distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monsoon.operators.ordering import positions, prefix_offsets

CYCLE = 28


def calendar_week(day: Column | str) -> Column:
    """Days 1-7 are week 1, ..., days 29-31 week 5; unchecked days bucket by number."""
    d = F.col(day) if isinstance(day, str) else day
    return (F.floor((d - 1) / 7) + 1).cast("bigint")


def cyclic_bucket(rank: Column) -> Column:
    """Bucket of a 0-based rank: 1 when rank % 28 == 0, else ceil((rank % 28) / 7) + 1."""
    r = F.pmod(rank, F.lit(CYCLE))
    return F.when(r == 0, F.lit(1)).otherwise(F.ceil(r / 7) + 1).cast("bigint")


def cyclic_weekly_max(
    df: DataFrame,
    group: list[str],
    within: list[str],
    value: str,
    out: str = "weekly_max_temperature",
    counts: str | None = None,
    pin: bool = True,
) -> DataFrame:
    """Per (year, month, bucket) the largest non-NULL ``value``, with cyclic buckets.

    Rows are ranked in one sequence ordered by ``group + within`` ascending, NULLs first;
    ``value`` must be the last column of ``within``. ``group`` must start with the columns
    whose combination is a unit of the output (it contains ``year`` and ``month``). When
    ``counts`` names a column, ``df`` already holds distinct keys with their row counts.
    ``pin=False`` skips the checkpoint of the distinct keys when ``df`` is already cheap to
    recompute (itself read from a checkpoint).
    """
    keys = group + within
    weight = F.sum(counts) if counts else F.count(F.lit(1))
    distinct = df.groupBy(*keys).agg(weight.alias("_rows"))
    if pin:
        # The distinct keys feed both the group sizes and the final join; a checkpoint in the
        # shared folder computes them once and cuts the lineage.
        distinct = distinct.checkpoint()
    order = [F.col(c).asc_nulls_first() for c in within]
    in_group = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    distinct = distinct.withColumn("_local", F.coalesce(F.sum("_rows").over(in_group), F.lit(0)))
    sizes = distinct.groupBy(*group).agg(F.sum("_rows").alias("_size"))
    # Sort keys of the groups; NULLs first, like the ranking. The flag column sorts NULLs ahead.
    flags = []
    for c in group:
        flags += [F.col(c).isNotNull().cast("int").alias(f"_nn_{c}"), F.col(c).alias(c)]
    starts = prefix_offsets(sizes.select(*flags, "_size"), [n for c in group for n in (f"_nn_{c}", c)], "_size", "_start")
    starts = starts.drop(*[f"_nn_{c}" for c in group])
    joined = distinct.alias("d").join(
        starts.alias("s"), on=[F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in group], how="inner"
    ).select(*[F.col(f"d.{c}").alias(c) for c in keys], "d._rows", "d._local", "s._start")
    first = F.col("_start") + F.col("_local")
    span = F.least(F.col("_rows"), F.lit(CYCLE))
    covered = joined.withColumn("_r", F.explode(F.sequence(first, first + span - 1)))
    return covered.groupBy("year", "month", cyclic_bucket(F.col("_r")).alias("week")).agg(F.max(value).alias(out))


def assign_week(df: DataFrame, week: str = "calendar", order_by: list[str] | None = None) -> DataFrame:
    """Add a ``week`` column to every row.

    ``calendar`` buckets the ``day`` column. ``cyclic`` ranks all rows in one sequence by
    ``order_by`` (default district, year, month, day when present, temperature_2m_max;
    ascending, NULLs first) and buckets the rank modulo 28. Rows tied on every sort key are
    ordered by their remaining columns so the result is repeatable. Ranks come from a
    distributed prefix sum, and even identical rows are spread over tasks.
    For maxima per bucket use ``cyclic_weekly_max``, which never numbers tied rows.
    """
    if week == "calendar":
        if "day" not in df.columns:
            raise ValueError("calendar weeks need a day column; use week='cyclic' for input without days")
        return df.withColumn("week", calendar_week("day"))
    if week != "cyclic":
        raise ValueError(f"unknown week mode {week!r}; use 'calendar' or 'cyclic'")
    order = order_by or [c for c in ("district", "year", "month", "day", "temperature_2m_max") if c in df.columns]
    rest = [c for c in df.columns if c not in order]
    ranked = positions(df.withColumn("_tie", F.monotonically_increasing_id()), [*order, *rest, "_tie"], "_rank")
    return ranked.withColumn("week", cyclic_bucket(F.col("_rank") - 1)).drop("_tie", "_rank")
