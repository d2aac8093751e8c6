"""Top-k, arg-max and global positions without funnelling a large table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monsoon.session import checkpoint_root


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with 1-based ``rank``.

    ``orderBy().limit(k)`` plans as a per-partition top-k plus one merge of ``k`` rows per
    partition (TakeOrderedAndProject), so no full sort happens; the rank is then numbered
    over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, k: int, by: list[str], order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    Used on aggregated tables (one row per group and period), so a group holds at most one
    row per period, never raw readings.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def prefix_offsets(df: DataFrame, order: list[str], weight: str, name: str = "offset") -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows ordered strictly before this one.

    Rows are range-partitioned on ``order`` and pinned with a checkpoint in the shared
    checkpoint folder, so partition numbers are stable. Each partition's total goes into a
    table of one row per partition; its running sum gives each partition's start, and a
    window inside the partition adds the local running sum. ``order`` must be unique.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_part_total"))
    starts = totals.select(
        "_part",
        F.coalesce(
            F.sum("_part_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_part_start"),
    )
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    return (
        with_local.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_part_start") + F.col("_local"))
        .drop("_part", "_part_start", "_local")
    )


def positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add a 1-based global ``name`` by ``order`` (which must be unique)."""
    counted = prefix_offsets(df.withColumn("_one", F.lit(1)), order, "_one", name)
    return counted.withColumn(name, (F.col(name) + 1).cast("bigint")).drop("_one")
