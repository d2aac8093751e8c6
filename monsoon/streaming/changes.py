"""Tables kept as appended changes, of which the newest for each key counts.

A micro-batch only ever adds files, so a job that dies half-way can't take stored rows with it,
and a batch that runs again adds rows equal to those it left behind. Reading picks the newest
change for each key. ``compact`` writes these to a new folder, with which the job can go on
between two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monsoon.operators.latest import latest_per_key


def append_changes(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def newest(spark: SparkSession, path: str, keys: list[str], order: list[str]) -> DataFrame:
    """The row of each key that is largest by ``order``."""
    rows = spark.read.parquet(path)
    return latest_per_key(rows, keys, order, [c for c in rows.columns if c not in keys])


def compact(spark: SparkSession, path: str, target: str, keys: list[str], order: list[str]) -> None:
    """Write the newest rows of ``path`` to ``target``, which must not exist yet."""
    newest(spark, path, keys, order).write.parquet(target)
