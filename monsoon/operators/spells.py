"""Runs of consecutive calendar days (gaps and islands).

Within a station, days that qualify form runs; ``date - row_number`` is constant along a run
of consecutive days, so it names the run. Windows are partitioned by station and hold at
most one row per calendar day of the record, whatever the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_runs(df: DataFrame, station: str, date: str, qualifies: Column, extra: dict | None = None) -> DataFrame:
    """Maximal runs of consecutive ``date`` values per ``station`` where ``qualifies`` holds.

    Returns ``station, start_date, end_date, days`` plus aggregates in ``extra`` (name ->
    aggregate expression). A missing day or a non-qualifying day ends a run.
    """
    days = df.where(qualifies)
    w = Window.partitionBy(station).orderBy(date)
    runs = days.withColumn("_run", F.unix_date(F.col(date)) - F.row_number().over(w))
    aggs = [F.min(date).alias("start_date"), F.max(date).alias("end_date"), F.count(F.lit(1)).cast("int").alias("days")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return runs.groupBy(station, "_run").agg(*aggs).drop("_run")
