"""Strict loading: a delivered file is taken whole or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.operators.lookup import attach_district
from monsoon.operators.sizing import broadcast_if_small
from monsoon.plans.preprocess import OBSERVATION_WITH_DAY, flatten
from monsoon.plans.quality import RejectedLinesError, line_problems
from monsoon.session import checkpoint_root
from monsoon.sources.sinks import path_exists

#: Refused files that an error names.
NAMED = 20


def file_verdicts(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """``source_file, lines, bad_lines, first_bad_line, accepted`` for each file of the feed.

    A file is accepted if no line of a known station is unreadable. A line delivered twice counts once.
    """
    lines = raw.select("source_file", "line_no").distinct().groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    bad = line_problems(attach_district(raw, locations)).select("source_file", "line_no").distinct()
    bad = bad.groupBy("source_file").agg(F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_bad_line"))
    found = lines.join(bad, "source_file", "left").withColumn("bad_lines", F.coalesce("bad_lines", F.lit(0).cast("bigint")))
    return found.withColumn("accepted", F.col("bad_lines") == 0)


def load_files(raw: DataFrame, locations: DataFrame, table: str) -> DataFrame:
    """Append the observations of accepted files to ``table`` and return each file's verdict with the rows ``loaded``.

    Files that the Parquet table holds already are left out, so repeating a load changes nothing.
    Spark makes an append visible once all of it is written, so one that dies half-way adds nothing.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    verdicts = file_verdicts(raw, locations).checkpoint()
    new = verdicts.where("accepted").select("source_file")
    if path_exists(spark, table):
        new = new.join(spark.read.parquet(table).select("source_file").distinct(), "source_file", "left_anti")
    lines = raw.join(broadcast_if_small(new, bound=verdicts), "source_file").dropDuplicates(["source_file", "line_no"])
    rows = flatten(lines, locations, keep=["location_id", "source_file", "line_no"])
    rows.select("source_file", "line_no", "location_id", *OBSERVATION_WITH_DAY).write.mode("append").parquet(table)
    written = spark.read.parquet(table).groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded"))
    loaded = F.when(F.col("accepted"), F.coalesce("loaded", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return verdicts.join(written, "source_file", "left").withColumn("loaded", loaded)


def load_files_or_fail(raw: DataFrame, locations: DataFrame, table: str) -> None:
    """Load all accepted files, then raise ``RejectedLinesError`` if any other was refused."""
    refused = load_files(raw, locations, table).where("NOT accepted").select("source_file", "first_bad_line").checkpoint()
    count = refused.count()
    if count:
        named = "; ".join(f"{r.source_file} (line {r.first_bad_line})" for r in refused.orderBy("source_file").limit(NAMED).collect())
        raise RejectedLinesError(f"{count} files refused, among them {named}")
