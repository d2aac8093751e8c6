"""The landed raw reading feed, read by field position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.operators.sizing import broadcast_if_small
from monsoon.schemas import LANDING_FIELDS, MIN_RAW_POSITIONS, RAW_FIELDS, RAW_LANDED
from monsoon.session import checkpoint_root


def positional(df: DataFrame) -> DataFrame:
    """Name the first 21 columns by position and keep the landing columns by name.

    A landed table keeps the delivered field order, so position i is the i-th column
    whatever its header said.
    """
    fields = [c for c in df.columns if c not in LANDING_FIELDS]
    if len(fields) < MIN_RAW_POSITIONS:
        raise ValueError(f"raw feed has {len(fields)} fields; the jobs read positions 0-{MIN_RAW_POSITIONS - 1}")
    named = [F.col(fields[i]).cast("string").alias(RAW_FIELDS[i]) if i < len(fields) else F.lit(None).cast("string").alias(RAW_FIELDS[i]) for i in range(len(RAW_FIELDS))]
    landing = [F.col(c) if c in df.columns else F.lit(None).cast(RAW_LANDED[c].dataType).alias(c) for c in LANDING_FIELDS]
    return df.select(*named, *landing)


def read_raw_weather(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw feed with every field as delivered text, plus the landing columns.

    Nothing is trimmed or parsed. For headed CSV files each file's first line is skipped unread and
    fields are named by position. An empty field is empty text; a field beyond the line's end is
    NULL. ``line_no`` is the line's place in its file, the header being line 1. CSV files carry no
    other landing columns, so ``source_file`` and ``arrived_at`` come from the file itself and
    ``batch_id`` is a hash of the file name.
    """
    if fmt == "parquet":
        return positional(spark.read.parquet(path))
    if fmt != "csv":
        raise ValueError(f"unknown raw format {fmt!r}; use 'parquet' or 'csv'")
    lines = numbered_lines(spark, path).where(F.col("line_no") > 1).withColumn("_fields", csv_fields(F.col("value")))
    return lines.select(
        *[F.get("_fields", F.lit(i)).alias(name) for i, name in enumerate(RAW_FIELDS)],
        "source_file",
        "line_no",
        F.xxhash64("source_file").alias("batch_id"),
        "arrived_at",
    )


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of text; quoted fields without their quotes."""
    quoted = F.lit(r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)')
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), quoted, F.lit(1))
    plain = F.transform(
        fields,
        lambda f: F.when(f.rlike(r'(?s)\A".*"\z'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    return F.when(line != "", plain).otherwise(F.array().cast("array<string>"))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of text files, with its place in its file from 1 on.

    A large file is read in blocks. An id that counts on within a task gives a line's place in its
    block, and a table with one row for each block gives the number of lines before it. That table
    is counted at once and sent to every task, so the lines themselves are not shuffled.
    """
    block = ["source_file", "_block"]
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = lines.groupBy(*block).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))).drop("_lines")
    place = F.col("_before") + F.col("_id") - F.col("_first") + 1
    checkpoint_root(spark)
    blocks = blocks.checkpoint()
    return lines.join(broadcast_if_small(blocks), block).select("value", "source_file", place.alias("line_no"), "arrived_at")


def short_raw_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that end before position 18: some position the flattening reads is NULL."""
    missing = F.lit(False)
    for name in RAW_FIELDS[:MIN_RAW_POSITIONS]:
        missing = missing | F.col(name).isNull()
    return raw.where(missing)
