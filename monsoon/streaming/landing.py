"""Reading a landing folder as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from monsoon.schemas import RAW_FIELDS, RAW_LANDED, RAW_TEXT
from monsoon.sources.csv_options import CSV_READ
from monsoon.sources.raw import csv_fields


def raw_stream(spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream of newly landed files, with the landed schema.

    ``fmt="parquet"`` expects files that carry the landing columns; ``fmt="csv"`` reads
    headed delivered files by position and takes ``source_file`` and ``arrived_at`` from
    the file; a stream can't number lines, so ``line_no`` is NULL. ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(RAW_LANDED).parquet(landing)
    if fmt != "csv":
        raise ValueError(f"unknown landing format {fmt!r}; use 'parquet' or 'csv'")
    # Spark reads empty and missing fields alike, but keeps the text of lines of another length.
    odd = "_odd_line"
    df = reader.options(**CSV_READ, columnNameOfCorruptRecord=odd, columnPruning="false").schema(StructType([*RAW_TEXT.fields, StructField(odd, StringType())])).csv(landing)
    length = F.when(F.col(odd).isNull(), len(RAW_FIELDS)).otherwise(F.size(csv_fields(F.col(odd))))
    return df.select(
        *[F.when(length > i, F.coalesce(name, F.lit(""))).alias(name) for i, name in enumerate(RAW_FIELDS)],
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.xxhash64(F.col("_metadata.file_path")).alias("batch_id"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
