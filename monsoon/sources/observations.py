"""The flat observation export: concatenated headed CSV part files, ten text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.parsing import integer_text, number_text
from monsoon.schemas import MEASURES, OBSERVATION_COLUMNS, OBSERVATIONS_TEXT
from monsoon.sources.csv_options import CSV_READ

HEADER_DISTRICT = "district"


def read_observations_text(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every part file in ``path`` as ten text columns, plus ``source_file``.

    The files are read headerless with one declared layout, so header lines repeated inside
    concatenated files come through as rows for ``drop_header_rows``. Malformed lines never
    fail the read.
    """
    options = {**CSV_READ, "header": "false"}
    df = spark.read.options(**options).schema(OBSERVATIONS_TEXT).csv(path)
    return df.select(*OBSERVATION_COLUMNS, F.col("_metadata.file_path").alias("source_file"))


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Remove header lines: rows whose district is exactly ``district``.

    Case and blanks matter, so ``District`` and ``district 7 north`` are data. Every other
    column is returned unchanged.
    """
    return df.where(~F.col("district").eqNullSafe(F.lit(HEADER_DISTRICT)))


def type_observations(df: DataFrame) -> DataFrame:
    """Typed ten-column observations from header-free text rows.

    Year and month are trimmed whole numbers with no range check (``13`` stays 13, ``Jul`` is
    NULL); measures are trimmed finite decimals, else NULL.
    """
    return df.select(
        F.col("district"),
        integer_text("year").alias("year"),
        integer_text("month").alias("month"),
        *[number_text(m).alias(m) for m in MEASURES],
    )


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read an export folder into typed observations, dropping repeated header lines."""
    return type_observations(drop_header_rows(read_observations_text(spark, path)))


def read_observations_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read an export folder taking names from the header and types inferred from values.

    This is how ad-hoc analysis scripts read the export. Inference costs an extra pass over
    the files, and a header line repeated inside a file turns year and month into text; the
    typed reader avoids both.
    """
    return spark.read.options(**{**CSV_READ, "inferSchema": "true"}).csv(path)


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of headed observation CSV written by ``sinks.write_observations``.

    Names are taken from each file's header and checked against the declared ten-column
    schema (``enforceSchema=false``), and values are typed by that schema.
    """
    from monsoon.schemas import OBSERVATIONS

    return spark.read.options(**{**CSV_READ, "enforceSchema": "false"}).schema(OBSERVATIONS).csv(path)
