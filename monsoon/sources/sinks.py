"""Writers for observations and reports.

Report jobs refuse an existing output directory (``errorifexists``) so a rerun never mixes
two results; extracts and result tables replace earlier output (``overwrite``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.functions.text import district_sentence, double_text, format_2dp, wettest_sentence
from monsoon.schemas import OBSERVATION_COLUMNS
from monsoon.sources.csv_options import CSV_WRITE


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system (local disk, HDFS, object stores)."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a folder of headed CSV part files."""
    df.write.mode(mode).options(**CSV_WRITE).csv(path)


def write_observations(obs: DataFrame, path: str) -> None:
    """Write the ten observation columns (no day) as headed CSV, replacing earlier output."""
    write_csv(obs.select(*OBSERVATION_COLUMNS), path, mode="overwrite")


def write_result_csv(df: DataFrame, path: str) -> None:
    """Overwrite a result folder with headed CSV."""
    write_csv(df, path, mode="overwrite")


def write_district_reports(stats: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one report to two outputs: ``raw/`` (headed CSV, two decimals) and ``sentences/``.

    The report is computed once: it is persisted for the two writes and released after.
    The whole output folder is refused if it exists.
    """
    if mode == "errorifexists" and path_exists(stats.sparkSession, path):
        raise FileExistsError(f"output directory {path} already exists")
    stats = stats.persist()
    try:
        table = stats.select(
            "district",
            "year",
            "month",
            format_2dp("total_precipitation").alias("total_precipitation"),
            format_2dp("mean_temperature").alias("mean_temperature"),
        )
        write_csv(table, f"{path}/raw", mode="errorifexists")
        write_sentences(stats, f"{path}/sentences")
    finally:
        stats.unpersist()


def district_sentences(stats: DataFrame) -> DataFrame:
    """One report sentence per district-month whose two values are both present."""
    return stats.where(F.col("total_precipitation").isNotNull() & F.col("mean_temperature").isNotNull()).select(
        "district",
        "year",
        "month",
        district_sentence("district", "year", "month", "total_precipitation", "mean_temperature").alias("sentence"),
    )


def write_sentences(stats: DataFrame, path: str) -> None:
    """Write the report sentences as plain text lines, refusing an existing directory."""
    district_sentences(stats).select("sentence").write.mode("errorifexists").text(path)


def wettest_line(wettest: DataFrame) -> DataFrame:
    """The one-line report ``{O} month in {year} had the highest total precipitation<TAB>{total}``."""
    return wettest.select(
        F.concat(wettest_sentence("year", "month"), F.lit("\t"), double_text("total_precipitation")).alias("line")
    )


def write_key_value_text(wettest: DataFrame, path: str) -> None:
    """Write the wettest-month line as headerless text, refusing an existing directory."""
    wettest_line(wettest).write.mode("errorifexists").text(path)


def preview(df: DataFrame, rows: int = 20) -> None:
    """Print a result untruncated."""
    df.show(rows, truncate=False)
