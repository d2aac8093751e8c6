"""Loading the landed tables from one folder.

A dataset folder holds one Parquet table per source: ``locations`` (the register with line
positions), ``weather_raw`` (the raw feed as delivered text with landing columns) and
``obs_export`` (the flat export's lines as text). Parquet scans prune columns and push
filters, so a job reads only the raw positions it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monsoon.sources.locations import read_locations
from monsoon.sources.raw import read_raw_weather


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_locations(spark, table_path(root, "locations"))


def weather_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_raw_weather(spark, table_path(root, "weather_raw"))


def obs_export_text(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "obs_export"))
