"""Streaming ingestion, running reports and the incremental current-readings merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monsoon.functions.rounding import mean_2dp, round_2dp
from monsoon.functions.totals import sum_totals, total
from monsoon.operators.latest import latest_per_key
from monsoon.operators.lookup import attach_district
from monsoon.plans.current import ARRIVAL_ORDER, CURRENT_COLUMNS, STATION_DAY
from monsoon.plans.preprocess import OBSERVATION_WITH_DAY, flatten, station_readings
from monsoon.plans.reports import argmax_month
from monsoon.schemas import MEASURES
from monsoon.streaming.changes import append_changes, newest

INGEST_COLUMNS = [*OBSERVATION_WITH_DAY, "source_file", "line_no", "batch_id"]


def _writer(df: DataFrame, checkpoint: str, available_now: bool, processing_time: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        return w.trigger(availableNow=True)
    return w.trigger(processingTime=processing_time or "1 minute")


def start_ingest(
    raw: DataFrame,
    locations: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append the observations of newly landed raw files to the Parquet table at ``output``.

    ``raw`` is a stream (``landing.raw_stream``); ``locations`` is the register as it stands
    when the job starts. The file sink commits each micro-batch in its log, so after any
    stop or failure the table holds each raw row's observation exactly once.
    """
    obs = flatten(raw, locations, keep=["source_file", "line_no", "batch_id"]).select(*INGEST_COLUMNS)
    return _writer(obs, checkpoint, available_now, processing_time).format("parquet").option(
        "path", output
    ).outputMode("append").start()


STATION_MONTH = ["location_id", "year", "month"]
VERSION = ["version"]


def start_station_month_totals(
    raw: DataFrame,
    totals: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep running totals per station and month at ``totals`` as raw files land.

    Each micro-batch appends the new totals of the months it changed, however old the readings
    are, numbered by the batch. Stations are named only on reading, so both reports below always
    follow the register as it then is. ``totals`` and ``checkpoint`` belong together.
    """
    readings = station_readings(raw).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    state = readings.groupBy(*STATION_MONTH).agg(
        total("precipitation_hours").alias("_p"),
        total("temperature_2m_mean").alias("_t"),
        F.count("temperature_2m_mean").alias("_tn"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch.withColumn("version", F.lit(batch_id).cast("bigint")), totals)

    return _writer(state, checkpoint, available_now, processing_time).outputMode("update").foreachBatch(publish).start()


def read_district_monthly_stats(spark: SparkSession, totals: str, locations: DataFrame, min_year: int = 2015) -> DataFrame:
    """The district-month report from the running totals, equal to the batch report."""
    stations = attach_district(newest(spark, totals, STATION_MONTH, VERSION).where(F.col("year") >= min_year), locations)
    months = stations.groupBy("district", "year", "month").agg(
        sum_totals("_p").alias("_p"), sum_totals("_t").alias("_t"), F.sum("_tn").alias("_tn")
    )
    return months.select(
        "district",
        "year",
        "month",
        round_2dp(F.col("_p")).alias("total_precipitation"),
        mean_2dp(F.col("_t"), F.col("_tn")).alias("mean_temperature"),
    ).orderBy("district", "year", "month")


def read_wettest_month(spark: SparkSession, totals: str, locations: DataFrame) -> DataFrame:
    """Zero or one row: the year-month with the largest positive running total."""
    stations = attach_district(newest(spark, totals, STATION_MONTH, VERSION), locations)
    return argmax_month(stations.groupBy("year", "month").agg(sum_totals("_p").alias("_total")))


def merge_landed(raw_batch: DataFrame, current: str) -> None:
    """Add one landed batch of raw rows to the current-readings table at ``current``.

    Only each station-day's latest reading in the batch is appended. Which reading is current is
    decided by its arrival, so applying the same file twice, or files in any order, makes no
    difference.
    """
    rows = station_readings(raw_batch, keep=ARRIVAL_ORDER)
    rows = rows.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
    append_changes(latest_per_key(rows, STATION_DAY, ARRIVAL_ORDER, [*MEASURES, *ARRIVAL_ORDER]), current)


def start_merge(
    raw: DataFrame,
    current: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge every newly landed file into the current-readings table as it lands."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_landed(batch, current)

    return _writer(raw, checkpoint, available_now, processing_time).foreachBatch(apply).start()


def read_current(spark: SparkSession, current: str, locations: DataFrame) -> DataFrame:
    """The current readings in the batch job's columns, with each station's present district."""
    return attach_district(newest(spark, current, STATION_DAY, ARRIVAL_ORDER), locations).select(*CURRENT_COLUMNS)
