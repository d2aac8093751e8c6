"""Path-to-path runs of the reporting jobs, as a scheduler or the command line calls them.

Each run reads delivered files, computes one job and writes its output folder. Inputs are
either the raw feed plus the register (CSV or Parquet) or a folder of observation CSV part
files: the flat export, or files written by ``run_preprocess``. Observation folders are read
with the fixed ten-column layout, dropping header lines wherever they repeat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.plans import heat, preprocess, reports, strict
from monsoon.sources import sinks
from monsoon.sources.csv_options import CSV_READ
from monsoon.sources.locations import read_locations
from monsoon.sources.observations import read_observations
from monsoon.sources.raw import read_raw_weather


def load_observations(spark: SparkSession, raw: str, locations: str, fmt: str = "csv") -> DataFrame:
    """Flattened observations (with day) from a raw feed folder and a register file."""
    return preprocess.preprocess_weather(read_raw_weather(spark, raw, fmt), read_locations(spark, locations, fmt))


def run_preprocess(spark: SparkSession, raw: str, locations: str, output: str, fmt: str = "csv") -> None:
    """Write the ten observation columns as headed CSV, replacing earlier output."""
    sinks.write_observations(load_observations(spark, raw, locations, fmt), output)


def run_preprocess_recent(spark: SparkSession, raw: str, locations: str, output: str, min_year: int = 2015, fmt: str = "csv") -> None:
    """Write the five-column extract from ``min_year`` on as headed CSV, replacing earlier output."""
    rows = preprocess.preprocess_recent(read_raw_weather(spark, raw, fmt), read_locations(spark, locations, fmt), min_year)
    sinks.write_result_csv(rows, output)


def run_district_report(spark: SparkSession, raw: str, locations: str, output: str, min_year: int = 2015, fmt: str = "csv") -> None:
    """Write the district-month report to ``output/raw`` and ``output/sentences``; refuse an existing folder."""
    stats = reports.district_monthly_stats(load_observations(spark, raw, locations, fmt), min_year)
    sinks.write_district_reports(stats, output)


def run_district_report_from_observations(spark: SparkSession, observations: str, output: str, min_year: int = 2015) -> None:
    """The district-month report from an observation folder (such as the flat export); refuse an existing folder."""
    sinks.write_district_reports(reports.district_monthly_stats(read_observations(spark, observations), min_year), output)


def run_wettest_month(spark: SparkSession, observations: str, output: str) -> None:
    """Write the wettest year-month line (text, no header); refuse an existing folder."""
    if sinks.path_exists(spark, output):
        raise FileExistsError(f"output directory {output} already exists")
    sinks.write_key_value_text(reports.max_precipitation_month(read_observations(spark, observations)), output)


def run_radiation_percentage(spark: SparkSession, observations: str, output: str, threshold: float = 15.0) -> None:
    """Write the monthly radiation shares as headed CSV, replacing earlier output."""
    sinks.write_result_csv(reports.radiation_percentage_monthly(read_observations(spark, observations), threshold), output)


def run_weekly_max(spark: SparkSession, observations: str, output: str, week: str = heat.CYCLIC, k: int = 3) -> None:
    """Write weekly maxima of the ``k`` hottest year-months as headed CSV, replacing earlier output.

    Observation CSV has no day, so the default is cyclic buckets; calendar weeks need flattened
    input with a day column (``load_observations``).
    """
    sinks.write_result_csv(heat.weekly_max_temp_hottest_months(read_observations(spark, observations), k, week), output)


def run_strict_load(spark: SparkSession, raw: str, locations: str, output: str, fmt: str = "csv") -> None:
    """Add the observations of faultless files to a table, and fail if any file has an unreadable line."""
    strict.load_files_or_fail(read_raw_weather(spark, raw, fmt), read_locations(spark, locations, fmt), output)


def run_all_reports(spark: SparkSession, raw: str, locations: str, output: str, fmt: str = "csv") -> None:
    """Write the observations and all four reports below ``output``; refuse an existing folder.

    The feed is read once. Its observations are kept with their day, so weekly maxima go by
    calendar week. ``report_figures`` reads the reports back.
    """
    write_all_reports(load_observations(spark, raw, locations, fmt), output)


def write_all_reports(obs: DataFrame, output: str) -> None:
    """Write observations to ``output/observations`` (Parquet), and each report of them to its own folder."""
    spark = obs.sparkSession
    if sinks.path_exists(spark, output):
        raise FileExistsError(f"output directory {output} already exists")
    obs.write.parquet(f"{output}/observations")
    obs = spark.read.parquet(f"{output}/observations")
    wettest = reports.max_precipitation_month(obs).persist()
    try:
        sinks.write_result_csv(wettest, f"{output}/max_precipitation_month/raw")
        sinks.write_key_value_text(wettest, f"{output}/max_precipitation_month/sentences")
    finally:
        wettest.unpersist()
    sinks.write_district_reports(reports.district_monthly_stats(obs), f"{output}/district_monthly_stats")
    sinks.write_result_csv(reports.radiation_percentage_monthly(obs), f"{output}/radiation_percentage_monthly/raw")
    weekly = heat.weekly_max_temp_hottest_months(obs, week=heat.CALENDAR)
    sinks.write_result_csv(weekly, f"{output}/weekly_max_temp_hottest_months/raw")


#: The columns of each written report: its keys, then its values.
REPORT_COLUMNS = {
    "district_monthly_stats": (["district string", "year int", "month int"], ["total_precipitation", "mean_temperature"]),
    "max_precipitation_month": (["year int", "month int"], ["total_precipitation"]),
    "radiation_percentage_monthly": (["month int"], [reports.radiation_column(15.0)]),
    "weekly_max_temp_hottest_months": (["year int", "month int", "week bigint"], ["weekly_max_temperature"]),
}


def report_figures(spark: SparkSession, output: str) -> DataFrame:
    """Every figure of the reports that ``write_all_reports`` wrote: ``report, district, year, month, week, measure, value``."""
    found = []
    for report, (keys, values) in REPORT_COLUMNS.items():
        schema = ", ".join([*keys, *(f"{v} double" for v in values)])
        rows = spark.read.options(**{**CSV_READ, "enforceSchema": "false"}).schema(schema).csv(f"{output}/{report}/raw")
        named = [F.lit(report).alias("report")]
        for key in ("district string", "year int", "month int", "week bigint"):
            name, kind = key.split()
            named.append((F.col(name) if key in keys else F.lit(None).cast(kind)).alias(name))
        measures = F.explode(F.array(*[F.struct(F.lit(v).alias("measure"), F.col(v).alias("value")) for v in values])).alias("figure")
        found.append(rows.select(*named, measures).select("report", "district", "year", "month", "week", "figure.*"))
    return reduce(DataFrame.unionAll, found)


RUNS = {
    "all-reports": (run_all_reports, ["raw", "locations", "output"]),
    "strict-load": (run_strict_load, ["raw", "locations", "output"]),
    "preprocess": (run_preprocess, ["raw", "locations", "output"]),
    "preprocess-recent": (run_preprocess_recent, ["raw", "locations", "output"]),
    "district-report": (run_district_report, ["raw", "locations", "output"]),
    "district-report-observations": (run_district_report_from_observations, ["observations", "output"]),
    "wettest-month": (run_wettest_month, ["observations", "output"]),
    "radiation-percentage": (run_radiation_percentage, ["observations", "output"]),
    "weekly-max": (run_weekly_max, ["observations", "output"]),
}
