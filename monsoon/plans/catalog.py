"""Every job run over a dataset folder: ``fn(spark, root) -> DataFrame``.

These are the entry points a scheduler calls. Each reads the landed tables under ``root``
(see ``plans.tables``) and returns the job's result lazily; writing is left to the caller
or to the ``sources.sinks`` writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monsoon.plans import heat, preprocess, reports, tables
from monsoon.sources import observations as obs_source


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return preprocess.preprocess_weather(tables.weather_raw(spark, root), tables.locations(spark, root))


def _export(spark: SparkSession, root: str) -> DataFrame:
    return obs_source.type_observations(obs_source.drop_header_rows(tables.obs_export_text(spark, root)))


# Sources and flattening.


def read_locations(spark: SparkSession, root: str) -> DataFrame:
    return tables.locations(spark, root)


def read_raw_weather(spark: SparkSession, root: str) -> DataFrame:
    return tables.weather_raw(spark, root)


def drop_header_rows(spark: SparkSession, root: str) -> DataFrame:
    return obs_source.drop_header_rows(tables.obs_export_text(spark, root))


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    return _export(spark, root)


def location_lookup(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.operators.lookup import location_lookup as lookup

    return lookup(tables.locations(spark, root))


def attach_district(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.operators.lookup import attach_district as attach

    matched = attach(tables.weather_raw(spark, root), tables.locations(spark, root))
    return matched.select("location_id", "date", "source_file", "line_no", "batch_id", "district")


def unmatched_readings(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.operators.lookup import unmatched_readings as unmatched

    return unmatched(tables.weather_raw(spark, root), tables.locations(spark, root))


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    return preprocess.date_parts(tables.weather_raw(spark, root))


def preprocess_weather(spark: SparkSession, root: str) -> DataFrame:
    return _obs(spark, root)


def preprocess_recent(spark: SparkSession, root: str) -> DataFrame:
    return preprocess.preprocess_recent(tables.weather_raw(spark, root), tables.locations(spark, root))


# Reports.


def district_month_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_month_totals(_obs(spark, root))


def district_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_monthly_stats(_obs(spark, root))


def district_monthly_stats_export(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_monthly_stats(_export(spark, root))


def district_monthly_sentences(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.sources.sinks import district_sentences

    return district_sentences(reports.district_monthly_stats(_obs(spark, root)))


def district_monthly_stats_text_order(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_monthly_stats_text_order(reports.district_monthly_stats(_obs(spark, root)))


def monthly_precipitation(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_precipitation(_obs(spark, root))


def max_precipitation_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.max_precipitation_month(_obs(spark, root))


def max_precipitation_month_export(spark: SparkSession, root: str) -> DataFrame:
    return reports.max_precipitation_month(_export(spark, root))


def wettest_month_report(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.sources.sinks import wettest_line

    return wettest_line(reports.max_precipitation_month(_obs(spark, root)))


def radiation_percentage_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.radiation_percentage_monthly(_obs(spark, root))


def radiation_percentage_export(spark: SparkSession, root: str) -> DataFrame:
    return reports.radiation_percentage_monthly(_export(spark, root))


def monthly_avg_max_temp(spark: SparkSession, root: str) -> DataFrame:
    return heat.monthly_avg_max_temp(_obs(spark, root))


def hottest_months(spark: SparkSession, root: str) -> DataFrame:
    return heat.hottest_months(_obs(spark, root))


def hottest_months_per_district(spark: SparkSession, root: str) -> DataFrame:
    return heat.hottest_months_per_district(_obs(spark, root))


def weekly_max_temp_hottest_months(spark: SparkSession, root: str) -> DataFrame:
    return heat.weekly_max_temp_hottest_months(_obs(spark, root), week=heat.CALENDAR)


def weekly_max_temp_hottest_months_cyclic(spark: SparkSession, root: str) -> DataFrame:
    return heat.weekly_max_temp_hottest_months(_obs(spark, root), week=heat.CYCLIC)


def weekly_max_temp_export_cyclic(spark: SparkSession, root: str) -> DataFrame:
    return heat.weekly_max_temp_hottest_months(_export(spark, root), week=heat.CYCLIC)


def weekly_max_all_months(spark: SparkSession, root: str) -> DataFrame:
    return heat.weekly_max_all_months(_obs(spark, root))


# Current readings (latest delivery per station-day) and jobs over them.


def _current(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans.current import current_readings

    return current_readings(tables.weather_raw(spark, root), tables.locations(spark, root))


def merge_observations_latest(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans.current import CURRENT_COLUMNS

    return _current(spark, root).select(*CURRENT_COLUMNS)


def daily_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.daily_coverage_gaps(_current(spark, root))


def dry_spells(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.dry_spells(_current(spark, root))


def heat_spells(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.heat_spells(_current(spark, root))


def rolling_7day_max_temperature(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.rolling_7day_max_temperature(_current(spark, root))


def top_hottest_days(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.top_hottest_days(_current(spark, root))


def station_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.station_monthly_stats(_current(spark, root))


def sample_readings(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.sample_readings(merge_observations_latest(spark, root))


def duplicate_reading_conflicts(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.duplicate_reading_conflicts(tables.weather_raw(spark, root), tables.locations(spark, root))


# Data quality.


def validate_raw_weather(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import quality

    return quality.validate_raw_weather(tables.weather_raw(spark, root), tables.locations(spark, root))


def raw_field_profile(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import quality

    return quality.raw_field_profile(tables.weather_raw(spark, root))


def station_renames(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import quality

    return quality.station_renames(tables.locations(spark, root))


def late_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import quality

    return quality.late_arrival_summary(tables.weather_raw(spark, root))


# Climate summaries.


def _climate(fn_name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        from monsoon.plans import climate

        return getattr(climate, fn_name)(_obs(spark, root))

    run.__name__ = fn_name
    run.__doc__ = f"Run ``climate.{fn_name}`` over the observations flattened from ``root``."
    return run


def _climate_raw(fn_name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        from monsoon.plans import climate

        return getattr(climate, fn_name)(tables.weather_raw(spark, root), tables.locations(spark, root))

    run.__name__ = fn_name
    run.__doc__ = f"Run ``climate.{fn_name}`` over the raw feed and register under ``root``."
    return run


district_yearly_precipitation = _climate("district_yearly_precipitation")
district_precip_rank_per_year = _climate("district_precip_rank_per_year")
year_over_year_precipitation = _climate("year_over_year_precipitation")
precipitation_pivot_by_month = _climate("precipitation_pivot_by_month")
precipitation_rollup = _climate("precipitation_rollup")
district_wettest_month = _climate("district_wettest_month")
wettest_month_per_year = _climate("wettest_month_per_year")
monthly_climatology = _climate("monthly_climatology")
temperature_anomalies = _climate("temperature_anomalies")
monthly_temperature_percentiles = _climate("monthly_temperature_percentiles")
approx_temperature_quantiles = _climate("approx_temperature_quantiles")
radiation_percentage_district_month = _climate("radiation_percentage_district_month")
radiation_threshold_curve = _climate("radiation_threshold_curve")
sunshine_radiation_correlation = _climate("sunshine_radiation_correlation")
windiest_day_per_district_year = _climate("windiest_day_per_district_year")
diurnal_temperature_range = _climate_raw("diurnal_temperature_range")
water_balance_monthly = _climate_raw("water_balance_monthly")
wind_direction_rose = _climate_raw("wind_direction_rose")
weather_code_frequency = _climate_raw("weather_code_frequency")
approx_reporting_stations = _climate_raw("approx_reporting_stations")


# Files.


def _scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for a job's intermediate files."""
    import uuid

    from monsoon.session import checkpoint_root

    return f"{checkpoint_root(spark)}/monsoon-{purpose}-{uuid.uuid4().hex}"


def read_observations_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the flattened observations as headed CSV part files and read the folder back."""
    from monsoon.sources.observations import read_observations_csv
    from monsoon.sources.sinks import write_observations

    folder = _scratch(spark, "observations-csv")
    write_observations(_obs(spark, root), folder)
    return read_observations_csv(spark, folder)


def station_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import quality

    return quality.station_nearest_neighbours(tables.locations(spark, root))


# Models.


def rain_day_classifier(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import models

    return models.rain_day_classifier(_current(spark, root), model_path=_scratch(spark, "rain-model"))


def monthly_precip_forecast(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import models

    return models.monthly_precip_forecast(_obs(spark, root))


def station_climate_clusters(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import models

    return models.station_climate_clusters(_current(spark, root))


def temperature_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import models

    return models.temperature_gap_fill(_current(spark, root), tables.locations(spark, root))


def monthly_rain_days(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.monthly_rain_days(_current(spark, root))


def station_reporting_latency(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.station_reporting_latency(tables.weather_raw(spark, root), tables.locations(spark, root))


district_heat_index_days = _climate_raw("district_heat_index_days")


def station_monthly_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.station_monthly_anomaly_flags(_current(spark, root))


def district_dry_season_onset(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.district_dry_season_onset(_current(spark, root))


def station_sensor_drift(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.station_sensor_drift(_current(spark, root), station_nearest_neighbours(spark, root))


def reading_revision_history(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import current

    return current.reading_revision_history(tables.weather_raw(spark, root), tables.locations(spark, root))


def storm_events(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import rainfall

    return rainfall.station_storms(tables.weather_raw(spark, root), tables.locations(spark, root))


def monthly_rainfall_grid(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import rainfall

    return rainfall.rainfall_map(tables.weather_raw(spark, root), tables.locations(spark, root))


def station_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import trends

    return trends.station_warming_trend(_current(spark, root))


def station_drought_index(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import trends

    return trends.station_drought_index(_current(spark, root))


def strict_load_by_file(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import strict

    return strict.load_files(tables.weather_raw(spark, root), tables.locations(spark, root), _scratch(spark, "strict-load"))


def weather_reports_run(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import runs

    output = _scratch(spark, "reports")
    runs.write_all_reports(_obs(spark, root), output)
    return runs.report_figures(spark, output)


def evapotranspiration_estimate(spark: SparkSession, root: str) -> DataFrame:
    from monsoon.plans import models

    return models.evapotranspiration_estimate(_current(spark, root))
