"""Every job with reference SQL, compared with DuckDB over the same landed tables.

Doubles are compared exactly: sums are exact decimals and every mean, share or ratio is
one division of exact values, so both engines produce the same bits.
"""

import datetime
import math

import duckdb
import pytest

from monsoon.plans import catalog, climate, current, heat, quality, reference_sql, reports

CASES = {
    "read_locations": reference_sql.READ_LOCATIONS_SQL,
    "read_raw_weather": reference_sql.READ_RAW_WEATHER_SQL,
    "read_observations": reference_sql.READ_OBSERVATIONS_SQL,
    "drop_header_rows": reference_sql.DROP_HEADER_ROWS_SQL,
    "preprocess_weather": reference_sql.PREPROCESS_WEATHER_SQL,
    "preprocess_recent": reference_sql.PREPROCESS_RECENT_SQL,
    "read_observations_csv_roundtrip": reference_sql.OBSERVATIONS_EXPORT_COLUMNS_SQL,
    "location_lookup": quality.LOCATION_LOOKUP_SQL,
    "attach_district": quality.ATTACH_DISTRICT_SQL,
    "unmatched_readings": quality.UNMATCHED_READINGS_SQL,
    "date_parts": quality.DATE_PARTS_SQL,
    "validate_raw_weather": quality.VALIDATE_RAW_WEATHER_SQL,
    "raw_field_profile": quality.RAW_FIELD_PROFILE_SQL,
    "station_renames": quality.STATION_RENAMES_SQL,
    "late_arrival_summary": quality.LATE_ARRIVAL_SUMMARY_SQL,
    "station_nearest_neighbours": quality.STATION_NEAREST_NEIGHBOURS_SQL,
    "district_month_totals": reports.DISTRICT_MONTH_TOTALS_SQL,
    "district_monthly_stats": reports.DISTRICT_MONTHLY_STATS_SQL,
    "district_monthly_stats_export": reports.DISTRICT_MONTHLY_STATS_EXPORT_SQL,
    "district_monthly_sentences": reports.DISTRICT_MONTHLY_SENTENCES_SQL,
    "district_monthly_stats_text_order": reports.DISTRICT_MONTHLY_STATS_TEXT_ORDER_SQL,
    "monthly_precipitation": reports.MONTHLY_PRECIPITATION_SQL,
    "max_precipitation_month": reports.MAX_PRECIPITATION_MONTH_SQL,
    "max_precipitation_month_export": reports.MAX_PRECIPITATION_MONTH_EXPORT_SQL,
    "wettest_month_report": reports.WETTEST_MONTH_REPORT_SQL,
    "radiation_percentage_monthly": reports.RADIATION_PERCENTAGE_MONTHLY_SQL,
    "radiation_percentage_export": reports.RADIATION_PERCENTAGE_EXPORT_SQL,
    "monthly_avg_max_temp": heat.MONTHLY_AVG_MAX_TEMP_SQL,
    "hottest_months": heat.HOTTEST_MONTHS_SQL,
    "hottest_months_per_district": heat.HOTTEST_MONTHS_PER_DISTRICT_SQL,
    "weekly_max_temp_hottest_months": heat.WEEKLY_MAX_TEMP_HOTTEST_MONTHS_SQL,
    "weekly_max_temp_hottest_months_cyclic": heat.WEEKLY_MAX_TEMP_HOTTEST_MONTHS_CYCLIC_SQL,
    "weekly_max_temp_export_cyclic": heat.WEEKLY_MAX_TEMP_EXPORT_CYCLIC_SQL,
    "weekly_max_all_months": heat.WEEKLY_MAX_ALL_MONTHS_SQL,
    "merge_observations_latest": current.MERGE_OBSERVATIONS_LATEST_SQL,
    "daily_coverage_gaps": current.DAILY_COVERAGE_GAPS_SQL,
    "dry_spells": current.DRY_SPELLS_SQL,
    "heat_spells": current.HEAT_SPELLS_SQL,
    "rolling_7day_max_temperature": current.ROLLING_7DAY_MAX_TEMPERATURE_SQL,
    "top_hottest_days": current.TOP_HOTTEST_DAYS_SQL,
    "station_monthly_stats": current.STATION_MONTHLY_STATS_SQL,
    "duplicate_reading_conflicts": current.DUPLICATE_READING_CONFLICTS_SQL,
    "district_yearly_precipitation": climate.DISTRICT_YEARLY_PRECIPITATION_SQL,
    "district_precip_rank_per_year": climate.DISTRICT_PRECIP_RANK_PER_YEAR_SQL,
    "year_over_year_precipitation": climate.YEAR_OVER_YEAR_PRECIPITATION_SQL,
    "precipitation_pivot_by_month": climate.PRECIPITATION_PIVOT_BY_MONTH_SQL,
    "precipitation_rollup": climate.PRECIPITATION_ROLLUP_SQL,
    "district_wettest_month": climate.DISTRICT_WETTEST_MONTH_SQL,
    "wettest_month_per_year": climate.WETTEST_MONTH_PER_YEAR_SQL,
    "monthly_climatology": climate.MONTHLY_CLIMATOLOGY_SQL,
    "temperature_anomalies": climate.TEMPERATURE_ANOMALIES_SQL,
    "monthly_temperature_percentiles": climate.MONTHLY_TEMPERATURE_PERCENTILES_SQL,
    "radiation_percentage_district_month": climate.RADIATION_PERCENTAGE_DISTRICT_MONTH_SQL,
    "radiation_threshold_curve": climate.RADIATION_THRESHOLD_CURVE_SQL,
    "sunshine_radiation_correlation": climate.SUNSHINE_RADIATION_CORRELATION_SQL,
    "windiest_day_per_district_year": climate.WINDIEST_DAY_PER_DISTRICT_YEAR_SQL,
    "diurnal_temperature_range": climate.DIURNAL_TEMPERATURE_RANGE_SQL,
    "water_balance_monthly": climate.WATER_BALANCE_MONTHLY_SQL,
    "wind_direction_rose": climate.WIND_DIRECTION_ROSE_SQL,
    "weather_code_frequency": climate.WEATHER_CODE_FREQUENCY_SQL,
    "district_heat_index_days": climate.DISTRICT_HEAT_INDEX_DAYS_SQL,
    "monthly_rain_days": current.MONTHLY_RAIN_DAYS_SQL,
    "station_reporting_latency": current.STATION_REPORTING_LATENCY_SQL,
    "station_monthly_anomaly_flags": current.STATION_MONTHLY_ANOMALY_FLAGS_SQL,
    "district_dry_season_onset": current.DISTRICT_DRY_SEASON_ONSET_SQL,
    "reading_revision_history": current.READING_REVISION_HISTORY_SQL,
}


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


# Distances and deviations are computed with other rounding steps in each engine.
INEXACT = {"station_nearest_neighbours", "sunshine_radiation_correlation", "station_monthly_anomaly_flags"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    from tests.conftest import data_dir

    root = str(data_dir() / request.param)
    if not (data_dir() / request.param).exists():
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for table in ("locations", "weather_raw", "obs_export"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    got = _rows(getattr(catalog, name)(spark, root).collect())
    want = _rows(con.execute(CASES[name]).fetchall())
    assert len(got) == len(want)
    if name in INEXACT:
        want = [tuple(pytest.approx(x, rel=1e-9, abs=1e-9) if isinstance(x, float) else x for x in r) for r in want]
    assert got == want
