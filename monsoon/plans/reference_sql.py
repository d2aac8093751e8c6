"""SQL fragments that restate the flattening rules in plain SQL.

Tests run each report's reference SQL in DuckDB over the same landed tables (views named
``locations``, ``weather_raw`` and ``obs_export``) and compare it with the Spark job.
"""

# A trimmed whole number, else NULL.
def sql_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') THEN TRY_CAST(trim({expr}) AS INTEGER) END"


# A trimmed finite decimal number, else NULL.
def sql_num(expr: str) -> str:
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"CASE WHEN regexp_full_match(trim({expr}), '{pattern}') AND isfinite(TRY_CAST(trim({expr}) AS DOUBLE)) "
        f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END"
    )


# Exact decimal of a double reading.
def sql_exact(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(24,6))"


# Mean of exact readings rounded to two decimals half away from zero.
def sql_mean_2dp(expr: str) -> str:
    s = f"CAST(sum({sql_exact(expr)}) * 1000000 AS HUGEINT)"
    n = f"CAST(count({expr}) AS HUGEINT)"
    return f"CASE WHEN count({expr}) > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + 10000 * {n}) // (20000 * {n})) AS DOUBLE) / 100 END"


# Exact sum rounded to two decimals, as a double.
def sql_total_2dp(expr: str) -> str:
    return f"CAST(round(sum({sql_exact(expr)}), 2) AS DOUBLE)"


# Mean as one rounding of the exact sum and one division.
def sql_mean(expr: str) -> str:
    return f"CAST(sum({sql_exact(expr)}) AS DOUBLE) / count({expr})"


def sql_date(y: str, m: str, d: str) -> str:
    """Real calendar date of three ints, else NULL."""
    return (
        f"CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} >= 1 "
        f"AND {d} <= day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END"
    )


MEASURE_SQL = {
    "precipitation_hours": "precipitation_hours",
    "temperature_2m_mean": "temperature_2m_mean",
    "temperature_2m_max": "temperature_2m_max",
    "evapotranspiration": "et0_fao_evapotranspiration",
    "shortwave_radiation": "shortwave_radiation_sum",
    "sunshine_duration": "sunshine_duration",
    "wind_speed_max": "wind_speed_10m_max",
}

LOOKUP_CTE = "lookup AS (SELECT location_id, arg_max(city_name, line_no) AS district FROM locations GROUP BY location_id)"

MATCHED_CTE = (
    "matched AS (SELECT r.*, l.district FROM weather_raw r JOIN lookup l ON r.location_id = l.location_id)"
)

# Observations (with day and provenance) from the raw feed and the register.
OBSERVATIONS_CTES = (
    LOOKUP_CTE
    + ", "
    + MATCHED_CTE
    + ", obs AS (SELECT district, r_location_id AS location_id, "
    + sql_int("split_part(date, '/', 3)") + " AS year, "
    + sql_int("split_part(date, '/', 1)") + " AS month, "
    + sql_int("split_part(date, '/', 2)") + " AS day, "
    + ", ".join(f"{sql_num(src)} AS {name}" for name, src in MEASURE_SQL.items())
    + ", source_file, line_no, batch_id, arrived_at FROM (SELECT *, location_id AS r_location_id FROM matched))"
)

# Typed observations from the flat export.
EXPORT_CTES = (
    "obs AS (SELECT district, "
    + f"{sql_int('year')} AS year, {sql_int('month')} AS month, "
    + ", ".join(f"{sql_num(name)} AS {name}" for name in MEASURE_SQL)
    + " FROM obs_export WHERE district IS DISTINCT FROM 'district')"
)

_MEASURE_LIST = ", ".join(MEASURE_SQL)

PREPROCESS_WEATHER_SQL = f"WITH {OBSERVATIONS_CTES} SELECT district, year, month, day, {_MEASURE_LIST} FROM obs"

PREPROCESS_RECENT_SQL = (
    f"WITH {OBSERVATIONS_CTES} SELECT district, year, month, precipitation_hours, "
    "temperature_2m_mean AS temperature_mean FROM obs WHERE year >= 2015"
)

OBSERVATIONS_EXPORT_COLUMNS_SQL = f"WITH {OBSERVATIONS_CTES} SELECT district, year, month, {_MEASURE_LIST} FROM obs"

INGEST_WEATHER_STREAM_SQL = (
    f"WITH {OBSERVATIONS_CTES} SELECT district, year, month, day, {_MEASURE_LIST}, source_file, line_no, batch_id FROM obs"
)

READ_OBSERVATIONS_SQL = f"WITH {EXPORT_CTES} SELECT district, year, month, {_MEASURE_LIST} FROM obs"

DROP_HEADER_ROWS_SQL = "SELECT * FROM obs_export WHERE district IS DISTINCT FROM 'district'"

READ_LOCATIONS_SQL = "SELECT * FROM locations"

READ_RAW_WEATHER_SQL = "SELECT * FROM weather_raw"
