"""Data-quality jobs over the raw feed and the register.

They explain what the flattening drops or nulls: unmatched stations, unparseable lines,
malformed fields, register renames and late deliveries. Each is one scan with grouped
aggregates; nothing is collected to the driver except the strict-mode check's count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.functions.parsing import calendar_date, date_fields, is_number_text, utc_day_number
from monsoon.operators.lookup import attach_district
from monsoon.plans.reference_sql import LOOKUP_CTE, MATCHED_CTE, sql_date, sql_int, sql_num
from monsoon.schemas import MEASURE_POSITIONS, MIN_RAW_POSITIONS, RAW_FIELDS

BAD_DATE = "bad_date"
BAD_MEASURE = "bad_measure"
SHORT_LINE = "short_line"


class RejectedLinesError(RuntimeError):
    """Raised in strict mode when the quarantine is not empty."""


def line_problems(matched: DataFrame) -> DataFrame:
    """Matched raw lines with the reasons the flattening cannot read them.

    ``bad_date``: year, month or day does not parse. ``bad_measure``: a measure position holds
    non-empty text that is not a finite number (empty text is a missing value). ``short_line``:
    a position up to 18 is missing. One row per distinct (source_file, line_no, reason).
    """
    year, month, day = date_fields("date")
    bad_date = year.isNull() | month.isNull() | day.isNull()
    bad_measure = F.lit(False)
    for pos in sorted(MEASURE_POSITIONS.values()):
        c = F.col(RAW_FIELDS[pos])
        bad_measure = bad_measure | (c.isNotNull() & (F.trim(c) != "") & ~is_number_text(c))
    short = F.lit(False)
    for name in RAW_FIELDS[:MIN_RAW_POSITIONS]:
        short = short | F.col(name).isNull()
    reasons = F.array(
        F.when(bad_date, F.lit(BAD_DATE)), F.when(bad_measure, F.lit(BAD_MEASURE)), F.when(short, F.lit(SHORT_LINE))
    )
    return (
        matched.select("source_file", "line_no", "location_id", F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("source_file", "line_no", "reason")
        .agg(F.min("location_id").alias("location_id"))
    )


def validate_raw_weather(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Quarantine rows for matched raw lines that cannot be parsed, each with its reason."""
    return line_problems(attach_district(raw, locations))


def write_quarantine(rejected: DataFrame, path: str, strict: bool = False) -> int:
    """Write rejected lines to a quarantine table; in strict mode fail if there are any.

    Returns the number of rejected rows, counted from the written table.
    """
    rejected.write.mode("overwrite").parquet(path)
    n = rejected.sparkSession.read.parquet(path).count()
    if strict and n:
        raise RejectedLinesError(f"{n} raw lines rejected; see {path}")
    return n


VALIDATE_RAW_WEATHER_SQL = f"""
WITH {LOOKUP_CTE}, {MATCHED_CTE},
p AS (SELECT source_file, line_no, location_id,
        ({sql_int("split_part(date, '/', 3)")}) IS NULL OR ({sql_int("split_part(date, '/', 1)")}) IS NULL
          OR ({sql_int("split_part(date, '/', 2)")}) IS NULL AS bad_date,
        {" OR ".join(f"({RAW_FIELDS[p]} IS NOT NULL AND trim({RAW_FIELDS[p]}) <> '' AND ({sql_num(RAW_FIELDS[p])}) IS NULL)" for p in sorted(MEASURE_POSITIONS.values()))} AS bad_measure,
        {" OR ".join(f"{n} IS NULL" for n in RAW_FIELDS[:MIN_RAW_POSITIONS])} AS short_line
      FROM matched)
SELECT DISTINCT source_file, line_no, 'bad_date' AS reason, location_id FROM p WHERE bad_date
UNION ALL SELECT DISTINCT source_file, line_no, 'bad_measure', location_id FROM p WHERE bad_measure
UNION ALL SELECT DISTINCT source_file, line_no, 'short_line', location_id FROM p WHERE short_line
"""

UNMATCHED_READINGS_SQL = """
SELECT location_id, count(*) AS readings FROM weather_raw
WHERE location_id NOT IN (SELECT location_id FROM locations) GROUP BY location_id
"""

ATTACH_DISTRICT_SQL = f"""
WITH {LOOKUP_CTE}, {MATCHED_CTE}
SELECT location_id, date, source_file, line_no, batch_id, district FROM matched
"""

LOCATION_LOOKUP_SQL = f"WITH {LOOKUP_CTE} SELECT location_id, district FROM lookup"

DATE_PARTS_SQL = f"""
SELECT source_file, line_no, date,
       {sql_int("split_part(date, '/', 3)")} AS year,
       {sql_int("split_part(date, '/', 1)")} AS month,
       {sql_int("split_part(date, '/', 2)")} AS day
FROM weather_raw
"""


def raw_field_profile(raw: DataFrame) -> DataFrame:
    """Per raw position 3-18: how many values are NULL, empty, numeric or otherwise malformed.

    One scan computes all 64 counters as a single aggregate (partial sums per task); the
    one-row result is then turned into one row per position.
    """
    positions = list(range(3, MIN_RAW_POSITIONS))
    aggs = []
    for pos in positions:
        c = F.col(RAW_FIELDS[pos])
        empty = c.isNotNull() & (F.trim(c) == "")
        number = c.isNotNull() & is_number_text(c)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"n{pos}"),
            F.count(F.when(empty, 1)).alias(f"e{pos}"),
            F.count(F.when(number, 1)).alias(f"v{pos}"),
        ]
    totals = raw.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stacked = ", ".join(f"{pos}, '{RAW_FIELDS[pos]}', n{pos}, e{pos}, v{pos}" for pos in positions)
    rows = totals.select(
        "rows", F.expr(f"stack({len(positions)}, {stacked}) AS (position, column_name, nulls, empties, numbers)")
    )
    return rows.select(
        F.col("position").cast("int"),
        "column_name",
        "rows",
        "nulls",
        "empties",
        "numbers",
        (F.col("rows") - F.col("nulls") - F.col("empties") - F.col("numbers")).alias("others"),
    )


RAW_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT CAST({pos} AS INTEGER) AS position, '{RAW_FIELDS[pos]}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {RAW_FIELDS[pos]} IS NULL) AS nulls,
       count(*) FILTER (WHERE trim({RAW_FIELDS[pos]}) = '') AS empties,
       count(*) FILTER (WHERE ({sql_num(RAW_FIELDS[pos])}) IS NOT NULL) AS numbers,
       count(*) FILTER (WHERE {RAW_FIELDS[pos]} IS NOT NULL AND trim({RAW_FIELDS[pos]}) <> '' AND ({sql_num(RAW_FIELDS[pos])}) IS NULL) AS others
    FROM weather_raw"""
    for pos in range(3, MIN_RAW_POSITIONS)
)


def station_renames(locations: DataFrame) -> DataFrame:
    """Every register line of ids listed more than once, numbered by line, the last one current.

    Windows are partitioned by station id over register lines, a few per id.
    """
    w = Window.partitionBy("location_id")
    ordered = w.orderBy("line_no")
    lines = locations.select(
        "location_id",
        F.row_number().over(ordered).cast("int").alias("version"),
        "line_no",
        "city_name",
        "latitude",
        "longitude",
        F.count(F.lit(1)).over(w).alias("_lines"),
        (F.col("line_no") == F.max("line_no").over(w)).alias("is_current"),
    )
    return lines.where(F.col("_lines") > 1).drop("_lines")


STATION_RENAMES_SQL = """
SELECT location_id, CAST(row_number() OVER (PARTITION BY location_id ORDER BY line_no) AS INTEGER) AS version,
       line_no, city_name, latitude, longitude, line_no = max(line_no) OVER (PARTITION BY location_id) AS is_current
FROM locations QUALIFY count(*) OVER (PARTITION BY location_id) > 1
"""


def late_arrival_summary(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per landed file (batch): its rows, how many arrived more than a week after their day.

    ``lag_days`` is the UTC calendar date of ``arrived_at`` minus the reading's date, for rows
    whose date is a real calendar date.
    """
    year, month, day = date_fields("date")
    reading = calendar_date(year, month, day)
    lag = utc_day_number("arrived_at") - F.unix_date(reading)
    # The file name is text, which only a sort can take the minimum of: it comes last, over few rows.
    files = raw.groupBy("batch_id", "source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > late_after_days, 1)).alias("late"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    return files.groupBy("batch_id").agg(
        F.min("source_file").alias("source_file"),
        F.min("arrived_at").alias("arrived_at"),
        F.sum("rows").alias("rows"),
        F.sum("late").alias("late"),
        F.max("max_lag_days").alias("max_lag_days"),
    ).select("batch_id", "source_file", "arrived_at", "rows", "late", "max_lag_days")


LATE_ARRIVAL_SUMMARY_SQL = f"""
WITH d AS (SELECT *, {sql_int("split_part(date, '/', 3)")} AS y, {sql_int("split_part(date, '/', 1)")} AS m,
                 {sql_int("split_part(date, '/', 2)")} AS dd FROM weather_raw),
l AS (SELECT *, date_diff('day', {sql_date('y', 'm', 'dd')}, CAST(timezone('UTC', arrived_at) AS DATE)) AS lag FROM d)
SELECT batch_id, min(source_file) AS source_file, min(arrived_at) AS arrived_at, count(*) AS rows,
       count(*) FILTER (WHERE lag > 7) AS late, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY batch_id
"""


def station_positions(locations: DataFrame) -> DataFrame:
    """Each station id at the latitude and longitude of its highest ``line_no`` line."""
    pos = F.max_by(F.struct("latitude", "longitude"), "line_no").alias("_p")
    return locations.groupBy("location_id").agg(pos).select("location_id", "_p.latitude", "_p.longitude")


def station_nearest_neighbours(locations: DataFrame) -> DataFrame:
    """For each station, the nearest other station by great-circle distance (radius 6371 km)."""
    from monsoon.operators.geo import nearest_neighbours

    return nearest_neighbours(station_positions(locations))


STATION_NEAREST_NEIGHBOURS_SQL = """
WITH s AS (SELECT location_id, arg_max(latitude, line_no) AS lat, arg_max(longitude, line_no) AS lon
           FROM locations GROUP BY location_id),
d AS (SELECT a.location_id, b.location_id AS neighbour_id,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
      FROM s a JOIN s b ON a.location_id <> b.location_id)
SELECT location_id, neighbour_id, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY distance_km, neighbour_id) = 1
"""
