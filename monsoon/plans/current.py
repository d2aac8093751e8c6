"""Current readings: one reading per station and day, later arrivals replacing earlier ones.

Candidates are matched raw lines with a parsed year, month and day (no calendar check);
different spellings of a date are the same day. The winner of a station-day is the row with
the latest ``arrived_at``, then the larger ``batch_id``, ``line_no`` and ``source_file``. The
winner does not depend on the order in which files are applied, so the same table results
from a batch rebuild and from merging files one by one (``streaming.merge``).

Jobs over current readings use only real calendar dates (``2/30`` is left out).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.functions.parsing import calendar_date
from monsoon.functions.rounding import mean_double
from monsoon.functions.totals import minus, total
from monsoon.operators.latest import latest_per_key
from monsoon.operators.ordering import top_k, top_k_per_group
from monsoon.operators.spells import day_runs
from monsoon.plans.preprocess import flatten
from monsoon.plans.reference_sql import OBSERVATIONS_CTES, sql_date
from monsoon.schemas import MEASURES

STATION_DAY = ["location_id", "year", "month", "day"]
ARRIVAL_ORDER = ["arrived_at", "batch_id", "line_no", "source_file"]
CURRENT_COLUMNS = [*STATION_DAY, "district", *MEASURES, "arrived_at"]


def merge_candidates(raw: DataFrame, locations: DataFrame, with_reading_date: bool = False) -> DataFrame:
    """Matched, flattened raw lines with a full parsed date and their arrival columns."""
    obs = flatten(raw, locations, keep=["location_id", *ARRIVAL_ORDER], with_reading_date=with_reading_date)
    return obs.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())


def current_readings(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Current readings with ``reading_date`` (NULL when the day is not a calendar date).

    The date is computed once per raw row and carried through the aggregate, so filters on
    it run on the merged rows instead of re-parsing raw text.
    """
    candidates = merge_candidates(raw, locations, with_reading_date=True)
    payload = ["district", *MEASURES, *ARRIVAL_ORDER, "reading_date"]
    latest = latest_per_key(candidates, STATION_DAY, ARRIVAL_ORDER, payload)
    return latest.select(*CURRENT_COLUMNS, "reading_date")


def merge_observations_latest(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """One current reading per (location_id, year, month, day)."""
    return current_readings(raw, locations).select(*CURRENT_COLUMNS)


_CURRENT_CTE = f"""
cand AS (SELECT * FROM obs WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL),
cur AS (SELECT location_id, year, month, day,
               arg_max_null(district, (arrived_at, batch_id, line_no, source_file)) AS district,
               {", ".join(f"arg_max_null({m}, (arrived_at, batch_id, line_no, source_file)) AS {m}" for m in MEASURES)},
               max(arrived_at) AS arrived_at
        FROM cand GROUP BY location_id, year, month, day),
cal AS (SELECT *, {sql_date('year', 'month', 'day')} AS reading_date FROM cur)
"""

MERGE_OBSERVATIONS_LATEST_SQL = f"""
WITH {OBSERVATIONS_CTES}, {_CURRENT_CTE}
SELECT location_id, year, month, day, district, {", ".join(MEASURES)}, arrived_at FROM cur
"""


def dated(current: DataFrame) -> DataFrame:
    """Current readings that fall on a real calendar date, with ``reading_date``."""
    if "reading_date" not in current.columns:
        current = current.withColumn("reading_date", calendar_date("year", "month", "day"))
    return current.where(F.col("reading_date").isNotNull())


def daily_coverage_gaps(current: DataFrame) -> DataFrame:
    """Per station: first and last reporting day, days present and days missing between."""
    return (
        dated(current)
        .groupBy("location_id")
        .agg(
            F.min("reading_date").alias("first_date"),
            F.max("reading_date").alias("last_date"),
            F.count(F.lit(1)).alias("days_present"),
        )
        .withColumn(
            "days_missing",
            (F.datediff("last_date", "first_date") + 1 - F.col("days_present")).cast("bigint"),
        )
    )


DAILY_COVERAGE_GAPS_SQL = f"""
WITH {OBSERVATIONS_CTES}, {_CURRENT_CTE}
SELECT location_id, min(reading_date) AS first_date, max(reading_date) AS last_date, count(*) AS days_present,
       CAST(date_diff('day', min(reading_date), max(reading_date)) + 1 - count(*) AS BIGINT) AS days_missing
FROM cal WHERE reading_date IS NOT NULL GROUP BY location_id
"""


def dry_spells(current: DataFrame) -> DataFrame:
    """Each station's longest run of consecutive days with zero precipitation hours; ties to the earliest."""
    runs = day_runs(dated(current), "location_id", "reading_date", F.col("precipitation_hours") == 0)
    best = top_k_per_group(runs, 1, ["location_id"], [F.col("days").desc(), F.col("start_date").asc()])
    return best.select("location_id", F.col("days").alias("longest_days"), "start_date", "end_date")


def _runs_sql(condition: str) -> str:
    return f"""
runs AS (SELECT location_id, reading_date, temperature_2m_max,
                date_diff('day', DATE '1970-01-01', reading_date)
                  - row_number() OVER (PARTITION BY location_id ORDER BY reading_date) AS run
         FROM cal WHERE reading_date IS NOT NULL AND {condition}),
spells AS (SELECT location_id, min(reading_date) AS start_date, max(reading_date) AS end_date,
                  CAST(count(*) AS INTEGER) AS days, max(temperature_2m_max) AS peak
           FROM runs GROUP BY location_id, run)
"""


DRY_SPELLS_SQL = f"""
WITH {OBSERVATIONS_CTES}, {_CURRENT_CTE}, {_runs_sql('precipitation_hours = 0')}
SELECT location_id, days AS longest_days, start_date, end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY days DESC, start_date) AS k FROM spells)
WHERE k = 1
"""


def heat_spells(current: DataFrame, threshold: float = 35.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a daily maximum of ``threshold`` or more."""
    runs = day_runs(
        dated(current),
        "location_id",
        "reading_date",
        F.col("temperature_2m_max") >= F.lit(threshold),
        extra={"peak": F.max("temperature_2m_max")},
    )
    return runs.where(F.col("days") >= min_days).select("location_id", "start_date", "end_date", "days", "peak")


HEAT_SPELLS_SQL = f"""
WITH {OBSERVATIONS_CTES}, {_CURRENT_CTE}, {_runs_sql('temperature_2m_max >= 35.0')}
SELECT location_id, start_date, end_date, days, peak FROM spells WHERE days >= 3
"""


def rolling_7day_max_temperature(current: DataFrame) -> DataFrame:
    """Per station and day, the highest daily maximum over the seven calendar days ending that day."""
    rows = dated(current).withColumn("_d", F.unix_date("reading_date"))
    w = Window.partitionBy("location_id").orderBy("_d").rangeBetween(-6, 0)
    return rows.select(
        "location_id",
        "reading_date",
        F.max("temperature_2m_max").over(w).alias("max_7day"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


ROLLING_7DAY_MAX_TEMPERATURE_SQL = f"""
WITH {OBSERVATIONS_CTES}, {_CURRENT_CTE}
SELECT location_id, reading_date,
       max(temperature_2m_max) OVER w AS max_7day, CAST(count(*) OVER w AS INTEGER) AS days_present
FROM cal WHERE reading_date IS NOT NULL
WINDOW w AS (PARTITION BY location_id ORDER BY reading_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def top_hottest_days(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` station-days with the largest daily maximum; ties by station id text, then date."""
    rows = dated(current).where(F.col("temperature_2m_max").isNotNull())
    best = top_k(rows, k, [F.col("temperature_2m_max").desc(), F.col("location_id").asc(), F.col("reading_date").asc()])
    return best.select(F.col("rank").cast("int"), "location_id", "district", "reading_date", "temperature_2m_max")


TOP_HOTTEST_DAYS_SQL = f"""
WITH {OBSERVATIONS_CTES}, {_CURRENT_CTE}
SELECT CAST(row_number() OVER (ORDER BY temperature_2m_max DESC, location_id, reading_date) AS INTEGER) AS rank,
       location_id, district, reading_date, temperature_2m_max
FROM cal WHERE reading_date IS NOT NULL AND temperature_2m_max IS NOT NULL
ORDER BY temperature_2m_max DESC, location_id, reading_date LIMIT 10
"""


def station_month_totals(current: DataFrame) -> DataFrame:
    """Per station-month over current readings: days, completeness, totals of rain ``_p`` and temperature ``_t`` (of ``_tn`` readings)."""
    rows = dated(current)
    # A station has one district, so grouping by it too keeps the aggregate hash-based.
    months = rows.groupBy("location_id", "year", "month", "district").agg(
        F.count(F.lit(1)).alias("days"),
        total("precipitation_hours").alias("_p"),
        total("temperature_2m_mean").alias("_t"),
        F.count("temperature_2m_mean").alias("_tn"),
        F.max("temperature_2m_max").alias("max_temperature"),
    )
    return months.withColumn("completeness", F.col("days") / F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1)))))


def station_monthly_stats(current: DataFrame) -> DataFrame:
    """Per station-month over current readings: days, completeness and measure statistics."""
    return station_month_totals(current).select(
        "location_id",
        "year",
        "month",
        "district",
        "days",
        "completeness",
        F.col("_p.value").alias("total_precipitation"),
        mean_double(F.col("_t"), F.col("_tn")).alias("mean_temperature"),
        "max_temperature",
    )


STATION_MONTHLY_STATS_SQL = f"""
WITH {OBSERVATIONS_CTES}, {_CURRENT_CTE}
SELECT location_id, year, month, max(district) AS district, count(*) AS days,
       count(*) / day(last_day(make_date(year, month, 1))) AS completeness,
       CAST(sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS DOUBLE) AS total_precipitation,
       CAST(sum(CAST(temperature_2m_mean AS DECIMAL(24,6))) AS DOUBLE) / count(temperature_2m_mean) AS mean_temperature,
       max(temperature_2m_max) AS max_temperature
FROM cal WHERE reading_date IS NOT NULL GROUP BY location_id, year, month
"""


def sample_readings(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample: each station-day is kept with probability ``fraction``.

    The draw is a hash of the seed and the station-day key, so it does not depend on how the
    table is partitioned or ordered, and the same seed always keeps the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in STATION_DAY])
    u = F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53))
    return current.where(u < F.lit(fraction))


def duplicate_reading_conflicts(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Station-days delivered more than once, with how many distinct versions they carry.

    A version is a distinct (precipitation_hours, temperature_2m_max) pair, NULL equal to
    NULL. Counting is two grouped aggregates, both with map-side partial steps.
    """
    candidates = merge_candidates(raw, locations)
    per_version = candidates.groupBy(*STATION_DAY, "precipitation_hours", "temperature_2m_max").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_version.groupBy(*STATION_DAY)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )


DUPLICATE_READING_CONFLICTS_SQL = f"""
WITH {OBSERVATIONS_CTES},
cand AS (SELECT * FROM obs WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL),
v AS (SELECT location_id, year, month, day, precipitation_hours, temperature_2m_max, count(*) AS n
      FROM cand GROUP BY ALL)
SELECT location_id, year, month, day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY location_id, year, month, day HAVING sum(n) > 1
"""


def monthly_rain_days(current: DataFrame) -> DataFrame:
    """Per district-month: current station-days with rain, days with a value, and their share.

    Rainfall frequency next to rainfall amount: ``rain_days`` counts station-days with
    ``precipitation_hours > 0``, ``days`` those with any precipitation value.
    """
    rows = dated(current)
    p = F.col("precipitation_hours")
    return (
        rows.groupBy("district", "year", "month")
        .agg(F.count(F.when(p > 0, 1)).alias("rain_days"), F.count(p).alias("days"))
        .withColumn("rain_share", F.when(F.col("days") > 0, F.col("rain_days") / F.col("days")))
    )


MONTHLY_RAIN_DAYS_SQL = f"""
WITH {OBSERVATIONS_CTES}, {_CURRENT_CTE}
SELECT district, year, month, count(*) FILTER (WHERE precipitation_hours > 0) AS rain_days,
       count(precipitation_hours) AS days,
       CASE WHEN count(precipitation_hours) > 0
            THEN count(*) FILTER (WHERE precipitation_hours > 0) / count(precipitation_hours) END AS rain_share
FROM cal WHERE reading_date IS NOT NULL GROUP BY district, year, month
"""


def station_reporting_latency(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Per station: how many days after the reading day its first delivery arrives.

    For every station-day on a real calendar date, the lag is the UTC date of its earliest
    arrival minus the reading date. Per station: station-days, the nearest-rank median lag
    and the largest lag. The median is exact: lags are counted per distinct value (whole
    days, a few thousand at most) and a window over those counts finds the middle one.
    """
    from monsoon.functions.parsing import utc_day_number

    candidates = merge_candidates(raw, locations, with_reading_date=True).where(F.col("reading_date").isNotNull())
    first = candidates.groupBy("location_id", "reading_date").agg(F.min("arrived_at").alias("_first"))
    lags = first.select("location_id", (utc_day_number("_first") - F.unix_date("reading_date")).alias("lag"))
    counts = lags.groupBy("location_id", "lag").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("location_id").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumns({"_cum": F.sum("_c").over(w), "_n": F.sum("_c").over(Window.partitionBy("location_id"))})
    return counts.groupBy("location_id").agg(
        F.max("_n").alias("station_days"),
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") / 2), F.col("lag"))).cast("int").alias("median_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


STATION_REPORTING_LATENCY_SQL = f"""
WITH {OBSERVATIONS_CTES},
c AS (SELECT *, {sql_date('year', 'month', 'day')} AS reading_date FROM obs
      WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL),
f AS (SELECT location_id, reading_date, min(arrived_at) AS first FROM c WHERE reading_date IS NOT NULL GROUP BY ALL),
l AS (SELECT location_id, date_diff('day', reading_date, CAST(timezone('UTC', first) AS DATE)) AS lag FROM f),
r AS (SELECT location_id, lag, row_number() OVER (PARTITION BY location_id ORDER BY lag) AS pos,
             count(*) OVER (PARTITION BY location_id) AS n FROM l)
SELECT location_id, max(n) AS station_days, CAST(max(lag) FILTER (WHERE pos = ceil(n / 2)) AS INTEGER) AS median_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM r GROUP BY location_id
"""


def station_monthly_anomaly_flags(current: DataFrame, sigmas: int = 3) -> DataFrame:
    """Current readings whose daily maximum lies more than ``sigmas`` standard deviations
    from their station's normal for that calendar month, for sensor fault screening.

    The normal is the mean and sample standard deviation over all years of the station's
    readings in that calendar month (at most one per day, so a group is bounded by the
    calendar). Months whose readings are all alike have no outliers.
    """
    t = "temperature_2m_max"
    w = Window.partitionBy("location_id", "month")
    stats = dated(current).where(F.col(t).isNotNull()).withColumns(
        {
            "normal_mean": F.avg(t).over(w),
            "normal_sd": F.stddev_samp(t).over(w),
            "_varies": F.min(t).over(w) < F.max(t).over(w),
        }
    )
    distance = F.col(t) - F.col("normal_mean")
    return stats.where(F.col("_varies") & (F.abs(distance) > sigmas * F.col("normal_sd"))).select(
        "location_id",
        "district",
        "reading_date",
        t,
        "normal_mean",
        "normal_sd",
        (distance / F.col("normal_sd")).alias("z_score"),
    )


STATION_MONTHLY_ANOMALY_FLAGS_SQL = f"""
WITH {OBSERVATIONS_CTES}, {_CURRENT_CTE},
r AS (SELECT location_id, district, reading_date, temperature_2m_max, avg(temperature_2m_max) OVER w AS normal_mean,
             stddev_samp(temperature_2m_max) OVER w AS normal_sd,
             min(temperature_2m_max) OVER w < max(temperature_2m_max) OVER w AS varies
      FROM cal WHERE reading_date IS NOT NULL AND temperature_2m_max IS NOT NULL
      WINDOW w AS (PARTITION BY location_id, month))
SELECT location_id, district, reading_date, temperature_2m_max, normal_mean, normal_sd,
       (temperature_2m_max - normal_mean) / normal_sd AS z_score
FROM r WHERE varies AND abs(temperature_2m_max - normal_mean) > 3 * normal_sd
"""


def district_dry_season_onset(current: DataFrame, min_days: int = 14) -> DataFrame:
    """Per district and year, the first day of the earliest run of at least ``min_days`` dry days.

    A day is dry for a district if every current reading of its stations that day has zero
    precipitation hours; a day without readings, or with a missing value, ends a run. A run counts
    for the year it begins in. Years without one have a NULL ``onset_date``.
    """
    wet = F.coalesce(F.col("precipitation_hours") != 0, F.lit(True))
    days = dated(current).groupBy("district", "reading_date").agg(F.max(wet).alias("_wet"))
    runs = day_runs(days, "district", "reading_date", ~F.col("_wet")).where(F.col("days") >= min_days)
    onsets = runs.groupBy("district", F.year("start_date").alias("year")).agg(F.min("start_date").alias("onset_date"))
    years = days.select("district", F.year("reading_date").alias("year")).distinct()
    on = F.col("y.district").eqNullSafe(F.col("o.district")) & (F.col("y.year") == F.col("o.year"))
    return years.alias("y").join(onsets.alias("o"), on, "left").select("y.district", "y.year", "onset_date")


DISTRICT_DRY_SEASON_ONSET_SQL = f"""
WITH {OBSERVATIONS_CTES}, {_CURRENT_CTE},
d AS (SELECT district, reading_date, bool_and(coalesce(precipitation_hours = 0, false)) AS dry
      FROM cal WHERE reading_date IS NOT NULL GROUP BY ALL),
r AS (SELECT district, reading_date, date_diff('day', DATE '1970-01-01', reading_date)
             - row_number() OVER (PARTITION BY district ORDER BY reading_date) AS run FROM d WHERE dry),
s AS (SELECT district, min(reading_date) AS start FROM r GROUP BY district, run HAVING count(*) >= 14)
SELECT d.district, CAST(year(reading_date) AS INTEGER) AS year, min(s.start) AS onset_date
FROM d LEFT JOIN s ON d.district IS NOT DISTINCT FROM s.district AND year(s.start) = year(reading_date) GROUP BY ALL
"""


def station_sensor_drift(current: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Per station, its nearest neighbour and year: the mean difference of their daily maxima on common days.

    A difference that grows over the years points to a drifting sensor. Means come from exact
    totals, so differences that cancel out give 0.
    """
    days = dated(current).where(F.col("temperature_2m_max").isNotNull())
    own = days.select("location_id", "reading_date", F.col("temperature_2m_max").alias("_own"))
    other = own.toDF("neighbour_id", "reading_date", "_other")
    pairs = own.join(neighbours.select("location_id", "neighbour_id"), "location_id").join(other, ["neighbour_id", "reading_date"])
    yearly = pairs.groupBy("location_id", "neighbour_id", F.year("reading_date").alias("year")).agg(
        F.count(F.lit(1)).alias("common_days"), total("_own").alias("_own"), total("_other").alias("_other")
    )
    difference = mean_double(minus(F.col("_own"), F.col("_other")), F.col("common_days"))
    return yearly.select("location_id", "neighbour_id", "year", "common_days", difference.alias("mean_difference"))


def reading_revision_history(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Every version of each station-day's reading, with the period in which it was current.

    Deliveries are taken by arrival; of several that arrived together, the one that wins as current
    reading counts. A delivery opens a new version if any measure differs from the one before, so a
    return to older values is a version too. ``valid_to`` is NULL for the version that still holds.
    """
    arrivals = latest_per_key(merge_candidates(raw, locations), [*STATION_DAY, "arrived_at"], ARRIVAL_ORDER, MEASURES)
    w = Window.partitionBy(*STATION_DAY).orderBy("arrived_at")
    measures = F.struct(*MEASURES)
    changed = arrivals.withColumn("_new", (F.row_number().over(w) == 1) | ~measures.eqNullSafe(F.lag(measures).over(w)))
    return changed.where("_new").select(
        *STATION_DAY,
        F.row_number().over(w).alias("version"),
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(w).alias("valid_to"),
        *MEASURES,
    )


READING_REVISION_HISTORY_SQL = f"""
WITH {OBSERVATIONS_CTES},
a AS (SELECT * FROM obs WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY location_id, year, month, day, arrived_at
                                 ORDER BY batch_id DESC, line_no DESC, source_file DESC) = 1),
c AS (SELECT *, row({", ".join(MEASURES)}) AS m FROM a),
n AS (SELECT * FROM c WINDOW w AS (PARTITION BY location_id, year, month, day ORDER BY arrived_at)
      QUALIFY row_number() OVER w = 1 OR m IS DISTINCT FROM lag(m) OVER w)
SELECT location_id, year, month, day, CAST(row_number() OVER w AS INTEGER) AS version, arrived_at AS valid_from,
       lead(arrived_at) OVER w AS valid_to, {", ".join(MEASURES)}
FROM n WINDOW w AS (PARTITION BY location_id, year, month, day ORDER BY arrived_at)
"""
