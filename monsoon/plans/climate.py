"""Climate summaries: yearly totals and ranks, normals and anomalies, percentiles, extra fields.

Every job aggregates first (with map-side partial steps) and runs windows only over the
aggregated rows: at most one row per district and year or month, never raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.functions.parsing import date_fields, integer_text, number_text
from monsoon.functions.rounding import mean_double
from monsoon.functions.totals import minus, sum_totals, total
from monsoon.operators.lookup import attach_district
from monsoon.operators.ordering import top_k_per_group
from monsoon.plans.reference_sql import LOOKUP_CTE, MATCHED_CTE, OBSERVATIONS_CTES, sql_int, sql_mean, sql_num

MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def _dated(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("year").isNotNull() & F.col("month").isNotNull())


def district_month_exact(obs: DataFrame) -> DataFrame:
    """Exact per district-month sums: ``_p`` precipitation, ``_t``/``_tn`` temperature, ``readings``."""
    return _dated(obs).groupBy("district", "year", "month").agg(
        total("precipitation_hours").alias("_p"),
        total("temperature_2m_mean").alias("_t"),
        F.count("temperature_2m_mean").alias("_tn"),
        F.count(F.lit(1)).alias("readings"),
    )


def district_yearly_exact(obs: DataFrame) -> DataFrame:
    """Per district and year: exact precipitation total ``_p``, reading count and month count.

    Aggregated in two steps (district-month, then district-year), so counting distinct
    months needs no separate distinct aggregate.
    """
    monthly = obs.where(F.col("year").isNotNull()).groupBy("district", "year", "month").agg(
        total("precipitation_hours").alias("_p"), F.count(F.lit(1)).alias("_n")
    )
    return monthly.groupBy("district", "year").agg(
        sum_totals("_p").alias("_p"), F.sum("_n").alias("readings"), F.count("month").alias("months")
    )


def district_yearly_precipitation(obs: DataFrame) -> DataFrame:
    """Total precipitation hours, readings and distinct months per district and year."""
    return district_yearly_exact(obs).select(
        "district", "year", F.col("_p.value").alias("total_precipitation"), "readings", "months"
    )


DISTRICT_YEARLY_PRECIPITATION_SQL = f"""
WITH {OBSERVATIONS_CTES}
SELECT district, year, CAST(sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS DOUBLE) AS total_precipitation,
       count(*) AS readings, count(DISTINCT month) AS months
FROM obs WHERE year IS NOT NULL GROUP BY district, year
"""


def district_precip_rank_per_year(obs: DataFrame) -> DataFrame:
    """Districts ranked within each year by exact total precipitation; equal totals share a rank."""
    yearly = district_yearly_exact(obs).where(F.col("_p").isNotNull())
    w = Window.partitionBy("year").orderBy(F.col("_p").desc())
    return yearly.select(
        "year", "district", F.col("_p.value").alias("total_precipitation"), F.rank().over(w).cast("int").alias("rank")
    )


DISTRICT_PRECIP_RANK_PER_YEAR_SQL = f"""
WITH {OBSERVATIONS_CTES},
y AS (SELECT district, year, sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS total
      FROM obs WHERE year IS NOT NULL GROUP BY district, year)
SELECT year, district, CAST(total AS DOUBLE) AS total_precipitation,
       CAST(rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS rank
FROM y WHERE total IS NOT NULL
"""


def year_over_year_precipitation(obs: DataFrame) -> DataFrame:
    """Each district's yearly total against its total for the previous calendar year."""
    yearly = district_yearly_exact(obs).select("district", "year", "_p")
    previous = yearly.select("district", (F.col("year").cast("bigint") + 1).alias("year"), F.col("_p").alias("_prev"))
    joined = yearly.join(previous, ["district", "year"], "left")
    return joined.select(
        "district",
        "year",
        F.col("_p.value").alias("total_precipitation"),
        F.col("_prev.value").alias("previous_total"),
        minus(F.col("_p"), F.col("_prev"))["value"].alias("change"),
    )


YEAR_OVER_YEAR_PRECIPITATION_SQL = f"""
WITH {OBSERVATIONS_CTES},
y AS (SELECT district, year, sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS total
      FROM obs WHERE year IS NOT NULL GROUP BY district, year)
SELECT a.district, a.year, CAST(a.total AS DOUBLE) AS total_precipitation, CAST(b.total AS DOUBLE) AS previous_total,
       CAST(a.total - b.total AS DOUBLE) AS change
FROM y a LEFT JOIN y b ON a.district = b.district AND b.year = a.year - 1
"""


def precipitation_pivot_by_month(obs: DataFrame) -> DataFrame:
    """One row per district and year with the twelve monthly precipitation totals side by side."""
    monthly = district_month_exact(obs).where(F.col("month").between(1, 12))
    wide = monthly.groupBy("district", "year").pivot("month", list(range(1, 13))).agg(F.first("_p.value"))
    return wide.select("district", "year", *[F.col(str(m)).alias(MONTH_COLUMNS[m - 1]) for m in range(1, 13)])


PRECIPITATION_PIVOT_BY_MONTH_SQL = f"""
WITH {OBSERVATIONS_CTES},
m AS (SELECT district, year, month, sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS total
      FROM obs WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL)
SELECT district, year, {", ".join(f"CAST(max(total) FILTER (WHERE month = {m}) AS DOUBLE) AS m{m:02d}" for m in range(1, 13))}
FROM m GROUP BY district, year
"""


def precipitation_rollup(obs: DataFrame) -> DataFrame:
    """Totals per district and year, per district, and overall, labelled by ``grain``."""
    # Readings are summed once; only the yearly sums are multiplied for the coarser grains.
    yearly = district_yearly_exact(obs).where(F.col("year").isNotNull())
    rolled = yearly.rollup("district", "year").agg(
        sum_totals("_p").alias("_p"),
        F.sum("readings").alias("readings"),
        F.grouping_id().alias("_g"),
    )
    grain = F.when(F.col("_g") == 0, "district_year").when(F.col("_g") == 1, "district").otherwise("all")
    return rolled.select(
        grain.alias("grain"), "district", "year", F.col("_p.value").alias("total_precipitation"), "readings"
    )


PRECIPITATION_ROLLUP_SQL = f"""
WITH {OBSERVATIONS_CTES}
SELECT CASE grouping(district, year) WHEN 0 THEN 'district_year' WHEN 1 THEN 'district' ELSE 'all' END AS grain,
       district, year, CAST(sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS DOUBLE) AS total_precipitation,
       count(*) AS readings
FROM obs WHERE year IS NOT NULL GROUP BY ROLLUP (district, year)
"""


def district_wettest_month(obs: DataFrame) -> DataFrame:
    """Per district, the year-month with the largest positive total; ties to the earlier."""
    monthly = district_month_exact(obs).where(F.col("_p.value") > 0)
    best = top_k_per_group(monthly, 1, ["district"], [F.col("_p").desc(), F.col("year").asc(), F.col("month").asc()])
    return best.select("district", "year", "month", F.col("_p.value").alias("total_precipitation"))


DISTRICT_WETTEST_MONTH_SQL = f"""
WITH {OBSERVATIONS_CTES},
m AS (SELECT district, year, month, sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS total
      FROM obs WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT district, year, month, CAST(total AS DOUBLE) AS total_precipitation FROM m WHERE total > 0
QUALIFY row_number() OVER (PARTITION BY district ORDER BY total DESC, year, month) = 1
"""


def wettest_month_per_year(obs: DataFrame) -> DataFrame:
    """Per year, the month with the largest positive total over all districts; ties to the smaller month."""
    monthly = _dated(obs).groupBy("year", "month").agg(total("precipitation_hours").alias("_p")).where(F.col("_p.value") > 0)
    best = top_k_per_group(monthly, 1, ["year"], [F.col("_p").desc(), F.col("month").asc()])
    return best.select("year", "month", F.col("_p.value").alias("total_precipitation"))


WETTEST_MONTH_PER_YEAR_SQL = f"""
WITH {OBSERVATIONS_CTES},
m AS (SELECT year, month, sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS total
      FROM obs WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT year, month, CAST(total AS DOUBLE) AS total_precipitation FROM m WHERE total > 0
QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, month) = 1
"""


def monthly_climatology(obs: DataFrame) -> DataFrame:
    """Per district and calendar month: years with data, mean monthly total and mean temperature."""
    monthly = district_month_exact(obs).where(F.col("month").between(1, 12))
    monthly = monthly.withColumn("_mean", mean_double(F.col("_t"), F.col("_tn")))
    return monthly.groupBy("district", "month").agg(
        F.count(F.lit(1)).alias("years"),
        mean_double(sum_totals("_p"), F.count("_p")).alias("normal_precipitation"),
        mean_of_doubles("_mean").alias("normal_temperature"),
    )


def mean_of_doubles(name: str) -> F.Column:
    """Mean of double values that does not depend on summation order.

    Each value is taken at its shortest decimal text (to 18 decimals), summed exactly,
    and the sum divided once, so every partitioning and engine gets the same double.
    """
    return mean_double(total(name, "decimal(30,18)"), F.count(name))


_CLIMATOLOGY_CTES = f"""
{OBSERVATIONS_CTES},
t AS (SELECT district, year, month, sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS p,
             {sql_mean('temperature_2m_mean')} AS mean_temperature
      FROM obs WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL),
c AS (SELECT district, month, count(*) AS years, CAST(sum(p) AS DOUBLE) / count(p) AS normal_precipitation,
             CAST(sum(CAST(CAST(mean_temperature AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(mean_temperature) AS normal_temperature
      FROM t GROUP BY district, month)
"""

MONTHLY_CLIMATOLOGY_SQL = f"WITH {_CLIMATOLOGY_CTES} SELECT * FROM c"


def temperature_anomalies(obs: DataFrame) -> DataFrame:
    """Each district-month's mean temperature against the district's normal for that calendar month."""
    monthly = district_month_exact(obs).where(F.col("month").between(1, 12))
    monthly = monthly.select("district", "year", "month", mean_double(F.col("_t"), F.col("_tn")).alias("mean_temperature"))
    normals = monthly.groupBy("district", "month").agg(mean_of_doubles("mean_temperature").alias("normal_temperature"))
    return (
        monthly.where(F.col("mean_temperature").isNotNull())
        .join(normals, ["district", "month"])
        .select(
            "district",
            "year",
            "month",
            "mean_temperature",
            "normal_temperature",
            (F.col("mean_temperature") - F.col("normal_temperature")).alias("anomaly"),
        )
    )


TEMPERATURE_ANOMALIES_SQL = f"""
WITH {_CLIMATOLOGY_CTES}
SELECT t.district, t.year, t.month, t.mean_temperature, c.normal_temperature,
       t.mean_temperature - c.normal_temperature AS anomaly
FROM t JOIN c USING (district, month) WHERE t.mean_temperature IS NOT NULL
"""


def monthly_temperature_percentiles(obs: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)) -> DataFrame:
    """Exact nearest-rank percentiles of daily maxima per district-month.

    The p-th percentile of n sorted values is the value at 1-based position ceil(p/100 * n).
    Values are first counted per distinct value (readings carry one decimal, so a group has a
    few hundred distinct values however many rows it has); a window over those distinct
    values gives running counts, and the percentile is the first value whose running count
    reaches its position.
    """
    rows = _dated(obs).where(F.col("temperature_2m_max").isNotNull())
    counts = rows.groupBy("district", "year", "month", "temperature_2m_max").agg(F.count(F.lit(1)).alias("_c"))
    g = ["district", "year", "month"]
    running = Window.partitionBy(*g).orderBy("temperature_2m_max").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*g)))
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * p / 100), F.col("temperature_2m_max"))).alias(f"p{p}")
        for p in percentiles
    ]
    return counts.groupBy(*g).agg(F.max("_n").alias("readings"), *picks)


MONTHLY_TEMPERATURE_PERCENTILES_SQL = f"""
WITH {OBSERVATIONS_CTES},
r AS (SELECT district, year, month, temperature_2m_max AS v,
             row_number() OVER (PARTITION BY district, year, month ORDER BY temperature_2m_max) AS pos,
             count(*) OVER (PARTITION BY district, year, month) AS n
      FROM obs WHERE year IS NOT NULL AND month IS NOT NULL AND temperature_2m_max IS NOT NULL)
SELECT district, year, month, max(n) AS readings,
       max(v) FILTER (WHERE pos = ceil(n * 10 / 100)) AS p10,
       max(v) FILTER (WHERE pos = ceil(n * 50 / 100)) AS p50,
       max(v) FILTER (WHERE pos = ceil(n * 90 / 100)) AS p90
FROM r GROUP BY ALL
"""


def approx_temperature_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily maxima per district-month.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across tasks;
    its rank error is at most n / ``accuracy``, well inside 1% of n.
    """
    rows = _dated(obs).where(F.col("temperature_2m_max").isNotNull())
    q = F.percentile_approx("temperature_2m_max", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("district", "year", "month")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("district", "year", "month", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def radiation_percentage_district_month(obs: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Share of readings above ``threshold`` MJ/m² per district and calendar month, pooling years."""
    from monsoon.plans.reports import radiation_percentage

    return radiation_percentage(obs, ["district", "month"], threshold)


RADIATION_PERCENTAGE_DISTRICT_MONTH_SQL = f"""
WITH {OBSERVATIONS_CTES}
SELECT district, month, CASE WHEN count(shortwave_radiation) > 0
       THEN CAST(count(*) FILTER (WHERE shortwave_radiation > 15) AS DOUBLE) / count(*) * 100 END AS percentage_above_15_MJ,
       count(*) AS readings
FROM obs WHERE month IS NOT NULL GROUP BY district, month
"""


def radiation_threshold_curve(obs: DataFrame, thresholds: tuple[float, ...] = (5.0, 10.0, 15.0, 20.0, 25.0)) -> DataFrame:
    """Per calendar month and threshold, the share of readings strictly above the threshold.

    One aggregate computes every threshold's count in the same scan.
    """
    rows = obs.where(F.col("month").isNotNull())
    rad = F.col("shortwave_radiation")
    aggs = [F.count(F.when(rad > F.lit(t), 1)).alias(f"_a{i}") for i, t in enumerate(thresholds)]
    per_month = rows.groupBy("month").agg(F.count(F.lit(1)).alias("_rows"), F.count(rad).alias("_vals"), *aggs)
    stacked = ", ".join(f"CAST({float(t)!r} AS DOUBLE), _a{i}" for i, t in enumerate(thresholds))
    long = per_month.select("month", "_rows", "_vals", F.expr(f"stack({len(thresholds)}, {stacked}) AS (threshold, _above)"))
    return long.select(
        "month", "threshold", F.when(F.col("_vals") > 0, F.col("_above") / F.col("_rows") * 100).alias("percentage")
    )


RADIATION_THRESHOLD_CURVE_SQL = f"""
WITH {OBSERVATIONS_CTES}, t AS (SELECT unnest([5.0, 10.0, 15.0, 20.0, 25.0])::DOUBLE AS threshold)
SELECT month, threshold, CASE WHEN count(shortwave_radiation) > 0
       THEN CAST(count(*) FILTER (WHERE shortwave_radiation > threshold) AS DOUBLE) / count(*) * 100 END AS percentage
FROM obs, t WHERE month IS NOT NULL GROUP BY month, threshold
"""


def sunshine_radiation_correlation(obs: DataFrame) -> DataFrame:
    """Pearson correlation of sunshine duration and shortwave radiation per district.

    NULL with fewer than two pairs or when either series is constant.
    """
    x, y = "sunshine_duration", "shortwave_radiation"
    rows = obs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    spread = F.stddev_pop(x) * F.stddev_pop(y)
    groups = rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.covar_pop(x, y), spread).alias("_r"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_vary"),
    )
    return groups.select("district", "pairs", F.when(F.col("_vary"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "_r"))).alias("correlation"))


SUNSHINE_RADIATION_CORRELATION_SQL = f"""
WITH {OBSERVATIONS_CTES}
SELECT district, count(*) AS pairs,
       CASE WHEN min(sunshine_duration) < max(sunshine_duration) AND min(shortwave_radiation) < max(shortwave_radiation)
            THEN greatest(-1.0, least(1.0, corr(sunshine_duration, shortwave_radiation))) END AS correlation
FROM obs WHERE sunshine_duration IS NOT NULL AND shortwave_radiation IS NOT NULL GROUP BY district
"""


def windiest_day_per_district_year(obs: DataFrame) -> DataFrame:
    """Per district and year, the strongest daily maximum wind and the first (month, day) with it."""
    rows = obs.where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull() & F.col("wind_speed_max").isNotNull()
    )
    # A plain maximum for each day first, which can be hashed; the struct's then needs few rows.
    rows = rows.groupBy("district", "year", "month", "day").agg(F.max("wind_speed_max").alias("wind_speed_max"))
    best = F.max(F.struct(F.col("wind_speed_max"), (-F.col("month")).alias("nm"), (-F.col("day")).alias("nd"))).alias("_b")
    return rows.groupBy("district", "year").agg(best).select(
        "district",
        "year",
        F.col("_b.wind_speed_max").alias("max_wind"),
        (-F.col("_b.nm")).alias("month"),
        (-F.col("_b.nd")).alias("day"),
    )


WINDIEST_DAY_PER_DISTRICT_YEAR_SQL = f"""
WITH {OBSERVATIONS_CTES}
SELECT district, year, max(wind_speed_max) AS max_wind,
       arg_min(month, (-wind_speed_max, month, day)) AS month, arg_min(day, (-wind_speed_max, month, day)) AS day
FROM obs WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND wind_speed_max IS NOT NULL
GROUP BY district, year
"""


def matched_raw_dated(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Matched raw lines with district and parsed non-NULL year and month; other fields stay text."""
    matched = attach_district(raw, locations)
    year, month, day = date_fields("date")
    return matched.withColumns({"year": year, "month": month, "day": day}).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
    )


def diurnal_temperature_range(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean of (daily maximum - daily minimum) per district-month, over rows with both."""
    rows = matched_raw_dated(raw, locations)
    tmax, tmin = number_text("temperature_2m_max"), number_text("temperature_2m_min")
    rows = rows.select("district", "year", "month", tmax.alias("_max"), tmin.alias("_min")).where("_max IS NOT NULL AND _min IS NOT NULL")
    spread = minus(F.col("_max"), F.col("_min"))
    return (
        rows.groupBy("district", "year", "month")
        .agg(total("_max").alias("_max"), total("_min").alias("_min"), F.count(F.lit(1)).alias("readings"))
        .select("district", "year", "month", mean_double(spread, F.col("readings")).alias("mean_range"), "readings")
    )


_MATCHED_DATED = f"""
{LOOKUP_CTE}, {MATCHED_CTE},
md AS (SELECT *, {sql_int("split_part(date, '/', 3)")} AS year, {sql_int("split_part(date, '/', 1)")} AS month
       FROM matched)
"""

DIURNAL_TEMPERATURE_RANGE_SQL = f"""
WITH {_MATCHED_DATED},
d AS (SELECT district, year, month,
             CAST({sql_num('temperature_2m_max')} AS DECIMAL(24,6)) - CAST({sql_num('temperature_2m_min')} AS DECIMAL(24,6)) AS s
      FROM md WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT district, year, month, CAST(sum(s) AS DOUBLE) / count(s) AS mean_range, count(s) AS readings
FROM d GROUP BY ALL HAVING count(s) > 0
"""


def water_balance_monthly(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Per district-month: precipitation depth, reference evapotranspiration and their difference (mm)."""
    rows = matched_raw_dated(raw, locations)
    p, e = number_text("precipitation_sum"), number_text("et0_fao_evapotranspiration")
    agg = rows.groupBy("district", "year", "month").agg(total(p).alias("_p"), total(e).alias("_e"))
    return agg.select(
        "district",
        "year",
        "month",
        F.col("_p.value").alias("precipitation_mm"),
        F.col("_e.value").alias("et0_mm"),
        minus(F.col("_p"), F.col("_e"))["value"].alias("balance_mm"),
    )


WATER_BALANCE_MONTHLY_SQL = f"""
WITH {_MATCHED_DATED},
d AS (SELECT district, year, month, CAST({sql_num('precipitation_sum')} AS DECIMAL(24,6)) AS p,
             CAST({sql_num('et0_fao_evapotranspiration')} AS DECIMAL(24,6)) AS e
      FROM md WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT district, year, month, CAST(sum(p) AS DOUBLE) AS precipitation_mm, CAST(sum(e) AS DOUBLE) AS et0_mm,
       CAST(sum(p) - sum(e) AS DOUBLE) AS balance_mm
FROM d GROUP BY ALL
"""

# Compass sectors of 45 degrees, clockwise from north.
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def wind_direction_rose(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Per district, counts of dominant wind directions in eight 45-degree sectors centred on N, NE, ..."""
    rows = attach_district(raw, locations)
    deg = number_text("wind_direction_10m_dominant")
    index = F.pmod(F.floor((F.pmod(deg, F.lit(360.0)) + 22.5) / 45), F.lit(8)).cast("int")
    names = F.array(*[F.lit(s) for s in SECTORS])
    return (
        rows.where(deg.isNotNull())
        .groupBy("district", F.element_at(names, index + 1).alias("sector"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


WIND_DIRECTION_ROSE_SQL = f"""
WITH {LOOKUP_CTE}, {MATCHED_CTE},
d AS (SELECT district, {sql_num('wind_direction_10m_dominant')} AS deg FROM matched)
SELECT district, (['N','NE','E','SE','S','SW','W','NW'])[CAST(floor((((deg % 360) + 360) % 360 + 22.5) / 45) AS INTEGER) % 8 + 1] AS sector,
       count(*) AS readings
FROM d WHERE deg IS NOT NULL GROUP BY ALL
"""


def weather_code_frequency(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """How often each weather code is reported per district, with its share of the district's readings."""
    rows = attach_district(raw, locations)
    counts = rows.groupBy("district", integer_text("weather_code").alias("weather_code")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    total = F.sum("readings").over(Window.partitionBy("district"))
    return counts.withColumn("share", F.col("readings") / total)


WEATHER_CODE_FREQUENCY_SQL = f"""
WITH {LOOKUP_CTE}, {MATCHED_CTE},
c AS (SELECT district, {sql_int('weather_code')} AS weather_code, count(*) AS readings FROM matched GROUP BY ALL)
SELECT district, weather_code, readings, readings / sum(readings) OVER (PARTITION BY district) AS share FROM c
"""


def approx_reporting_stations(raw: DataFrame, locations: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct reporting stations and exact reading counts per year-month.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) are merged across tasks, so
    the cost does not grow with the number of stations.
    """
    rows = matched_raw_dated(raw, locations)
    return rows.groupBy("year", "month").agg(
        F.approx_count_distinct("location_id", rsd).alias("approx_stations"), F.count(F.lit(1)).alias("readings")
    )


def district_heat_index_days(raw: DataFrame, locations: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Per district and year: station-days whose felt maximum temperature reaches ``threshold`` °C.

    Reads raw position 6 (apparent_temperature_max). A station-day delivered several times
    counts once, when any delivery reaches the threshold. Counted in two grouped steps
    (station-day, then district-year), both with map-side partial aggregation.
    """
    rows = matched_raw_dated(raw, locations).where(F.col("day").isNotNull())
    felt = number_text("apparent_temperature_max")
    days = rows.groupBy("district", "location_id", "year", "month", "day").agg(F.max(felt).alias("_felt"))
    return days.groupBy("district", "year").agg(
        F.count(F.when(F.col("_felt") >= F.lit(threshold), 1)).alias("heat_days"),
        F.count(F.lit(1)).alias("station_days"),
    )


DISTRICT_HEAT_INDEX_DAYS_SQL = f"""
WITH {_MATCHED_DATED},
d AS (SELECT district, location_id, year, month, {sql_int("split_part(date, '/', 2)")} AS day,
             max({sql_num('apparent_temperature_max')}) AS felt
      FROM md WHERE year IS NOT NULL AND month IS NOT NULL AND ({sql_int("split_part(date, '/', 2)")}) IS NOT NULL
      GROUP BY ALL)
SELECT district, year, count(*) FILTER (WHERE felt >= 40.0) AS heat_days, count(*) AS station_days
FROM d GROUP BY district, year
"""
