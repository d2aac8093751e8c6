"""Hottest months and weekly maximum temperatures.

The three hottest year-months are picked over the whole record (not per year) by the mean
daily maximum, then their readings are bucketed into weeks. The top-k result has k rows,
so it is broadcast for the semi join that restricts the readings to those months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.functions.rounding import mean_double, mean_rank
from monsoon.functions.totals import repeated, sum_totals, total
from monsoon.operators.ordering import top_k, top_k_per_group
from monsoon.operators.weeks import calendar_week, cyclic_weekly_max
from monsoon.session import checkpoint_root
from monsoon.plans.reference_sql import EXPORT_CTES, OBSERVATIONS_CTES, sql_mean

CALENDAR = "calendar"
CYCLIC = "cyclic"


def monthly_avg_max_temp(obs: DataFrame) -> DataFrame:
    """Mean of non-NULL daily maxima per year-month over all districts, each row weighing once."""
    return _month_means(obs, "year", "month").drop("_rank")


def _month_means(obs: DataFrame, *by: str) -> DataFrame:
    dated = obs.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    groups = dated.groupBy(*by).agg(total("temperature_2m_max").alias("_s"), F.count("temperature_2m_max").alias("_n"))
    return _means(groups, *by)


def _regrouped(parts: DataFrame, *by: str) -> DataFrame:
    return _means(parts.groupBy(*by).agg(sum_totals("_s").alias("_s"), F.sum("_n").alias("_n")), *by)


def _means(groups: DataFrame, *by: str) -> DataFrame:
    """Mean daily maxima of groups from their totals ``_s`` and counts ``_n``.

    ``_rank`` orders them: as a double, the same mean of other readings can differ in its last bit.
    """
    s, n = F.col("_s"), F.col("_n")
    return groups.select(*by, mean_double(s, n).alias("avg_max_temp"), mean_rank(s, n).alias("_rank"))


MONTHLY_AVG_MAX_TEMP_SQL = f"""
WITH {OBSERVATIONS_CTES}
SELECT year, month, {sql_mean('temperature_2m_max')} AS avg_max_temp
FROM obs WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""


def hottest_months(obs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` year-months with the highest mean daily maximum; ties to the earlier year-month."""
    return _hottest(_month_means(obs, "year", "month"), k)


def _hottest(monthly: DataFrame, k: int) -> DataFrame:
    order = [F.col("_rank").desc(), F.col("year").asc(), F.col("month").asc()]
    ranked = top_k(monthly.where(F.col("avg_max_temp").isNotNull()), k, order)
    return ranked.select(F.col("rank").cast("int"), "year", "month", "avg_max_temp")


HOTTEST_MONTHS_SQL = f"""
WITH {OBSERVATIONS_CTES}, m AS (
  SELECT year, month, {sql_mean('temperature_2m_max')} AS avg_max_temp
  FROM obs WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month)
SELECT CAST(row_number() OVER (ORDER BY avg_max_temp DESC, year, month) AS INTEGER) AS rank, year, month, avg_max_temp
FROM m WHERE avg_max_temp IS NOT NULL ORDER BY avg_max_temp DESC, year, month LIMIT 3
"""


def restrict_to_months(obs: DataFrame, months: DataFrame) -> DataFrame:
    """Readings in the chosen year-months (a semi join; ``months`` is a small top-k result)."""
    return obs.join(F.broadcast(months.select("year", "month")), ["year", "month"], "left_semi")


def weekly_max(df: DataFrame) -> DataFrame:
    """Largest non-NULL daily maximum per (year, month, week) over all districts."""
    return df.groupBy("year", "month", "week").agg(F.max("temperature_2m_max").alias("weekly_max_temperature"))


def weekly_max_temp_hottest_months(obs: DataFrame, k: int = 3, week: str = CALENDAR) -> DataFrame:
    """Weekly maxima within the ``k`` hottest year-months, ordered by year, month, week.

    ``week="calendar"`` buckets days 1-7, 8-14, ... of the month and needs a ``day`` column.
    ``week="cyclic"`` ranks all chosen rows in one sequence by district, year, month, day
    (when present) and daily maximum, and buckets the rank modulo 28.

    The readings are aggregated once: to (year, month, week) sums, counts and maxima for
    calendar weeks, or to distinct sort keys with row counts for cyclic buckets. The monthly
    means that pick the hottest months are exact regroupings of that aggregate. The aggregate
    is checkpointed in the shared folder, so the feed is scanned and parsed once although
    both the ranking and the bucketing read it.
    """
    checkpoint_root(obs.sparkSession)
    obs = obs.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    tmax = "temperature_2m_max"
    if week == CALENDAR:
        if "day" not in obs.columns:
            raise ValueError("calendar weeks need a day column; use week='cyclic' for input without days")
        base = obs.groupBy("year", "month", calendar_week("day").alias("week")).agg(
            total(tmax).alias("_s"), F.count(tmax).alias("_n"), F.max(tmax).alias("weekly_max_temperature")
        ).checkpoint()
        chosen = restrict_to_months(base, _hottest(_regrouped(base, "year", "month"), k))
        result = chosen.where(F.col("week").isNotNull()).select("year", "month", "week", "weekly_max_temperature")
    elif week == CYCLIC:
        within = (["day"] if "day" in obs.columns else []) + [tmax]
        keys = obs.groupBy("district", "year", "month", *within).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
        weighted = keys.select(
            "year",
            "month",
            repeated(tmax, F.col("_rows")).alias("_s"),
            F.when(F.col(tmax).isNotNull(), F.col("_rows")).alias("_n"),
        )
        chosen = restrict_to_months(keys, _hottest(_regrouped(weighted, "year", "month"), k))
        result = cyclic_weekly_max(chosen, ["district", "year", "month"], within, tmax, counts="_rows")
    else:
        raise ValueError(f"unknown week mode {week!r}; use 'calendar' or 'cyclic'")
    return result.orderBy("year", "month", "week")


def weekly_max_all_months(obs: DataFrame) -> DataFrame:
    """Calendar-week maxima for every year-month, over all districts."""
    rows = obs.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
    return weekly_max(rows.withColumn("week", calendar_week("day")))


_HOT3 = f"""
m AS (SELECT year, month, {sql_mean('temperature_2m_max')} AS avg_max_temp
      FROM obs WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month),
hot AS (SELECT year, month FROM m WHERE avg_max_temp IS NOT NULL ORDER BY avg_max_temp DESC, year, month LIMIT 3)
"""

WEEKLY_MAX_TEMP_HOTTEST_MONTHS_SQL = f"""
WITH {OBSERVATIONS_CTES}, {_HOT3}
SELECT year, month, CAST(floor((day - 1) / 7) + 1 AS BIGINT) AS week, max(temperature_2m_max) AS weekly_max_temperature
FROM obs SEMI JOIN hot USING (year, month) WHERE day IS NOT NULL
GROUP BY ALL
"""

WEEKLY_MAX_ALL_MONTHS_SQL = f"""
WITH {OBSERVATIONS_CTES}
SELECT year, month, CAST(floor((day - 1) / 7) + 1 AS BIGINT) AS week, max(temperature_2m_max) AS weekly_max_temperature
FROM obs WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""


def _cyclic_sql(ctes: str, order: str) -> str:
    return f"""
WITH {ctes}, {_HOT3},
ranked AS (SELECT year, month, temperature_2m_max,
                  row_number() OVER (ORDER BY {order}) - 1 AS r
           FROM obs SEMI JOIN hot USING (year, month))
SELECT year, month, CAST(CASE WHEN r % 28 = 0 THEN 1 ELSE ceil((r % 28) / 7) + 1 END AS BIGINT) AS week,
       max(temperature_2m_max) AS weekly_max_temperature
FROM ranked GROUP BY ALL
"""


WEEKLY_MAX_TEMP_HOTTEST_MONTHS_CYCLIC_SQL = _cyclic_sql(
    OBSERVATIONS_CTES,
    "district NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, temperature_2m_max NULLS FIRST",
)
WEEKLY_MAX_TEMP_EXPORT_CYCLIC_SQL = _cyclic_sql(
    EXPORT_CTES, "district NULLS FIRST, year NULLS FIRST, month NULLS FIRST, temperature_2m_max NULLS FIRST"
)


def hottest_months_per_district(obs: DataFrame, k: int = 3) -> DataFrame:
    """Per district, its ``k`` year-months with the largest mean daily maximum; ties to the earlier."""
    monthly = _month_means(obs, "district", "year", "month").where(F.col("avg_max_temp").isNotNull())
    ranked = top_k_per_group(monthly, k, ["district"], [F.col("_rank").desc(), F.col("year").asc(), F.col("month").asc()])
    return ranked.select("district", F.col("rank").cast("int"), "year", "month", "avg_max_temp")


HOTTEST_MONTHS_PER_DISTRICT_SQL = f"""
WITH {OBSERVATIONS_CTES}, m AS (
  SELECT district, year, month, {sql_mean('temperature_2m_max')} AS avg_max_temp
  FROM obs WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY district, year, month)
SELECT district, CAST(rank AS INTEGER) AS rank, year, month, avg_max_temp FROM (
  SELECT *, row_number() OVER (PARTITION BY district ORDER BY avg_max_temp DESC, year, month) AS rank
  FROM m WHERE avg_max_temp IS NOT NULL) WHERE rank <= 3
"""
