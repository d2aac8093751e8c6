"""The district-month report, the wettest month and the radiation shares.

All sums are exact decimal sums of the one-decimal readings, so totals, ties and rounded
means do not depend on how the rows are partitioned or in which order they arrive. Every
aggregate is a hash aggregate with a map-side partial step: the busiest district or
station is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.functions.rounding import mean_2dp, mean_double, round_2dp
from monsoon.functions.text import text_key
from monsoon.functions.totals import total
from monsoon.operators.ordering import positions
from monsoon.plans.reference_sql import EXPORT_CTES, OBSERVATIONS_CTES, sql_mean, sql_mean_2dp, sql_total_2dp


def district_month_totals(obs: DataFrame) -> DataFrame:
    """Unrounded precipitation-hour sums and mean temperatures per district-month, all years."""
    return (
        obs.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("district", "year", "month")
        .agg(
            total("precipitation_hours").alias("_p"),
            total("temperature_2m_mean").alias("_t"),
            F.count("temperature_2m_mean").alias("_tn"),
            F.count(F.lit(1)).alias("readings"),
        )
        .select(
            "district",
            "year",
            "month",
            F.col("_p.value").alias("total_precipitation"),
            mean_double(F.col("_t"), F.col("_tn")).alias("mean_temperature"),
            "readings",
        )
    )


DISTRICT_MONTH_TOTALS_SQL = f"""
WITH {OBSERVATIONS_CTES}
SELECT district, year, month,
       CAST(sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS DOUBLE) AS total_precipitation,
       {sql_mean('temperature_2m_mean')} AS mean_temperature,
       count(*) AS readings
FROM obs WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY district, year, month
"""


def district_monthly_stats(obs: DataFrame, min_year: int = 2015) -> DataFrame:
    """Total precipitation hours and mean temperature per district-month from ``min_year`` on.

    Both are rounded to two decimals half away from zero from exact sums. Every row counts,
    repeats and re-sends included. Ordered by district, year and month.
    """
    return (
        obs.where((F.col("year") >= F.lit(min_year)) & F.col("month").isNotNull())
        .groupBy("district", "year", "month")
        .agg(
            total("precipitation_hours").alias("_p"),
            total("temperature_2m_mean").alias("_t"),
            F.count("temperature_2m_mean").alias("_tn"),
        )
        .select(
            "district",
            "year",
            "month",
            round_2dp(F.col("_p")).alias("total_precipitation"),
            mean_2dp(F.col("_t"), F.col("_tn")).alias("mean_temperature"),
        )
        .orderBy("district", "year", "month")
    )


_STATS_BODY = f"""
SELECT district, year, month,
       {sql_total_2dp('precipitation_hours')} AS total_precipitation,
       {sql_mean_2dp('temperature_2m_mean')} AS mean_temperature
FROM obs WHERE year >= 2015 AND month IS NOT NULL
GROUP BY district, year, month
"""

DISTRICT_MONTHLY_STATS_SQL = f"WITH {OBSERVATIONS_CTES} {_STATS_BODY}"
DISTRICT_MONTHLY_STATS_EXPORT_SQL = f"WITH {EXPORT_CTES} {_STATS_BODY}"


def district_monthly_stats_text_order(stats: DataFrame) -> DataFrame:
    """The report with ``position``: its place when sorted by the unpadded text key.

    The key is ``district,year,month`` compared as UTF-8 bytes, so month 10 sorts before 2.
    """
    keyed = stats.withColumn("_key", text_key("district", "year", "month"))
    return positions(keyed, ["_key"]).select(
        "position", "district", "year", "month", "total_precipitation", "mean_temperature"
    )


DISTRICT_MONTHLY_STATS_TEXT_ORDER_SQL = f"""
WITH {OBSERVATIONS_CTES}, stats AS ({_STATS_BODY})
SELECT row_number() OVER (ORDER BY district || ',' || year || ',' || month) AS position,
       district, year, month, total_precipitation, mean_temperature
FROM stats
"""


def monthly_precipitation_totals(obs: DataFrame) -> DataFrame:
    """Precipitation-hour totals per year-month over all districts (``_total``)."""
    return (
        obs.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(total("precipitation_hours").alias("_total"))
    )


def monthly_precipitation(obs: DataFrame) -> DataFrame:
    """Total precipitation hours per year-month over all districts; repeats count."""
    return monthly_precipitation_totals(obs).select(
        "year", "month", F.col("_total.value").alias("total_precipitation")
    )


MONTHLY_PRECIPITATION_SQL = f"""
WITH {OBSERVATIONS_CTES}
SELECT year, month, CAST(sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS DOUBLE) AS total_precipitation
FROM obs WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""


def argmax_month(totals: DataFrame) -> DataFrame:
    """The year-month with the largest positive ``_total``.

    Ties go to the smaller unpadded text key ``year-month`` (``2015-10`` beats ``2015-2``).
    No rows when no total is positive.
    """
    best = (
        totals.where(F.col("_total.value") > 0)
        .orderBy(F.col("_total").desc(), text_key("year", "month", sep="-"))
        .limit(1)
    )
    return best.select("year", "month", F.col("_total.value").alias("total_precipitation"))


def max_precipitation_month(obs: DataFrame) -> DataFrame:
    """The single wettest year-month over all districts and years."""
    return argmax_month(monthly_precipitation_totals(obs))


_WETTEST_BODY = """
SELECT year, month, CAST(total AS DOUBLE) AS total_precipitation FROM (
  SELECT year, month, sum(CAST(precipitation_hours AS DECIMAL(24,6))) AS total
  FROM obs WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month)
WHERE total > 0
ORDER BY total DESC, year || '-' || month LIMIT 1
"""
MAX_PRECIPITATION_MONTH_SQL = f"WITH {OBSERVATIONS_CTES} {_WETTEST_BODY}"
MAX_PRECIPITATION_MONTH_EXPORT_SQL = f"WITH {EXPORT_CTES} {_WETTEST_BODY}"

WETTEST_MONTH_REPORT_SQL = f"""
WITH {OBSERVATIONS_CTES}, best AS ({_WETTEST_BODY})
SELECT month || CASE month WHEN 1 THEN 'st' WHEN 2 THEN 'nd' WHEN 3 THEN 'rd' ELSE 'th' END
       || ' month in ' || year || ' had the highest total precipitation' || chr(9)
       || CASE WHEN total_precipitation < 10000000 THEN CAST(total_precipitation AS VARCHAR)
               ELSE CAST(total_precipitation / pow(10, floor(log10(total_precipitation))) AS VARCHAR)
                    || 'E' || CAST(floor(log10(total_precipitation)) AS BIGINT) END AS line
FROM best
"""


def radiation_column(threshold: float) -> str:
    return f"percentage_above_{threshold:g}_MJ"


def flag_above(df: DataFrame, column: str, threshold: float = 15.0, name: str = "above") -> DataFrame:
    """Add a 0/1 flag for ``column > threshold``; exactly the threshold gives 0, NULL stays NULL."""
    return df.withColumn(name, (F.col(column) > F.lit(threshold)).cast("int"))


def percentage_flagged(flag: str, value: str) -> F.Column:
    """Flagged rows over all rows of the group times 100 (dividing first); NULL if no value."""
    return F.when(F.count(value) > 0, F.sum(F.coalesce(F.col(flag), F.lit(0))) / F.count(F.lit(1)) * 100)


def radiation_percentage(obs: DataFrame, by: list[str], threshold: float = 15.0) -> DataFrame:
    """Share of rows per group with shortwave radiation above ``threshold``, NULL readings counted."""
    flagged = flag_above(obs.where(F.col("month").isNotNull()), "shortwave_radiation", threshold)
    return flagged.groupBy(*by).agg(
        percentage_flagged("above", "shortwave_radiation").alias(radiation_column(threshold)),
        F.count(F.lit(1)).alias("readings"),
    )


def radiation_percentage_monthly(obs: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Per calendar month, the share of readings strictly above ``threshold`` MJ/m², ordered by month."""
    return radiation_percentage(obs, ["month"], threshold).drop("readings").orderBy("month")


_RADIATION_BODY = """
SELECT month, CASE WHEN count(shortwave_radiation) > 0
       THEN CAST(count(*) FILTER (WHERE shortwave_radiation > 15) AS DOUBLE) / count(*) * 100 END AS percentage_above_15_MJ
FROM obs WHERE month IS NOT NULL GROUP BY month
"""
RADIATION_PERCENTAGE_MONTHLY_SQL = f"WITH {OBSERVATIONS_CTES} {_RADIATION_BODY}"
RADIATION_PERCENTAGE_EXPORT_SQL = f"WITH {EXPORT_CTES} {_RADIATION_BODY}"

DISTRICT_MONTHLY_SENTENCES_SQL = f"""
WITH {OBSERVATIONS_CTES}, stats AS ({_STATS_BODY})
SELECT district, year, month,
       district || ' had a total precipitation of ' || printf('%.2f', total_precipitation)
       || ' hours with a mean temperature of ' || printf('%.2f', mean_temperature) || ' for the '
       || month || CASE month WHEN 1 THEN 'st' WHEN 2 THEN 'nd' WHEN 3 THEN 'rd' ELSE 'th' END
       || ' month in ' || year AS sentence
FROM stats WHERE total_precipitation IS NOT NULL AND mean_temperature IS NOT NULL
"""


def order_by_text_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sort by the UTF-8 bytes of the unpadded text key of ``cols`` (``Alpha,2015,10`` before ``Alpha,2015,2``)."""
    return df.orderBy(text_key(*cols))


def order_by_period(df: DataFrame, cols: list[str]) -> DataFrame:
    """Ascending numeric sort by period columns, such as month or year, month, week."""
    return df.orderBy(*cols)
