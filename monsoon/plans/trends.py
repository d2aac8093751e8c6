"""Long-term statistics of single stations: warming trends and drought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monsoon.functions.normal import normal_quantile
from monsoon.plans.current import station_month_totals

#: The share of a month's days that must have a reading.
COMPLETE = 0.9


def _difference(a: Column, b: Column, times_a: Column, times_b: Column) -> Column:
    """``a * times_a - b * times_b`` of two totals: exactly zero for equal products of ordinary readings."""
    exact = a["exact"] * times_a.cast("decimal(3,0)") - b["exact"] * times_b.cast("decimal(3,0)")
    return exact.cast("double") + (a["rest"] * times_a - b["rest"] * times_b)


def station_warming_trend(current: DataFrame) -> DataFrame:
    """Each station's median change in degrees a decade over all pairs of years of one calendar month.

    Means are compared as exact sums and counts, so equal ones make a slope of exactly zero. A
    station and calendar month has one row a year, which bounds its pairs.
    """
    months = station_month_totals(current).where((F.col("completeness") >= COMPLETE) & (F.col("_tn") > 0))
    months = months.select("location_id", "month", "year", "_t", "_tn")
    pairs = months.alias("a").join(months.alias("b"), ["location_id", "month"]).where("a.year < b.year")
    n = F.col("a._tn") * F.col("b._tn")
    slope = _difference(F.col("b._t"), F.col("a._t"), F.col("a._tn"), F.col("b._tn")) / (n * (F.col("b.year") - F.col("a.year")))
    return (
        pairs.select("location_id", slope.alias("slope"))
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col("slope") > 0).alias("rising"),
            F.count_if(F.col("slope") < 0).alias("falling"),
            (F.percentile("slope", F.lit(0.5)) * 10).alias("degrees_per_decade"),
        )
    )


def station_drought_index(current: DataFrame) -> DataFrame:
    """How unusual each station's last three months of rain were for the season, as a standard normal value.

    Three months count if each has readings on at least nine days in ten. Windows run over one
    station's months, which the calendar bounds.
    """
    months = station_month_totals(current).where((F.col("completeness") >= COMPLETE) & F.col("_p").isNotNull())
    months = months.select("location_id", "year", "month", "_p", (F.col("year") * 12 + F.col("month")).alias("at"))
    past = Window.partitionBy("location_id").orderBy("at").rangeBetween(-2, 0)
    sums = months.select(
        "location_id",
        "year",
        "month",
        F.count(F.lit(1)).over(past).alias("months"),
        F.sum("_p.exact").over(past).alias("exact"),
        F.sum("_p.rest").over(past).alias("rest"),
    ).where("months = 3")
    season = Window.partitionBy("location_id", "month")
    alike = Window.partitionBy("location_id", "month", "exact", "rest")
    smaller = F.rank().over(season.orderBy("exact", "rest")) - 1
    place = smaller + (F.count(F.lit(1)).over(alike) + 1) / 2
    years = F.count(F.lit(1)).over(season)
    ranked = sums.select(
        "location_id",
        "year",
        "month",
        (F.col("exact").cast("double") + F.col("rest")).alias("total_3m"),
        years.alias("years"),
        ((place - 0.44) / (years + 0.12)).alias("probability"),
    )
    return ranked.withColumn("drought_index", F.round(normal_quantile(F.col("probability")), 2) + F.lit(0.0))
