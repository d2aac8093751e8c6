"""Results that must not depend on partitioning, plus bounds for approximate and sampled jobs."""

import math

import pytest
from pyspark.sql import functions as F

from monsoon.plans import catalog, climate, current, heat, preprocess, reports, tables
from tests.helpers import rows_set


def _obs(spark, root, partitions):
    raw = tables.weather_raw(spark, root).repartition(partitions)
    return preprocess.preprocess_weather(raw, tables.locations(spark, root))


@pytest.mark.parametrize(
    "job",
    [
        reports.district_monthly_stats,
        reports.max_precipitation_month,
        reports.radiation_percentage_monthly,
        lambda obs: heat.weekly_max_temp_hottest_months(obs, week="cyclic"),
        lambda obs: heat.weekly_max_temp_hottest_months(obs, week="calendar"),
        climate.monthly_temperature_percentiles,
        climate.district_precip_rank_per_year,
    ],
)
def test_partitioning_does_not_change_results(spark, sf001, job):
    assert rows_set(job(_obs(spark, sf001, 1))) == rows_set(job(_obs(spark, sf001, 7)))


def test_flattening_never_adds_rows(spark, odd):
    raw = catalog.read_raw_weather(spark, odd)
    matched = catalog.attach_district(spark, odd).count()
    assert catalog.preprocess_weather(spark, odd).count() == matched <= raw.count()
    lost = catalog.unmatched_readings(spark, odd).agg(F.sum("readings")).first()[0]
    assert lost + matched == raw.count()


@pytest.mark.parametrize("week", ["calendar", "cyclic"])
def test_largest_weekly_value_is_the_monthly_maximum(spark, sf001, week):
    obs = catalog.preprocess_weather(spark, sf001)
    weekly = heat.weekly_max_temp_hottest_months(obs, week=week)
    by_month = weekly.groupBy("year", "month").agg(F.max("weekly_max_temperature").alias("w"))
    rows = obs.where(F.col("day").isNotNull()) if week == "calendar" else obs
    monthly = rows.groupBy("year", "month").agg(F.max("temperature_2m_max").alias("m"))
    joined = by_month.join(monthly, ["year", "month"]).collect()
    assert len(joined) == 3 and all(r.w == r.m for r in joined)


def test_threshold_curve_is_monotone_and_matches_the_monthly_share(spark, sf001):
    curve = catalog.radiation_threshold_curve(spark, sf001)
    at15 = {r.month: r.percentage for r in curve.where(F.col("threshold") == 15.0).collect()}
    monthly = {r.month: r.percentage_above_15_MJ for r in catalog.radiation_percentage_monthly(spark, sf001).collect()}
    assert at15 == monthly
    for month in at15:
        series = [r.percentage for r in curve.where(F.col("month") == month).orderBy("threshold").collect()]
        values = [v for v in series if v is not None]
        assert values == sorted(values, reverse=True)


def test_rollup_totals_add_up(spark, sf001):
    rows = catalog.precipitation_rollup(spark, sf001).collect()
    total = [r for r in rows if r.grain == "all"][0].total_precipitation
    assert math.isclose(total, sum(r.total_precipitation or 0 for r in rows if r.grain == "district"))


def test_anomalies_average_to_zero(spark, sf001):
    anomalies = catalog.temperature_anomalies(spark, sf001)
    worst = anomalies.groupBy("district", "month").agg(F.abs(F.avg("anomaly")).alias("a")).agg(F.max("a")).first()[0]
    assert worst < 1e-9


def test_approximate_station_counts_within_ten_percent(spark, sf001):
    approx = {(r.year, r.month): r for r in catalog.approx_reporting_stations(spark, sf001).collect()}
    raw = catalog.attach_district(spark, sf001)
    parts = preprocess.with_date_parts(raw).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    exact = parts.groupBy("year", "month").agg(F.countDistinct("location_id").alias("n"), F.count(F.lit(1)).alias("r")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r.year, r.month)]
        assert abs(a.approx_stations - r.n) <= 0.1 * r.n and a.readings == r.r


def test_approximate_quantiles_lie_near_the_exact_rank(spark, sf001):
    obs = catalog.preprocess_weather(spark, sf001)
    approx = {(r.district, r.year, r.month): r for r in climate.approx_temperature_quantiles(obs).collect()}
    rows = obs.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("temperature_2m_max").isNotNull())
    groups = rows.groupBy("district", "year", "month").agg(F.sort_array(F.collect_list("temperature_2m_max")).alias("v")).collect()
    for g in groups:
        a = approx[(g.district, g.year, g.month)]
        n = len(g.v)
        assert a.readings == n
        for p, got in ((50, a.p50), (90, a.p90)):
            target = math.ceil(p / 100 * n)
            positions = [i + 1 for i, v in enumerate(g.v) if v == got]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1e-9


def test_sample_is_repeatable_and_near_one_percent(spark, sf001):
    population = catalog.merge_observations_latest(spark, sf001)
    n = population.count()
    a = current.sample_readings(population, seed=7)
    b = current.sample_readings(population.repartition(5), seed=7)
    assert rows_set(a) == rows_set(b)
    k, f = a.count(), 0.01
    assert abs(k - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 5
    assert a.exceptAll(population).count() == 0
