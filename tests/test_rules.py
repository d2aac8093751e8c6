"""One small hand-built case per rule of the summary, spell and quality jobs."""

import datetime

import pytest
from pyspark.sql import functions as F

from monsoon.operators import geo
from monsoon.plans import climate, current, heat, models, quality, reports
from monsoon.plans.current import CURRENT_COLUMNS
from tests.helpers import locations_df, raw_df, raw_row

OBS = "district string, year int, month int, day int, precipitation_hours double, temperature_2m_mean double, temperature_2m_max double, evapotranspiration double, shortwave_radiation double, sunshine_duration double, wind_speed_max double"


def _obs(spark, rows):
    return spark.createDataFrame(rows, OBS)


def _current(spark, rows):
    """rows: (location_id, date, precipitation_hours, temperature_2m_max)."""
    data = [
        (loc, d.year, d.month, d.day, "D" + loc, p, 25.0, t, 1.0, 10.0, 100.0, 5.0, datetime.datetime(2024, 1, 1), d)
        for loc, d, p, t in rows
    ]
    types = ["string", "int", "int", "int", "string"] + ["double"] * 7 + ["timestamp", "date"]
    return spark.createDataFrame(data, ", ".join(f"{c} {t}" for c, t in zip(CURRENT_COLUMNS + ["reading_date"], types)))


def test_nearest_rank_percentiles(spark):
    obs = _obs(spark, [("A", 2020, 1, d, 0.0, 20.0, float(v), 0.0, 0.0, 0.0, 0.0) for d, v in enumerate([4, 1, 3, 2], 1)])
    r = climate.monthly_temperature_percentiles(obs).first()
    assert (r.readings, r.p10, r.p50, r.p90) == (4, 1.0, 2.0, 4.0)


def test_wind_sectors_at_their_boundaries(spark):
    locations = locations_df(spark, [("1", "A")])
    degrees = ["337.5", "359.9", "0", "22.4", "22.5", "-10", "720", "n/a", " 180 "]
    raw = raw_df(spark, [raw_row("1", "1/1/2020", line_no=i, wind_direction_10m_dominant=d) for i, d in enumerate(degrees)])
    got = {r.sector: r.readings for r in climate.wind_direction_rose(raw, locations).collect()}
    assert got == {"N": 6, "NE": 1, "S": 1}


def test_weather_codes_keep_null_as_a_code(spark):
    locations = locations_df(spark, [("1", "A")])
    raw = raw_df(spark, [raw_row("1", "1/1/2020", line_no=i, weather_code=c) for i, c in enumerate(["3", " 3", "x", None])])
    got = {r.weather_code: (r.readings, r.share) for r in climate.weather_code_frequency(raw, locations).collect()}
    assert got == {3: (2, 0.5), None: (2, 0.5)}


def test_dry_spell_ties_go_to_the_earliest_and_gaps_end_runs(spark):
    def d(n):
        return datetime.date(2020, 3, n)

    rows = [("s", d(1), 0.0, 30.0), ("s", d(2), 0.0, 30.0), ("s", d(4), 0.0, 30.0), ("s", d(5), 0.0, 30.0),
            ("s", d(6), 2.0, 30.0), ("s", d(7), None, 30.0)]
    r = current.dry_spells(_current(spark, rows)).first()
    assert (r.longest_days, r.start_date, r.end_date) == (2, d(1), d(2))


def test_heat_spells_need_three_consecutive_days(spark):
    def d(n):
        return datetime.date(2020, 4, n)

    rows = [("s", d(n), 0.0, t) for n, t in [(1, 35.0), (2, 36.5), (3, 35.2), (4, 34.9), (5, 40.0), (6, 41.0)]]
    got = [(r.start_date, r.days, r.peak) for r in current.heat_spells(_current(spark, rows)).collect()]
    assert got == [(d(1), 3, 36.5)]


def test_rolling_window_counts_calendar_days(spark):
    def d(n):
        return datetime.date(2020, 5, n)

    rows = [("s", d(1), 0.0, 30.0), ("s", d(7), 0.0, 28.0), ("s", d(8), 0.0, None)]
    got = {r.reading_date.day: (r.max_7day, r.days_present) for r in current.rolling_7day_max_temperature(_current(spark, rows)).collect()}
    assert got == {1: (30.0, 1), 7: (30.0, 2), 8: (28.0, 2)}


def test_year_over_year_does_not_skip_gap_years(spark):
    obs = _obs(spark, [("A", y, 1, 1, p, 20.0, 30.0, 0.0, 0.0, 0.0, 0.0) for y, p in [(2017, 5.0), (2019, 7.5), (2020, 7.0)]])
    got = {r.year: (r.previous_total, r.change) for r in climate.year_over_year_precipitation(obs).collect()}
    assert got == {2017: (None, None), 2019: (None, None), 2020: (7.5, -0.5)}


def test_equal_yearly_totals_share_a_rank(spark):
    obs = _obs(spark, [(d, 2020, 1, 1, p, 20.0, 30.0, 0.0, 0.0, 0.0, 0.0) for d, p in [("A", 5.0), ("B", 5.0), ("C", 3.0)]])
    got = {r.district: r.rank for r in climate.district_precip_rank_per_year(obs).collect()}
    assert got == {"A": 1, "B": 1, "C": 3}


def test_text_order_compares_bytes(spark):
    stats = spark.createDataFrame(
        [("alpha", 2015, 1, 1.0, 1.0), ("Beta", 2015, 2, 1.0, 1.0), ("Beta", 2015, 12, 1.0, 1.0)],
        "district string, year int, month int, total_precipitation double, mean_temperature double",
    )
    got = [(r.district, r.month) for r in reports.district_monthly_stats_text_order(stats).orderBy("position").collect()]
    assert got == [("Beta", 12), ("Beta", 2), ("alpha", 1)]


def test_late_arrivals_use_the_utc_arrival_date(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        _late_arrivals(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _late_arrivals(spark):
    arrived = datetime.datetime(2020, 1, 10, 23, 30)
    raw = raw_df(spark, [
        raw_row("1", "1/2/2020", line_no=2, batch_id=9, source_file="landing/daily/b.csv", arrived_at=arrived),
        raw_row("1", "1/3/2020", line_no=3, batch_id=9, source_file="landing/daily/b.csv", arrived_at=arrived),
        raw_row("1", "2/30/2020", line_no=4, batch_id=9, source_file="landing/daily/b.csv", arrived_at=arrived),
    ])
    r = quality.late_arrival_summary(raw).first()
    assert (r.rows, r.late, r.max_lag_days) == (3, 1, 8)


def test_radiation_share_divides_by_all_rows(spark):
    obs = _obs(spark, [("A", 2020, 6, d, 0.0, 20.0, 30.0, 0.0, r, 0.0, 0.0) for d, r in enumerate([15.0, 15.1, None], 1)])
    got = reports.radiation_percentage_monthly(obs).first()
    assert abs(got.percentage_above_15_MJ - 100 / 3) < 1e-12


def test_nearest_neighbours_in_a_dense_cluster_match_brute_force(spark):
    import math
    import random

    from monsoon.operators.geo import nearest_neighbours

    rng = random.Random(5)
    # Made-up station positions: a tight cluster of 400 plus a few far away, and one shared spot.
    pts = [(f"c{i}", 7.0 + rng.random() * 0.01, 80.0 + rng.random() * 0.01) for i in range(400)]
    pts += [(f"f{i}", 5.0 + 4 * rng.random(), 79.0 + 3 * rng.random()) for i in range(10)]
    pts += [("s1", 8.5, 81.5), ("s2", 8.5, 81.5)]
    stations = spark.createDataFrame(pts, "location_id string, latitude double, longitude double")
    got = {r.location_id: (r.neighbour_id, r.distance_km) for r in nearest_neighbours(stations).collect()}

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dp, dl = p2 - p1, math.radians(b[2] - a[2])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    for a in pts:
        best = min((hav(a, b), b[0]) for b in pts if b[0] != a[0])
        assert got[a[0]][0] == best[1]
        assert got[a[0]][1] == pytest.approx(best[0], abs=1e-8)


def test_values_that_no_decimal_holds_still_count(spark):
    obs = _obs(spark, [
        ("A", 2020, 1, 1, 1e19, 20.0, 20.0, 0.0, 1.0, 1.0, 0.0),
        ("A", 2020, 1, 2, 2.0, 21.0, 1e19, 0.0, 2.0, 2.5, 0.0),
        ("A", 2147483647, 1, 3, 1e40, 1e40, 1e40, 0.0, 1e40, 3.0, 0.0),
        ("B", 2020, 1, 3, 0.00000025, 1.0, 1.0, 0.0, 3.0, 3.0, 0.0),
    ])
    got = {(r.district, r.year): r for r in reports.district_month_totals(obs).collect()}
    assert got["A", 2020].total_precipitation == 1e19 + 2.0
    assert got["A", 2147483647].total_precipitation == 1e40 and got["A", 2147483647].mean_temperature == 1e40
    assert got["B", 2020].total_precipitation == pytest.approx(0.00000025)
    assert reports.district_monthly_stats(obs).count() == 3
    assert [(r.year, r.total_precipitation) for r in reports.max_precipitation_month(obs).collect()] == [(2147483647, 1e40)]
    assert [(r.rank, r.year) for r in heat.hottest_months(obs).collect()] == [(1, 2147483647), (2, 2020)]
    for job in (
        climate.year_over_year_precipitation, climate.precipitation_rollup, climate.precipitation_pivot_by_month,
        climate.monthly_climatology, climate.temperature_anomalies, climate.sunshine_radiation_correlation,
        climate.district_precip_rank_per_year, models.monthly_precip_forecast,
    ):
        assert job(obs).count() > 0


def test_correlation_uses_readings_as_they_are(spark):
    rows = [("A", 2020, 1, d, 0.0, 0.0, 0.0, 0.0, v, v, 0.0) for d, v in ((1, 0.01), (2, 0.02), (3, 0.04))]
    flat = [("B", 2020, 1, d, 0.0, 0.0, 0.0, 0.0, 0.1, float(d), 0.0) for d in (1, 2, 3)]
    got = {r.district: r.correlation for r in climate.sunshine_radiation_correlation(_obs(spark, rows + flat)).collect()}
    assert got == {"A": pytest.approx(1.0), "B": None}


def test_anomaly_flags_survive_extreme_readings(spark):
    days = [datetime.date(2020, 1, d) for d in range(1, 21)]
    rows = [("1", d, 0.0, 20.4) for d in days] + [("2", d, 0.0, 20.0 + i % 2) for i, d in enumerate(days[:-1])] + [("2", days[-1], 0.0, 1e40)]
    flagged = current.station_monthly_anomaly_flags(_current(spark, rows)).collect()
    assert [(r.location_id, r.reading_date) for r in flagged] == [("2", days[-1])]


def test_nearest_neighbours_across_the_seam_and_near_a_pole(spark):
    places = [
        ("1", 0.0, 179.9), ("2", 0.0, -179.9), ("3", 0.0, 179.0), ("4", 89.9, 0.0), ("5", 89.9, 180.0), ("6", 89.0, 1.0),
        *[(f"c{i:02d}", 45.0 + i * i * 1e-7, 7.0) for i in range(70)], ("7", None, 1.0),
    ]
    stations = spark.createDataFrame(places, "location_id string, latitude double, longitude double")
    got = {r.location_id: (r.neighbour_id, r.distance_km) for r in geo.nearest_neighbours(stations).collect()}
    a, b = (stations.where("latitude IS NOT NULL").toDF(f"{s}i", f"{s}a", f"{s}o") for s in "ab")
    pairs = a.join(b, F.col("ai") != F.col("bi")).withColumn("d", geo.haversine_km(F.col("aa"), F.col("ao"), F.col("ba"), F.col("bo")))
    want = {r.ai: (r.b.bi, r.b.d) for r in pairs.groupBy("ai").agg(F.min(F.struct("d", "bi")).alias("b")).collect()}
    assert got == want
    assert got["1"][0] == "2" and got["4"][0] == "5"


def test_dry_season_starts_with_the_first_long_dry_run(spark):
    start = datetime.date(2020, 12, 25)
    rows = [("1", start + datetime.timedelta(days=i), 0.0, 30.0) for i in range(20)]
    rows += [("1", datetime.date(2021, 2, d), 0.0 if d != 14 else None, 30.0) for d in range(1, 28)]
    got = {r.year: r.onset_date for r in current.district_dry_season_onset(_current(spark, rows)).collect()}
    assert got == {2020: start, 2021: None}


def test_sensor_drift_compares_common_days_exactly(spark):
    days = [datetime.date(2020, 1, d) for d in range(1, 5)]
    rows = [("1", d, 0.0, t) for d, t in zip(days, [20.1, 20.2, 20.3, None])]
    rows += [("2", d, 0.0, t) for d, t in zip(days, [20.3, 20.2, 20.1, 9.0])]
    neighbours = spark.createDataFrame([("1", "2"), ("2", "1")], "location_id string, neighbour_id string")
    got = sorted(tuple(r) for r in current.station_sensor_drift(_current(spark, rows), neighbours).collect())
    assert got == [("1", "2", 2020, 3, 0.0), ("2", "1", 2020, 3, 0.0)]
