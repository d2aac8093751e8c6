"""Storm events, the rainfall grid, trends and drought against brute force on made-up readings."""

import datetime
import math
import random
import statistics

import pytest

from monsoon.functions.normal import normal_quantile
from monsoon.plans import rainfall, trends
from monsoon.plans.current import CURRENT_COLUMNS
from pyspark.sql import functions as F

RAIN = "location_id string, year int, month int, reading_date date, rain_mm double"
PLACES = "location_id string, latitude double, longitude double"
FIRST = datetime.date(2020, 5, 1)


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def rain(spark, rows):
    return spark.createDataFrame([(s, d.year, d.month, d, mm) for s, d, mm in rows], RAIN)


def test_storm_events_equal_comparing_all_days(spark):
    rng = random.Random(8)
    places = {f"s{i}": (rng.uniform(-1, 1), rng.choice([179.4, -179.4]) + rng.uniform(-0.5, 0.5)) for i in range(60)}
    places = {s: (lat, lon - 360 if lon > 180 else lon + 360 if lon < -180 else lon) for s, (lat, lon) in places.items()}
    days = [(s, FIRST + datetime.timedelta(n), rng.choice([10.0, 49.9, 50.0, 80.0, 120.5])) for s in places for n in range(24) if rng.random() < 0.12]
    days.append(("unplaced", FIRST, 60.0))
    heavy = [d for d in days if d[2] >= 50]
    group = list(range(len(heavy)))
    for i, (s, d, _) in enumerate(heavy):
        for j, (t, e, _) in enumerate(heavy[:i]):
            if abs((d - e).days) <= 1 and (s == t or (s in places and t in places and km(places[s], places[t]) <= 50)):
                group = [group[j] if g == group[i] else g for g in group]
    expected = []
    for g in set(group):
        event = [h for h, own in zip(heavy, group, strict=True) if own == g]
        start = min(d for _, d, _ in event)
        expected.append((start, min(s for s, d, _ in event if d == start), max(d for _, d, _ in event), len(event), len({s for s, _, _ in event}), max(m for *_, m in event)))
    frame = spark.createDataFrame([(s, *p) for s, p in places.items()], PLACES)
    assert sorted(map(tuple, rainfall.storm_events(rain(spark, days), frame).collect())) == sorted(expected)
    assert 3 < len(expected) < len(heavy)
    assert rainfall.storm_events(rain(spark, days).limit(0), frame).count() == 0


def test_grid_points_equal_measuring_the_whole_neighbourhood(spark):
    places = {"equator": (0.03, 179.97), "north": (89.9, 12.3), "pole": (-90.0, 0.0), "middle": (52.25, -180.0), "high": (80.01, 5.55)}
    got = {}
    for r in rainfall.grid_points(spark.createDataFrame([(s, *p) for s, p in places.items()], PLACES), 25.0).collect():
        got.setdefault(r.location_id, []).append((r.lat_tenths, r.lon_tenths))
    for station, place in places.items():
        rows = [n for n in range(-900, 901) if abs(n / 10 - place[0]) < 0.3]
        expected = [(lat, lon) for lat in rows for lon in range(-1799, 1801) if km(place, (lat / 10, lon / 10)) <= 25]
        assert sorted(got[station]) == expected


def test_grid_weighs_stations_by_distance(spark):
    places = {"a": (7.0, 80.0), "b": (7.1, 80.0)}
    days = [("a", FIRST, 10.0), ("a", FIRST + datetime.timedelta(1), 20.0), ("b", FIRST, 3.0)]
    got = rainfall.monthly_rainfall_grid(rain(spark, days), spark.createDataFrame([(s, *p) for s, p in places.items()], PLACES))
    at = {(r.lat_tenths, r.lon_tenths): r for r in got.collect()}
    weight = 1 / km(places["a"], places["b"]) ** 2
    assert at[70, 800].stations == 2 and at[70, 800].rain_mm_per_day == pytest.approx((15 + 3 * weight) / (1 + weight))
    assert at[68, 800].stations == 1 and at[68, 800].rain_mm_per_day == 15


def readings(spark, months):
    """``months`` maps station, year and month to one day's rain hours and mean temperature, for every day of the month."""
    rows = []
    for (station, year, month), (hours, mean) in months.items():
        day = datetime.date(year, month, 1)
        while day.month == month:
            rows.append((station, year, month, day.day, "D", hours, mean, 30.0, 1.0, 10.0, 100.0, 5.0, datetime.datetime(2024, 1, 1), day))
            day += datetime.timedelta(1)
    types = ["string", "int", "int", "int", "string"] + ["double"] * 7 + ["timestamp", "date"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip([*CURRENT_COLUMNS, "reading_date"], types, strict=True)))


def test_warming_trend_is_the_median_of_all_slopes(spark):
    rng = random.Random(3)
    months = {("a", y, m): (0.0, rng.randint(200, 230) / 10) for y in range(2015, 2021) for m in (1, 2, 7)}
    months |= {("b", 2016, 2): (0.0, 0.2), ("b", 2017, 2): (0.0, 0.2), ("b", 2018, 3): (0.0, 9.0)}
    got = {r.location_id: r for r in trends.station_warming_trend(readings(spark, months)).collect()}
    slopes = [(months["a", y, m][1] - months["a", x, m][1]) / (y - x) for m in (1, 2, 7) for y in range(2015, 2021) for x in range(2015, y)]
    assert (got["a"].pairs, got["a"].rising) == (45, sum(s > 0 for s in slopes))
    assert got["a"].degrees_per_decade == pytest.approx(10 * statistics.median(slopes))
    # The same mean over 29 and 28 days is no change.
    assert tuple(got["b"]) == ("b", 1, 0, 0, 0.0)


def test_drought_index_ranks_three_month_totals(spark):
    hours = {2015: 1.0, 2016: 4.0, 2017: 2.0, 2018: 2.0}
    months = {("a", y, m): (h, 20.0) for y, h in hours.items() for m in (3, 4, 5)} | {("a", 2019, m): (1.0, 20.0) for m in (4, 5)}
    got = {r.year: r for r in trends.station_drought_index(readings(spark, months)).collect()}
    assert {y: r.total_3m for y, r in got.items()} == {y: 92 * h for y, h in hours.items()}
    for year, place in {2015: 1, 2016: 4, 2017: 2.5, 2018: 2.5}.items():
        p = (place - 0.44) / 4.12
        assert got[year].probability == pytest.approx(p) and got[year].drought_index == round(statistics.NormalDist().inv_cdf(p), 2)


def test_normal_quantile(spark):
    ps = [1e-9, 0.001, 0.02425, 0.3, 0.5, 0.9, 0.98, 0.9999]
    got = spark.createDataFrame([(p,) for p in ps], "p double").select(normal_quantile(F.col("p"))).collect()
    assert [r[0] for r in got] == pytest.approx([statistics.NormalDist().inv_cdf(p) for p in ps], abs=1e-7)
