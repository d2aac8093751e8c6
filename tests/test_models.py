"""Model-based jobs: held-out quality, a brute-force trend check, cluster cover and gap-fill rules."""

import datetime

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from monsoon.plans import catalog, models
from monsoon.plans.current import CURRENT_COLUMNS
from tests.helpers import locations_df


def test_rain_classifier_beats_chance_on_later_years(spark, sf001, tmp_path):
    current = catalog.merge_observations_latest(spark, sf001)
    scored = models.rain_day_classifier(current, model_path=str(tmp_path / "model"))
    assert scored.agg(F.min("year")).first()[0] >= 2022
    labelled = scored.join(
        current.select("location_id", "year", "month", "day", (F.col("precipitation_hours") > 0).cast("double").alias("label")),
        ["location_id", "year", "month", "day"],
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.6
    again = models.score_rain_days(str(tmp_path / "model"), current.where(F.col("year") >= 2022))
    assert again.count() >= scored.count()


def test_forecast_draws_the_trend_towards_the_mean(spark):
    years = [2015, 2016, 2017, 2018]
    rows = [("A", y, 3, float(h), 27.0) for y, hours in zip(years, [10, 12, 15, 17]) for h in [hours]]
    obs = spark.createDataFrame(rows, "district string, year int, month int, precipitation_hours double, temperature_2m_mean double")
    got = models.monthly_precip_forecast(obs).first()
    slope, _ = np.polyfit(years, [10, 12, 15, 17], 1)
    assert got.year == 2019 and got.history_years == 4
    assert abs(got.forecast_precipitation - (13.5 + slope * 4 / 7 * 2.5)) < 1e-9
    single = models.monthly_precip_forecast(obs.where("year = 2015").unionByName(obs.where("year = 2016").withColumn("year", F.lit(2147483647))))
    assert [(r.year, r.forecast_precipitation) for r in single.collect()] == [(2016, 10.0)]


def test_every_station_gets_one_cluster(spark, sf001):
    clusters = catalog.station_climate_clusters(spark, sf001)
    stations = catalog.merge_observations_latest(spark, sf001).select("location_id").distinct().count()
    assert clusters.count() == clusters.select("location_id").distinct().count() == stations
    assert clusters.agg(F.min("cluster"), F.max("cluster")).first() == (0, 3)


def test_gap_fill_interpolates_then_borrows_from_the_nearest_station(spark):
    locations = locations_df(spark, [("a", "Alpha", 7.0, 80.0), ("b", "Beta", 7.01, 80.0), ("c", "Gamma", 9.0, 81.0)])

    def reading(station, n, t):
        return (station, 2020, 1, n, "X", 0.0, 25.0, t, 1.0, 10.0, 100.0, 5.0, datetime.datetime(2020, 2, 1), datetime.date(2020, 1, n))

    rows = [reading("a", 1, 30.0), reading("a", 2, 32.0), reading("a", 4, 36.0), reading("a", 5, 30.0),
            reading("b", 1, 31.0), reading("b", 2, 33.0), reading("b", 4, 37.0), reading("b", 5, None)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(CURRENT_COLUMNS + ["reading_date"], ["string", "int", "int", "int", "string"] + ["double"] * 7 + ["timestamp", "date"]))
    current = spark.createDataFrame(rows, schema)
    got = {(r.location_id, r.reading_date.day): (r.temperature_2m_max, r.source) for r in models.temperature_gap_fill(current, locations).collect()}
    assert got[("a", 3)] == (34.0, "interpolated")
    assert got[("a", 1)] == (30.0, "observed")
    # b on day 5 copies a (30.0) shifted by b's mean excess over a on common observed days (+1.0).
    assert got[("b", 5)] == (31.0, "neighbour")
    assert len([k for k in got if k[0] == "b"]) == 5


def test_gap_fill_goes_on_until_nothing_is_left(spark):
    # Each station's nearest neighbour is the one before it, so values travel along the chain one round at a time.
    n = 13
    locations = locations_df(spark, [(f"s{i:02d}", "X", 7.0, 80.0 + 0.01 * i * (1 + 0.01 * i)) for i in range(n)])
    day = datetime.date(2020, 1, 1)
    rows = []
    for i in range(n):
        for k in range(30):
            if i == 0 or k in (0, 29):
                date = day + datetime.timedelta(days=k)
                rows.append((f"s{i:02d}", 2020, date.month, date.day, "X", 0.0, 25.0, 30.0 + i, 1.0, 10.0, 100.0, 5.0, datetime.datetime(2020, 3, 1), date))
    schema = ", ".join(f"{c} {t}" for c, t in zip(CURRENT_COLUMNS + ["reading_date"], ["string", "int", "int", "int", "string"] + ["double"] * 7 + ["timestamp", "date"]))
    filled = models.temperature_gap_fill(spark.createDataFrame(rows, schema), locations)
    assert filled.where("temperature_2m_max IS NULL").count() == 0 and filled.count() == 30 * n


def test_gap_is_filled_when_any_station_around_has_the_day(spark):
    # a and b lie next to each other and both miss days 10 to 24, which c, some 55 km away, has.
    locations = locations_df(spark, [("a", "X", 7.0, 80.0), ("b", "X", 7.01, 80.0), ("c", "X", 7.5, 80.0), ("far", "X", 40.0, 10.0), ("off", "X", 40.1, 10.0)])
    rows = []
    for station, level, kept in [("a", 30.0, False), ("b", 32.0, False), ("c", 20.0, True), ("far", 5.0, False), ("off", 5.0, False)]:
        for n in range(1, 31):
            if kept or not 10 <= n < 25:
                date = datetime.date(2020, 1, n)
                high = level + (3.0 if 10 <= n < 25 else 0.0)
                rows.append((station, 2020, 1, n, "X", 0.0, 25.0, high, 1.0, 10.0, 100.0, 5.0, datetime.datetime(2020, 3, 1), date))
    schema = ", ".join(f"{c} {t}" for c, t in zip(CURRENT_COLUMNS + ["reading_date"], ["string", "int", "int", "int", "string"] + ["double"] * 7 + ["timestamp", "date"]))
    got = {(r.location_id, r.reading_date.day): r for r in models.temperature_gap_fill(spark.createDataFrame(rows, schema), locations).collect()}
    assert len(got) == 150
    # c's January normal is 21.5, so it is 1.5 above it on the missing days.
    assert (got["a", 12].temperature_2m_max, got["a", 12].source, got["a", 12].filled) == (31.5, "region", True)
    assert (got["b", 12].temperature_2m_max, got["b", 12].source) == (33.5, "region")
    assert got["far", 12].temperature_2m_max is None and got["far", 12].source is None


def test_evapotranspiration_is_learnt_from_earlier_years_only(spark, sf001):
    current = catalog.merge_observations_latest(spark, sf001).checkpoint()
    later = F.col("year") > 2021
    hidden = current.withColumn("evapotranspiration", F.when(~later, F.col("evapotranspiration")))
    key = ["location_id", "year", "month", "day"]
    blind = models.evapotranspiration_estimate(hidden).select(*key, "estimate")
    joined = blind.join(current.select(*key, "evapotranspiration"), key)
    known = current.where(~later).agg(F.avg("evapotranspiration")).first()[0]
    own, mean = joined.agg(F.avg(F.abs(F.col("estimate") - F.col("evapotranspiration"))), F.avg(F.abs(F.col("evapotranspiration") - known))).first()
    assert own <= 0.7 * mean and joined.where("estimate IS NULL OR isnan(estimate)").count() == 0
