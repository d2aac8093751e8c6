"""Rain in space: storm events over neighbouring stations, and monthly rainfall on a regular grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.functions.parsing import number_text
from monsoon.functions.rounding import mean_double
from monsoon.functions.totals import total
from monsoon.operators.components import connected_components
from monsoon.operators.geo import EARTH_RADIUS_KM, haversine_km, sphere_cells
from monsoon.operators.latest import latest_per_key
from monsoon.plans.current import ARRIVAL_ORDER, STATION_DAY
from monsoon.plans.preprocess import flatten
from monsoon.plans.quality import station_positions
from monsoon.session import checkpoint_root

#: Kilometres in a tenth of a degree of latitude.
TENTH_KM = EARTH_RADIUS_KM * math.pi / 1800


def daily_rainfall(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """``location_id, year, month, reading_date, rain_mm`` of current readings on real dates that hold a precipitation depth."""
    obs = flatten(raw, locations, keep=["location_id", *ARRIVAL_ORDER, "precipitation_sum"], with_reading_date=True)
    latest = latest_per_key(obs.where("reading_date IS NOT NULL"), STATION_DAY, ARRIVAL_ORDER, ["reading_date", "precipitation_sum"])
    return latest.select("location_id", "year", "month", "reading_date", number_text("precipitation_sum").alias("rain_mm")).where("rain_mm IS NOT NULL")


def storm_events(rainfall: DataFrame, positions: DataFrame, heavy_mm: float = 50.0, reach_km: float = 50.0) -> DataFrame:
    """Heavy-rain days joined into events through stations within ``reach_km`` on the same or the next day.

    ``rainfall`` comes from ``daily_rainfall``, ``positions`` gives each station's place. All
    heavy days of one day in a cube whose corners lie within reach are linked, so each such group is
    one node, however many stations it has. Neighbouring groups are linked by one station of each
    where these are near enough. Stations are compared one by one only between groups which that
    leaves in different events, so a dense storm never expands into its pairs. Stations without a
    place are near to themselves only.
    """
    checkpoint_root(rainfall.sparkSession)
    edge = reach_km / math.sqrt(3) * 0.999
    place = F.concat_ws(",", *sphere_cells(F.col("latitude"), F.col("longitude"), edge))
    days = (
        rainfall.where(F.col("rain_mm") >= heavy_mm)
        .join(positions, "location_id", "left")
        .withColumn("day", F.unix_date("reading_date"))
        .withColumn("cell", F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), place).otherwise(F.concat(F.lit("@"), "location_id")))
        .withColumn("node", F.concat_ws("|", "day", "cell"))
        .checkpoint()
    )
    first = F.min_by(F.struct("latitude", "longitude"), "location_id").alias("at")
    nodes = days.groupBy("node", "day", "cell").agg(first).checkpoint()
    around = nodes.select("node", "at", "cell", F.explode(F.sequence(F.col("day"), F.col("day") + 1)).alias("day"))
    placed = around.where("cell NOT LIKE '@%'").withColumn("c", F.split("cell", ",").cast("array<bigint>"))
    for i in range(3):
        placed = placed.withColumn(f"c{i}", F.explode(F.sequence(F.col("c")[i] - 2, F.col("c")[i] + 2)))
    near = placed.select("node", "at", "day", F.concat_ws(",", "c0", "c1", "c2").alias("cell")).unionAll(around.where("cell LIKE '@%'").select("node", "at", "day", "cell"))
    others = nodes.select(F.col("node").alias("b"), F.col("at").alias("b_at"), F.col("cell").alias("b_cell"), "day")
    within = haversine_km(F.col("at.latitude"), F.col("at.longitude"), F.col("b_at.latitude"), F.col("b_at.longitude")) <= reach_km
    same_cell = F.substring_index("node", "|", -1) == F.substring_index("b", "|", -1)
    pairs = near.join(others, (near["day"] == others["day"]) & (near["cell"] == F.col("b_cell"))).where("node != b")
    pairs = pairs.select(F.col("node").alias("a"), "b", (same_cell | F.coalesce(within, F.lit(False))).alias("linked")).checkpoint()

    sure = _grouped(nodes.select("node"), pairs.where("linked"), "node", "group").checkpoint()
    apart = (
        pairs.where("NOT linked")
        .join(sure.toDF("a", "group_a"), "a")
        .join(sure.toDF("b", "group_b"), "b")
        .where("group_a != group_b")
    )
    spots = days.select("node", "latitude", "longitude").distinct()
    met = apart.join(spots.toDF("a", "lat_a", "lon_a"), "a").join(spots.toDF("b", "lat_b", "lon_b"), "b")
    met = met.where(haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")) <= reach_km)
    events = _grouped(sure.select("group").distinct(), met.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")), "group", "event")
    return (
        days.join(sure, "node")
        .join(events, "group")
        .groupBy("event")
        .agg(
            F.min(F.struct("reading_date", "location_id")).alias("first"),
            F.max("reading_date").alias("end_date"),
            F.count(F.lit(1)).alias("station_days"),
            F.countDistinct("location_id").alias("stations"),
            F.max("rain_mm").alias("peak_mm"),
        )
        .select(F.col("first.reading_date").alias("start_date"), F.col("first.location_id").alias("first_station"), "end_date", "station_days", "stations", "peak_mm")
    )


def _grouped(nodes: DataFrame, edges: DataFrame, node: str, name: str) -> DataFrame:
    """Each node with the smallest node that ``edges`` lead to, itself if there are none."""
    found = connected_components(edges).toDF(node, name)
    return nodes.join(found, node, "left").select(node, F.coalesce(name, node).alias(name))


def monthly_rainfall_grid(rainfall: DataFrame, positions: DataFrame, reach_km: float = 25.0) -> DataFrame:
    """Mean daily rain of each month at every tenth of a degree that has a station within ``reach_km``.

    Stations weigh by the inverse square of their distance, which counts as at least 1 km. Each
    station's grid points are worked out once and then joined to its months.
    """
    monthly = rainfall.groupBy("location_id", "year", "month").agg(total("rain_mm").alias("_t"), F.count("rain_mm").alias("_n"))
    monthly = monthly.select("location_id", "year", "month", mean_double(F.col("_t"), F.col("_n")).alias("value"))
    points = grid_points(positions, reach_km).select("location_id", "lat_tenths", "lon_tenths", (1 / F.pow(F.greatest("km", F.lit(1.0)), 2)).alias("weight"))
    mean = F.sum(F.col("weight") * F.col("value")) / F.sum("weight")
    return (
        monthly.join(points, "location_id")
        .groupBy("year", "month", "lat_tenths", "lon_tenths")
        .agg(F.count(F.lit(1)).alias("stations"), F.greatest(F.min("value"), F.least(F.max("value"), mean)).alias("rain_mm_per_day"))
    )


def grid_points(positions: DataFrame, reach_km: float) -> DataFrame:
    """``location_id, lat_tenths, lon_tenths, km``: every grid point within reach of each station, also over the poles and across 180 degrees."""
    rows = F.sequence(F.ceil(F.col("latitude") * 10 - reach_km / TENTH_KM - 1e-6), F.floor(F.col("latitude") * 10 + reach_km / TENTH_KM + 1e-6))
    placed = positions.where("latitude IS NOT NULL AND longitude IS NOT NULL").withColumn("lat_tenths", F.explode(rows)).where("lat_tenths BETWEEN -900 AND 900")
    # How far from the station's meridian a point of this latitude can lie, from the haversine formula.
    grid_lat = F.col("lat_tenths") / 10
    narrow = F.cos(F.radians("latitude")) * F.cos(F.radians(grid_lat))
    share = math.sin(reach_km / (2 * EARTH_RADIUS_KM)) ** 2 / F.greatest(narrow, F.lit(1e-12))
    width = F.degrees(2 * F.asin(F.sqrt(F.least(share, F.lit(1.0))))) * 10 + 1e-6
    east = F.col("longitude") * 10
    all_round = F.sequence(F.lit(-1799).cast("bigint"), F.lit(1800).cast("bigint"))
    columns = F.when(width >= 1799, all_round).otherwise(F.sequence(F.floor(east - width), F.ceil(east + width)))
    found = placed.withColumn("lon", F.explode(columns)).withColumn("lon_tenths", F.pmod(F.col("lon") + 1799, F.lit(3600)) - 1799)
    km = haversine_km(F.col("latitude"), F.col("longitude"), grid_lat, F.col("lon_tenths") / 10)
    return found.select("location_id", F.col("lat_tenths").cast("int"), F.col("lon_tenths").cast("int"), km.alias("km")).where(F.col("km") <= reach_km)


def station_storms(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Storm events of the current readings, at each station's latest registered place."""
    return storm_events(daily_rainfall(raw, locations), station_positions(locations))


def rainfall_map(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """The monthly rainfall grid of the current readings."""
    return monthly_rainfall_grid(daily_rainfall(raw, locations), station_positions(locations))
