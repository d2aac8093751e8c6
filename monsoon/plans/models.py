"""Model-based jobs: rain-day classification, precipitation forecasts, climate regimes, gap filling.

Models are fitted with Spark MLlib, whose estimators aggregate over partitions (no data is
collected to the driver). Feature tables are built with grouped aggregates first.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.functions.totals import total
from monsoon.operators.geo import nearest_neighbours, sphere_cells
from monsoon.plans.current import dated
from monsoon.schemas import MEASURES

RAIN_FEATURES = [
    "temperature_2m_mean",
    "temperature_2m_max",
    "shortwave_radiation",
    "sunshine_duration",
    "wind_speed_max",
    "evapotranspiration",
    "month",
]


def _season(df: DataFrame) -> DataFrame:
    """Month as a point on a circle, so December and January are neighbours."""
    angle = (F.col("month") - 1) * F.lit(2 * 3.141592653589793 / 12)
    return df.withColumns({"_month_sin": F.sin(angle), "_month_cos": F.cos(angle)})


def rain_day_classifier(current: DataFrame, train_until: int = 2021, model_path: str | None = None) -> DataFrame:
    """Probability of rain for each current reading from ``train_until + 1`` on.

    A standardised logistic regression is fitted on earlier years only, with the day's
    temperatures, radiation, sunshine, wind, evapotranspiration and season as features and
    ``precipitation_hours > 0`` as the label. The fitted pipeline is saved to
    ``model_path`` when given, for later scoring with ``score_rain_days``.
    """
    rows = current.where(F.col("precipitation_hours").isNotNull())
    for c in RAIN_FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    # The estimators pass over their input several times; pinning the feature rows in the
    # shared checkpoint folder computes the current readings once.
    rows = _season(rows).withColumn("label", (F.col("precipitation_hours") > 0).cast("double")).checkpoint()
    inputs = [c for c in RAIN_FEATURES if c != "month"] + ["_month_sin", "_month_cos"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw_features"),
            StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001),
        ]
    )
    model = pipeline.fit(rows.where(F.col("year") <= train_until))
    if model_path:
        model.write().overwrite().save(model_path)
    return _scored(model, rows.where(F.col("year") > train_until))


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(rows).select(
        "location_id", "year", "month", "day", p.alias("probability"), (p >= 0.5).alias("rain_predicted")
    )


def score_rain_days(model_path: str, current: DataFrame) -> DataFrame:
    """Score current readings with a saved rain-day model."""
    rows = current
    for c in RAIN_FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    return _scored(PipelineModel.load(model_path), _season(rows))


def evapotranspiration_estimate(current: DataFrame, train_until: int = 2021) -> DataFrame:
    """Evapotranspiration in mm of each reading after ``train_until``, learnt from the other measures of earlier ones.

    A least-squares fit on the day's measures, their products and the season. Estimates stay within
    the values that training saw. Readings that lack any of the other measures are left out; without
    training rows every estimate is zero.
    """
    inputs = [c for c in MEASURES if c != "evapotranspiration"]
    rows = current.dropna(subset=[*inputs, "year", "month"]).select("location_id", "year", "month", "day", *inputs, "evapotranspiration")
    rows = _season(rows).checkpoint()
    train = rows.where((F.col("year") <= train_until) & F.col("evapotranspiration").isNotNull())
    bounds = train.agg(F.min("evapotranspiration").alias("low"), F.max("evapotranspiration").alias("high")).first()
    later = rows.where(F.col("year") > train_until)
    if bounds["low"] is None:
        return later.select("location_id", "year", "month", "day", "evapotranspiration", F.lit(0.0).alias("estimate"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=[*inputs, "_month_sin", "_month_cos"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
            PolynomialExpansion(inputCol="_scaled", outputCol="features", degree=2),
            LinearRegression(featuresCol="features", labelCol="evapotranspiration", predictionCol="_estimate", regParam=0.001, solver="normal"),
        ]
    ).fit(train)
    within = F.greatest(F.lit(bounds["low"]), F.least(F.lit(bounds["high"]), "_estimate"))
    return model.transform(later).select("location_id", "year", "month", "day", "evapotranspiration", within.alias("estimate"))


def monthly_precip_forecast(obs: DataFrame, prior_years: float = 3.0) -> DataFrame:
    """Next year's precipitation hours per district and calendar month.

    For each district and month, yearly totals are fitted with a least-squares line over
    the years and extended to the year after the district's record ends. The slope is drawn
    towards zero as if ``prior_years`` more years had shown no trend, so a short history is
    forecast near its mean. Never negative. Years outside 1-9998 are taken as misread.
    """
    totals = (
        obs.where(F.col("year").between(1, 9998) & F.col("month").between(1, 12))
        .groupBy("district", "year", "month")
        .agg(total("precipitation_hours")["value"].alias("total"))
        .where(F.col("total").isNotNull())
    )
    target = totals.groupBy("district").agg((F.max("year") + 1).alias("target_year"))
    fits = totals.groupBy("district", "month").agg(
        F.count(F.lit(1)).alias("history_years"),
        F.avg("total").alias("_mean"),
        F.avg("year").alias("_middle"),
        F.coalesce(F.regr_slope("total", "year"), F.lit(0.0)).alias("_slope"),
    )
    n = F.col("history_years")
    trend = F.col("_mean") + F.col("_slope") * (n / (n + prior_years)) * (F.col("target_year") - F.col("_middle"))
    return fits.join(target, "district").select(
        "district",
        F.col("target_year").cast("int").alias("year"),
        "month",
        F.greatest(F.lit(0.0), trend).alias("forecast_precipitation"),
        "history_years",
    )


def station_climate_clusters(current: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group stations into ``k`` climate regimes by monthly temperature and rain profiles.

    Each station's profile is its mean daily maximum temperature and mean daily
    precipitation hours for each calendar month (24 values; a month without readings takes
    the station's overall mean). Profiles are standardised and clustered with k-means.
    """
    rows = dated(current)
    monthly = rows.groupBy("location_id", "month").agg(
        F.avg("temperature_2m_max").alias("t"), F.avg("precipitation_hours").alias("p")
    )
    overall = rows.groupBy("location_id", "district").agg(
        F.avg("temperature_2m_max").alias("mean_temperature"),
        F.avg("precipitation_hours").alias("mean_precipitation_hours"),
    )
    wide = monthly.groupBy("location_id").pivot("month", list(range(1, 13))).agg(F.first("t").alias("t"), F.first("p").alias("p"))
    # One row per station: pinned so the scaler, k-means and scoring do not recompute the
    # current readings behind it.
    profile = overall.join(wide, "location_id", "left").checkpoint()
    inputs = []
    for m in range(1, 13):
        profile = profile.withColumn(f"_t{m}", F.coalesce(F.col(f"{m}_t"), F.col("mean_temperature"), F.lit(0.0)))
        profile = profile.withColumn(f"_p{m}", F.coalesce(F.col(f"{m}_p"), F.col("mean_precipitation_hours"), F.lit(0.0)))
        inputs += [f"_t{m}", f"_p{m}"]
    stations = profile.count()
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=max(1, min(k, stations)), seed=seed),
        ]
    ).fit(profile)
    return model.transform(profile).select(
        "location_id", "district", F.col("cluster").cast("int"), "mean_temperature", "mean_precipitation_hours"
    )


def temperature_gap_fill(current: DataFrame, locations: DataFrame, max_gap_days: int = 7, reach_km: float = 100.0) -> DataFrame:
    """Daily maximum temperature for every station-day between a station's first and last reading.

    Observed values are kept. Missing days are filled in rounds until a round fills nothing, each
    by the first rule that can:

    1. ``interpolated``: on the line between the nearest known days of the same station, when they
       are at most ``max_gap_days`` apart;
    2. ``neighbour``: the nearest other station's value on that day, shifted by the mean difference
       between the two stations on days both observed;
    3. ``region``: how far the stations around it are from their normals on that day, added to the
       station's own normal. Every station within ``reach_km`` takes part, and some up to 3.5 times
       as far. A normal is the mean observed value of the calendar month; a station without one
       takes the plain mean of the others' values.

    ``source`` says which rule filled each value; days that no rule can fill stay NULL. Rounds after
    the first only read stations and days that still have gaps.
    """
    from monsoon.plans.quality import station_positions

    value = F.col("temperature_2m_max")
    rows = dated(current).select("location_id", "reading_date", "temperature_2m_max").checkpoint()
    spans = rows.groupBy("location_id").agg(F.min("reading_date").alias("_a"), F.max("reading_date").alias("_b"))
    grid = spans.select("location_id", F.explode(F.sequence("_a", "_b")).alias("reading_date"))
    day = ["location_id", "reading_date"]
    observed = rows.where(value.isNotNull())
    known = observed.withColumn("source", F.lit("observed"))
    pending = grid.join(observed.select(*day), day, "left_anti").checkpoint()

    positions = station_positions(locations)
    neighbours = nearest_neighbours(positions).select("location_id", "neighbour_id")
    theirs = observed.select(F.col("location_id").alias("neighbour_id"), "reading_date", value.alias("_theirs"))
    offsets = (
        observed.join(neighbours, "location_id")
        .join(theirs, ["neighbour_id", "reading_date"])
        .groupBy("location_id", "neighbour_id")
        .agg(F.avg(value - F.col("_theirs")).alias("_offset"))
        .checkpoint()
    )
    month = F.month("reading_date").alias("_month")
    normals = observed.groupBy("location_id", month).agg(F.avg("temperature_2m_max").alias("_normal")).checkpoint()
    cubes = positions.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "location_id", F.array(*sphere_cells(F.col("latitude"), F.col("longitude"), reach_km)).alias("_cube")
    ).checkpoint()

    while not pending.isEmpty():
        lines = _interpolated(known, pending, max_gap_days).checkpoint()
        donors = known.unionByName(lines)
        left = pending.join(lines.select(*day), day, "left_anti")
        near = (
            left.join(offsets, "location_id")
            .join(donors.select(F.col("location_id").alias("neighbour_id"), "reading_date", value.alias("_theirs")), ["neighbour_id", "reading_date"])
            .select(*day, (F.col("_theirs") + F.col("_offset")).alias("temperature_2m_max"), F.lit("neighbour").alias("source"))
            .checkpoint()
        )
        around = _regional(donors, left.join(near.select(*day), day, "left_anti"), normals, cubes).checkpoint()
        filled = lines.unionByName(near).unionByName(around)
        if filled.isEmpty():
            break
        known = known.unionByName(filled)
        pending = pending.join(filled.select(*day), day, "left_anti").checkpoint()
    unfilled = pending.select(*day, F.lit(None).cast("double").alias("temperature_2m_max"), F.lit(None).cast("string").alias("source"))
    return known.unionByName(unfilled).withColumn("filled", F.col("source") != "observed")


def _interpolated(known: DataFrame, pending: DataFrame, max_gap_days: int) -> DataFrame:
    """Pending station-days on the line between the known days around them."""
    stations = pending.select("location_id").distinct()
    ends = known.join(stations, "location_id", "left_semi").select(
        "location_id", "reading_date", F.struct(F.unix_date("reading_date").alias("d"), F.col("temperature_2m_max").alias("v")).alias("_known")
    )
    by_day = Window.partitionBy("location_id").orderBy("reading_date")
    around = ends.unionByName(pending, allowMissingColumns=True).withColumns(
        {
            "_prev": F.last("_known", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
            # The first known day from here on, read backwards so that it is a running value too.
            "_next": F.last("_known", ignorenulls=True).over(
                Window.partitionBy("location_id").orderBy(F.desc("reading_date")).rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    span = F.col("_next.d") - F.col("_prev.d")
    share = (F.unix_date("reading_date") - F.col("_prev.d")) / span
    return around.where(F.col("_known").isNull() & (span <= max_gap_days)).select(
        "location_id",
        "reading_date",
        (F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * share).alias("temperature_2m_max"),
        F.lit("interpolated").alias("source"),
    )


def _regional(donors: DataFrame, pending: DataFrame, normals: DataFrame, cubes: DataFrame) -> DataFrame:
    """Pending station-days from what all stations in the surrounding cubes read on the day.

    Readings are added up by cube and day before they meet the gaps, so no pairs of stations arise.
    """
    month = F.month("reading_date").alias("_month")
    sums = (
        donors.join(cubes, "location_id")
        .withColumn("_month", month)
        .join(normals, ["location_id", "_month"], "left")
        .groupBy("_cube", "reading_date")
        .agg(
            F.sum(F.col("temperature_2m_max") - F.col("_normal")).alias("_above"),
            F.count("_normal").alias("_with_normal"),
            F.sum("temperature_2m_max").alias("_sum"),
            F.count("*").alias("_n"),
        )
    )
    gaps = pending.join(cubes, "location_id").select("location_id", "reading_date", month, "_cube")
    steps = F.array(*[F.array(*map(F.lit, (i, j, k))) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    wanted = gaps.select(F.col("_cube").alias("_at"), "reading_date").distinct().withColumn("_step", F.explode(steps))
    region = (
        wanted.withColumn("_cube", F.zip_with("_at", "_step", lambda a, b: a + b))
        .join(sums, ["_cube", "reading_date"])
        .groupBy(F.col("_at").alias("_cube"), "reading_date")
        .agg((F.sum("_above") / F.nullif(F.sum("_with_normal"), F.lit(0))).alias("_above"), (F.sum("_sum") / F.sum("_n")).alias("_level"))
    )
    return (
        gaps.join(region, ["_cube", "reading_date"])
        .join(normals, ["location_id", "_month"], "left")
        .select(
            "location_id",
            "reading_date",
            F.coalesce(F.col("_normal") + F.col("_above"), F.col("_level")).alias("temperature_2m_max"),
            F.lit("region").alias("source"),
        )
    )

