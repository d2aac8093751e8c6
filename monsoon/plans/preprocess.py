"""Flatten the raw feed into typed observations.

Each matched raw line becomes one observation: the station's district is attached, the date
text is split into year, month and day, and seven measures are read from fixed positions.
The job is one map-only stage over the feed with a broadcast lookup; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.functions.parsing import calendar_date, date_fields, number_text
from monsoon.operators.lookup import attach_district
from monsoon.schemas import MEASURE_POSITIONS, MEASURES, OBSERVATION_COLUMNS, RAW_FIELDS

OBSERVATION_WITH_DAY = ["district", "year", "month", "day", *MEASURES]
PROVENANCE = ["source_file", "line_no", "batch_id", "arrived_at"]


def select_measures(raw: DataFrame) -> list:
    """The seven measures read from their raw positions as finite doubles (else NULL)."""
    return [number_text(RAW_FIELDS[pos]).alias(name) for name, pos in MEASURE_POSITIONS.items()]


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add integer ``year``, ``month`` and ``day`` split from the ``date`` text."""
    year, month, day = date_fields("date")
    return df.withColumns({"year": year, "month": month, "day": day})


def date_parts(raw: DataFrame) -> DataFrame:
    """Each raw line's date text and its integer parts, keyed by file and line."""
    return with_date_parts(raw.select("source_file", "line_no", "date")).select(
        "source_file", "line_no", "date", "year", "month", "day"
    )


def flatten(raw: DataFrame, locations: DataFrame, keep: list[str] | None = None, with_reading_date: bool = False) -> DataFrame:
    """Observations with day, plus the raw columns named in ``keep`` (provenance, station id).

    ``with_reading_date`` adds ``reading_date``, the real calendar date or NULL. It is derived
    in a second projection from the parsed year, month and day columns; Spark does not fold
    a projection into one that would repeat its expensive expressions, so the date text is
    parsed once per row.
    """
    matched = attach_district(raw, locations)
    year, month, day = date_fields("date")
    extra = [F.col(c) for c in (keep or [])]
    obs = matched.select(
        "district",
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
        *select_measures(matched),
        *extra,
    )
    if with_reading_date:
        obs = obs.withColumn("reading_date", calendar_date("year", "month", "day"))
    return obs


def station_readings(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed readings by station id, not yet matched to the register; ``keep`` names raw columns to add."""
    dated = with_date_parts(raw)
    return dated.select("location_id", "year", "month", "day", *select_measures(dated), *(keep or []))


def preprocess_weather(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Typed observations: district, year, month, day and the seven measures.

    Every matched raw line stays, including repeats, corrections and re-sends; no line
    causes an error. Day is kept for calendar weeks; the ten-column export drops it.
    """
    return flatten(raw, locations)


def observations_export(obs: DataFrame) -> DataFrame:
    """The ten exported observation columns (no day)."""
    return obs.select(*OBSERVATION_COLUMNS)


def filter_since_year(df: DataFrame, min_year: int = 2015) -> DataFrame:
    """Keep rows from ``min_year`` on (no upper bound; NULL years are dropped)."""
    return df.where(F.col("year") >= F.lit(min_year))


def preprocess_recent(raw: DataFrame, locations: DataFrame, min_year: int = 2015) -> DataFrame:
    """Five-column extract of observations from ``min_year`` on.

    An older row anywhere in the input is simply left out; it does not stop the job.
    """
    obs = filter_since_year(preprocess_weather(raw, locations), min_year)
    return obs.select(
        "district", "year", "month", "precipitation_hours", F.col("temperature_2m_mean").alias("temperature_mean")
    )
