"""Declared schemas and the raw feed's position map.

The raw feed is read by field position: the header of a delivered file is never trusted.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw feed fields, in CSV position order 0-20.
RAW_FIELDS = [
    "location_id",
    "date",
    "weather_code",
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "apparent_temperature_mean",
    "sunshine_duration",
    "daylight_duration",
    "precipitation_sum",
    "rain_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
    "shortwave_radiation_sum",
    "et0_fao_evapotranspiration",
    "sunrise",
    "sunset",
]

# Columns the landing process adds to every raw line.
LANDING_FIELDS = ["source_file", "line_no", "batch_id", "arrived_at"]

# A raw line must reach this many positions for the flattening to read it.
MIN_RAW_POSITIONS = 19

# Observation measure -> raw position it is read from.
MEASURE_POSITIONS = {
    "precipitation_hours": 13,
    "temperature_2m_mean": 5,
    "temperature_2m_max": 3,
    "evapotranspiration": 18,
    "shortwave_radiation": 17,
    "sunshine_duration": 9,
    "wind_speed_max": 14,
}
MEASURES = list(MEASURE_POSITIONS)

# The flat observation layout (the ten exported columns, in file order).
OBSERVATION_COLUMNS = ["district", "year", "month", *MEASURES]

# Decimal type in which readings are summed. What it can't hold is summed beside it as a double.
EXACT = DecimalType(24, 6)

LOCATIONS = StructType(
    [
        StructField("location_id", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("elevation", IntegerType()),
        StructField("utc_offset_seconds", IntegerType()),
        StructField("timezone", StringType()),
        StructField("timezone_abbreviation", StringType()),
        StructField("city_name", StringType()),
    ]
)
LOCATIONS_WITH_LINE = StructType([*LOCATIONS.fields, StructField("line_no", LongType())])

RAW_TEXT = StructType([StructField(name, StringType()) for name in RAW_FIELDS])
RAW_LANDED = StructType(
    [
        *RAW_TEXT.fields,
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("batch_id", LongType()),
        StructField("arrived_at", TimestampType()),
    ]
)

OBSERVATIONS_TEXT = StructType([StructField(name, StringType()) for name in OBSERVATION_COLUMNS])
OBSERVATIONS = StructType(
    [
        StructField("district", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        *[StructField(name, DoubleType()) for name in MEASURES],
    ]
)
