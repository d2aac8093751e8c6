"""Station-to-district lookup and the exact-text join of readings to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def location_lookup(locations: DataFrame) -> DataFrame:
    """One district per station id: the ``city_name`` of the id's highest ``line_no``.

    Ids are compared as exact text (``7`` and ``07`` differ). The lookup has unique ids, so
    joining readings to it never multiplies rows.
    """
    return locations.groupBy("location_id").agg(F.max_by("city_name", "line_no").alias("district"))


def attach_district(raw: DataFrame, locations: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Readings whose station id equals a lookup id exactly, with that station's ``district``.

    No trimming or case folding; unmatched readings are dropped. Repeats stay. The lookup is
    broadcast when the register is small enough, so the feed is joined in place without a
    shuffle and keeps its input splits; a larger register falls back to a shuffle join with
    skew splitting.
    """
    lookup = broadcast_if_small(location_lookup(locations), bound=locations, max_rows=max_broadcast_rows)
    return raw.join(lookup, "location_id", "inner")


def unmatched_readings(raw: DataFrame, locations: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Station ids of the feed that match no register id, with how many readings each loses.

    Counts are taken per id before the anti join, so the hot station's rows are combined in
    the map-side partial aggregate rather than shuffled one by one.
    """
    ids = broadcast_if_small(locations.select("location_id").distinct(), bound=locations, max_rows=max_broadcast_rows)
    counts = raw.groupBy("location_id").agg(F.count(F.lit(1)).alias("readings"))
    return counts.join(ids, "location_id", "left_anti")
