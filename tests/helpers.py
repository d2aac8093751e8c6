"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime
import math

from monsoon.schemas import LOCATIONS_WITH_LINE, RAW_FIELDS, RAW_LANDED

ARRIVED = datetime.datetime(2024, 1, 1, 0, 0, 0)


def locations_df(spark, rows):
    """rows: (location_id, city_name[, latitude, longitude]) in file order; line_no from position."""
    data = []
    for i, r in enumerate(rows):
        lat = r[2] if len(r) > 2 else 7.0
        lon = r[3] if len(r) > 3 else 80.0
        data.append((r[0], lat, lon, 10, 19800, "Asia/Colombo", "+0530", r[1], i + 2))
    return spark.createDataFrame(data, LOCATIONS_WITH_LINE)


def raw_row(location_id, date, *, line_no=2, source_file="landing/daily/f.csv", batch_id=1, arrived_at=ARRIVED, **fields):
    """A raw line: positions default to '-999' (so an off-by-one shows), named fields override."""
    values = {name: "-999" for name in RAW_FIELDS}
    values.update(location_id=location_id, date=date)
    for k, v in fields.items():
        values[k] = v
    return tuple(values[n] for n in RAW_FIELDS) + (source_file, line_no, batch_id, arrived_at)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_LANDED)


def rows_set(df, digits=9):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, digits)
        return v

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
