"""Latest version per key: corrections and re-sends replace earlier deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the row that is largest by ``order``.

    ``max_by`` over a struct is an aggregate with a map-side partial step, so a station-day
    delivered hundreds of times is reduced inside each task before the shuffle. Rows equal
    in ``order`` must be exact copies (the landing columns guarantee it). The result does not
    depend on the order in which rows or files are seen.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])
