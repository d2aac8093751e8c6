"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A lookup of up to this many rows and this much text is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 128 << 20


def broadcast_if_small(
    small: DataFrame,
    bound: DataFrame | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Hint ``small`` for a broadcast join when its rows and the text in them are few enough.

    ``bound`` is a cheaper frame whose row count bounds ``small`` (the register file bounds
    its lookup; Parquet answers that count from file footers). Text is only added up once the rows
    are few. Above either bound the join stays a shuffle join, where adaptive execution splits
    skewed partitions.
    """
    rows = (bound if bound is not None else small).count()
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in small.schema if isinstance(f.dataType, StringType)]
    if rows > max_rows:
        return small
    if texts and (small.agg(F.sum(sum(texts, F.lit(0)))).first()[0] or 0) > max_bytes:
        return small
    return F.broadcast(small)
