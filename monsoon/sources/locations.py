"""The station register: one line per station version, the last line of an id being current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.schemas import LOCATIONS, LOCATIONS_WITH_LINE
from monsoon.sources.csv_options import CSV_READ


def read_locations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the register with its declared schema, keeping every line and its file position.

    ``fmt="parquet"`` reads a landed copy that already carries ``line_no``. ``fmt="csv"`` reads
    the headed register file; ``line_no`` is then the line's position in the file (the header
    is line 1). Splits of a file are partitions in file order, and a monotonic id holds the
    partition number in its upper bits and the row's place in the partition in its lower 33
    bits; a table of one count per partition turns these into file positions.
    """
    if fmt == "parquet":
        df = spark.read.schema(LOCATIONS_WITH_LINE).parquet(path)
        return df.select(*LOCATIONS_WITH_LINE.fieldNames())
    if fmt != "csv":
        raise ValueError(f"unknown register format {fmt!r}; use 'parquet' or 'csv'")
    rows = spark.read.options(**CSV_READ).schema(LOCATIONS).csv(path)
    ids = rows.withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumns({"_part": F.shiftright("_id", 33), "_local": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))})
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = ids.join(F.broadcast(starts), "_part").withColumn("line_no", F.col("_start") + F.col("_local") + 2)
    return numbered.select(*LOCATIONS_WITH_LINE.fieldNames())
