"""Work that must spread over tasks, stay unshuffled or stay unsent, whatever the input holds."""

from pyspark.sql import functions as F

from monsoon.operators.sizing import broadcast_if_small
from monsoon.operators.weeks import assign_week
from monsoon.sources.raw import read_raw_weather


def test_identical_rows_are_numbered_in_several_tasks(spark):
    rows = spark.range(1_000_000).select(F.lit("X").alias("district"), F.lit(2020).alias("year"), F.lit(1).alias("month"), F.lit(30.5).alias("temperature_2m_max"))
    weeks = assign_week(rows, "cyclic")
    parts = [r["count"] for r in weeks.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 1_000_000 and max(parts) < 500_000
    assert weeks.where("week = 1").count() == -(-1_000_000 // 28)


def test_csv_lines_are_not_shuffled(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("\n".join(["h" + ",h" * 20, *(f"{i}" + ",1" * 20 for i in range(50))]) + "\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = read_raw_weather(spark, str(tmp_path), "csv")
        plan = feed._jdf.queryExecution().executedPlan().toString()
        assert [r.line_no for r in feed.orderBy("line_no").collect()] == list(range(2, 52))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_long_names_are_not_broadcast(spark):
    names = spark.createDataFrame([("a", "n" * 500), ("b", None)], "id string, name string")
    hinted = lambda df: "hint" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(broadcast_if_small(names)) and not hinted(broadcast_if_small(names, max_bytes=500))
    assert not hinted(broadcast_if_small(names, max_rows=1))
