"""Physical plans: broadcast lookups, partial aggregation, pruned scans, no Python in the hot path."""

from monsoon.plans import catalog


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="simple")
    return capsys.readouterr().out


def test_flattening_is_one_map_stage_with_a_broadcast_lookup(spark, sf001, capsys):
    plan = _plan(catalog.preprocess_weather(spark, sf001), capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan
    raw_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "precipitation_hours" in line][0]
    assert "sunrise" not in raw_scan and "weather_code" not in raw_scan


def test_report_aggregates_partially_before_the_shuffle(spark, sf001, capsys):
    plan = _plan(catalog.district_monthly_stats(spark, sf001), capsys)
    assert "partial_sum" in plan
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning")
    assert "EvalPython" not in plan


def test_latest_reading_is_combined_map_side(spark, sf001, capsys):
    plan = _plan(catalog.merge_observations_latest(spark, sf001), capsys)
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_station_windows_are_partitioned_by_station(spark, sf001, capsys):
    plan = _plan(catalog.rolling_7day_max_temperature(spark, sf001), capsys)
    assert "Window" in plan and "SinglePartition" not in plan


def test_hottest_months_are_a_top_k_and_a_broadcast_semi_join(spark, sf001, capsys):
    plan = _plan(catalog.weekly_max_temp_hottest_months(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "LeftSemi, BuildRight" in plan and "BroadcastHashJoin" in plan


def test_no_query_uses_a_python_udf(spark, sf001, capsys):
    for name in ["preprocess_weather", "validate_raw_weather", "monthly_temperature_percentiles", "wind_direction_rose", "raw_field_profile"]:
        assert "EvalPython" not in _plan(getattr(catalog, name)(spark, sf001), capsys), name


def test_register_above_the_broadcast_bound_joins_by_shuffle(spark, sf001, capsys):
    from monsoon.operators.lookup import attach_district
    from monsoon.plans import tables
    from tests.helpers import rows_set

    raw, locations = tables.weather_raw(spark, sf001), tables.locations(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = attach_district(raw, locations, max_broadcast_rows=0)
        plan = _plan(shuffled, capsys)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert rows_set(shuffled.select("source_file", "line_no", "district")) == rows_set(
            attach_district(raw, locations).select("source_file", "line_no", "district")
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_station_join_keeps_the_feeds_splits(spark, sf001):
    from monsoon.operators.lookup import attach_district
    from monsoon.plans import tables

    raw = tables.weather_raw(spark, sf001).repartition(3)
    joined = attach_district(raw, tables.locations(spark, sf001))
    assert joined.rdd.getNumPartitions() == 3
