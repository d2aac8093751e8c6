"""Streaming jobs: restarts neither lose nor repeat rows, and the incremental merge equals the batch one."""

import random
import uuid

from pyspark.sql import functions as F

from monsoon.plans import current, preprocess, reports, tables
from monsoon.session import checkpoint_root
from monsoon.streaming import jobs
from monsoon.streaming.changes import compact
from monsoon.streaming.landing import raw_stream
from tests.helpers import locations_df, raw_df, raw_row, rows_set


def _base(spark):
    return f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"


def _land(raw, landing, batches):
    for b in batches:
        raw.where(F.col("batch_id").isin(b)).coalesce(1).write.mode("append").parquet(landing)


def _batches(raw, groups):
    ids = sorted(r.batch_id for r in raw.select("batch_id").distinct().collect())
    size = max(1, len(ids) // groups)
    return [ids[i : i + size] for i in range(0, len(ids), size)]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_and_report_survive_restarts(spark, odd):
    raw = tables.weather_raw(spark, odd).persist()
    locations = tables.locations(spark, odd)
    base = _base(spark)
    landing = f"{base}/landing"
    groups = _batches(raw, 4)
    for step in (groups[:2], groups[2:3], []):
        _land(raw, landing, step)
        stream = raw_stream(spark, landing, max_files_per_trigger=1)
        _run(jobs.start_ingest(stream, locations, f"{base}/obs", f"{base}/ingest-ckpt"))
        _run(jobs.start_station_month_totals(stream, f"{base}/report", f"{base}/report-ckpt"))
    _land(raw, landing, groups[3:])
    stream = raw_stream(spark, landing, max_files_per_trigger=2)
    _run(jobs.start_ingest(stream, locations, f"{base}/obs", f"{base}/ingest-ckpt"))
    _run(jobs.start_station_month_totals(stream, f"{base}/report", f"{base}/report-ckpt"))

    ingested = spark.read.parquet(f"{base}/obs").select(*jobs.INGEST_COLUMNS)
    batch = preprocess.flatten(raw, locations, keep=["source_file", "line_no", "batch_id"]).select(*jobs.INGEST_COLUMNS)
    assert ingested.count() == batch.count()
    assert ingested.exceptAll(batch).count() == 0
    streamed = jobs.read_district_monthly_stats(spark, f"{base}/report", locations)
    assert rows_set(streamed) == rows_set(reports.district_monthly_stats(preprocess.preprocess_weather(raw, locations)))
    raw.unpersist()


def test_wettest_month_stream_matches_batch(spark, odd):
    raw = tables.weather_raw(spark, odd)
    locations = tables.locations(spark, odd)
    base = _base(spark)
    _land(raw, f"{base}/landing", _batches(raw, 3))
    stream = raw_stream(spark, f"{base}/landing", max_files_per_trigger=1)
    _run(jobs.start_station_month_totals(stream, f"{base}/totals", f"{base}/ckpt"))
    got = jobs.read_wettest_month(spark, f"{base}/totals", locations).collect()
    assert got == reports.max_precipitation_month(preprocess.preprocess_weather(raw, locations)).collect()


def test_merging_files_in_any_order_equals_the_batch_table(spark, odd):
    raw = tables.weather_raw(spark, odd).persist()
    locations = tables.locations(spark, odd)
    groups = _batches(raw, 5)
    random.Random(3).shuffle(groups)
    target = f"{_base(spark)}/current"
    for g in groups + groups[:2]:  # the last two files are applied twice
        jobs.merge_landed(raw.where(F.col("batch_id").isin(g)), target)
    merged = jobs.read_current(spark, target, locations)
    assert rows_set(merged) == rows_set(current.merge_observations_latest(raw, locations))
    raw.unpersist()


def test_streamed_merge_with_a_restart_equals_the_batch_table(spark, odd):
    raw = tables.weather_raw(spark, odd).persist()
    locations = tables.locations(spark, odd)
    base = _base(spark)
    groups = _batches(raw, 4)
    for step in (groups[:2], groups[2:]):
        _land(raw, f"{base}/landing", step)
        stream = raw_stream(spark, f"{base}/landing", max_files_per_trigger=1)
        _run(jobs.start_merge(stream, f"{base}/current", f"{base}/ckpt"))
    assert rows_set(jobs.read_current(spark, f"{base}/current", locations)) == rows_set(current.merge_observations_latest(raw, locations))
    raw.unpersist()


def test_a_batch_that_died_half_way_and_a_rename_leave_the_batch_result(spark):
    before, after = (locations_df(spark, [("1", name), ("2", "B")]) for name in ("A", "New A"))
    raw = raw_df(spark, [
        raw_row(s, f"1/{d}/2020", line_no=d, batch_id=b, precipitation_hours=str(d + b), temperature_2m_mean="20.5")
        for s in "12" for d in (1, 2) for b in (1, 2)
    ])
    target = f"{_base(spark)}/current"
    for batch in (1, 2):
        jobs.merge_landed(raw.where(F.col("batch_id") == batch), target)
    # What a killed run leaves: some of the second batch's files, before the batch runs again.
    jobs.merge_landed(raw.where((F.col("batch_id") == 2) & (F.col("location_id") == "1")), target)
    jobs.merge_landed(raw.where(F.col("batch_id") == 2), target)
    for locations in (before, after):
        assert rows_set(jobs.read_current(spark, target, locations)) == rows_set(current.merge_observations_latest(raw, locations))
    compact(spark, target, f"{target}-2", current.STATION_DAY, current.ARRIVAL_ORDER)
    assert rows_set(jobs.read_current(spark, f"{target}-2", after)) == rows_set(current.merge_observations_latest(raw, after))
