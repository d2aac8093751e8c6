"""Sources and sinks round-trip through fresh folders; report writers refuse existing output."""

import pytest
from pyspark.sql import functions as F

from monsoon.plans import catalog, preprocess, quality, reports
from monsoon.schemas import OBSERVATION_COLUMNS, RAW_FIELDS
from monsoon.sources import sinks
from monsoon.sources.locations import read_locations
from monsoon.sources.observations import read_observations, read_observations_csv, read_observations_inferred
from monsoon.sources.raw import read_raw_weather, short_raw_lines
from monsoon.streaming.landing import raw_stream
from tests.helpers import locations_df, raw_df, raw_row


def test_register_csv_keeps_text_ids_names_and_line_positions(spark, tmp_path):
    path = tmp_path / "locations.csv"
    path.write_text(
        "location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation,city_name\n"
        "07,6.9,79.8,4,19800,Asia/Colombo,+0530,Alpha \n"
        '7,7.1,80.1,,19800,Asia/Colombo,+0530,"Beta, North"\n'
        "07,6.9,79.9,5,19800,Asia/Colombo,+0530,Gamma[1]",
        encoding="utf-8",
    )
    rows = read_locations(spark, str(path), fmt="csv").orderBy("line_no").collect()
    assert [(r.location_id, r.city_name, r.line_no, r.elevation) for r in rows] == [
        ("07", "Alpha ", 2, 4), ("7", "Beta, North", 3, None), ("07", "Gamma[1]", 4, 5)
    ]


def test_raw_csv_is_read_by_position_and_short_lines_are_reported(spark, tmp_path):
    header = ",".join(f"h{i}" for i in range(21))
    full = ",".join(["3", "1/2/2020"] + [str(i) for i in range(2, 21)])
    short = ",".join(["3", "1/3/2020"] + [str(i) for i in range(2, 15)])
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "part.csv").write_text(f"{header}\n{full}\n{short}\n", encoding="utf-8")
    raw = read_raw_weather(spark, str(tmp_path / "raw"), fmt="csv")
    rows = raw.orderBy("date").collect()
    assert rows[0].precipitation_hours == "13" and rows[0].temperature_2m_max == "3"
    assert rows[1].wind_gusts_10m_max is None
    assert raw.columns[:21] == RAW_FIELDS
    assert short_raw_lines(raw).count() == 1


def test_observation_export_folder_with_repeated_headers(spark, tmp_path):
    header = ",".join(OBSERVATION_COLUMNS)
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "part-00000.csv").write_text(
        f"{header}\nAlpha,2020, 7,1.5,25.0,30.0,3.0,15.0,100.0,10.0\n{header}\ndistrict 7 north,2020,13,NaN,,,,,,\n",
        encoding="utf-8",
    )
    rows = read_observations(spark, str(tmp_path / "export")).collect()
    assert [(r.district, r.month, r.precipitation_hours) for r in rows] == [("Alpha", 7, 1.5), ("district 7 north", 13, None)]
    inferred = read_observations_inferred(spark, str(tmp_path / "export"))
    assert inferred.columns == OBSERVATION_COLUMNS


def test_observations_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up names with commas, quotes, blanks and non-Latin letters.
    locations = locations_df(spark, [("1", 'Alpha, "North"'), ("2", " கல்முனை "), ("3", "Gamma")])
    raw = raw_df(spark, [
        raw_row("1", "1/1/2020", line_no=2, precipitation_hours="2.50", temperature_2m_mean=""),
        raw_row("2", "1/2/2020", line_no=3, precipitation_hours="0.0", temperature_2m_mean="25.1"),
        raw_row("2", "1/2/2020", line_no=3, precipitation_hours="0.0", temperature_2m_mean="25.1"),
        raw_row("3", "2/30/2020", line_no=4, precipitation_hours="n/a"),
    ])
    obs = preprocess.observations_export(preprocess.preprocess_weather(raw, locations))
    out = str(tmp_path / "obs")
    sinks.write_observations(obs, out)
    sinks.write_observations(obs, out)  # replaces earlier output
    back = read_observations_csv(spark, out)
    assert back.exceptAll(obs).count() == 0 and obs.exceptAll(back).count() == 0


def test_report_writers_refuse_existing_output_and_extracts_replace(spark, tmp_path):
    stats = spark.createDataFrame(
        [("Alpha", 2015, 1, 3.0, 25.15), ("Beta", 2015, 10, 24.0, None)],
        "district string, year int, month int, total_precipitation double, mean_temperature double",
    )
    out = str(tmp_path / "report")
    sinks.write_district_reports(stats, out)
    table = spark.read.option("header", True).csv(f"{out}/raw").orderBy("district").collect()
    assert [(r.total_precipitation, r.mean_temperature) for r in table] == [("3.00", "25.15"), ("24.00", None)]
    lines = [r.value for r in spark.read.text(f"{out}/sentences").collect()]
    assert lines == ["Alpha had a total precipitation of 3.00 hours with a mean temperature of 25.15 for the 1st month in 2015"]
    with pytest.raises(FileExistsError):
        sinks.write_district_reports(stats, out)

    wettest = spark.createDataFrame([(2018, 10, 11007.0)], "year int, month int, total_precipitation double")
    sinks.write_key_value_text(wettest, str(tmp_path / "wettest"))
    assert spark.read.text(str(tmp_path / "wettest")).first().value == "10th month in 2018 had the highest total precipitation\t11007.0"
    with pytest.raises(Exception):
        sinks.write_key_value_text(wettest, str(tmp_path / "wettest"))

    sinks.write_result_csv(stats, str(tmp_path / "result"))
    sinks.write_result_csv(stats.limit(1), str(tmp_path / "result"))
    assert spark.read.option("header", True).csv(str(tmp_path / "result")).count() == 1


def test_large_totals_print_in_scientific_form(spark):
    wettest = spark.createDataFrame([(2018, 1, 12345678.0)], "year int, month int, total_precipitation double")
    assert sinks.wettest_line(wettest).first().line.endswith("\t1.2345678E7")


def test_catalog_round_trip_on_landed_tables(spark, odd):
    back = catalog.read_observations_csv_roundtrip(spark, odd)
    obs = preprocess.observations_export(catalog.preprocess_weather(spark, odd))
    assert back.count() == obs.count()
    assert back.exceptAll(obs).count() == 0


def test_sentences_skip_rows_with_a_missing_value(spark):
    stats = spark.createDataFrame([("A", 2020, 2, None, 25.0)], "district string, year int, month int, total_precipitation double, mean_temperature double")
    assert sinks.district_sentences(stats).count() == 0
    assert reports.district_monthly_stats(spark.createDataFrame([], "district string, year int, month int, precipitation_hours double, temperature_2m_mean double")).count() == 0


def test_register_line_numbers_survive_file_splits(spark, tmp_path):
    header = "location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation,city_name"
    lines = [f"{i},7.0,80.0,{i % 900},19800,Asia/Colombo,+0530,Station {i}" for i in range(5000)]
    path = tmp_path / "big_register.csv"
    path.write_text(header + "\n" + "\n".join(lines), encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_locations(spark, str(path), fmt="csv")
        rows = df.select("location_id", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 5000
    assert all(r.line_no == int(r.location_id) + 2 for r in rows)


def test_command_line_runs_from_files_to_report_folders(spark, tmp_path):
    from monsoon.plans import runs

    header = ",".join(f"h{i}" for i in range(21))
    (tmp_path / "raw").mkdir()
    lines = [",".join(["1", f"10/{d}/2018", "3", "30.0", "24.0", "27.5"] + ["0"] * 7 + ["10.0", "12.0", "20.0", "90.0", "16.0", "4.0", "x", "y"]) for d in range(1, 4)]
    (tmp_path / "raw" / "a.csv").write_text(header + "\n" + "\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "stations.csv").write_text(
        "location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation,city_name\n1,7,80,5,19800,Asia/Colombo,+0530,Alpha",
        encoding="utf-8",
    )
    obs_dir, report_dir = str(tmp_path / "obs"), str(tmp_path / "report")
    runs.run_preprocess(spark, str(tmp_path / "raw"), str(tmp_path / "stations.csv"), obs_dir)
    runs.run_district_report(spark, str(tmp_path / "raw"), str(tmp_path / "stations.csv"), report_dir)
    runs.run_wettest_month(spark, obs_dir, str(tmp_path / "wettest"))
    runs.run_radiation_percentage(spark, obs_dir, str(tmp_path / "radiation"))
    runs.run_weekly_max(spark, obs_dir, str(tmp_path / "weekly"))
    assert read_observations_csv(spark, obs_dir).count() == 3
    assert spark.read.text(f"{report_dir}/sentences").first().value == (
        "Alpha had a total precipitation of 30.00 hours with a mean temperature of 27.50 for the 10th month in 2018"
    )
    assert spark.read.text(str(tmp_path / "wettest")).first().value == "10th month in 2018 had the highest total precipitation\t30.0"
    assert spark.read.option("header", True).csv(str(tmp_path / "radiation")).first().percentage_above_15_MJ == "100.0"
    # three rows rank 0, 1, 2: buckets 1, 2, 2
    assert spark.read.option("header", True).csv(str(tmp_path / "weekly")).count() == 2
    with pytest.raises(FileExistsError):
        runs.run_district_report(spark, str(tmp_path / "raw"), str(tmp_path / "stations.csv"), report_dir)


def test_command_line_entry_parses_paths(spark, tmp_path):
    from monsoon.__main__ import main

    header = ",".join(f"h{i}" for i in range(21))
    (tmp_path / "raw").mkdir()
    line = ",".join(["1", "3/4/2019", "3", "31.0", "24.0", "27.0"] + ["0"] * 7 + ["5.0", "12.0", "20.0", "90.0", "18.0", "4.0", "x", "y"])
    (tmp_path / "raw" / "a.csv").write_text(f"{header}\n{line}\n", encoding="utf-8")
    (tmp_path / "stations.csv").write_text(
        "location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation,city_name\n1,7,80,5,19800,Asia/Colombo,+0530,Alpha",
        encoding="utf-8",
    )
    main(["preprocess", str(tmp_path / "raw"), str(tmp_path / "stations.csv"), str(tmp_path / "obs")])
    main(["wettest-month", str(tmp_path / "obs"), str(tmp_path / "wettest")])
    assert spark.read.text(str(tmp_path / "wettest")).first().value == "3rd month in 2019 had the highest total precipitation\t5.0"


def test_raw_csv_keeps_empty_fields_apart_and_numbers_lines(spark, tmp_path):
    header = ",".join(f"h{i}" for i in range(21))
    empty = ",".join(["3", "1/2/2020", "", '"a ""b"", c"', " x\\ "] + ["1"] * 16)
    (tmp_path / "a.csv").write_text("\n".join([header, empty, "3,1/3/2020,,", header, "", *["4,1/4/2020,1"] * 3000]) + "\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text(f"{header}\n3,bad\n3,bad\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        raw = read_raw_weather(spark, str(tmp_path), fmt="csv")
        assert raw.rdd.getNumPartitions() > 1
        rows = {(r.source_file[-5:], r.line_no): r for r in raw.collect()}
        rejected = quality.line_problems(raw.where("location_id = '3'")).where("reason = 'short_line'").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(rows) == [("a.csv", n) for n in range(2, 3006)] + [("b.csv", 2), ("b.csv", 3)]
    first, second, third, blank = (rows["a.csv", n] for n in range(2, 6))
    assert first[2:5] == ("", 'a "b", c', " x\\ ") and None not in first[:21]
    assert second[2:5] == ("", "", None) and third[0] == "h0" and set(blank[:21]) == {None}
    assert sorted((r.source_file[-5:], r.line_no) for r in rejected) == [("a.csv", 3), ("b.csv", 2), ("b.csv", 3)]


def test_streamed_csv_keeps_empty_fields_apart(spark, tmp_path):
    header = ",".join(f"h{i}" for i in range(21))
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"{header}\n3,1/2/2020,{',' * 18}\n3,,1\n", encoding="utf-8")
    stream = raw_stream(spark, str(tmp_path / "in"), fmt="csv")
    query = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "c")).format("parquet").start(str(tmp_path / "out"))
    query.awaitTermination()
    full, short = spark.read.parquet(str(tmp_path / "out")).orderBy(F.col("date").desc()).collect()
    assert full[:21] == ("3", "1/2/2020", *[""] * 19) and short[:21] == ("3", "", "1", *[None] * 18)
