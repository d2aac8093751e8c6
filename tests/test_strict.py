"""Strict loading and the run of all reports, on made-up deliveries."""

import pytest

from monsoon.plans import preprocess, reports, runs, strict
from monsoon.plans.quality import RejectedLinesError
from tests.helpers import locations_df, raw_df, raw_row


def test_files_are_loaded_whole_or_not_at_all(spark, tmp_path):
    locations = locations_df(spark, [("1", "A")])
    good, bad, other = "good.csv", "bad.csv", "other.csv"
    rows = [raw_row("1", "1/1/2020", line_no=n, source_file=good) for n in (2, 3, 3)]
    rows += [raw_row("1", "1/2/2020", line_no=2, source_file=bad), raw_row("1", "nonsense", line_no=3, source_file=bad)]
    rows += [raw_row("unknown", "nonsense", source_file=other)]
    table = str(tmp_path / "table")
    for _ in range(2):  # a repeated load changes nothing
        got = {tuple(r) for r in strict.load_files(raw_df(spark, rows), locations, table).select("source_file", "lines", "bad_lines", "first_bad_line", "accepted", "loaded").collect()}
        assert got == {(good, 2, 0, None, True, 2), (bad, 2, 1, 3, False, 0), (other, 1, 0, None, True, 0)}
        assert [r.source_file for r in spark.read.parquet(table).collect()] == [good] * 2
    with pytest.raises(RejectedLinesError, match="bad.csv"):
        strict.load_files_or_fail(raw_df(spark, rows), locations, table)


def test_written_reports_hold_the_figures_of_each_report(spark, tmp_path):
    locations = locations_df(spark, [("1", 'A, "x" ')])
    rows = [raw_row("1", f"7/{d}/2020", line_no=d, precipitation_hours="2.5", temperature_2m_max="31.5", temperature_2m_mean="", shortwave_radiation_sum="15.1") for d in (1, 8, 9)]
    obs = preprocess.preprocess_weather(raw_df(spark, rows), locations)
    output = str(tmp_path / "out")
    runs.write_all_reports(obs, output)
    got = {tuple(r) for r in runs.report_figures(spark, output).collect()}
    assert got == {
        ("district_monthly_stats", 'A, "x" ', 2020, 7, None, "total_precipitation", 7.5),
        ("district_monthly_stats", 'A, "x" ', 2020, 7, None, "mean_temperature", None),
        ("max_precipitation_month", None, 2020, 7, None, "total_precipitation", 7.5),
        ("radiation_percentage_monthly", None, None, 7, None, reports.radiation_column(15.0), 100.0),
        ("weekly_max_temp_hottest_months", None, 2020, 7, 1, "weekly_max_temperature", 31.5),
        ("weekly_max_temp_hottest_months", None, 2020, 7, 2, "weekly_max_temperature", 31.5),
    }
    with pytest.raises(FileExistsError):
        runs.write_all_reports(obs, output)
