"""Hand-worked seven-line input with known results, plus one test per edge-case rule."""

import pytest
from pyspark.sql import functions as F

from monsoon.functions.rounding import mean_2dp
from monsoon.functions.totals import total
from monsoon.operators.weeks import cyclic_weekly_max
from monsoon.plans import heat, preprocess, quality, reports
from monsoon.sources.sinks import district_sentences, wettest_line
from tests.helpers import locations_df, raw_df, raw_row

# (location_id, date, precipitation_hours, temperature_2m_mean, temperature_2m_max, shortwave_radiation)
LINES = [
    ("0", "12/31/2014", "20", "25.0", "30.0", "15.0"),
    ("0", "1/1/2015", "1", "25.1", "31.0", "15.1"),
    ("0", "01/08/2015", "2", "25.2", "33.0", ""),
    ("1", "2/1/2015", "24", "26.0", "35.0", "20.0"),
    ("1", "10/29/2015", "24", "27.0", "34.0", "10.0"),
    ("2", "3/15/2016", "0", "28.0", "29.0", ""),
    ("9", "garbage", "24", "40.0", "45.0", "30.0"),
]


@pytest.fixture(scope="module")
def fixture(spark):
    locations = locations_df(spark, [("0", "Alpha"), ("1", "Old Name"), ("1", "Beta Town"), ("2", "Gamma[1]")])
    rows = [
        raw_row(loc, date, line_no=i + 2, precipitation_hours=p, temperature_2m_mean=t, temperature_2m_max=tx, shortwave_radiation_sum=r)
        for i, (loc, date, p, t, tx, r) in enumerate(LINES)
    ]
    raw = raw_df(spark, rows)
    return raw, locations, preprocess.preprocess_weather(raw, locations)


def test_flattening_keeps_matched_lines_and_last_register_name(fixture):
    _, _, obs = fixture
    rows = obs.collect()
    assert len(rows) == 6
    assert {r.district for r in rows} == {"Alpha", "Beta Town", "Gamma[1]"}
    padded = [r for r in rows if r.day == 8][0]
    assert (padded.year, padded.month, padded.day) == (2015, 1, 8)
    assert [r for r in rows if r.month == 3][0].shortwave_radiation is None


def test_district_monthly_stats(fixture):
    _, _, obs = fixture
    got = [tuple(r) for r in reports.district_monthly_stats(obs).collect()]
    assert got == [
        ("Alpha", 2015, 1, 3.0, 25.15),
        ("Beta Town", 2015, 2, 24.0, 26.0),
        ("Beta Town", 2015, 10, 24.0, 27.0),
        ("Gamma[1]", 2016, 3, 0.0, 28.0),
    ]


def test_text_order_puts_october_before_february(fixture):
    _, _, obs = fixture
    got = reports.district_monthly_stats_text_order(reports.district_monthly_stats(obs)).orderBy("position").collect()
    assert [(r.position, r.district, r.month) for r in got] == [
        (1, "Alpha", 1), (2, "Beta Town", 10), (3, "Beta Town", 2), (4, "Gamma[1]", 3)
    ]


def test_first_sentence(fixture):
    _, _, obs = fixture
    first = district_sentences(reports.district_monthly_stats(obs)).orderBy("district", "year", "month").first()
    assert first.sentence == (
        "Alpha had a total precipitation of 3.00 hours with a mean temperature of 25.15 for the 1st month in 2015"
    )


def test_wettest_month_tie_goes_to_text_order(fixture):
    _, _, obs = fixture
    best = reports.max_precipitation_month(obs).collect()
    assert [tuple(r) for r in best] == [(2015, 10, 24.0)]
    line = wettest_line(reports.max_precipitation_month(obs)).first().line
    assert line == "10th month in 2015 had the highest total precipitation\t24.0"


def test_radiation_percentages(fixture):
    _, _, obs = fixture
    got = {r.month: r.percentage_above_15_MJ for r in reports.radiation_percentage_monthly(obs).collect()}
    assert got == {1: 50.0, 2: 100.0, 3: None, 10: 0.0, 12: 0.0}


def test_weekly_max_calendar(fixture):
    _, _, obs = fixture
    got = [tuple(r) for r in heat.weekly_max_temp_hottest_months(obs).collect()]
    assert got == [(2015, 1, 1, 31.0), (2015, 1, 2, 33.0), (2015, 2, 1, 35.0), (2015, 10, 5, 34.0)]


def test_weekly_max_cyclic(fixture):
    _, _, obs = fixture
    got = [tuple(r) for r in heat.weekly_max_temp_hottest_months(obs, week="cyclic").collect()]
    assert got == [(2015, 1, 1, 31.0), (2015, 1, 2, 33.0), (2015, 2, 2, 35.0), (2015, 10, 2, 34.0)]


def test_recent_extract_skips_older_rows_without_stopping(fixture):
    raw, locations, _ = fixture
    recent = preprocess.preprocess_recent(raw, locations)
    assert recent.count() == 5
    assert recent.columns == ["district", "year", "month", "precipitation_hours", "temperature_mean"]


def test_cyclic_bucket_sizes_for_29_rows(spark):
    rows = [("A", 2020, 5, 1, float(v)) for v in range(29)]
    df = spark.createDataFrame(rows, "district string, year int, month int, day int, temperature_2m_max double")
    got = {r.week: r.weekly_max_temperature for r in cyclic_weekly_max(df, ["district", "year", "month"], ["day", "temperature_2m_max"], "temperature_2m_max").collect()}
    # ranks 0 and 28 are week 1; 1-7 week 2; 8-14 week 3; 15-21 week 4; 22-27 week 5
    assert got == {1: 28.0, 2: 7.0, 3: 14.0, 4: 21.0, 5: 27.0}


def test_cyclic_buckets_with_heavy_ties(spark):
    # 100 identical rows, then one larger: ranks 0-99 cover every bucket; rank 100 (100 % 28 = 16) is bucket 4.
    rows = [("A", 2020, 5, 1, 30.0)] * 100 + [("A", 2020, 5, 1, 31.0)]
    df = spark.createDataFrame(rows, "district string, year int, month int, day int, temperature_2m_max double")
    got = {r.week: r.weekly_max_temperature for r in cyclic_weekly_max(df, ["district", "year", "month"], ["day", "temperature_2m_max"], "temperature_2m_max").collect()}
    assert got == {1: 30.0, 2: 30.0, 3: 30.0, 4: 31.0, 5: 30.0}


def test_calendar_weeks_need_a_day(spark):
    obs = spark.createDataFrame([("A", 2020, 5, 30.0)], "district string, year int, month int, temperature_2m_max double")
    with pytest.raises(ValueError, match="cyclic"):
        heat.weekly_max_temp_hottest_months(obs, week="calendar")


def test_no_positive_total_gives_no_wettest_month(spark):
    schema = "district string, year int, month int, precipitation_hours double"
    assert reports.max_precipitation_month(spark.createDataFrame([], schema)).count() == 0
    zeros = spark.createDataFrame([("A", 2020, 1, 0.0), ("B", 2020, 2, None)], schema)
    assert reports.max_precipitation_month(zeros).count() == 0


def test_equal_mean_maxima_pick_the_earliest_three(spark):
    rows = [("A", 2020, m, 30.0) for m in (4, 1, 3, 2)]
    obs = spark.createDataFrame(rows, "district string, year int, month int, temperature_2m_max double")
    got = [(r.rank, r.month) for r in heat.hottest_months(obs).collect()]
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_equal_means_of_different_numbers_of_readings_are_ties(spark):
    # As doubles, the mean of three readings of 20.4 comes out above 20.4.
    rows = [("A", 2021, 1, 1, 20.4)] * 3 + [("A", 2020, 5, 1, 20.4)]
    obs = spark.createDataFrame(rows, "district string, year int, month int, day int, temperature_2m_max double")
    assert [r.year for r in heat.hottest_months(obs).collect()] == [2020, 2021]
    assert [r.year for r in heat.hottest_months_per_district(obs).collect()] == [2020, 2021]
    for week in ("calendar", "cyclic"):
        assert [r.year for r in heat.weekly_max_temp_hottest_months(obs, k=1, week=week).collect()] == [2020]


@pytest.mark.parametrize(
    "values, expected",
    [([25.0, 25.0, 25.0, 25.1], 25.03), ([25.125], 25.13), ([-0.125], -0.13), ([0.005], 0.01), ([1.0, 2.0], 1.5)],
)
def test_half_away_from_zero_means(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert df.agg(mean_2dp(total("x"), F.count("x"))).first()[0] == expected


def test_bad_measures_are_null_and_strict_mode_fails(spark, tmp_path):
    locations = locations_df(spark, [("5", "Epsilon")])
    raw = raw_df(spark, [
        raw_row("5", "3/3/2020", line_no=2, precipitation_hours="", temperature_2m_mean="n/a"),
        raw_row("5", "3/4/2020", line_no=3, precipitation_hours=" 4.0 ", temperature_2m_mean="NaN"),
    ])
    obs = preprocess.preprocess_weather(raw, locations).orderBy("day").collect()
    assert [(r.precipitation_hours, r.temperature_2m_mean) for r in obs] == [(None, None), (4.0, None)]
    rejected = quality.validate_raw_weather(raw, locations)
    assert {(r.line_no, r.reason) for r in rejected.collect()} == {(2, "bad_measure"), (3, "bad_measure")}
    with pytest.raises(quality.RejectedLinesError):
        quality.write_quarantine(rejected, str(tmp_path / "quarantine"), strict=True)
    assert quality.write_quarantine(rejected, str(tmp_path / "quarantine2")) == 2


def test_impossible_date_keeps_year_and_month(spark):
    locations = locations_df(spark, [("5", "Epsilon")])
    obs = preprocess.preprocess_weather(raw_df(spark, [raw_row("5", "2/30/2016")]), locations).first()
    assert (obs.year, obs.month, obs.day) == (2016, 2, 30)


def test_station_ids_match_as_exact_text(spark):
    locations = locations_df(spark, [("1", "One"), ("12", "Twelve")])
    raw = raw_df(spark, [raw_row("01", "1/1/2020"), raw_row("12 ", "1/1/2020"), raw_row("1", "1/1/2020")])
    assert [r.district for r in preprocess.preprocess_weather(raw, locations).collect()] == ["One"]


def test_header_lines_are_dropped_and_real_districts_kept(spark):
    from monsoon.sources.observations import drop_header_rows, type_observations

    header = ("district", "year", "month", "precipitation_hours", "temperature_2m_mean", "temperature_2m_max",
              "evapotranspiration", "shortwave_radiation", "sunshine_duration", "wind_speed_max")
    rows = [header, ("district 9", "2020", " 7", "1.0", "", "", "", "", "", ""), header,
            ("District", "2020", "Jul", "NaN", "", "", "", "", "", "")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in header))
    typed = type_observations(drop_header_rows(df)).collect()
    assert [(r.district, r.month, r.precipitation_hours) for r in typed] == [("district 9", 7, 1.0), ("District", None, None)]


def test_row_level_weeks_match_bucket_maxima(spark):
    from monsoon.operators.weeks import assign_week

    rows = [("A", 2020, 5, d, float(d % 5)) for d in range(1, 30)] + [("B", 2020, 5, 1, 1.0)] * 30
    df = spark.createDataFrame(rows, "district string, year int, month int, day int, temperature_2m_max double")
    weeks = assign_week(df, "cyclic")
    assert weeks.count() == len(rows)
    by_row = {r.week: r.m for r in weeks.groupBy("week").agg(F.max("temperature_2m_max").alias("m")).collect()}
    direct = {r.week: r.weekly_max_temperature for r in cyclic_weekly_max(df, ["district", "year", "month"], ["day", "temperature_2m_max"], "temperature_2m_max").collect()}
    assert by_row == direct
    sizes = sorted(r["count"] for r in weeks.groupBy("week").count().collect())
    assert sum(sizes) == 59
    calendar = assign_week(df, "calendar").where(F.col("day") == 29).first()
    assert calendar.week == 5


def test_text_key_order(spark):
    df = spark.createDataFrame([("A", 2015, 2), ("A", 2015, 10), ("A+", 2015, 1)], "district string, year int, month int")
    got = [(r.district, r.month) for r in reports.order_by_text_key(df, ["district", "year", "month"]).collect()]
    assert got == [("A+", 1), ("A", 10), ("A", 2)]
