"""Edge cases of the column functions, one vector per rule."""

import json

from pyspark.sql import functions as F

from meteovisit.functions.calendar import month_name, season, temp_bucket
from meteovisit.functions.counts import parse_count
from meteovisit.functions.months import parse_month
from meteovisit.functions.payloads import daily_summary_columns, failure_reason, parse_hourly
from meteovisit.functions.years import resolve_year, year_from_filename
from meteovisit.operators.cleaning import share


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_counts(spark):
    cases = {
        "1 234": 1234, "1 234": 1234, "1,234": 1234, "1’234": 1234, "1'234": 1234, "12,5": 125,
        "1.234": 1, "12.9": 12, "-12.9": -12, "1e3": 1000, " 1234 ": 1234, "1234.0": 1234, "": None, "-": None,
        "nan": None, "inf": None, "12d": None, "немає": None, None: None, "3000000000": None,
    }
    assert _one_col(spark, list(cases), parse_count) == list(cases.values())


def test_months(spark):
    cases = {
        "1": 1, "01": 1, " 03 ": 3, " 12 ": 12, "Січень": 1, "СІЧЕНЬ": 1, "грудень": 12, "15.03.2021": 3,
        "05.03.2021": 3, "5/3/2021": 3, "5-3-2021": 3, "14.06.22": 6, "2021-03-01": 3, "2021-03-01 10:00:00": 3,
        "2021-03": 3, "3.2021": 3, "11/2021": 11, "15 March 2021": 3, "March 2021": 3, "mar 2021": 3,
        "November": 11, "sep": 9, "0": None, "13": None, "січня": None, "Разом": None, None: None,
        "31.02.2021": None, "29.02.2020": 2, "2021-13": None, "2021-03-01 25:00:00": None, "3.0": None, "Total": None,
    }
    assert _one_col(spark, list(cases), parse_month) == list(cases.values())


def test_years_from_file_names_and_cells(spark):
    names = {"a/b/v_2019-2020.xlsx": 2019, "a/2016/summary.xlsx": None, "x/звіт 24.csv": None, "x/звіт%2019.csv": 2019,
             "x/visitors_2021.xlsx": 2021, "x/report_12019.csv": 2019}
    assert _one_col(spark, list(names), year_from_filename) == list(names.values())
    df = spark.createDataFrame(
        [("2021", 1999), ("2021.0", 1999), ("2021 р.", 1999), (None, 1999), ("рік", 1999), ("0", 1999), (" 2021", 1999)],
        "t string, f int",
    )
    assert [r[0] for r in df.select(resolve_year(F.col("t"), F.col("f"))).collect()] == [2021, 2021, 2021, 1999, 1999, 0, 202]


def test_buckets_shares_and_seasons(spark):
    assert _one_col(spark, [-0.1, 0.0, 9.9, 10.0, 20.0, None], temp_bucket, "double") == [
        "below_0", "0_10", "0_10", "10_20", "20_plus", "20_plus"]
    df = spark.createDataFrame([(1, 4), (5, 4), (1, 0), (1, -2), (None, 4), (1, None)], "part int, total int")
    assert [r[0] for r in df.select(share("part", "total")).collect()] == [0.25, 1.25, None, None, None, None]
    assert _one_col(spark, list(range(1, 13)), season, "int") == [
        "winter", "winter", "spring", "spring", "spring", "summer", "summer", "summer", "autumn", "autumn", "autumn", "winter"]
    assert _one_col(spark, [1, 12], month_name, "int") == ["January", "December"]


def test_payload_reduction(spark):
    # made-up archive responses covering gaps, missing keys and a second day of hours
    day = "2024-01-01"
    bodies = [
        {"hourly": {"time": [f"{day}T00:00", f"{day}T01:00", f"{day}T02:00", "2024-01-02T00:00"],
                    "temperature_2m": [1, None, 3, 100], "relative_humidity_2m": [50, 60, None, 0],
                    "wind_speed_10m": [1, 2, 3, 4], "precipitation": [0.5, None, 1.0, 9]}},
        {"hourly": {"time": [f"{day}T00:00"], "temperature_2m": [None], "precipitation": [None]}},
        {"hourly": {"time": [], "temperature_2m": [1, 2, 6], "precipitation": []}},
        {"latitude": 1.0},
    ]
    df = spark.createDataFrame([(json.dumps(b),) for b in bodies], "body string")
    h = parse_hourly(F.col("body"))
    rows = df.select(*daily_summary_columns(h, F.lit(day))).collect()
    assert tuple(rows[0]) == (2.0, 1.0, 3.0, 55.0, 2.0, 1.5)
    assert tuple(rows[1]) == (None, None, None, None, None, 0.0)
    assert tuple(rows[2]) == (3.0, 1.0, 6.0, None, None, None)
    assert tuple(rows[3]) == (None, None, None, None, None, None)


def test_failure_reasons(spark):
    # made-up bodies: an error reply, truncated JSON, a JSON array and a usable object
    df = spark.createDataFrame(
        [(500, "{}"), (200, None), (200, '{"hourly": {"time": ['), (200, "[1, 2]"), (200, '{"error": true, "reason": "x"}'),
         (200, '{"hourly": {}}')],
        "s int, b string",
    )
    got = [r[0] for r in df.select(failure_reason(F.col("s"), F.col("b"))).collect()]
    assert got == ["http_error", "no_body", "bad_json", "bad_json", "error_body", None]


def test_two_day_span_reduces_the_whole_response(spark):
    # made-up response holding one hour of the requested day and one of the next
    body = json.dumps({"hourly": {"time": ["2024-01-01T00:00", "2024-01-02T00:00", "2024-01-03T00:00"],
                                  "temperature_2m": [1.0, 3.0, 50.0], "precipitation": [1.0, 2.0, 4.0]}})
    df = spark.createDataFrame([(body,)], "body string")
    h = parse_hourly(F.col("body"))
    one = df.select(*daily_summary_columns(h, F.lit("2024-01-01"))).first()
    two = df.select(*daily_summary_columns(h, F.lit("2024-01-01"), span_days=2)).first()
    assert (one["avg_temp_c"], one["precipitation_mm"]) == (1.0, 1.0)
    assert (two["avg_temp_c"], two["precipitation_mm"]) == (2.0, 3.0)


def test_conform_types_and_staging_frames(spark):
    import datetime as dt

    from meteovisit.operators.cleaning import clean_tourism_monthly, clean_weather_daily, conform_types
    from meteovisit.operators.reports import union_reports
    from meteovisit.operators.rollups import stg_tourism, stg_weather
    from meteovisit.schemas import TOURISM_MONTHLY, WEATHER_DAILY

    raw = spark.createDataFrame([("2021-03-01", "A", "12", "5", None, "2021-04-01 10:00:00")],
                                "period_month string, region string, tourists_total string, female_count string, "
                                "male_count string, loaded_at string")
    typed = conform_types(raw, TOURISM_MONTHLY)
    assert typed.schema == spark.createDataFrame([], TOURISM_MONTHLY).schema
    row = typed.first()
    assert (row["period_month"], row["tourists_total"], row["female_count"]) == (dt.date(2021, 3, 1), 12, 5)
    assert stg_tourism(clean_tourism_monthly(typed)).columns == ["month_start", "region", "tourists_total", "year", "month"]
    weather = spark.createDataFrame([], WEATHER_DAILY)
    assert stg_weather(clean_weather_daily(weather)).columns == [
        "region", "dt", "avg_temp_c", "min_temp_c", "max_temp_c", "humidity_avg", "wind_speed_avg_ms",
        "precipitation_mm", "month_start", "temp_bucket"]
    a = spark.createDataFrame([("f.csv", 0, 0, ["x"])], "file_path string, sheet_idx int, row_idx long, cells array<string>")
    assert union_reports(a, a).count() == 2
