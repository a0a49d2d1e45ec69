"""Weather-response jobs against a brute-force statement of the same rules, on sf0.01 and the odd tables."""

import datetime as dt

import pytest

from meteovisit.plans import weather
from tests import brute_payloads as B
from tests.support import assert_same_rows


@pytest.fixture(scope="module", params=["mid", "odd"])
def src(request, sf_mid, odd_dir):
    return sf_mid if request.param == "mid" else odd_dir


def _distinct(src):
    return {r["payload_id"]: r for r in B.rows(src)}


def test_validate_weather_payloads(spark, src):
    expected = [
        (r["payload_id"], r["location_id"], r["start_date"], r["fetched_at"], r["http_status"], B.reason(r))
        for r in _distinct(src).values()
        if B.reason(r) is not None
    ]
    assert_same_rows(weather.validate_weather_payloads(spark, src).collect(), expected)


def test_parse_hourly_payloads(spark, src):
    expected = []
    for r in _distinct(src).values():
        if B.reason(r) is None:
            h = B.hourly(r)
            expected.append((r["payload_id"], r["location_id"], r["start_date"], r["fetched_at"], h["time"], *[h[v] for v in B.VARS]))
    assert_same_rows(weather.parse_hourly_payloads(spark, src).collect(), expected)


def test_summarise_daily_weather(spark, src):
    expected = [(k[0], k[1], *B.summary(r)) for k, r in B.latest_valid(src).items()]
    assert_same_rows(weather.summarise_daily_weather(spark, src).collect(), expected)


def test_hourly_weather_series(spark, src):
    expected = []
    for (loc, day), r in B.latest_valid(src).items():
        h = B.hourly(r)
        for i, t in enumerate(h["time"]):
            if t is not None and t.startswith(day.isoformat()):
                ts = dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc)
                vals = [h[v][i] if i < len(h[v]) else None for v in B.VARS]
                expected.append((loc, ts, *vals))
    assert_same_rows(weather.hourly_weather_series(spark, src).collect(), expected)


def test_refetch_corrections(spark, src):
    expected = []
    for (loc, day), by_id in B.valid_by_day(src).items():
        if len(by_id) < 2:
            continue
        ordered = sorted(by_id.values(), key=lambda r: (r["fetched_at"], r["payload_id"]))
        first, last = ordered[0], ordered[-1]
        s1, s2 = B.summary(first), B.summary(last)
        if s1 != s2:
            expected.append((loc, day, len(by_id), first["fetched_at"], last["fetched_at"], s1[0], s2[0], s1[5], s2[5]))
    assert_same_rows(weather.refetch_corrections(spark, src).collect(), expected)


def test_late_payloads(spark, src):
    groups = {}
    for r in _distinct(src).values():
        g = groups.setdefault((r["location_id"], r["start_date"].year), [])
        g.append(B.lag_days(r))
    expected = [(k[0], k[1], len(v), sum(1 for x in v if x >= 30), max(v)) for k, v in groups.items()]
    assert_same_rows(weather.late_payloads(spark, src).collect(), expected)


def test_payload_fetch_audit(spark, src):
    all_rows = B.rows(src)
    distinct = _distinct(src)
    expected = []
    for loc in {r["location_id"] for r in all_rows}:
        rows = [r for r in all_rows if r["location_id"] == loc]
        ids = {r["payload_id"]: r for r in rows}
        per_day = {}
        for r in ids.values():
            per_day.setdefault(r["start_date"], set()).add(r["payload_id"])
        expected.append((
            loc,
            len(ids),
            len(per_day),
            sum(1 for s in per_day.values() if len(s) > 1),
            sum(1 for r in ids.values() if B.reason(r) is not None),
            len(rows) - len(ids),
            min(r["fetched_at"] for r in rows),
            max(r["fetched_at"] for r in rows),
        ))
    assert distinct
    assert_same_rows(weather.payload_fetch_audit(spark, src).collect(), expected)


def test_plan_and_missing_requests(spark, src):
    import pyarrow.parquet as pq

    locs = pq.read_table(f"{src}/locations.parquet").to_pylist()
    start, end = dt.date(2020, 1, 1), dt.date(2020, 3, 31)
    plan = []
    for l in locs:
        lo = max(start, l["weather_start"])
        hi = min(end, l["weather_end"] or end)
        d = lo
        while d <= hi:
            plan.append((l["location_id"], d, d + dt.timedelta(days=1), l["latitude"], l["longitude"],
                         "temperature_2m,relative_humidity_2m,wind_speed_10m,precipitation", "UTC"))
            d += dt.timedelta(days=1)
    got = weather.plan_weather_requests(spark, src, "2020-01-01", "2020-03-31").collect()
    assert_same_rows(got, plan)
    done = {k for k in B.valid_by_day(src)}
    missing = [p for p in plan if (p[0], p[1]) not in done]
    got_missing = weather.plan_missing_weather_requests(spark, src, "2020-01-01", "2020-03-31").collect()
    assert_same_rows(got_missing, missing)
    assert weather.plan_weather_requests(spark, src, "2020-02-01", "2020-01-01").count() == 0


def test_ingest_weather_payloads_upserts(spark, src):
    import pyarrow.parquet as pq

    regions = {l["location_id"]: l["region"] for l in pq.read_table(f"{src}/locations.parquet").to_pylist()}
    batch = {(regions[k[0]], k[1]): B.summary(r) for k, r in B.latest_valid(src).items() if k[0] in regions}
    expected = [(k[0], k[1], *v) for k, v in batch.items()]
    for r in pq.read_table(f"{src}/weather_daily.parquet").to_pylist():
        if (r["region"], r["dt"]) not in batch:
            expected.append((r["region"], r["dt"], r["avg_temp_c"], r["min_temp_c"], r["max_temp_c"],
                             r["humidity_avg"], r["wind_speed_avg_ms"], r["precipitation_mm"]))
    got = weather.ingest_weather_payloads(spark, src).drop("loaded_at").collect()
    assert_same_rows(got, expected)


def test_a_valid_body_is_one_json_object_and_nothing_else(spark):
    from pyspark.sql import functions as F

    from meteovisit.functions.payloads import failure_reason, is_valid

    # made-up bodies
    bodies = {'{"hourly":{}} x': "bad_json", '{"a":1}{"b":2}': "bad_json", "{'a':1}": "bad_json", '{"a":1},{"b":2}': "bad_json",
              "[1]": "bad_json", '{"a":': "bad_json", '{"error":true}': "error_body", '{"hourly":{}}': None, ' {"a":1} ': None}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        "body", failure_reason(F.lit(200), F.col("body")).alias("reason"), is_valid(F.lit(200), F.col("body")).alias("valid")).collect()
    assert {r.body: r.reason for r in rows} == bodies
    assert all(r.valid == (r.reason is None) for r in rows)


def test_hours_read_as_typed_arrays_equal_values_cast_one_by_one(spark):
    from pyspark.sql import functions as F

    from meteovisit.functions import payloads as fp

    # made-up bodies: values of the expected types, then of others
    values = ["[-0.0,1,null,1E2]", "[]", "null", '["1.5",2]', "[true,2]", "[[1],2]", '{"a":1}', "3", '["",1]']
    bodies = [f'{{"hourly":{{"time":["2021-01-01T00:00"],"temperature_2m":{v}}}}}' for v in values] + ['{"hourly":[1]}', "{}", "{} x", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = rows.select(fp.parse_hourly(F.col("body")).cast("string").alias("typed"),
                      fp._cast_hourly(fp.parse_body(F.col("body"))).cast("string").alias("cast")).collect()
    assert [r["typed"] for r in got] == [r["cast"] for r in got]
    assert got[0]["typed"].startswith("{[2021-01-01T00:00], [0.0, 1.0, null, 100.0]")
