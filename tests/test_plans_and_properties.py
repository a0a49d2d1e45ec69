"""Plan shape and properties: no Python in the core jobs, partition independence, fact and spine invariants."""

import random

import pytest
from pyspark.sql import functions as F

from meteovisit.functions.counts import parse_count
from meteovisit.functions.months import parse_month
from meteovisit.operators import cleaning, dims, payloads as pl, rollups
from meteovisit.plans import analytics, core, reports
from meteovisit.sources.tables import LandingTables
from tests import brute_reports as B
from tests.support import assert_same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [core.weather_monthly, analytics.visitors_by_season, analytics.interpolate_missing_days, reports.build_monthly_records],
)
def test_core_jobs_stay_on_the_jvm(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_payload_parsing_stays_on_the_jvm(spark, sf_small):
    plan = _plan(pl.summarise_daily_weather(LandingTables(spark, sf_small).weather_payloads))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark, sf_mid):
    t = LandingTables(spark, sf_mid)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rollups.core_fact(cleaning.clean_tourism_monthly(t.tourism_monthly),
                                rollups.weather_monthly(cleaning.clean_weather_daily(t.weather_daily))).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = rollups.core_fact(cleaning.clean_tourism_monthly(t.tourism_monthly.repartition(13)),
                                 rollups.weather_monthly(cleaning.clean_weather_daily(t.weather_daily.repartition(7)))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)


def test_fact_keeps_every_visitor_month_and_spine_has_no_gaps(spark, sf_mid):
    t = LandingTables(spark, sf_mid)
    tourism = cleaning.clean_tourism_monthly(t.tourism_monthly)
    fact = rollups.core_fact(tourism, rollups.weather_monthly(cleaning.clean_weather_daily(t.weather_daily)))
    assert fact.count() == tourism.count()
    months = [r["month_start"] for r in dims.dim_date(fact).orderBy("month_start").collect()]
    for a, b in zip(months, months[1:]):
        assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1
    empty = fact.filter(F.lit(False))
    assert dims.dim_date(empty).count() == 0


def test_parsers_agree_with_the_plain_rules_on_random_text(spark):
    # made-up cell texts assembled from the characters reports actually use
    rng = random.Random(20240101)
    pieces = ["1", "2", "0", "9", "12", "2021", " ", " ", ",", ".", "'", "’", "-", "+", "e", "/", ":",
              "Січень", "лютий", "March", "mar", "sep", "Total", "р.", "нема"]
    texts = {"".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))) for _ in range(3000)}
    df = spark.createDataFrame([(x,) for x in sorted(texts)], "t string")
    got = df.select("t", parse_count(F.col("t")).alias("c"), parse_month(F.col("t")).alias("m")).collect()
    for r in got:
        assert r["c"] == B.parse_count(r["t"]), r["t"]
        assert r["m"] == B.parse_month(r["t"]), r["t"]


def test_global_row_number_matches_a_sort(spark):
    from meteovisit.operators.ordering import global_row_number

    rng = random.Random(5)
    keys = [f"path/{rng.randint(0, 5000):05d}/{i}" for i in range(4000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "p string").repartition(7)
    got = {r["p"]: r["n"] for r in global_row_number(df, "p", "n").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
    # with repeated keys the numbers still run 1..n without gaps, ordered by key
    dup = spark.createDataFrame([(k[:8],) for k in keys], "p string").repartition(5)
    rows = sorted((r["n"], r["p"]) for r in global_row_number(dup, "p", "n").collect())
    assert [n for n, _ in rows] == list(range(1, len(keys) + 1))
    assert [p for _, p in rows] == sorted(k[:8] for k in keys)


def test_global_row_number_keeps_every_row_of_a_large_wide_listing(spark):
    from meteovisit.operators.ordering import global_row_number

    n = 400_000
    wide = spark.range(n).select(
        F.concat(F.lit("landing/visitors/"), F.sha1(F.col("id").cast("string")), F.lit(".csv")).alias("file_path"),
        F.col("id").alias("size_bytes"), F.current_timestamp().alias("modified_at"), F.lit("csv").alias("extension"))
    shuffle = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = global_row_number(wide, "file_path", "n").agg(F.count_distinct("n"), F.min("n"), F.max("n"), F.count("n")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
    assert tuple(got) == (n, 1, n, n)
