"""Core cleaning, rollup, fact, dimension and check jobs against their reference SQL."""

import pytest

from meteovisit.plans import core, core_sql
from tests.support import assert_same_rows, duck_rows

CASES = [
    ("clean_weather_daily", core.clean_weather_daily, core_sql.CLEAN_WEATHER_DAILY_SQL),
    ("clean_tourism_monthly", core.clean_tourism_monthly, core_sql.CLEAN_TOURISM_MONTHLY_SQL),
    ("weather_monthly", core.weather_monthly, core_sql.WEATHER_MONTHLY_SQL),
    ("build_core_fact", core.build_core_fact, core_sql.BUILD_CORE_FACT_SQL),
    ("mart_fact_tourism_weather", core.mart_fact_tourism_weather, core_sql.MART_FACT_TOURISM_WEATHER_SQL),
    ("dim_date", core.dim_date, core_sql.DIM_DATE_SQL),
    ("dim_region", core.dim_region, core_sql.DIM_REGION_SQL),
    ("dim_weather_bins", core.dim_weather_bins, core_sql.DIM_WEATHER_BINS_SQL),
    ("null_key_rows", core.null_key_rows, core_sql.NULL_KEY_ROWS_SQL),
    ("duplicate_key_values", core.duplicate_key_values, core_sql.DUPLICATE_KEY_VALUES_SQL),
    ("orphan_fact_rows", core.orphan_fact_rows, core_sql.ORPHAN_FACT_ROWS_SQL),
    ("quality_report", core.quality_report, core_sql.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid).collect(), duck_rows(sf_mid, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_rows(odd_dir, sql))


def test_build_marts_reports_every_relation(spark, sf_small):
    got = {r["relation"].split(".")[-1]: (r["kind"], r["row_count"]) for r in core.build_marts(spark, sf_small, strict=False).collect()}
    assert {name for name, (kind, _) in got.items() if kind == "view"} == {"stg_weather", "stg_tourism", "int_tourism", "int_weather_monthly"}
    expected = {"fact_tourism_weather": core.mart_fact_tourism_weather, "dim_date": core.dim_date, "dim_region": core.dim_region,
                "dim_weather_bins": core.dim_weather_bins, "stg_weather": core.clean_weather_daily,
                "stg_tourism": core.clean_tourism_monthly, "int_tourism": core.clean_tourism_monthly, "int_weather_monthly": core.weather_monthly}
    assert {name: rows for name, (_, rows) in got.items()} == {name: job(spark, sf_small).count() for name, job in expected.items()}


def test_build_marts_fails_on_repeated_bin_after_publishing(spark, sf_small):
    with pytest.raises(core.QualityCheckError) as err:
        core.build_marts(spark, sf_small)
    assert [name for name, _ in err.value.failures] == ["unique_dim_weather_bins_bin_name"]
    # everything was published before the failure was raised
    for name in ("fact_tourism_weather", "dim_date", "dim_region", "dim_weather_bins"):
        assert spark.catalog.tableExists(f"marts.{name}")
    for name in ("stg_weather", "stg_tourism", "int_tourism", "int_weather_monthly"):
        assert spark.catalog.tableExists(f"core.{name}")


def test_publish_tables_reports_rows_written(spark, sf_small):
    rows = {r["table_name"]: r["rows_written"] for r in core.publish_tables(spark, sf_small).collect()}
    assert set(rows) == {
        "core.weather_daily_clean",
        "core.tourism_monthly_clean",
        "core.fact_tourism_weather",
        "marts.fact_tourism_weather",
        "marts.dim_date",
        "marts.dim_region",
        "marts.dim_weather_bins",
    }
    assert rows["core.fact_tourism_weather"] == rows["core.tourism_monthly_clean"] == rows["marts.fact_tourism_weather"]
    assert rows["core.fact_tourism_weather"] == spark.table("marts.fact_tourism_weather").count()


def test_ensure_table_is_idempotent_and_keeps_rows(spark):
    from meteovisit.schemas import TOURISM_MONTHLY
    from meteovisit.sources.warehouse import Warehouse

    wh = Warehouse(spark)
    wh.ensure_table("staging", "ensure_probe", TOURISM_MONTHLY)
    assert wh.table("staging", "ensure_probe").count() == 0
    rows = spark.createDataFrame([(None, "x", 1, None, None, None)], TOURISM_MONTHLY)
    wh.publish_table(rows, "staging", "ensure_probe")
    wh.ensure_table("staging", "ensure_probe", TOURISM_MONTHLY)
    assert wh.table("staging", "ensure_probe").count() == 1


def test_each_check_catches_its_planted_defect(spark):
    import datetime as dt

    from meteovisit.operators import quality

    d = dt.date
    # made-up marts with one defect planted per check
    fact = spark.createDataFrame(
        [(d(2021, 1, 1), "A", 1), (None, "A", 2), (d(2021, 2, 1), None, 3), (d(2021, 3, 1), "B", 4), (d(2021, 3, 1), "Z", 5)],
        "month_start date, region string, tourists_total int",
    )
    dim_date = spark.createDataFrame(
        [(d(2021, 1, 1),), (d(2021, 1, 1),), (d(2021, 2, 1),), (None,)], "month_start date"
    )
    dim_region = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "region string")
    bins = spark.createDataFrame([("x", 0.0, 1.0), ("x", 0.0, 1.0), (None, 1.0, 2.0)], "bin_name string, t_min double, t_max double")
    got = {r["check_name"]: (r["failures"], r["should_warn"], r["should_error"])
           for r in quality.quality_report(fact, dim_date, dim_region, bins).collect()}
    assert got == {
        "not_null_dim_region_region": (1, True, True),
        "not_null_dim_date_month_start": (1, True, True),
        "not_null_dim_weather_bins_bin_name": (1, True, True),
        "not_null_fact_tourism_weather_month_start": (1, True, True),
        "not_null_fact_tourism_weather_region": (1, True, True),
        "unique_dim_region_region": (1, True, True),
        "unique_dim_date_month_start": (1, True, True),
        "unique_dim_weather_bins_bin_name": (1, True, True),
        "relationships_fact_month_start_dim_date": (2, True, True),
        "relationships_fact_region_dim_region": (1, True, True),
    }
    orphans = sorted(map(tuple, quality.orphan_fact_rows(fact, dim_date, dim_region).collect()))
    assert orphans == [("relationships_fact_month_start_dim_date", "2021-03-01")] * 2 + [("relationships_fact_region_dim_region", "Z")]
    dupes = sorted(map(tuple, quality.duplicate_key_values(dim_region, dim_date, bins).collect()))
    assert dupes == [("unique_dim_date_month_start", "2021-01-01", 2), ("unique_dim_region_region", "A", 2),
                     ("unique_dim_weather_bins_bin_name", "x", 2)]
    nulls = sorted((r["failed_column"], r["tourists_total"]) for r in quality.null_key_rows(fact).collect())
    assert nulls == [("month_start", 2), ("region", 3)]


def test_failed_publish_leaves_the_old_table(spark):
    from pyspark.sql import functions as F

    from meteovisit.sources.warehouse import Warehouse

    wh = Warehouse(spark)
    good = spark.range(5).withColumn("v", F.col("id") * 2)
    wh.publish_table(good, "staging", "failure_probe")
    broken = spark.range(5).withColumn("v", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        wh.publish_table(broken, "staging", "failure_probe")
    assert sorted(r["v"] for r in wh.table("staging", "failure_probe").collect()) == [0, 2, 4, 6, 8]
    # publishing the same rows again gives the same table
    wh.publish_table(good, "staging", "failure_probe")
    assert sorted(r["v"] for r in wh.table("staging", "failure_probe").collect()) == [0, 2, 4, 6, 8]


def test_custom_check_suite(spark):
    from meteovisit.operators.quality import Check, run_checks

    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "id int, tag string")
    got = {r["check_name"]: r["failures"] for r in run_checks(
        {"t": df}, [Check("tag_present", "not_null", "t", "tag"), Check("id_unique", "unique", "t", "id")]).collect()}
    assert got == {"tag_present": 1, "id_unique": 1}
