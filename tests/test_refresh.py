"""The one-run refresh: its mart fact equals the reference SQL run over the staging tables it loaded."""

import duckdb

from meteovisit.plans import core_sql, warehouse
from meteovisit.sources.warehouse import Warehouse
from tests.support import assert_same_rows


def _staged_fact(spark, scratch_dir):
    wh = Warehouse(spark)
    for name in ("tourism_monthly", "weather_daily"):
        wh.table("staging", name).write.parquet(f"{scratch_dir}/{name}")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("tourism_monthly", "weather_daily"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scratch_dir}/{name}/*.parquet')")
    return con.execute(core_sql.MART_FACT_TOURISM_WEATHER_SQL).fetchall()


def test_refresh_publishes_the_fact_of_the_loaded_staging_tables(spark, sf_small, scratch_dir):
    first = warehouse.refresh_warehouse(spark, sf_small).collect()
    assert_same_rows(first, _staged_fact(spark, scratch_dir + "/a"))
    # a second run on the same input gives the same rows
    second = warehouse.refresh_warehouse(spark, sf_small).collect()
    assert_same_rows(second, first)
    verdicts = {r["check_name"]: r["failures"] for r in Warehouse(spark).table("audit", "quality_report").collect()}
    assert len(verdicts) == 10
    assert verdicts["unique_dim_weather_bins_bin_name"] == 1


def test_readers_find_a_table_while_its_columns_change(spark, monkeypatch):
    wh, seen = Warehouse(spark), []
    wh.publish_table(spark.range(3), "staging", "changing")
    run = type(spark).sql

    def watched(session, statement, *args, **kwargs):
        result = run(session, statement, *args, **kwargs)
        seen.append(spark.catalog.tableExists("staging.changing") and spark.table("staging.changing").count())
        return result

    monkeypatch.setattr(type(spark), "sql", watched)
    wh.publish_table(spark.range(5).selectExpr("id", "id * 2 AS twice"), "staging", "changing")
    assert set(seen) <= {3, 5} and seen[-1] == 5 and wh.table("staging", "changing").columns == ["id", "twice"]
