"""Global ranks against a plain sort, with many small groups."""

import random

import pytest

from meteovisit.operators import ordering


@pytest.mark.parametrize("in_group", [3, 50, 1000])
def test_ranks_equal_a_plain_sort(spark, monkeypatch, in_group):
    monkeypatch.setattr(ordering, "ROWS_IN_GROUP", in_group)
    monkeypatch.setattr(ordering, "SAMPLES_IN_GROUP", 2)
    pick = random.Random(4)
    texts = [f"landing/{pick.choice('abcжю')}/{pick.randint(0, 10**6)}" for _ in range(400)] + ["", "z", "\U0001F600", "￮"]
    df = spark.createDataFrame([(t,) for t in texts], "path string").repartition(5)
    got = {r.path: r.row_number for r in ordering.global_row_number(df, "path").collect()}
    assert got == {t: i for i, t in enumerate(sorted(texts), 1)}
    assert ordering.global_row_number(df.limit(0), "path").count() == 0


@pytest.mark.parametrize("in_group", [50, 1000])
def test_rows_are_ranked_without_joining_the_listing_to_itself(spark, monkeypatch, in_group):
    # behind such a join, Spark filters by the computed range, which larger loads of reports couldn't resolve
    monkeypatch.setattr(ordering, "ROWS_IN_GROUP", in_group)
    df = spark.range(400).selectExpr("concat('landing/', id) AS path")
    assert "Join" not in ordering.global_row_number(df, "path")._jdf.queryExecution().optimizedPlan().toString()
