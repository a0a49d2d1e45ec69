"""Best matches against scoring every pair."""

import math
import random

from pyspark.sql import functions as F

from meteovisit.llm import vector_search


def plain_search(rows, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in (i for i in usable if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def search(spark, rows, k=5):
    frame = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, v string")
    return sorted(map(tuple, vector_search.best_matches(frame, F.col("vec_id") % 10 == 0, k).collect()))


def test_matches_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_IN_BLOCK", 150)
    monkeypatch.setattr(vector_search, "QUERIES_IN_BLOCK", 20)
    monkeypatch.setattr(vector_search, "FIRST_DEPTH", 2)
    pick = random.Random(1)
    eighth = lambda: pick.randint(-16, 16) / 8  # exact in single precision, and full of ties
    rows = [(i, [eighth() for _ in range(3)]) for i in range(400)]
    rows += [(i, [0.5, 0.25, -1.0]) for i in range(400, 600)]
    rows += [(600, None), (601, []), (610, [None, 1.0, 1.0]), (620, [float("nan"), 1.0, 1.0]), (630, [float("inf"), 0.0, 0.0]), (640, [1.0, 1.0])]
    assert search(spark, rows) == plain_search(rows, 5)


def test_few_repeated_and_no_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (3, [1.0, 1e9]), (None, [1.0, 1.0])]
    assert search(spark, rows) == [(0, 1, 3, 256 * 256 + 512 * 256 * 10**9)]
    assert search(spark, []) == []
