"""Exact best matches by inner product, with Fagin's threshold algorithm.

Every block of candidates keeps one sorted list per dimension.  Reading all
lists down to the same depth bounds the score of whatever has not been seen,
and a query stops when that bound can't beat its k-th best result.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_IN_BLOCK = 1 << 15
QUERIES_IN_BLOCK = 1 << 9
FIRST_DEPTH = 32
SCORED_AT_ONCE = 1 << 12


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products, exact: in doubles as long as no sum can pass 2 ** 53."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if most < 1 << 53:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return queries @ rows.T


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """At least the ``k`` best rows of one block for every query, its own id left out."""
    order = np.argsort(rows, axis=0)
    lists = np.take_along_axis(rows, order, axis=0)
    seen, active, depth = np.zeros(len(rows), bool), np.arange(len(queries)), min(FIRST_DEPTH, len(rows))
    kth = np.full(len(queries), np.iinfo(np.int64).min)
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    found = []
    while len(active):
        new = np.zeros(len(rows), bool)
        new[order[:depth]] = new[order[-depth:]] = True  # a negative component reads its list from the low end
        new = np.flatnonzero(new & ~seen)
        seen[new] = True
        for start in range(0, len(new), SCORED_AT_ONCE):
            part = new[start : start + SCORED_AT_ONCE]
            scores = _scores(queries[active], rows[part])
            own = query_ids[active][:, None] == ids[part][None, :]
            scores[own] = np.iinfo(np.int64).min
            together = np.concatenate([best[active], scores], axis=1)
            best[active] = np.partition(together, -k, axis=1)[:, -k:]
            kth[active] = best[active].min(axis=1)
            q, r = np.nonzero((scores >= kth[active][:, None]) & ~own)
            found.append(pd.DataFrame({"query": active[q], "vec_id": ids[part[r]], "score": scores[q, r]}))
        if depth == len(rows):
            break
        # Nothing unseen scores more than this; an equal score could still have a smaller id.
        high, low = lists[-depth].astype(float), lists[depth - 1].astype(float)
        now = queries[active].astype(float)
        bound = np.maximum(now, 0) @ high + np.minimum(now, 0) @ low
        active = active[kth[active] <= bound * (1 + 1e-12 * np.sign(bound))]
        depth = min(2 * depth, len(rows))
    result = pd.concat(found) if found else pd.DataFrame({"query": [], "vec_id": [], "score": []})
    return result.sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(k)


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best rows for every query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components become
    ``floor(scale * x)``.  Null vectors and those with null or non-finite
    components take no part, nor do null ids; vectors of another length never
    match.  Rows with the query's id are its own.  Equal rows count once.

    Of equal vectors only the k + 1 smallest ids can be in a result, so the
    others leave before the search.  Queries and candidates meet in blocks of
    bounded size.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
                is_query.alias("is_query"))
        .where(F.size("v") > 0).dropDuplicates(["vec_id", "v"]))
    smallest = Window.partitionBy("v").orderBy("vec_id")
    candidates = whole.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    total = whole.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = total[0] // CANDIDATES_IN_BLOCK + 1, total[1] // QUERIES_IN_BLOCK + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = candidates.select("vec_id", "v", F.size("v").alias("length"), deal(blocks).alias("block"), every(query_blocks).alias("query_block"))
    right = whole.where("is_query").select(
        F.col("vec_id").alias("query_id"), "v", F.size("v").alias("length"), deal(query_blocks).alias("query_block"), every(blocks).alias("block"))
    meet = ["length", "block", "query_block"]

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []}).astype("int64")
        matrix = lambda frame: np.stack(frame["v"].to_numpy()).astype(np.int64)
        ids = queries["query_id"].to_numpy()
        result = search_block(ids, matrix(queries), rows["vec_id"].to_numpy(), matrix(rows), k)
        at = result["query"].to_numpy(int)
        # equal ids with other vectors are queries of their own
        kind = pd.util.hash_array(queries["v"].map(lambda v: v.tobytes()).to_numpy(object), categorize=False).view(np.int64)
        return pd.DataFrame({"query_id": ids[at], "query": kind[at], "vec_id": result["vec_id"], "score": result["score"]})

    found = left.groupBy(*meet).cogroup(right.groupBy(*meet)).applyInPandas(search, "query_id long, query long, vec_id long, score long")
    ranked = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


# Workers get this module's functions with the job and need not find the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
