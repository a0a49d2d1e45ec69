"""Clusters around centroids, by an exact search that skips most distances.

Centroids are sorted by the mean of their components, and a vector looks at
them outward from its own mean.  The difference of two means bounds the
distance of the vectors from below, so once it is too large all centroids
farther out are too.  The difference of their deviations bounds it more
closely and rejects single centroids.  Components are integers, so distances,
ties and new centroids are exact and the same on every cluster.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteovisit.llm.common import stored

FARTHEST = np.iinfo(np.int64).max


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each integer vector's nearest centroid, ties to the smaller number."""
    width = vectors.shape[1]
    sums = centroids.sum(1)
    order = np.argsort(sums, kind="stable")
    sums, sorted_centroids = sums[order], centroids[order]
    spread = lambda rows, totals: np.sqrt(np.maximum((rows.astype(float) ** 2).sum(1) - totals.astype(float) ** 2 / width, 0))
    own_sums = vectors.sum(1)
    own_spread, spreads = spread(vectors, own_sums), spread(sorted_centroids, sums)
    best, label = np.full(len(vectors), FARTHEST), np.full(len(vectors), len(centroids))
    above = np.searchsorted(sums, own_sums)
    below, active = above - 1, np.arange(len(vectors))
    while len(active):
        low, high = below[active], above[active]
        gap_low = np.where(low >= 0, own_sums[active] - sums[low], np.inf)
        gap_high = np.where(high < len(sums), sums[np.minimum(high, len(sums) - 1)] - own_sums[active], np.inf)
        upward = gap_high < gap_low
        by_mean = np.minimum(gap_low, gap_high) ** 2 / width
        # rounding must not reject an equal distance: it could have the smaller number
        limit = best[active] * (1 + 1e-9) + 1e-6
        within = by_mean <= limit
        active, upward, by_mean, limit = active[within], upward[within], by_mean[within], limit[within]
        seen = np.where(upward, above[active], below[active])
        above[active[upward]] += 1
        below[active[~upward]] -= 1
        open_ = by_mean + (own_spread[active] - spreads[seen]) ** 2 <= limit
        rows, seen = active[open_], seen[open_]
        distance = ((vectors[rows] - sorted_centroids[seen]) ** 2).sum(1)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (order[seen] < label[rows]))
        best[rows[closer]], label[rows[closer]] = distance[closer], order[seen][closer]
    return label, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _new_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    count, width = centroids.shape

    def add_up(batches):
        for batch in batches:
            rows = _matrix(batch.column("v"), width)
            label, _ = nearest_centroids(rows, centroids)
            for cluster in np.unique(label):
                members = rows[label == cluster]
                yield pa.RecordBatch.from_pydict({
                    "cluster": [int(cluster)] * (width + 1), "place": list(range(width + 1)), "total": [*members.sum(0).tolist(), len(members)]},
                    pa.schema([("cluster", pa.int32()), ("place", pa.int32()), ("total", pa.int64())]))

    sums = np.zeros((count, width + 1), object)
    # one number for each component of each centroid, however many vectors there are
    for cluster, place, total in vectors.mapInArrow(add_up, "cluster int, place int, total long").groupBy("cluster", "place").agg(
            F.sum("total")).collect():
        sums[cluster, place] = total
    return np.array([[s // row[-1] for s in row[:-1]] if row[-1] else old for row, old in zip(sums, centroids.tolist())], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector, its cluster's and the overall ``inertia``, and the ``centroid``.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components become
    ``floor(scale * x)``.  Vectors that are null, of another width or hold a
    null or non-finite component take no part.  The first centroids are the
    vectors whose ids have the smallest hashes; with fewer vectors than
    ``clusters`` there are as many centroids as vectors.  Repeated rows count
    each.  Squared distances must fit into 64 bits.
    """
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = stored(vectors.where(F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(chance, "v").limit(clusters).select("v").collect()
    centroids = np.array([row.v for row in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = _new_centroids(kept, centroids)

    def assign(batches):
        for batch in batches:
            label, distance = nearest_centroids(_matrix(batch.column("v"), width), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(label, pa.int32()), pa.array(distance, pa.int64())],
                                             names=["vec_id", "cluster", "distance"])

    assigned = stored(kept.mapInArrow(assign, f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"))
    # one row for each centroid
    inertia = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum("distance")).collect()))
    profiles = assigned.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), row) for i, row in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(profiles), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


# Workers get this module's functions with the job and need not find the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
