"""Clusters against plain rounds over all pairs of vectors and centroids."""

import hashlib
import math
import random

import numpy as np

from meteovisit.llm import clustering


def plain_clusters(rows, count, rounds, width):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:count]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda v: min((distance(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(assign(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[i]) for x in zip(*members[i])] if i in members else c for i, c in enumerate(centroids)]
    found = [(i, *reversed(assign(v))) for i, v in kept]
    inertia = lambda cluster: sum(d for _, c, d in found if cluster in (None, c))
    return sorted((i, c, d, inertia(c), inertia(None), centroids[c]) for i, c, d in found)


def clusters(spark, rows, **options):
    frame = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, cluster string")
    return sorted(map(tuple, clustering.cluster_vectors(frame, **options).collect()))


def test_clusters_equal_plain_rounds(spark):
    pick = random.Random(3)
    rows = [(i, [pick.randint(-8, 8) / 8 for _ in range(4)]) for i in range(300)] + [(7, [0.5] * 4)] * 3
    rows += [(900, None), (901, []), (902, [None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, [1.0] * 5)]
    assert clusters(spark, rows, clusters=6, rounds=3, width=4) == plain_clusters(rows, 6, 3, 4)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0])]
    assert clusters(spark, rows, clusters=16, width=2) == plain_clusters(rows, 16, 3, 2)
    assert clusters(spark, [(1, None)], width=2) == []


def test_skipped_centroids_are_never_nearer():
    pick = np.random.default_rng(5)
    for width, count in ((1, 9), (3, 20), (64, 16)):
        vectors, centroids = pick.integers(-5, 6, (400, width)), pick.integers(-5, 6, (count, width))
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        label, distance = clustering.nearest_centroids(vectors, centroids)
        assert (label == every.argmin(1)).all() and (distance == every.min(1)).all()
