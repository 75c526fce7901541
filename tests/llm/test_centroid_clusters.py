"""Clusters against plain k-means over Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from nextbrand.llm.centroid_clusters import LARGEST, cluster_vectors


def plain(rows, clusters, rounds, size, scale):
    kept = [(k, [math.floor(x * scale) for x in v]) for k, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(m) for column in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return sorted((k, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for k, v in kept)


def vectors(kind):
    """Made up for the test: spread, grouped or coarse vectors; the coarse ones have many ties."""
    rnd = random.Random(5)
    middles = [[rnd.gauss(0, 3) for _ in range(4)] for _ in range(6)]
    if kind == "coarse":
        return [(i, [float(rnd.randint(0, 2)) for _ in range(4)]) for i in range(400)]
    return [(i, [m + rnd.gauss(0, 0.3 if kind == "grouped" else 4) for m in rnd.choice(middles)]) for i in range(400)]


@pytest.mark.parametrize("kind", ["spread", "grouped", "coarse"])
@pytest.mark.parametrize("clusters,rounds", [(9, 6), (2, 3), (1, 1)])
def test_equals_plain_version(spark, kind, clusters, rounds):
    rows = vectors(kind)
    rows += [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("-inf")] * 4), (905, [0.0] * 5)]
    rows += [(950, [0.5] * 4)] * 30
    df = spark.createDataFrame([(k, v, 7) for k, v in rows], "vec_id long, embedding array<double>, distance int").repartition(5)
    got = sorted(map(tuple, cluster_vectors(df, clusters, rounds, 4, 8).collect()))
    assert got == plain(rows, clusters, rounds, 4, 8)


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    got = cluster_vectors(df, 16, 3, 2)
    assert sorted(r["distance"] for r in got.collect()) == [0, 0]
    none = cluster_vectors(df.limit(0), 16, 3, 2)
    assert none.collect() == [] and none.schema.names == got.schema.names


def test_components_that_do_not_fit_stop_the_job(spark):
    df = spark.createDataFrame([(1, [float(LARGEST)])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="beyond"):
        cluster_vectors(df, 1, 1, 1, 2).collect()
