"""Jobs that use customer scores, against plain versions and on planted signals."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from nextbrand.functions import metrics as mx
from nextbrand.sources import files


def pooled(points):
    """Plain isotonic regression: merge neighbours that fall, by repeated means."""
    blocks = []
    for score, labels in points:
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {s: total / n for total, n, scores in blocks for s in scores}


def test_percentiles_equal_sorting(spark):
    rnd = random.Random(9)
    groups = {"a": [rnd.choice([0.1, 0.1 + 1e-12, 0.2, rnd.random()]) for _ in range(500)], "b": [0.3], "c": [0.5, -2.0], "d": [0.25] * 70}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {r["g"]: r for r in mx.exact_percentiles(df, ["g"], "v", [10, 50, 90], buckets=64).collect()}
    for g, values in groups.items():
        order = sorted(values)
        assert [got[g][f"p{q}"] for q in (10, 50, 90)] == [order[-(-q * len(order) // 100) - 1] for q in (10, 50, 90)]
        assert got[g]["rows"] == len(order)


def test_split_keeps_every_piece(spark):
    df = spark.createDataFrame([("a;;b;",), ("",), (" a.b ",)], "brand string")
    assert [r["brand"] for r in files.split_lists(df, ["brand"], ";").collect()] == [["a", "", "b", ""], [""], [" a.b "]]
    assert files.split_lists(df, ["brand"], ".").collect()[2]["brand"] == [" a", "b "]
