"""Exact stratified split: quota arithmetic and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from nextbrand.operators import split as sp


def test_largest_remainder_ties_go_to_lower_label():
    assert sp.largest_remainder(3, {0: 1, 1: 1}) == {0: 2, 1: 1}
    assert sp.largest_remainder(10, {0: 7, 1: 3}) == {0: 7, 1: 3}
    assert sp.largest_remainder(0, {0: 5, 1: 0}) == {0: 0, 1: 0}


def test_quotas_match_ceil_rules():
    held, test = sp.quotas({0: 1043 + 130 + 131, 1: 157 + 20 + 19})
    assert sum(held.values()) == 300  # ceil(1500 / 5)
    assert sum(test.values()) == 150  # ceil(300 / 2)


def test_split_ignores_partitioning_and_holdout_is_validation_plus_test(spark):
    rows = [(i * 7919 % 100003, 1 if i % 7 == 0 else 0) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "user_id long, target int")
    a = {r["user_id"]: r["split"] for r in sp.three_way_split(df).collect()}
    b = {r["user_id"]: r["split"] for r in sp.three_way_split(df.repartition(13).orderBy(F.rand(3))).collect()}
    assert a == b
    held = {r["user_id"] for r in sp.stratified_holdout(df).where("part = 'holdout'").collect()}
    assert held == {u for u, s in a.items() if s != "train"}
    sizes = {}
    for u, y in rows:
        sizes[(a[u], y)] = sizes.get((a[u], y), 0) + 1
    assert sum(v for (s, _), v in sizes.items() if s != "train") == 600
    assert sum(v for (s, _), v in sizes.items() if s == "test") == 300


def test_approx_split_close_to_targets(spark):
    df = spark.range(1, 20001).withColumnRenamed("id", "user_id").withColumn("target", (F.col("user_id") % 5 == 0).cast("int"))
    out = sp.approx_split(df).groupBy("target", "split").count().collect()
    n = {0: 16000, 1: 4000}
    share = {(r["target"], r["split"]): r["count"] / n[r["target"]] for r in out}
    for (y, s), v in share.items():
        goal = {"train": 0.8, "validation": 0.1, "test": 0.1}[s]
        assert abs(v - goal) <= 0.01 + 3 / n[y] ** 0.5
