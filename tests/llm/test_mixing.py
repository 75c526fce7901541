"""Poisson replication: draws follow the distribution, repeat exactly, and lose no column."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from nextbrand.llm.mixing import mix_sources, poisson_steps


def test_steps_are_the_poisson_distribution(spark):
    for mean in (0.0, 0.3, 4.0, 900.0):
        steps = spark.range(1).select(poisson_steps(F.lit(mean)).alias("s")).first().s
        for k in {0, min(1, len(steps) - 1), min(int(mean), len(steps) - 1)}:
            want = sum(math.exp(-mean + i * math.log(mean or 1) - math.lgamma(i + 1)) for i in range(k + 1)) if mean else 1.0
            assert abs(steps[k] - want) < 1e-9
        assert steps[-1] > 1 - 1e-9


def test_sources_reach_their_weights(spark):
    df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 9, "large").alias("source"), F.lit("t").alias("row")
    )
    counts = {r.source: r["count"] for r in mix_sources(df, {"small": 1, "large": 1, "absent": 1}).groupBy("source").count().collect()}
    assert set(counts) == {"small", "large"}
    # The two named sources have 27,000 rows, to be shared equally.
    assert all(abs(c - 13_500) < 700 for c in counts.values())
    balanced = mix_sources(df, balance=0.0, copy_col="copy")
    assert balanced.columns == ["doc_id", "source", "row", "copy"]
    shares = [r["count"] for r in balanced.groupBy("source").count().collect()]
    assert len(shares) == 3 and all(abs(c - 10_000) < 700 for c in shares)
    again = mix_sources(df, balance=0.0, copy_col="copy")
    assert balanced.exceptAll(again).count() == 0


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string")).count() == 0
