"""Jobs over a folder of tables agree with each other: exports, metric files, saved models, streams."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from nextbrand.functions import metrics as mx


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_binned_auc_of_crowded_scores_and_of_no_rows(spark):
    # Nearly all scores lie within a range of 0.002.
    df = spark.range(20_000).select((F.col("id") * 7919 % 20_000 / 1e7).alias("score"), (F.col("id") * 7919 % 20_000 + F.col("id") * 31 % 9000 > 16_000).cast("int").alias("target"))
    exact, binned = mx.exact_auc(df).first(), mx.binned_auc(df).first()
    assert binned["roc_auc"] == pytest.approx(exact["roc_auc"], abs=0.005)
    assert tuple(binned)[:2] == tuple(exact)[:2]
    assert tuple(mx.exact_auc(df.limit(0)).first()) == tuple(mx.binned_auc(df.limit(0)).first()) == (0, 0, None)
