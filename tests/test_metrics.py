"""Metric functions against hand-computed values and a brute-force pair count."""

from __future__ import annotations

import contextlib
import io
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextbrand.functions import metrics as mx
from nextbrand.plans import evaluation


def _scored(spark, rows):
    return spark.createDataFrame(rows, "target int, score double").withColumn(
        "prediction", (mx.F.col("score") > 0.5).cast("int")
    )


def test_tied_scores(spark):
    df = _scored(spark, [(1, 0.9), (0, 0.8), (1, 0.4), (0, 0.4), (0, 0.1)])
    auc = mx.exact_auc(df).first()
    assert auc["roc_auc"] == pytest.approx(0.75)
    c = mx.confusion_counts(df).first()
    m = mx.metrics_from_counts(mx.confusion_counts(df)).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (1, 1, 1, 2)
    assert m["accuracy"] == pytest.approx(0.6)
    assert m["precision"] == m["recall"] == m["f1_score"] == pytest.approx(0.5)
    hard = (1 / 2 + 2 / 3) / 2
    got = df.sparkSession.createDataFrame([tuple(c)], "tp long, fp long, fn long, tn long").select(
        mx.hard_label_auc_from_counts(mx.F.col("tp"), mx.F.col("fp"), mx.F.col("fn"), mx.F.col("tn")).alias("h")
    )
    assert got.first()["h"] == pytest.approx(hard)
    assert mx.weighted_log_loss(df).first()["unweighted_log_loss"] == pytest.approx(0.649455, abs=1e-6)


def test_published_confusion_counts(spark):
    counts = spark.createDataFrame([(3, 5, 475, 3375)], "tp long, fp long, fn long, tn long")
    m = mx.metrics_from_counts(counts).first()
    assert m["accuracy"] == pytest.approx(0.8755832037)
    assert m["precision"] == pytest.approx(0.375)
    assert m["recall"] == pytest.approx(0.0062761506)
    assert m["f1_score"] == pytest.approx(0.012345679)


def test_no_predicted_positives_and_one_class(spark):
    df = _scored(spark, [(1, 0.2), (0, 0.1)])
    m = mx.metrics_from_counts(mx.confusion_counts(df)).first()
    assert (m["precision"], m["recall"], m["f1_score"]) == (0.0, 0.0, 0.0)
    assert mx.exact_auc(df).first()["roc_auc"] == pytest.approx(1.0)
    one = _scored(spark, [(1, 0.9), (1, 0.4)])
    assert mx.exact_auc(one).first()["roc_auc"] is None


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.sampled_from([-3.0, -0.5, 0.0, 0.1, 0.1000001, 0.5, 0.75, 2.0, 1e6])),
        min_size=1,
        max_size=40,
    )
)
def test_exact_auc_equals_pair_count(spark, rows):
    got = mx.exact_auc(spark.createDataFrame(rows, "target int, score double"), buckets=8).first()["roc_auc"]
    want = _brute_auc(rows)
    if want is None:
        assert got is None
    else:
        assert got == pytest.approx(want, abs=1e-12)


def test_grouped_auc_and_flipped_labels(spark):
    rnd = random.Random(7)
    rows = [(g, rnd.randint(0, 1), round(rnd.random(), 3)) for g in ("a", "b") for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, target int, score double")
    got = {r["g"]: r["roc_auc"] for r in mx.exact_auc(df, groups=["g"]).collect()}
    flipped = df.withColumn("target", 1 - mx.F.col("target"))
    back = {r["g"]: r["roc_auc"] for r in mx.exact_auc(flipped, groups=["g"]).collect()}
    for g in ("a", "b"):
        assert got[g] == pytest.approx(_brute_auc([(y, s) for gg, y, s in rows if gg == g]))
        assert back[g] == pytest.approx(1 - got[g])
    binned = mx.binned_auc(df, groups=["g"]).collect()
    for r in binned:
        assert abs(r["roc_auc"] - got[r["g"]]) <= 0.005
    assert not math.isnan(got["a"])


def test_history_scores_move_no_lists(spark):
    table = spark.createDataFrame([(1, ["A", "B"], 1), (2, ["B"], 0), (3, [], 0)], "user_id long, brand array<string>, target int")
    scored = evaluation.score_rows(table, spark.sql("SELECT 'A' AS brand")).select("user_id", "target", "score")
    assert {r["user_id"]: r["score"] for r in scored.collect()} == {1: 0.5, 2: 0.0, 3: None}
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        scored.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    assert moved and not any("brand" in columns for columns in moved)
