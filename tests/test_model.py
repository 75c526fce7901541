"""Boosted-tree model on a planted signal: learns it, saves and loads, keeps an exact prefix."""

from __future__ import annotations

import gc
import time

import pytest
from pyspark.sql import functions as F

from nextbrand.config import Config
from nextbrand.functions import metrics as mx
from nextbrand.ml import boosting
from nextbrand.ml import model as md
from nextbrand.plans import modeling
from tests.planted import CONFIG


def test_learns_planted_signal(spark, run):
    result, _, root = run
    report = {r["split"]: r for r in modeling.split_report(spark.read.parquet(f"{root}/scored")).collect()}
    assert report["validation"]["roc_auc"] > 0.8
    assert report["test"]["roc_auc"] > 0.8
    assert result.curve.count() == CONFIG.max_iter
    assert 0 <= result.best_iteration < CONFIG.max_iter


def test_saved_model_scores_the_same(spark, run):
    result, labelled, root = run
    rows = labelled.where("split = 'test'").select("user_id", "gender", "country", "city", "age", "brand", "department", "category")
    before = {r["user_id"]: r["probability"] for r in result.model.score(rows).collect()}
    loaded = md.PropensityModel.load(spark, f"{root}/model", CONFIG)
    after = {r["user_id"]: r["probability"] for r in loaded.score(rows).collect()}
    assert before == after
    assert loaded.n_rounds == result.best_iteration + 1


def test_kept_model_is_the_prefix_of_the_full_fit(spark, run):
    result, labelled, _ = run
    rows = labelled.where("split = 'validation'")
    vec = md.scoring_vectors(rows, result.model.enc, CONFIG)
    kept = result.model.probability_of(vec).select("user_id", "probability")
    rounds = result.model.round_probabilities(vec).select(
        "user_id", F.element_at("probabilities", result.model.n_rounds).alias("p")
    )
    joined = kept.join(rounds, "user_id").collect()
    assert joined and all(r["probability"] == r["p"] for r in joined)
    curve = {r["iteration"]: r["validation_auc"] for r in result.curve.collect()}
    exact = mx.exact_auc(kept.join(rows.select("user_id", "target"), "user_id"), "target", "probability").first()
    assert exact["roc_auc"] == pytest.approx(curve[result.best_iteration])
    assert curve[result.best_iteration] == max(curve.values())


def test_full_fit_matches_mllib_probability(spark, run):
    result, labelled, root = run
    vec = md.read_vectors(spark, f"{root}/train_vectors")
    full = md.PropensityModel(result.model.gbt, result.model.enc, len(result.model.gbt.trees), CONFIG)
    ours = full.probability_of(vec).select("user_id", "probability")
    from pyspark.ml.functions import vector_to_array

    theirs = result.model.gbt.transform(vec).select("user_id", vector_to_array("probability")[1].alias("q"))
    for r in ours.join(theirs, "user_id").collect():
        assert r["probability"] == pytest.approx(r["q"], abs=1e-12)


def test_vectors_equal_those_of_mllib_transformers(spark, run):
    """The joined vectors against CountVectorizer and VectorAssembler over collected dictionaries."""
    from pyspark.ml.feature import CountVectorizerModel, VectorAssembler

    result, labelled, _ = run
    enc = result.model.enc
    # An unseen category, an unseen token, a repeated token and a missing age.
    odd = spark.createDataFrame([(-1, "?", "US", "City 1", None, ["Marker", "new", "Marker"], ["Women"], ["Tops"])], "user_id long, gender string, country string, city string, age double, brand array<string>, department array<string>, category array<string>")
    rows = labelled.select(odd.columns).unionByName(odd)
    stats = {(r["feature"], r["value"]): r["encoded"] for r in enc.stats.collect()}
    words = enc.dictionary.orderBy("index").collect()
    plain = rows.fillna({"age": enc.median_age})
    for c in CONFIG.categorical_features:
        pairs = [(v, e) for (f, v), e in stats.items() if f == c]
        plain = plain.join(spark.createDataFrame(pairs, f"{c} string, te_{c} double"), c, "left").fillna({f"te_{c}": enc.prior})
    for c in CONFIG.list_features:
        tokens = [r["token"] for r in words if r["feature"] == c]
        plain = CountVectorizerModel.from_vocabulary(tokens, inputCol=c, outputCol=f"bow_{c}", binary=True).transform(plain)
    inputs = ["age", *[f"te_{c}" for c in CONFIG.categorical_features], *[f"bow_{c}" for c in CONFIG.list_features]]
    want = {r["user_id"]: r["v"] for r in VectorAssembler(inputCols=inputs, outputCol="v").transform(plain).select("user_id", "v").collect()}
    got = {r["user_id"]: r["features"] for r in md.scoring_vectors(rows, enc, CONFIG).collect()}
    assert len(want) == labelled.count() + 1 and got.keys() == want.keys()
    assert all(got[k].toArray().tolist() == want[k].toArray().tolist() for k in want)


def test_second_fit_gives_equal_scores(spark, run, tmp_path):
    result, labelled, root = run
    again = modeling.train_and_save(labelled, str(tmp_path / "again"), CONFIG)
    assert again.best_iteration == result.best_iteration
    before = {r["user_id"]: r["probability"] for r in spark.read.parquet(f"{root}/scored").collect()}
    after = {r["user_id"]: r["probability"] for r in spark.read.parquet(f"{again.root}/scored").collect()}
    assert before == after


def test_fit_is_the_same_for_any_partitions(spark, run):
    _, _, root = run
    vec = md.read_vectors(spark, f"{root}/train_vectors")
    config = Config(max_iter=3, max_depth=3)
    one, many = (md.fit_trees(rows, config) for rows in (vec, vec.repartition(5, "target", "user_id")))
    assert [(t.feature.tolist(), t.threshold.tolist(), t.value.tolist()) for t in one.trees] == [(t.feature.tolist(), t.threshold.tolist(), t.value.tolist()) for t in many.trees]
    assert all(t.feature[0] >= 0 for t in one.trees)


def test_losses_leave_tasks_as_sums(spark, run):
    result, _, root = run
    vec = md.read_vectors(spark, f"{root}/train_vectors").repartition(3, "user_id")
    gbt = result.model.gbt
    full = md.PropensityModel(gbt, result.model.enc, len(gbt.trees), CONFIG)
    sums = gbt.losses(vec).collect()
    # A row per tree and task, however many customers there are.
    assert len(sums) == 3 * len(gbt.trees)
    last = len(gbt.trees) - 1
    loss = mx.row_log_loss(F.col("target"), F.col("probability"))
    want = full.probability_of(vec).agg(F.sum(F.col("weight") * loss).alias("loss"), F.sum("weight").alias("weight")).first()
    got = [r for r in sums if r["iteration"] == last]
    assert sum(r["loss"] for r in got) == pytest.approx(want["loss"])
    assert sum(r["weight"] for r in got) == pytest.approx(want["weight"])


def test_sums_added_by_executors_give_the_same_trees(spark, run, monkeypatch):
    _, _, root = run
    vec = md.read_vectors(spark, f"{root}/train_vectors").repartition(5, "user_id")
    config = Config(max_iter=7, max_depth=3)
    collected = md.fit_trees(vec, config)
    monkeypatch.setattr(boosting, "COLLECTED_BYTES", 0)
    reduced = md.fit_trees(vec, config)
    assert [t.value.tolist() for t in collected.trees] == [t.value.tolist() for t in reduced.trees]


def test_only_the_lighter_sibling_is_counted():
    tree = boosting.Tree.empty(2)
    tree.feature[:2] = 0
    tree.stats[1:5, 0] = [3.0, 5.0, 2.0, 1.0]
    assert boosting.counted_nodes(tree, 1).tolist() == [1]
    # Node 2 is a leaf, so only node 1 has children.
    assert boosting.counted_nodes(tree, 2).tolist() == [4]


def test_fitting_spares_the_workers_collections_of_loaded_libraries(spark, run):
    boosting.fit(md.read_vectors(spark, f"{run[2]}/train_vectors"), CONFIG, rounds=1)

    # Waits, so that all tasks run at once and each has a worker of its own.
    def frozen(_):
        time.sleep(0.5)
        return [gc.get_freeze_count()]

    assert any(spark.sparkContext.parallelize(range(8), 8).mapPartitions(frozen).collect())
