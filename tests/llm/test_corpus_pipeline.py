"""The stages of the corpus pipeline on a small corpus made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rnd, n):
    return " ".join("".join(rnd.choices(["ka", "lo", "mi", "ter", "un", "sa"], k=rnd.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rnd = random.Random(3)
    item = sentence(rnd, 40)
    docs = [(i, sentence(rnd, 60), "aa", "big" if i % 10 else "small", 1) for i in range(200)]
    docs += [(500, docs[3][1], "aa", "big", 1), (501, None, "aa", "big", 1), (502, "", None, None, None), (503, "12 34", "aa", "big", 1)]
    docs += [(504, f"{sentence(rnd, 30)} {item} {sentence(rnd, 30)}", "aa", "big", 1), (505, "Qxv wjq xzq " * 60, None, "big", 1)]
    return docs, item


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())


def test_filtering_stages_drop_what_they_should(spark, corpus, scratch):
    rows, item = corpus
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    everything, stages = set(ids(docs)), dict(corpus_pipeline.STAGES)
    for name, gone in (("language_id", {501, 502, 503, 505}), ("near_duplicates", {500}), ("decontamination", {504})):
        kept = stages[name](spark, docs, scratch)
        assert kept.columns == docs.columns
        assert everything - set(ids(kept)) == gone
        assert stages[name](spark, docs.limit(0), scratch).collect() == []
    unlabelled = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in rows], SCHEMA)
    assert everything - set(ids(stages["language_id"](spark, unlabelled, scratch))) == {501, 502, 503}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files of TOKENIZER_DIR")
def test_copies_lie_far_apart_in_the_token_files(spark, corpus, scratch):
    rows = [r for r in corpus[0] if r[0] < 200]
    mixed = dict(corpus_pipeline.STAGES)["source_mix"](spark, spark.createDataFrame(rows * 3, SCHEMA), scratch)
    got = dict(corpus_pipeline.STAGES)["token_files"](spark, mixed, scratch).orderBy("start").collect()
    assert len(got) == mixed.count()
    order = [r["doc_id"] for r in got]
    assert sum(a == b for a, b in zip(order, order[1:], strict=False)) < len(order) / 20
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(got, got[1:], strict=False))
