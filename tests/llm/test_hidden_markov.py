"""The hidden Markov model against plain recursions and plain word counts, on made-up texts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from nextbrand.llm import hidden_markov
from nextbrand.llm.hidden_markov import HiddenMarkovModel, Words, count_words, learn_vocabulary, score_texts, train


def test_likelihood_and_counts_equal_the_sum_over_all_paths(monkeypatch):
    monkeypatch.setattr(hidden_markov, "BLOCK", 3)
    model = HiddenMarkovModel.random(2, np.array([5.0, 1.0, 2.0]), 1)
    texts = [[0], [2, 1, 0, 0, 2, 1, 1], [1, 1, 0, 2]]
    firsts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    classes = np.array(sum(texts, []))
    want_counts, want_logs = np.zeros(2 + 4 + 6), []
    for text in texts:
        total, counts = 0.0, np.zeros(12)
        for path in itertools.product(range(2), repeat=len(text) + 1):
            p = model.start[path[0]]
            one = np.zeros(12)
            one[path[0]] += 1
            for a, b, c in zip(path, path[1:], text, strict=False):
                p *= model.move[a, b] * model.emit[b, c]
                one[2 + 2 * a + b] += 1
                one[6 + 3 * b + c] += 1
            total += p
            counts += p * one
        want_logs.append(math.log(total))
        want_counts += counts / total
    assert np.allclose(model.log_likelihood(classes, firsts), want_logs)
    assert np.allclose(model.expected_counts(classes, firsts), want_counts)


def test_scores_follow_the_counts_and_beat_them(spark):
    rng = random.Random(2)
    # Two made-up languages: the state tells which words to expect.
    tongues = [[f"a{i}" for i in range(60)], [f"Ü{i}." for i in range(60)]]
    rows = [(i, " \n".join(rng.choices(tongues[i % 2], k=rng.randint(1, 60)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "A1 never-seen"), (903, " ".join(rng.choices(tongues[0], k=5000)))]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, part int")
    training = df.where("doc_id % 5 != 0")
    got = {r.doc_id: r for r in score_texts(df, training, states=2, sample_texts=100).collect()}
    assert len(got) == len(rows)

    def words(text: str | None) -> list[str | None]:
        return [*(text or "").replace("A", "a").split(), None]

    counts = Counter(w for i, t in rows if i % 5 for w in words(t))
    n, v = sum(counts.values()), len(counts)
    for i, text in rows:
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words(text))
        assert got[i].base_score == pytest.approx(base, abs=1e-6)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(words(text)), n)
        assert got[i].n_known == sum(w in counts for w in words(text))
    held_out = [r for i, r in got.items() if i % 5 == 0 and i < 400]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.2 * sum(r.n_tokens for r in held_out)


def test_training_settles_on_all_texts(spark):
    rng = random.Random(3)
    # Made-up languages, the second too rare for the sample of the starting values.
    tongues = [[f"a{i}" for i in range(40)], [f"b{i}" for i in range(40)]]
    rows = [(i, " ".join(rng.choices(tongues[i % 20 == 0], k=40))) for i in range(300)]
    texts = spark.createDataFrame(rows, "id long, text string")
    vocabulary = learn_vocabulary(count_words(texts), len(rows))
    model = train(texts, vocabulary, states=2, sample_texts=3)
    tokens = vocabulary.token_classes(Words.of(pa.array([t for _, t in rows])))
    following = HiddenMarkovModel.from_counts(model.expected_counts(*tokens), 2, vocabulary.classes)
    now, then = (m.log_likelihood(*tokens).sum() for m in (model, following))
    assert then - now < 1e-4 * abs(now)


def test_starting_texts_are_read_by_all_tasks(spark, monkeypatch):
    # Every text is the number of the task that reads it.
    task = F.udf(lambda _: str(TaskContext.get().partitionId()))
    texts = spark.range(0, 400, numPartitions=8).select("id", task("id").alias("text"))
    seen = []
    monkeypatch.setattr(hidden_markov, "train_round", lambda rows, _, model: (seen.append({r.text for r in rows.collect()}), (model, 0.0))[1])
    train(texts, learn_vocabulary(count_words(texts), 400), sample_texts=300, sample_rounds=1)
    assert len(seen[0]) == 8


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(none, some).count() == 0
    row = score_texts(some, none).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score <= 0


def test_rounds_over_all_texts_read_no_words_again(spark, monkeypatch):
    texts = spark.createDataFrame([(i, f"a{i % 7} b c{i % 3}" if i % 10 else None) for i in range(60)], "id long, text string")
    vocabulary = learn_vocabulary(count_words(texts), 60)
    seen, one_round = [], hidden_markov.train_on_classes
    monkeypatch.setattr(hidden_markov, "train_on_classes", lambda tokens, model: (seen.append(tokens), one_round(tokens, model))[1])
    train(texts, vocabulary, states=2, sample_texts=5, sample_rounds=1)
    assert len(seen) > 2 and all(tokens.columns == ["classes"] and tokens.inputFiles() for tokens in seen[1:])
    classes, firsts = vocabulary.token_classes(Words.of(pa.array([r.text for r in texts.collect()])))
    stored = b"".join(r.classes for r in seen[1].collect())
    assert sorted(np.frombuffer(stored, np.min_scalar_type(vocabulary.classes))) == sorted(classes) and len(classes) == firsts[-1]
