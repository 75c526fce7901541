"""Importance resampling against a plain version of the whole computation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa

from nextbrand.llm.target_resampling import resample_towards, text_features


def grams(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, size, percent, min_words):
    source = Counter(c % size for _, text in docs for c in grams(text)[1])
    wanted = Counter(c % size for text in target for c in grams(text)[1])
    s_all, t_all = float(source.total()), float(wanted.total())
    rows = []
    for key, text in docs:
        n_words, found = grams(text)
        weight = sum(math.floor(1000 * math.log((wanted[c % size] + 1.0) * (s_all + size) / ((source[c % size] + 1.0) * (t_all + size)))) for c in found)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append((key, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i for i, r in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted((*r, ranks.get(r[0])) for r in rows)


WORDS = "alpha Beta gamma éclair x1 -- wörter  END".split(" ")
# Made up for the test: short and long texts, odd characters, NULL, empty and repeated texts.
DOCS = [(i, " ".join(WORDS[(i * j + j * j) % 8] for j in range(i % 45))) for i in range(300)]
DOCS += [(1000, None), (1001, ""), (1002, "!?\n"), (1003, "q" * 100_000 + " end"), (1004, "a\x00b\x7fÄ\u2003c ﬁ")]
DOCS += [(2000 + i, "same words again " * 10) for i in range(40)]


def test_features_of_sliced_columns():
    texts = pa.array([text for _, text in DOCS], pa.string()).slice(37, 290)
    features, words = text_features(texts)
    for i, text in enumerate(texts.to_pylist()):
        n, wanted = grams(text)
        assert words[i] == n
        assert sorted(int(c) for crc, owner in features for c in crc[owner == i]) == sorted(wanted)


def test_equals_plain_version(spark):
    target = ["alpha alpha x1 éclair", None, "again same", ""]
    # The clashing columns must not matter.
    df = spark.createDataFrame([(k, t, 0, "x") for k, t in DOCS], "doc_id long, text string, score int, id string").repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample_towards(df, wanted, percent=20, min_words=10, buckets=50)
    assert sorted(map(tuple, got.collect())) == plain(DOCS, target, 50, 20, 10)


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three " * 8
    df = spark.createDataFrame([(1, text)] * 4 + [(None, text)], "doc_id long, text string")
    empty = df.limit(0)
    got = resample_towards(df, empty, percent=40).collect()
    assert len(got) == 5
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert resample_towards(empty, df).collect() == []
