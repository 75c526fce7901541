"""Exact copies against grouping by the whole normalised text, on rows made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from nextbrand.llm.exact_copies import find_exact_copies


def lower_ascii(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_groups_equal_brute_force(spark):
    long = "abcdefghij" * 30
    texts = [None, "", "A b", "a B", "ÀÉ", "àé", long, long.upper(), long + "x", long[:-1] + "J", "ab" * 8, "ab" * 8, "ba" * 8, "a", None]
    df = spark.createDataFrame([(i, t, 0, "n") for i, t in enumerate(texts)], "doc_id long, text string, size int, name string")
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lower_ascii(t)].append(i)
    want = {}
    for text, ids in groups.items():
        for i in ids:
            want[i] = (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in find_exact_copies(df, block_chars=16).collect()}
    assert got == want


def test_empty_table(spark):
    assert find_exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
