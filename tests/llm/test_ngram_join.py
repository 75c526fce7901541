"""Groups of similar texts against comparing all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from nextbrand.llm.components import connected_components
from nextbrand.llm.ngram_join import link_similar_texts


def ngrams(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups_by_force(rows: list[tuple[int, str | None]], n: int, percent: int) -> dict[int, int]:
    sets = {i: ngrams(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in sets}


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    common = " ".join(rng.choices(vocabulary, k=12))
    rows, base = [], None
    for i in range(420):
        if i % 7 == 0:
            base = rng.choices(vocabulary, k=rng.choice([3, 8, 40, 90]))
        words = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, " ".join(words) + (" " + common if i % 3 == 0 else "")))
    # A chain in which neighbours link but its ends do not.
    chain = [f"c{i}" for i in range(60)]
    for i in range(20):
        rows.append((1000 - i, " ".join(chain[i : i + 40])))
    return rows + [(2000, None), (2001, ""), (2002, " \n"), (2003, "One"), (2004, "one"), (2005, "one two"), (2006, "x " * 9000), (2007, "X x x x x x")]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = made_up_texts()
    df = spark.createDataFrame([(i, t, 5, 0) for i, t in rows], "doc_id long, text string, size int, component int").repartition(5)
    got = {r.doc_id: (r.n_ngrams, r.component) for r in link_similar_texts(df, words, percent).collect()}
    want = groups_by_force(rows, words, percent)
    assert got == {i: (len(ngrams(t, words)), want[i]) for i, t in rows}


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, 50), (50, 75), (7, 7), (200, 100)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, 50: 50, 75: 50, 100: 50, 200: 50}


def test_empty_table(spark):
    assert link_similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
