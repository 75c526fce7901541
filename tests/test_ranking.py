"""Ranks computed in buckets against a plain sort."""

from __future__ import annotations

import random

from nextbrand.functions.ranking import frequency_rank


def test_frequency_rank_equals_a_sort(spark):
    rnd = random.Random(7)
    texts = {"", "a", "ab", "abc", "Ab", "é", "éa", "\U0001f600", None} | {"".join(rnd.choices("abz é", k=rnd.randint(1, 5))) for _ in range(200)}
    rows = [(group, text, rnd.randint(1, 4)) for group in ("x", "y") for text in texts]
    ranked = frequency_rank(spark.createDataFrame(rows, "feature string, value string, n long"), ["feature"], "n", "value")
    found = {(r["feature"], r["value"]): r["rank"] for r in ranked.collect()}
    assert len(found) == len(rows)
    for group in ("x", "y"):
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1] is not None, (r[1] or "").encode()))
        assert [found[r[:2]] for r in own] == list(range(1, len(own) + 1))


def test_frequency_rank_of_no_rows(spark):
    assert frequency_rank(spark.createDataFrame([], "feature string, value string, n long"), ["feature"], "n", "value").count() == 0
