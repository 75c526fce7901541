"""Removed passages against looking up every string, on texts made up for the test."""

from __future__ import annotations

import random

from nextbrand.llm.repeated_passages import LENGTH, merge_runs, remove_repeated_passages


def by_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, list[tuple[int, int]], bytes]]:
    first: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - LENGTH + 1):
            first[data[p : p + LENGTH]] = min(first.get(data[p : p + LENGTH], i), i)
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - LENGTH + 1):
            if first[data[p : p + LENGTH]] < i:
                gone[p : p + LENGTH] = b"\1" * LENGTH
        spans, at = [], 0
        while (start := gone.find(1, at)) >= 0:
            at = gone.find(0, start)
            at = at if at >= 0 else len(gone)
            spans.append((start, at))
        out[i] = (len(data), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(9)

    def noise(n: int) -> str:
        return "".join(rng.choice("abé d") for _ in range(n))

    passages = [noise(n) for n in (30, 44, 45, 50, 51, 60, 90, 400)]
    rows: list[tuple[int, str | None]] = []
    for i in range(150):
        text = noise(rng.randint(0, 120))
        for p in rng.choices(passages, k=rng.randint(0, 4)):
            a = rng.randint(0, 8)
            text += p[a:] + noise(rng.choice([0, 1, 5, 70]))
        rows.append((i, text))
    rows += [(200 + i, t) for i, (_, t) in enumerate(rows[:20])]
    rows += [(300, None), (301, ""), (302, "a" * 49), (303, "a" * 50), (304, "a" * 500), (305, "ab" * 300), (306, "b" * 10 + "a" * 60), (-5, "ab" * 40)]
    rows += [(400, "\x00" * 80), (401, "x" + "\x00" * 70), (402, noise(20_000) + passages[-1])]
    rng.shuffle(rows)
    return rows


def test_removal_equals_brute_force(spark):
    rows = made_up_texts()
    df = spark.createDataFrame([(i, t, 0, "k") for i, t in rows], "doc_id long, text string, place int, key string").repartition(6)
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeated_passages(df).collect()}
    assert got == by_force(rows)


def test_merge_keeps_order_and_prefixes():
    rng = random.Random(1)
    runs = []
    for size in (0, 1, 7, 40, 3):
        suffixes = sorted(bytes(rng.choices(b"ab", k=8)) * 7 for _ in range(size))
        suffixes = [s[:LENGTH] for s in suffixes]
        same = [next((i for i in range(LENGTH) if a[i] != b[i]), LENGTH) for a, b in zip(suffixes, suffixes[1:], strict=False)]
        runs.append((suffixes, bytes([0, *same])[: len(suffixes)]))
    merged = [(runs[r][0][i], shared) for r, i, shared in merge_runs(runs)]
    assert [s for s, _ in merged] == sorted(s for run, _ in runs for s in run)
    for (a, _), (b, shared) in zip(merged, merged[1:], strict=False):
        assert shared == next((i for i in range(LENGTH) if a[i] != b[i]), LENGTH)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
