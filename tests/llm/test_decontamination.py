"""Benchmark passages are found with edits and clean texts left alone, on texts made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from nextbrand.llm import decontamination
from nextbrand.llm.decontamination import banded_edits, find_benchmark_passages
from nextbrand.llm.textbytes import map_texts, text_slices


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n))


def edited(rng: random.Random, text: str, edits: int) -> str:
    chars = list(text)
    for at in sorted(rng.sample(range(len(chars)), edits), reverse=True):
        chars[at : at + 1] = rng.choice([[], ["z"], [chars[at], "z"]])
    return "".join(chars)


def best_edits(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for byte in item:
        new = [row[0] + 1]
        for j, other in enumerate(text):
            new.append(min(row[j] + (byte != other), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_banded_alignment_equals_the_full_table():
    rng = random.Random(3)
    for edits in range(5):
        item = words(rng, 10)
        text = words(rng, 5) + " " + edited(rng, item, edits) + " " + words(rng, 5)
        shift = len(text.split(" ", 5)[0]) + sum(len(w) + 1 for w in text.split(" ")[1:5]) + 1
        got, _ = banded_edits(np.frombuffer(item.encode(), np.uint8), np.frombuffer(text.encode(), np.uint8), shift, 6)
        assert got == best_edits(item.encode(), text.encode())


def test_finds_edited_passages_only(spark):
    rng = random.Random(7)
    items = [words(rng, 30 + i) for i in range(12)]
    rows, want = [], set()
    for i, item in enumerate(items):
        rows.append((3 * i, words(rng, 40) + "\n" + item.upper() + "!  " + words(rng, 20)))
        rows.append((3 * i + 1, edited(rng, item, 4)))
        rows.append((3 * i + 2, words(rng, 60) + item[: len(item) // 2]))
        want |= {(3 * i, i), (3 * i + 1, i)}
    rows += [(1000, None), (1001, ""), (1002, "short"), (1003, words(rng, 4000) + " " + items[3])]
    want.add((1003, 3))
    df = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([*enumerate(items), (77, None), (78, ""), (79, "tiny")], "item_id int, text string")
    found = find_benchmark_passages(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert len(found) == len(want) and all(r.edits <= 4 for r in found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a passage that is long enough")], "item_id int, text string")
    some = spark.createDataFrame([(1, "a passage that is long enough")], "doc_id long, text string")
    assert find_benchmark_passages(none, items).count() == 0
    assert find_benchmark_passages(some, items.limit(0)).count() == 0
    assert find_benchmark_passages(some, items).count() == 1


def test_finds_items_with_replaced_words_and_missing_ends(spark):
    rng = random.Random(11)
    items = [words(rng, rng.randint(25, 60)) for _ in range(60)]

    def replaced(text: str) -> str:
        parts = text.split(" ")
        for at in rng.sample(range(len(parts)), 3):
            parts[at] = words(rng, 1)
        return " ".join(parts)

    changes = [replaced, lambda text: text[: len(text) * 4 // 5], lambda text: text[len(text) // 5 :]]
    rows = [(100 * c + i, f"{words(rng, 50)} {change(item)} {words(rng, 50)}") for c, change in enumerate(changes) for i, item in enumerate(items)]
    clean = [(1000 + i, f"{words(rng, 80)} {item[: len(item) // 2]} {words(rng, 80)}") for i, item in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(spark.createDataFrame(rows + clean, "doc_id long, text string"), benchmark).collect()}
    for c in range(len(changes)):
        assert sum((100 * c + i, i) in found for i in range(len(items))) >= 0.9 * len(items)
    # Nothing is found that a full comparison of item and text would not find.
    texts = dict(rows + clean)
    for doc, i in found:
        size = len(items[i])
        parts = (items[i], items[i][: -(-size * 4 // 5)], items[i][size // 5 :])
        assert any(best_edits(part.encode(), texts[doc].encode()) <= 0.15 * len(part) for part in parts)
    assert not any(doc >= 1000 for doc, _ in found)


def test_too_large_a_budget_is_an_error(spark):
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="edit_share"):
        find_benchmark_passages(some, some.withColumnRenamed("doc_id", "item_id"), edit_share=0.3)


def test_search_of_a_large_batch_takes_little_memory(spark, monkeypatch):
    sizes, searches = [], []

    def noted(rows, make, schema, **options):
        searches.append(make())
        sizes.append(options)
        return map_texts(rows, make, schema, **options)

    monkeypatch.setattr(decontamination, "map_texts", noted)
    rng = random.Random(8)
    item = words(rng, 30)
    texts = [words(rng, 500) for _ in range(999)] + [item]
    find_benchmark_passages(spark.createDataFrame([(1, "")], "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(1000), pa.int64()), "text": pa.array(texts)})
    searches[0](batch.slice(0, 1))
    tracemalloc.start()
    found = [out for part in text_slices([batch], **sizes[0]) if (out := searches[0](part)) is not None]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [out.column(0).to_pylist() for out in found] == [[999]]
    assert most < 50_000_000
