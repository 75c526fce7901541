"""Find benchmark passages in texts by q-gram lemma filtering and banded alignment.

A passage of ``m`` characters that occurs in a text with at most ``k`` edited characters in ``r``
runs shares at least ``m - q + 1 - k - r * (q - 1)`` q-grams with that place, and their shifts
(place in the text minus place in the item) differ by at most ``k``. So shared q-grams are
counted in overlapping bands of shifts; only bands that reach the bound are verified, by an
alignment that stays inside the band. The edit budget is a share of the passage's length, in runs
of ``RUN`` characters on average, as replaced words make them. Short passages get fewer
edits, so that a quarter of their q-grams always has to match.

An item counts as found if the whole of it, all but its last fifth or all but its first fifth
lies within its budget.

Texts and items are compared in lower case (A-Z), with every run of blanks and ASCII
punctuation as one blank. Items shorter than ``q`` bytes after that cannot be told from
chance and match nothing, as do NULL and empty texts and items. Benchmarks of any size are
matched in blocks of bounded size, each against all documents. A repeated item or document
reports its own matches; rows without a document id are searched like any other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbrand.llm.textbytes import LOWER, SubstringHashes, column_bytes, map_texts, ragged_indices

Q = 10
EDIT_SHARE = 0.15
# Mean length of a run of edited characters that the filter allows for.
RUN = 2.5
# Share of a passage's q-grams that must match in any case.
LEAST_SHARED = 0.25
# The parts of an item that count as the item: where they start and end, as shares of its length.
REGIONS = ((0.0, 1.0), (0.0, 0.8), (0.2, 1.0))
# Text bytes of the benchmark items that are matched in one pass over the documents.
BLOCK_BYTES = 8_000_000
# Text bytes searched at once; the search needs about 40 times their memory.
SEARCHED_BYTES = 500_000

_PLAIN = LOWER.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def plain_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as they are compared: (bytes, offsets)."""
    data = _PLAIN[data]
    blank = data == 0x20
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    keep[heads] = ~blank[heads]
    kept = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], kept[offsets]


def banded_edits(item: np.ndarray, text: np.ndarray, shift: int, budget: int) -> tuple[int, int]:
    """(fewest edits, end) of the item in ``text`` with shifts from ``shift - budget`` to ``shift + budget``.

    The item may start and end anywhere in the band; more than ``budget`` edits count as budget + 1.
    """
    width = 2 * budget + 1
    column = np.arange(width)
    row = np.where((shift - budget + column >= 0) & (shift - budget + column <= len(text)), 0, budget + 1)
    for i, byte in enumerate(item):
        at = i + shift - budget + column
        inside = (at >= 0) & (at < len(text))
        step = row + np.where(inside, text[np.clip(at, 0, max(len(text) - 1, 0))] != byte, budget + 1)
        step[:-1] = np.minimum(step[:-1], row[1:] + 1)
        row = np.minimum(np.minimum.accumulate(step - column) + column, budget + 1)
        if row.min() > budget:
            return budget + 1, -1
    best = int(np.argmin(row))
    return int(row[best]), min(len(item) + shift - budget + best, len(text))


def edit_budgets(lengths: np.ndarray, q: int, edit_share: float) -> tuple[np.ndarray, np.ndarray]:
    """(edits allowed, q-grams that must be shared) of passages with these lengths."""
    budgets = np.floor(lengths * edit_share).astype(np.int64)

    def bound(edits: np.ndarray) -> np.ndarray:
        return lengths - q + 1 - edits - np.ceil(edits / RUN).astype(np.int64) * (q - 1)

    while (high := (budgets > 0) & (bound(budgets) < LEAST_SHARED * lengths)).any():
        budgets = budgets - high
    return budgets, bound(budgets)


class ItemIndex:
    """Sorted q-gram postings of a block of benchmark items."""

    def __init__(self, ids: list, texts: list[str], q: int, edit_share: float) -> None:
        self.ids, self.q = ids, q
        self.data, self.offsets = plain_text(*column_bytes(pa.array(texts, pa.string())))
        self.lengths = np.diff(self.offsets)
        self.budgets, _ = edit_budgets(self.lengths, q, edit_share)
        # Per region and item: first and last byte, edits allowed, q-grams needed.
        self.regions = []
        for low, high in REGIONS:
            first, last = np.floor(self.lengths * low).astype(np.int64), np.ceil(self.lengths * high).astype(np.int64)
            self.regions.append((first, last, *edit_budgets(last - first, q, edit_share)))
        keys = SubstringHashes(self.data).windows(q)
        starts = np.arange(len(keys) + 1)[: len(keys)]
        owner = np.searchsorted(self.offsets, starts, "right") - 1
        inside = starts + q <= self.offsets[owner + 1]
        keys, starts, owner = keys[inside], starts[inside], owner[inside]
        order = np.argsort(keys, kind="stable")
        self.item, self.place = owner[order], (starts - self.offsets[owner])[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.present = np.zeros(1 << 22, bool)
        self.present[self.keys >> np.uint64(42)] = True

    def shared(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text position, item, item position) of every q-gram that texts and items share."""
        maybe = np.flatnonzero(self.present[keys >> np.uint64(42)])
        if not len(self.keys) or not len(maybe):
            return (np.zeros(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        hit = self.keys[at] == keys[maybe]
        at, where = at[hit], maybe[hit]
        postings = ragged_indices(self.first[at], self.count[at])
        return np.repeat(where, self.count[at]), self.item[postings], self.place[postings]

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) of every item found, the best place of each."""
        where, item, place = self.shared(SubstringHashes(data).windows(self.q))
        text = np.searchsorted(offsets, where, "right") - 1
        inside = where + self.q <= offsets[text + 1]
        where, item, place, text = where[inside], item[inside], place[inside], text[inside]
        shift = where - place
        # Bands of 2 (k + 1) shifts overlap by half, so k edits never leave one band.
        band = shift // (self.budgets[item] + 1)
        n = len(where)
        rows = np.column_stack([np.tile(text, 2), np.tile(item, 2), np.concatenate([band, band - 1]), np.tile(place, 2)])
        rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))] if n else rows
        if not n:
            return []
        fresh = np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])
        rows = rows[fresh]
        edge = np.flatnonzero(np.concatenate([[True], (rows[1:, :3] != rows[:-1, :3]).any(axis=1)]))
        text, item, band, _ = rows[edge].T
        place, owner = rows[:, 3], np.repeat(item, np.diff(np.append(edge, len(rows))))
        full = np.zeros((len(REGIONS), len(edge)), bool)
        for r, (first, last, _, bounds) in enumerate(self.regions):
            inside = (place >= first[owner]) & (place + self.q <= last[owner])
            full[r] = np.add.reduceat(inside.astype(np.int64), edge) >= np.maximum(bounds[item], 1)
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for g in np.flatnonzero(full.any(axis=0)):
            t, i = int(text[g]), int(item[g])
            # Wherever one band has found the item unchanged, others can't do better.
            if found.get((t, i), (1,))[0] == 0:
                continue
            best = self._verify(i, data[offsets[t] : offsets[t + 1]], int(band[g] + 1) * int(self.budgets[i] + 1) - int(offsets[t]), np.flatnonzero(full[:, g]))
            if best and best < found.get((t, i), (len(data),)):
                found[t, i] = best
        return [(t, i, start, end, edits) for (t, i), (edits, start, end) in found.items()]

    def _verify(self, i: int, text: np.ndarray, middle: int, regions: np.ndarray) -> tuple[int, int, int] | None:
        """(edits, start, end) of the first of the item's regions that lies in the text around a shift."""
        item = self.data[self.offsets[i] : self.offsets[i + 1]]
        start = text.tobytes().find(item.tobytes())
        if start >= 0:
            return 0, start, start + len(item)
        for r in regions:
            first, last, budget = (int(column[i]) for column in self.regions[r][:3])
            edits, end = banded_edits(item[first:last], text, middle + first, 2 * int(self.budgets[i]) + 1)
            if edits <= budget:
                return edits, max(0, end - (last - first)), end
        return None


def find_benchmark_passages(
    df: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    q: int = Q,
    edit_share: float = EDIT_SHARE,
) -> DataFrame:
    """(id, item, start_byte, end_byte, edits): one row per document and benchmark item found in it.

    Positions are bytes of the compared form of the text. If only a part of the item was
    found, positions and edits are those of that part.
    """
    if edit_share * (1 + (q - 1) / RUN) > 1 - LEAST_SHARED:
        raise ValueError(f"edit_share {edit_share} leaves too few {q}-grams to find edited passages; use a smaller share or q")
    spark = df.sparkSession
    items = benchmark.select(benchmark[item_col].alias("item"), benchmark[item_text_col].alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    id_kind, item_kind = df.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    item_type = None
    found = None
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        item_type = table.schema.field("item").type
        shared = spark.sparkContext.broadcast((table["item"].to_pylist(), table["text"].to_pylist()))

        def make(shared=shared, item_type=item_type):
            index = ItemIndex(*shared.value, q, edit_share)

            def search(part: pa.RecordBatch) -> pa.RecordBatch | None:
                hits = index.matches(*plain_text(*column_bytes(part.column(1))))
                if not hits:
                    return None
                text, item, *numbers = zip(*hits, strict=True)
                return pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), pa.array([index.ids[i] for i in item], item_type), *(pa.array(c, pa.int64()) for c in numbers)],
                    names=["id", "item", "start_byte", "end_byte", "edits"],
                )

            return search

        one = map_texts(rows, make, f"id {id_kind}, item {item_kind}, start_byte long, end_byte long, edits long", size=SEARCHED_BYTES)
        found = one if found is None else found.unionByName(one)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})
