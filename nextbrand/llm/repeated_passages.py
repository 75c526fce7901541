"""Remove passages that an earlier document already has, by a distributed sort of suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with
a smaller id. Strings never cross documents, and all are judged on the input as it is.

Sorting every suffix would multiply the data, so only suffixes at anchors take part. An
anchor is the place with the smallest hash among the ``WINDOW`` possible starts inside a
string; equal strings hold their anchor at the same place, so no repeat is missed.

1. Each task sends two hashes per anchor: 32 bits of the ``KEY`` bytes that start there, and 64
   bits of its whole surroundings. Surroundings that agree in both settle the anchor at once, inside
   a task before anything is sent. An anchor whose key never recurs is dropped.
2. For what is left, tasks exchange sorted runs of suffixes, front-coded: each suffix holds only
   the bytes in which it differs from the one before it. A loser tree merges the runs and
   carries the common prefix lengths along, so known prefixes are never compared again.
   The merged prefix lengths and the bytes to the left of each anchor tell which strings
   around it an earlier document has.

NULL and empty texts have no bytes and lose none. Rows without an id are left out. Rows that
repeat an id are one document as far as "earlier" goes. The surroundings of one anchor that
are all different meet in one task, at about 100 bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbrand.llm.textbytes import SubstringHashes, column_bytes, group_count, mix, ragged_indices, text_slices
from nextbrand.runtime import materialize

LENGTH = 50
KEY = 16
WINDOW = LENGTH - KEY + 1
LEFT = LENGTH - KEY
ALL = (1 << WINDOW) - 1

_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


def find_anchors(data: np.ndarray, offsets: np.ndarray, hashes: SubstringHashes) -> np.ndarray:
    """Places with the smallest hash (the first of equals) in some string of ``LENGTH`` bytes."""
    keys = hashes.windows(KEY)
    if len(data) < LENGTH:
        return np.zeros(0, np.int64)
    least = (keys & _HIGH) | np.arange(len(keys), dtype=np.uint64)
    width = 1
    while 2 * width <= WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = WINDOW - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    last_start = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])
    inside = ragged_indices(offsets[:-1], last_start - offsets[:-1])
    found = np.zeros(len(data), bool)
    found[(least[inside] & _LOW).astype(np.int64)] = True
    return np.flatnonzero(found)


def _surroundings(anchors: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of all strings of ``LENGTH`` bytes around each anchor, inside its text."""
    text = np.searchsorted(offsets, anchors, "right") - 1
    return text, np.maximum(anchors - LEFT, offsets[text]), np.minimum(anchors + LENGTH, offsets[text + 1])


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))


def _signed(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32).view(np.int32)


def _anchor_rows(texts: DataFrame, groups: int) -> DataFrame:
    """Per slice of texts and group of keys: the anchors' hashes, and anchors settled inside the slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = column_bytes(part.column("text"))
            hashes = SubstringHashes(data)
            anchors = find_anchors(data, offsets, hashes)
            if not len(anchors):
                continue
            text, start, end = _surroundings(anchors, offsets)
            key = hashes.of(anchors, anchors + KEY)
            around = mix(hashes.of(start, end) + (anchors - start).astype(np.uint64))
            ids = part.column("id").to_numpy()[text]
            place = anchors - offsets[text]
            order = np.lexsort((ids, around))
            first = np.append(True, around[order][1:] != around[order][:-1])
            earliest = ids[order][first][np.cumsum(first) - 1]
            known = np.zeros(len(anchors), bool)
            known[order] = ids[order] > earliest
            send = np.flatnonzero(~known)
            group = ((key[send] >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
            send = send[np.argsort(group, kind="stable")]
            edges = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=groups))])
            settled = np.flatnonzero(known)
            shares = np.linspace(0, len(settled), groups + 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(groups, dtype=np.int32)),
                    _lists(_signed(key[send] & _LOW), edges),
                    _lists(around[send].view(np.int64), edges),
                    _lists(ids[send], edges),
                    _lists(place[send].astype(np.int32), edges),
                    _lists(ids[settled], shares),
                    _lists(place[settled].astype(np.int32), shares),
                ],
                names=["part", "key", "around", "id", "place", "known_id", "known_place"],
            )

    lists = "key array<int>, around array<long>, id array<long>, place array<int>, known_id array<long>, known_place array<int>"
    return texts.mapInArrow(run, f"part int, {lists}")


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy() if table.num_rows else np.zeros(0, np.int64)


def _settle(table: pa.Table) -> pa.Table:
    """(id, place, settled): anchors whose surroundings an earlier document has, and open ones."""
    key, around, ids, place = (_flat(table, c) for c in ("key", "around", "id", "place"))
    order = np.lexsort((ids, around, key))
    key, around, ids, place = key[order], around[order], ids[order], place[order]
    new_key = np.append(True, key[1:] != key[:-1])[: len(key)]
    new_around = new_key | np.append(True, around[1:] != around[:-1])[: len(key)]
    settled = ids > ids[new_around][np.cumsum(new_around) - 1] if len(key) else np.zeros(0, bool)
    of_key = np.cumsum(new_key) - 1
    kinds = np.bincount(of_key[new_around]) if len(key) else np.zeros(0, np.int64)
    keep = settled | (kinds[of_key] > 1)
    known = _flat(table, "known_id")
    return pa.table(
        {
            "id": np.concatenate([known, ids[keep]]).astype(np.int64),
            "place": np.concatenate([_flat(table, "known_place"), place[keep]]).astype(np.int32),
            "settled": np.concatenate([np.ones(len(known), bool), settled[keep]]),
        }
    )


def _suffix_runs(texts: DataFrame, groups: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at open anchors, one per slice of texts and group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = column_bytes(part.column("text"))
            places = part.column("places")
            count = np.diff(places.offsets.to_numpy())
            text = np.repeat(np.arange(part.num_rows), count)
            place = places.flatten().to_numpy()
            at = offsets[text] + place
            key = SubstringHashes(data).of(at, at + KEY)
            group = (key % np.uint64(groups)).astype(np.int64)
            # One is added to every byte, so that 0 stands for places outside the text.
            ahead = at[:, None] + np.arange(LENGTH)
            suffix = np.where(ahead < offsets[text + 1][:, None], data[np.minimum(ahead, len(data) - 1)] + np.uint8(1), np.uint8(0))
            behind = at[:, None] - 1 - np.arange(LEFT)
            left = np.where(behind >= offsets[text][:, None], data[np.maximum(behind, 0)] + np.uint8(1), np.uint8(0))
            words = np.zeros((len(at), 56), np.uint8)
            words[:, :LENGTH] = suffix
            words = words.view(">u8").astype(np.uint64)
            order = np.lexsort((*(words[:, k] for k in range(6, -1, -1)), group))
            suffix, left, group = suffix[order], left[order], group[order]
            same = np.zeros(len(at), np.int64)
            differ = suffix[1:] != suffix[:-1]
            same[1:] = np.where(differ.any(1), differ.argmax(1), LENGTH)
            edge = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            same[edge] = 0
            edges = np.append(edge, len(at))
            rest = suffix[np.arange(LENGTH) >= same[:, None]]
            bytes_before = np.append(0, np.cumsum(LENGTH - same))
            ids = part.column("id").to_numpy()[text[order]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(group[edge].astype(np.int32)),
                    _lists(ids, edges),
                    _lists(place[order].astype(np.int32), edges),
                    _binary(same.astype(np.uint8), edges),
                    _binary(rest, bytes_before[edges]),
                    _binary(left.ravel(), edges * LEFT),
                ],
                names=["part", "id", "place", "same", "rest", "left"],
            )

    return texts.mapInArrow(run, "part int, id array<long>, place array<int>, same binary, rest binary, left binary")


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), data])


def decode_run(same: bytes, rest: bytes) -> list[bytes]:
    """The suffixes of a front-coded run."""
    out, before, at = [], b"", 0
    for shared in same:
        size = LENGTH - shared
        before = before[:shared] + rest[at : at + size]
        out.append(before)
        at += size
    return out


def merge_runs(runs: list[tuple[list[bytes], bytes]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of (suffixes, common prefix with the suffix before) by a loser tree.

    Yields (run, index in it, common prefix with the suffix yielded before). Two suffixes
    are compared only behind the prefix that both are known to share with the last winner.
    """
    size = 1
    while size < len(runs):
        size *= 2
    # A player is [run, index, common prefix with the last winner, suffix]; None has run out.
    players = [[r, 0, 0, s[0]] if s else None for r, (s, _) in enumerate(runs)] + [None] * (size - len(runs))

    def play(a: list | None, b: list | None) -> tuple[list | None, list | None]:
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[2] != b[2]:
            return (a, b) if a[2] > b[2] else (b, a)
        at, x, y = a[2], a[3], b[3]
        while at < LENGTH and x[at] == y[at]:
            at += 1
        winner, loser = (a, b) if at == LENGTH or x[at] < y[at] else (b, a)
        loser[2] = at
        return winner, loser

    losers: list[list | None] = [None] * size
    level = players
    while len(level) > 1:
        half = len(level) // 2
        matches = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half : 2 * half] = [loser for _, loser in matches]
        level = [winner for winner, _ in matches]
    winner = level[0]
    while winner is not None:
        run, index, shared, _ = winner
        yield run, index, shared
        suffixes, same = runs[run]
        index += 1
        winner = [run, index, same[index], suffixes[index]] if index < len(suffixes) else None
        node = (run + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _compare(table: pa.Table) -> pa.Table:
    """(id, place, strings): bit ``i`` is set if the string ``i`` bytes before the anchor has an earlier copy."""
    same = table["same"].to_pylist()
    runs = [(decode_run(s, r), s) for s, r in zip(same, table["rest"].to_pylist(), strict=True)]
    begin = np.cumsum([0, *(len(s) for s in same)])
    merged = np.fromiter((v for run, index, shared in merge_runs(runs) for v in (begin[run] + index, shared)), np.int64).reshape(-1, 2)
    order, shared = merged[:, 0], merged[:, 1]
    ids, place = _flat(table, "id")[order], _flat(table, "place")[order]
    left = np.frombuffer(b"".join(table["left"].to_pylist()), np.uint8).reshape(-1, LEFT)[order]
    # Bytes of text from each anchor on; places outside the text hold 0.
    room = np.array([LENGTH - s.count(0) for suffixes, _ in runs for s in suffixes])[order]
    strings, before = np.zeros(len(order), np.int64), np.zeros(len(order), np.uint64)
    for i in range(WINDOW):
        if i:
            before = mix(before + left[:, i - 1].astype(np.uint64) + np.uint64(1))
        fits = np.flatnonzero((room >= LENGTH - i) & ((left[:, i - 1] > 0) if i else True))
        # Equal classes share the bytes from the anchor on; the hash stands for those before it.
        ahead = np.cumsum(shared < LENGTH - i).astype(np.uint64)
        key = mix(before + mix(ahead))[fits]
        sort = np.lexsort((ids[fits], key))
        fresh = np.append(True, key[sort][1:] != key[sort][:-1])[: len(sort)]
        earliest = ids[fits][sort][fresh][np.cumsum(fresh) - 1]
        later = ids[fits][sort] > earliest
        strings[fits[sort[later]]] |= 1 << i
    some = strings > 0
    return pa.table({"id": ids[some].astype(np.int64), "place": place[some].astype(np.int32), "strings": strings[some]})


def _cut(part: pa.RecordBatch) -> pa.RecordBatch:
    """Cover the marked strings and keep the other bytes."""
    data, offsets = column_bytes(part.column("text"))
    marks = part.column("marks")
    count = np.diff(marks.offsets.to_numpy())
    text = np.repeat(np.arange(part.num_rows), count)
    flat = marks.flatten()
    at = offsets[text] + flat.field("place").to_numpy()
    strings = flat.field("strings").to_numpy()
    whole = strings == ALL
    change = np.zeros(len(data) + 1, np.int64)
    _, start, end = _surroundings(at[whole], offsets)
    which, bit = np.nonzero((strings[~whole][:, None] >> np.arange(WINDOW)) & 1)
    begin = at[~whole][which] - bit
    change += np.bincount(np.concatenate([start, begin]), minlength=len(change)) - np.bincount(np.concatenate([end, begin + LENGTH]), minlength=len(change))
    gone = np.cumsum(change[:-1]) > 0
    opens, closes = gone.copy(), gone.copy()
    opens[1:] &= ~gone[:-1]
    closes[:-1] &= ~gone[1:]
    heads, tails = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    opens[heads], closes[tails] = gone[heads], gone[tails]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    edges = np.searchsorted(opens, offsets)
    owner = np.repeat(np.arange(part.num_rows), np.diff(edges))
    spans = pa.StructArray.from_arrays([pa.array(opens - offsets[owner]), pa.array(closes - offsets[owner])], ["start", "end"])
    kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
    return pa.RecordBatch.from_arrays(
        [part.column("id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans), _binary(data[~gone], kept)],
        names=["id", "n_bytes", "removed", "kept"],
    )


def remove_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``removed`` byte spans (start, end) and ``kept`` bytes."""
    spark = df.sparkSession
    texts = df.select(df[id_col].cast("long").alias("id"), df[text_col].alias("text")).where(F.col("id").isNotNull())
    groups = group_count(texts)
    anchors = _anchor_rows(texts, groups).groupBy("part").applyInArrow(_settle, "id long, place int, settled boolean")
    anchors = materialize(anchors, spark, "anchors")
    open_places = anchors.where("NOT settled").groupBy("id").agg(F.collect_list("place").alias("places"))
    runs = _suffix_runs(texts.join(open_places, "id"), groups)
    compared = runs.groupBy("part").applyInArrow(_compare, "id long, place int, strings long")
    settled = anchors.where("settled").select("id", "place", F.lit(ALL).cast("long").alias("strings"))
    marks = settled.unionByName(compared).groupBy("id").agg(F.collect_list(F.struct("place", "strings")).alias("marks"))
    none = F.array().cast("array<struct<place: int, strings: long>>")
    marked = texts.join(marks, "id", "left").select("id", "text", F.coalesce("marks", none).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield _cut(part)

    return marked.mapInArrow(cut, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_col)
