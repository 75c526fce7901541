"""Whole text columns as UTF-8 byte arrays, so a task can treat many documents at once with numpy.

All positions are byte positions in the concatenated texts of one slice. NULL text counts
as empty. A slice holds whole documents only, so nothing is ever cut inside a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes that a task treats at once; a longer single document forms its own slice.
SLICE_BYTES = 3_000_000
# Text bytes whose share of a table one task gathers at most, apart from longer single documents.
GROUP_BYTES = 16_000_000
# Tables of powers grow in steps of this size, so that slices of about equal length share one.
POWERS_STEP = 1 << 20

# Lower-cases A-Z only and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)


_kept: dict[object, object] = {}


def kept_in_worker(key: object, make: Callable[[], object]) -> object:
    """What ``make`` builds, kept from task to task until the worker needs something else.

    Spark reuses Python workers for all stages, so only one such object stays in memory.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets): text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``. Binary values are taken as they are."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` text bytes, each text whole."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = column_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def group_count(texts: DataFrame, text: str = "text") -> int:
    """Into how many groups to deal what is gathered about the texts, so that groups don't grow with the table."""
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))


def map_texts(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]], schema: str, text: str = "text", size: int = SLICE_BYTES
) -> DataFrame:
    """Apply a function on slices of whole texts; ``make`` builds it once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for part in text_slices(batches, text, size):
            out = one(part)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly; a bijection, so it adds no collisions."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * _MIX_1
    keys = keys ^ (keys >> np.uint64(27))
    keys = keys * _MIX_2
    return keys ^ (keys >> np.uint64(31))


class SubstringHashes:
    """64-bit hashes of any substrings of a byte array, equal for equal bytes anywhere."""

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        codes = self._sums[1:]
        codes[:] = _BYTE_CODES[data]
        codes *= self._power(_BASE, len(data))
        np.cumsum(codes, out=codes)

    @staticmethod
    def _power(base: int, size: int) -> np.ndarray:
        powers = kept_in_worker(SubstringHashes, dict)
        known = powers.get(base)
        if known is None or len(known) < size:
            known = np.full(-(-size // POWERS_STEP) * POWERS_STEP, base, np.uint64)
            known[0] = 1
            np.multiply.accumulate(known, out=known)
            powers[base] = known
        return known[:size]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = self._power(pow(_BASE, -1, 2**64), len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, by start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        inverse = self._power(pow(_BASE, -1, 2**64), n)
        return mix((self._sums[width:] - self._sums[:n]) * inverse)


def word_bounds(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, firsts) of the words of all texts; text ``i`` has words ``firsts[i]:firsts[i + 1]``.

    A word is a longest run of bytes that are no separators and lie in one text.
    """
    inside = ~separator[data]
    start, last = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    start[heads] = inside[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] = inside[tails]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def ragged_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ``range(start, start + length)`` of every pair."""
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)
