"""Token-id files: one zstandard frame per document and a seek table at the end.

File layout, readable by any zstandard tool:

* one independent frame per document with its token ids as little-endian unsigned
  32-bit integers, in the order asked for;
* one skippable frame with the ids of those documents as little-endian signed 64-bit integers;
* a seek table in a skippable frame: compressed size, plain size and XXH64 checksum of
  every frame, the number of frames, a descriptor byte and the closing magic number.

A reader looks at the seek table and decompresses only the documents it wants. Spark's
text writer commits the files task by task, so they can lie in any store that Spark
writes to, and a lost executor leaves no half file: one row holds a whole file except for
its last four bytes, which the writer adds as the row's line separator.

NULL or empty text gives a document that holds the end id alone. Rows without an id
are not written. Rows that repeat an id are all written, next to each other.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nextbrand.llm.textbytes import column_bytes, kept_in_worker, ragged_indices, text_slices
from nextbrand.runtime import materialize

SKIPPABLE_IDS, SKIPPABLE_TABLE = 0x184D2A5D, 0x184D2A5E
CLOSING_MAGIC = struct.pack("<I", 0x8F92EAB1)
CHECKSUM_FLAG = 0x80
# Distinct pieces of text whose ids a worker remembers before it starts afresh; about 200 bytes each.
REMEMBERED_PIECES = 300_000
# Pieces encoded at once.
PIECES_AT_ONCE = 5_000


def _stands_alone(piece: str) -> bool:
    """Whether the piece starts with a single blank and ends visibly, so others may stand before and after it."""
    return len(piece) > 1 and piece[0] == " " and not piece[1].isspace() and not piece[-1].isspace()


class TextEncoder:
    """Token ids of whole texts, with each distinct piece of text encoded once per worker.

    A byte-level tokenizer that splits words by its standard pattern always starts a new
    token at a single blank between two visible characters. Texts can therefore be cut
    there, and the ids of the pieces joined are the ids of the text. For the same reason new
    pieces are encoded as one text, whose ids are told apart by their bytes. Any other tokenizer,
    and any slice that spells one of the tokenizer's special tokens, is encoded text by text.
    """

    def __init__(self, path: str) -> None:
        # A Spark task has one core; threads of its own would also keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = json.loads(self.tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.by_piece = (
            spec.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and not any(" " in s for s in special)
        )
        self.special = [s.encode() for s in special]
        # A byte-level token is spelled with one character per byte.
        self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offsets of each text's ids)."""
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        if not self.by_piece or any(s in raw for s in self.special):
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            return np.concatenate(found), np.concatenate([[0], np.cumsum([len(f) for f in found])])
        cuts = self._cuts(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        slot = self._slots(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        counts = self.counts[slot]
        ids = self.ids[ragged_indices(self.starts[slot], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids, ends[np.searchsorted(cuts, offsets)]

    def _slots(self, pieces: list[str]) -> np.ndarray:
        if len(self.slots) > REMEMBERED_PIECES:
            self._forget()
        fresh = [p for p in pieces if p not in self.slots]
        if fresh:
            inner = [p for p in fresh if _stands_alone(p)]
            fresh = inner + [p for p in fresh if not _stands_alone(p)]
            parts = [self._joined(inner[i : i + PIECES_AT_ONCE]) for i in range(0, len(inner), PIECES_AT_ONCE)]
            parts += [self._joined([p]) for p in fresh[len(inner) :]]
            counts = np.concatenate([c for _, c in parts])
            self.slots.update(zip(fresh, range(len(self.slots), len(self.slots) + len(fresh)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.ids, self.counts = np.concatenate([self.ids, *(i for i, _ in parts)]), np.concatenate([self.counts, counts])
        return np.array([self.slots[p] for p in pieces], np.int64)

    def _joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of the pieces written one after the other, number of ids of each piece)."""
        found = self.tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0]
        ids = np.array(found.ids, np.uint32)
        ends = np.cumsum([len(p.encode()) for p in pieces])
        return ids, np.diff(np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1, prepend=0)

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Text bounds, and single blanks between characters that are surely no white space."""
        visible = (data > 0x20) & (data < 0x7F)
        # Two-byte characters from U+00C0 on hold no white space.
        lead = (data >= 0xC3) & (data <= 0xDF)
        cut = data == 0x20
        cut[:1] = cut[-1:] = False
        cut[1:-1] &= visible[2:] | lead[2:]
        before = visible[:-1].copy()
        before[1:] |= lead[:-2]
        cut[1:] &= before
        bound = np.append(cut, True)
        bound[offsets] = True
        return np.flatnonzero(bound)


def _frames_to_file(ids: list[int], frames: list[bytes], entries: list[tuple[int, int, int]]) -> bytes:
    """A whole file but for its closing magic number."""
    id_frame = struct.pack("<II", SKIPPABLE_IDS, 8 * len(ids)) + np.array(ids, "<i8").tobytes()
    entries = [*entries, (len(id_frame), 0, 0)]
    table = b"".join(struct.pack("<III", *e) for e in entries) + struct.pack("<IB", len(entries), CHECKSUM_FLAG)
    return b"".join([*frames, id_frame, struct.pack("<II", SKIPPABLE_TABLE, len(table) + 4), table])


def write_token_files(
    df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_bytes: int = 4_000_000,
    order: Column | None = None,
) -> None:
    """Encode every text, append ``end_id``, and write files of about ``file_bytes`` under ``path``.

    Files follow each other in the order of ``order``, as do the documents in a file: by
    id unless it is given. ``F.rand(seed)`` mixes all documents.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = kept_in_worker((TextEncoder, tokenizer_path), lambda: TextEncoder(tokenizer_path)), zstandard.ZstdCompressor(level=1)
        end = struct.pack("<I", end_id)
        ids, frames, entries, size = [], [], [], 0
        for part in text_slices(batches):
            tokens, bounds = encoder.encode(*column_bytes(part.column(1)))
            raw = tokens.astype("<u4").tobytes()
            for key, a, b in zip(part.column(0).to_pylist(), bounds[:-1] * 4, bounds[1:] * 4, strict=True):
                plain = raw[a:b] + end
                frames.append(pack.compress(plain))
                entries.append((len(frames[-1]), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
                ids.append(key)
                size += len(frames[-1])
                if size >= file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([_frames_to_file(ids, frames, entries)], pa.binary())], names=["value"])
                    ids, frames, entries, size = [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([_frames_to_file(ids, frames, entries)], pa.binary())], names=["value"])

    key = df[id_col].cast("long")
    rows = df.select(key.alias("id"), df[text_col].alias("text"), (key if order is None else order).alias("order")).where(F.col("id").isNotNull())
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = rows.repartitionByRange(parts, "order").sortWithinPartitions("order").select("id", "text").mapInArrow(build, "value binary")
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option(
        "lineSep", CLOSING_MAGIC.decode("latin-1")
    ).text(path)


def seek_table(content: bytes | memoryview) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, frame starts, entries) of a file; entries are (compressed, plain, checksum)."""
    if content[-4:] != CLOSING_MAGIC:
        raise ValueError("not a token file: no seek table at its end")
    count = struct.unpack("<I", content[-9:-5])[0]
    entries = np.frombuffer(content, "<u4", 3 * count, len(content) - 9 - 12 * count).reshape(count, 3).astype(np.int64)
    starts = np.cumsum(entries[:, 0]) - entries[:, 0]
    ids = np.frombuffer(content, "<i8", count - 1, int(starts[-1]) + 8)
    return ids, starts[:-1], entries[:-1]


def read_token_files(spark: SparkSession, path: str, ids: list[int] | None = None) -> DataFrame:
    """(id, start, n_tokens, tokens) of every document, or of the wanted ids only.

    ``tokens`` holds the little-endian ids, ``start`` counts the ids of all documents
    before this one. Only wanted frames are decompressed, and each is checked against its
    checksum.
    """
    wanted = None if ids is None else np.array(sorted(ids), np.int64)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                _, _, entries = seek_table(memoryview(content.as_buffer()).cast("B"))
                yield pa.RecordBatch.from_pylist([{"path": name, "total": int(entries[:, 1].sum()) // 4}])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = memoryview(content.as_buffer()).cast("B")
                keys, starts, entries = seek_table(data)
                counts = entries[:, 1] // 4
                before = np.cumsum(counts) - counts
                take = np.arange(len(keys)) if wanted is None else np.flatnonzero(np.isin(keys, wanted))
                for some in np.array_split(take, max(1, int(entries[take, 1].sum()) // 2_000_000)):
                    plain = [unpack.decompress(data[starts[i] : starts[i] + entries[i, 0]]) for i in some]
                    for i, p in zip(some, plain, strict=True):
                        if xxhash.xxh64_intdigest(p) & 0xFFFFFFFF != entries[i, 2]:
                            raise ValueError(f"{name}: document {keys[i]} does not match its checksum")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(some), pa.string()), pa.array(keys[some]), pa.array(before[some]), pa.array(counts[some]), pa.array(plain, pa.binary())],
                        names=["path", "id", "before", "n_tokens", "tokens"],
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    # The writer names a file by its task and its place in that task.
    place = [F.regexp_extract("path", pattern, 1).cast("int") for pattern in (r"part-(\d+)-[^/]*$", r"-c(\d+)[^/-]*$")]
    earlier = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.mapInArrow(totals, "path string, total long").select(
        "path", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")
    )
    # Written first, so that Spark knows this list's size and moves no tokens to join a short one.
    offsets = materialize(offsets, spark, "token-file-offsets")
    rows = files.mapInArrow(documents, "path string, id long, before long, n_tokens long, tokens binary")
    return rows.join(offsets, "path").select("id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "tokens")
