"""Draw the documents that look most like a target text collection.

Importance resampling with hashed n-gram features: every run of one to three consecutive
words falls into a bucket by its CRC-32. A bucket's gain is the rounded-down log ratio of its
smoothed share in the target texts to that in the documents. A document's weight is the sum of gains over its
features, and its score adds Gumbel noise from a hash of seed and id. Taking the highest
scores then is a random draw without replacement in proportion to the weights' exponentials,
and a rerun repeats it.

Inside tasks, Arrow kernels lower-case and split whole texts and number the words. An
n-gram is the pair of its shorter n-gram's number and its last word's, so hashes are computed
once per distinct pair, from those of its parts.

NULL and empty texts have no words, no features and weight 0. Repeated rows are treated one
by one. A NULL id draws its noise as an empty one. An empty target makes all gains depend on
the documents alone; an empty table gives an empty result. Columns other than id and text
are not read.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbrand.llm.textbytes import column_bytes, map_texts, text_slices
from nextbrand.runtime import materialize

BUCKETS = 10_000
LONGEST = 3
# ASCII characters that are neither letters nor digits, once A-Z are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A task's partition and row number share one id: the row number has the lower 33 bits.
ROW_BITS = 33


def _zero_byte_tables() -> np.ndarray:
    """``tables[k][j][b]``: the CRC-32 state ``b << 8 * j`` after ``2 ** k`` zero bytes."""
    one = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
    one = one ^ one[0]
    state = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
    tables = [(state >> np.uint32(8)) ^ one[state & np.uint32(255)]]
    for _ in range(31):
        tables.append(_advance(tables[-1], tables[-1]))
    return np.array(tables)


def _advance(table: np.ndarray, state: np.ndarray) -> np.ndarray:
    out = table[0][state & np.uint32(255)]
    for j in (1, 2, 3):
        out = out ^ table[j][(state >> np.uint32(8 * j)) & np.uint32(255)]
    return out


_ZERO_BYTES = _zero_byte_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of each left text followed by its right one, from their own CRCs."""
    left = left.copy()
    for bit in range(int(right_bytes.max(initial=0)).bit_length()):
        at = np.flatnonzero((right_bytes >> bit) & 1)
        left[at] = _advance(_ZERO_BYTES[bit], left[at])
    return left ^ right


def text_features(texts: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """((CRC, text) of all n-grams for each n, words per text)."""
    # ascii_lower misplaces the texts of a sliced array, so it gets one that starts at 0.
    data, offsets = column_bytes(texts)
    whole = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))
    lists = pc.split_pattern_regex(pc.ascii_lower(whole), SEPARATORS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    owner = owner[real.to_numpy(zero_copy_only=False)]
    coded = words.filter(real).dictionary_encode()
    word, spellings = coded.indices.to_numpy().astype(np.int64), [w.encode() for w in coded.dictionary.to_pylist()]
    follow = np.array([zlib.crc32(b" " + w) for w in spellings], np.uint32)
    follow_bytes = np.array([len(w) + 1 for w in spellings], np.int64)
    crc, gram = np.array([zlib.crc32(w) for w in spellings], np.uint32), word
    out = [(crc[gram], owner)]
    for n in range(2, LONGEST + 1):
        last = np.arange(n - 1, len(word))
        last = last[owner[last] == owner[last - n + 1]]
        # ``gram`` is indexed by an n-gram's last word.
        pairs = pa.array(gram[last - 1] * len(spellings) + word[last]).dictionary_encode()
        distinct = pairs.dictionary.to_numpy()
        head, tail = distinct // max(1, len(spellings)), distinct % max(1, len(spellings))
        crc = joined_crc(crc[head], follow[tail], follow_bytes[tail])
        gram = np.zeros(len(word), np.int64)
        gram[last] = pairs.indices.to_numpy()
        out.append((crc[gram[last]], owner[last]))
    return out, np.bincount(owner, minlength=len(texts))


def bucket_counts(df: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches):
            for crc, _ in text_features(part.column(0))[0]:
                total += np.bincount(crc % np.uint32(buckets), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    rows = df.select(df[text_col].alias("text")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    size, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size)))) for s, t in zip(source.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def weigh_texts(df: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight) of every row."""
    shared = df.sparkSession.sparkContext.broadcast(gains)

    def make():
        gain = shared.value

        def weigh(part: pa.RecordBatch) -> pa.RecordBatch:
            features, words = text_features(part.column(1))
            count, weight = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
            for crc, owner in features:
                size = np.bincount(owner, minlength=part.num_rows)
                sums = np.concatenate([[0], np.cumsum(gain[crc % np.uint32(len(gain))])])
                ends = np.cumsum(size)
                count, weight = count + size, weight + sums[ends] - sums[ends - size]
            return pa.RecordBatch.from_arrays([part.column(0), pa.array(words), pa.array(count), pa.array(weight)], names=["id", "n_words", "n_features", "weight"])

        return weigh

    kind = df.schema[id_col].dataType.simpleString()
    return map_texts(df.select(df[id_col].alias("id"), df[text_col].alias("text")), make, f"id {kind}, n_words long, n_features long, weight long")


def gumbel_thousandths(seed: int, key: Column) -> Column:
    """Gumbel noise in thousandths, rounded down, from the SHA-256 of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    u = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(u)))


def rank_highest(rows: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` for the highest ``percent`` of rows by score, then smaller id; the others get NULL.

    Rows are dealt into ranges of the order and sorted there, so each knows its place in its
    range; the sizes of the ranges, one small row each, give the places before it.
    """
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    # Written, so that ranges and places stay as they are whatever is computed again.
    ordered = materialize(ordered, rows.sparkSession, "resampling-order").withColumn("range", F.shiftright("place", ROW_BITS))
    sizes = ordered.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy()).alias("all"))
    place = F.col("before") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return ordered.join(F.broadcast(before), "range").select(*rows.columns, F.when(place * 100 <= F.col("all") * percent, place).alias("rank"))


def resample_towards(
    df: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = BUCKETS, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: id, n_words, n_features, weight, score, and rank if it was drawn.

    ``percent`` of the rows with at least ``min_words`` words are drawn, rounded down.
    """
    gains = bucket_gains(bucket_counts(df, text_col, buckets), bucket_counts(target, text_col, buckets))
    weighed = weigh_texts(df, gains, id_col, text_col).withColumn("score", F.col("weight") + gumbel_thousandths(seed, F.col("id")))
    weighed = materialize(weighed, df.sparkSession, "resampling-scores")
    short = F.col("n_words") < min_words
    rest = weighed.where(short).withColumn("rank", F.lit(None).cast("long"))
    return rank_highest(weighed.where(~short), percent).unionByName(rest).withColumnRenamed("id", id_col)
