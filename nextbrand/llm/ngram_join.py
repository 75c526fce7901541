"""Similarity join of texts on word n-grams, with the global n-gram order cut into fragments.

Two texts link when the Jaccard similarity of their sets of distinct ``words``-word n-grams
is at least ``percent`` in a hundred. The result names each text's group of directly or
indirectly linked texts.

1. Texts with the same set are one class; only its smallest id is joined.
2. All n-grams are put in one global order, common ones last. Two linked sets must share an
   n-gram among the first few of each, so only those are compared for candidates. What stands
   before the first shared n-gram is not shared, which bounds the overlap of the pair.
3. Within each shared n-gram, texts are first checked against the smallest id alone. What
   that links needs no further check among itself; then the texts of different groups that
   still share an n-gram are checked with each other. No link is lost, and a group of
   thousands of near copies takes thousands of checks, not millions.
4. A parity sketch of each set bounds the difference of a pair from below and drops pairs
   that cannot link.
5. The order is cut into fragments. Overlaps are counted in the first one, where most pairs
   already differ too much, then in each of the others, and summed per pair.

A text with fewer words than an n-gram has its whole word sequence as its only n-gram.
Without words (NULL, empty, blank) it has none and links with nothing. Rows without an id
are left out, and rows with equal ids are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbrand.llm.components import connected_components
from nextbrand.llm.textbytes import LOWER, SubstringHashes, column_bytes, mix, ragged_indices, text_slices, word_bounds
from nextbrand.runtime import materialize

FRAGMENTS = 8
SKETCH_BITS = 1024
# Text bytes hashed at once; hashing needs about 60 times their memory.
HASHED_BYTES = 500_000
# Most n-grams that the global order ranks by how common they are; all others come first.
COMMON = 1 << 20

_FACTORS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def ngram_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct n-gram hashes of all texts, offsets of each text's), a few texts at a time to save memory."""
    texts = pa.RecordBatch.from_arrays([column], names=["text"])
    sets = [_ngram_sets(part.column(0), words) for part in text_slices([texts], size=HASHED_BYTES)]
    sizes = [np.diff(offsets) for _, offsets in sets]
    return np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _ in sets)]), np.concatenate([[0], *sizes]).cumsum().astype(np.int64)


def _ngram_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = column_bytes(column)
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets)
    word = SubstringHashes(data).of(starts, ends)
    sizes = np.diff(firsts)
    count = np.where(sizes >= words, sizes - words + 1, sizes > 0).astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), count)
    start = ragged_indices(firsts[:-1], count)
    total = np.zeros(len(start), np.uint64)
    for k in range(words):
        present = k < sizes[text]
        total[present] += word[start[present] + k] * _FACTORS[k % 64]
    keys = mix(total)
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[fresh], np.searchsorted(text[fresh], np.arange(len(sizes) + 1))


def common_ngrams(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted hashes, counts) of the most common n-grams, at most ``COMMON`` of them.

    All n-grams are counted: tasks send each slice's distinct ones as plain number lists. Half a
    hash is enough here, since the counts only decide in which order n-grams are looked at.
    """
    groups = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            keys, count = np.unique(_short(ngram_sets(part.column("text"), words)[0]), return_counts=True)
            # Keys are sorted, so every group's are a stretch of them.
            edges = pa.array(np.searchsorted(keys, np.arange(groups + 1) * ((1 << 32) / groups)), pa.int32())
            columns = [pa.ListArray.from_arrays(edges, pa.array(c)) for c in (keys.astype(np.uint32).view(np.int32), count.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(groups, dtype=np.int32)), *columns], names=["part", "keys", "counts"])

    def add(table: pa.Table) -> pa.Table:
        keys, group = np.unique(table["keys"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        count = np.bincount(group, table["counts"].combine_chunks().flatten().to_numpy(), len(keys)).astype(np.int64)
        often = count > 3
        return pa.table({"key": keys[often].astype(np.int32), "count": count[often]})

    sums = texts.mapInArrow(send, "part int, keys array<int>, counts array<int>").groupBy("part").applyInArrow(add, "key int, count long")
    sums = materialize(sums, texts.sparkSession, "common-ngrams")
    # Counts above 10,000 are told apart only by their first digits, which keeps this list short.
    level = F.when(F.col("count") < 10_000, F.col("count")).otherwise(F.floor(F.log10("count") * 100) + 10_000).cast("long")
    total, least = 0, 0
    for row in sums.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > COMMON:
            break
        least = row["level"]
    common = sums.where(level >= least).select("key", "count").toArrow() if least else sums.limit(0).select("key", "count").toArrow()
    keys = common["key"].to_numpy().view(np.uint32)
    order = np.argsort(keys)
    return keys[order], common["count"].to_numpy()[order]


def _short(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(32)


def _in_global_order(keys: np.ndarray, offsets: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Each text's n-grams, rare ones first and by hash among equally common ones."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    count = np.zeros(len(keys), np.int64)
    if len(common[0]):
        short = _short(keys).astype(np.uint32)
        at = np.minimum(np.searchsorted(common[0], short), len(common[0]) - 1)
        count = np.where(common[0][at] == short, common[1][at], 0)
    return keys[np.lexsort((keys, count, text))]


def _sketches(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text the parity of its n-grams in each of ``SKETCH_BITS`` cells, as 64-bit words."""
    n = len(offsets) - 1
    text = np.repeat(np.arange(n), np.diff(offsets))
    cells = np.bincount(text * SKETCH_BITS + (keys % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=n * SKETCH_BITS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64).reshape(n, SKETCH_BITS // 64)


def _sets(texts: DataFrame, words: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(id, size, print_a, print_b, prefix, sketch) of every text."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=HASHED_BYTES):
            keys, offsets = ngram_sets(part.column("text"), words)
            size = np.diff(offsets)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(k)]) for k in (keys, mix(keys))]
            prints = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
            first = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
            prefix = _in_global_order(keys, offsets, shared.value)[ragged_indices(offsets[:-1], first)]
            sketch = _sketches(keys, offsets)
            lists = [
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(first)]), pa.int32()), pa.array(prefix.view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * sketch.shape[1], pa.int32()), pa.array(sketch.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(size), *map(pa.array, prints), *lists], names=["id", "size", "print_a", "print_b", "prefix", "sketch"]
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, size long, print_a long, print_b long, prefix array<long>, sketch array<long>")


def _fragments(texts: DataFrame, words: int) -> DataFrame:
    """(id, fragment, grams): each text's n-grams, cut at fixed places of the global hash order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=HASHED_BYTES):
            keys, offsets = ngram_sets(part.column("text"), words)
            text = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            # Hashes are sorted within each text, so a fragment is a stretch of them.
            cell = text * FRAGMENTS + (keys >> np.uint64(61)).astype(np.int64) * FRAGMENTS // 8
            edge = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else np.zeros(0, np.int64)
            grams = pa.ListArray.from_arrays(pa.array(np.append(edge, len(keys)), pa.int32()), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(cell[edge] // FRAGMENTS)), pa.array((cell[edge] % FRAGMENTS).astype(np.int32)), grams], names=["id", "fragment", "grams"]
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, fragment int, grams array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose sets are similar enough."""
    spark = pairs.sparkSession
    u = sets.select(F.col("id").alias("u"), F.col("size").alias("size_u"), F.col("sketch").alias("sketch_u"))
    v = sets.select(F.col("id").alias("v"), F.col("size").alias("size_v"), F.col("sketch").alias("sketch_v"))
    differ = F.aggregate(F.zip_with("sketch_u", "sketch_v", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    # With overlap o and difference d, o + d is the union and 2 o + d the sum of sizes.
    possible = (100 + percent) * differ <= (100 - percent) * (F.col("size_u") + F.col("size_v"))
    pairs = materialize(pairs.join(u, "u").join(v, "v").where(possible).select("u", "v", "size_u", "size_v"), spark, "candidate-pairs")
    ids = pairs.select(F.col("u").alias("id")).unionByName(pairs.select(F.col("v").alias("id"))).distinct()
    ids = materialize(ids, spark, "candidate-ids")
    grams = materialize(_fragments(texts.join(ids, "id"), words).distinct(), spark, "ngram-fragments")
    # The first fragment alone shows most unlike pairs to differ by more than they may in all.
    none = F.array().cast("array<long>")
    first = grams.where("fragment = 0")
    pairs = (
        pairs.join(first.select(F.col("id").alias("u"), F.col("grams").alias("grams_u")), "u", "left")
        .join(first.select(F.col("id").alias("v"), F.col("grams").alias("grams_v")), "v", "left")
        .select("u", "v", "size_u", "size_v", F.coalesce("grams_u", none).alias("grams_u"), F.coalesce("grams_v", none).alias("grams_v"))
        .withColumn("overlap", F.size(F.array_intersect("grams_u", "grams_v")))
    )
    differ = F.size("grams_u") + F.size("grams_v") - 2 * F.col("overlap")
    open_pairs = pairs.where((100 + percent) * differ <= (100 - percent) * (F.col("size_u") + F.col("size_v"))).drop("grams_u", "grams_v")
    open_pairs = materialize(open_pairs, spark, "open-pairs")
    others = grams.where("fragment > 0")
    of_u = open_pairs.drop("overlap").join(others.select(F.col("id").alias("u"), "fragment", F.col("grams").alias("grams_u")), "u")
    both = of_u.join(others.select(F.col("id").alias("v"), "fragment", "grams"), ["v", "fragment"])
    partial = both.select("u", "v", "size_u", "size_v", F.size(F.array_intersect("grams_u", "grams")).alias("overlap"))
    overlap = open_pairs.unionByName(partial).groupBy("u", "v", "size_u", "size_v").agg(F.sum("overlap").alias("overlap"))
    return overlap.where((100 + percent) * F.col("overlap") >= percent * (F.col("size_u") + F.col("size_v"))).select("u", "v")


def link_similar_texts(df: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_ngrams`` and ``component``, the smallest id of its group."""
    spark = df.sparkSession
    texts = df.select(df[id_col].alias("id"), df[text_col].alias("text")).where(F.col("id").isNotNull())
    sets = materialize(_sets(texts, words, percent, common_ngrams(texts, words)), spark, "ngram-sets")
    key = ["size", "print_a", "print_b"]
    classes = materialize(sets.where("size > 0").groupBy(*key).agg(F.min("id").alias("leader")), spark, "ngram-classes")
    # Joined and made distinct on the same columns, so that the sets move once.
    own = classes.dropDuplicates(["leader"]).select(F.col("leader").alias("id"), *key)
    repeated = sets.join(own, ["id", *key])
    leaders = repeated.dropDuplicates(["id", *key])

    # Taken before repeated rows are dropped: without that aggregate, Spark shuffles once for both uses below.
    first = repeated.select("id", "size", F.posexplode("prefix").alias("before", "gram")).repartition("gram")
    hubs = first.groupBy("gram").agg(F.min(F.struct("id", "size", "before")).alias("hub"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = materialize(first.join(hubs, "gram").select("gram", "id", "size", "before", "hub").distinct(), spark, "shared-ngrams")

    def may_link(u: str, v: str) -> Column:
        """Whether the sets can overlap enough if this is the first n-gram in order that they share."""
        most = F.least(F.col(f"{u}size") - F.col(f"{u}before"), F.col(f"{v}size") - F.col(f"{v}before"))
        return (100 + percent) * most >= percent * (F.col(f"{u}size") + F.col(f"{v}size"))

    stars = shared.where(may_link("", "hub.") & (F.col("id") != F.col("hub.id"))).select(F.col("id").alias("u"), F.col("hub.id").alias("v")).distinct()
    links = materialize(_linked(stars, leaders, texts, words, percent), spark, "links")
    groups = materialize(connected_components(links), spark, "groups")

    grouped = shared.select("gram", "id", "size", "before").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    a, b = grouped.alias("a"), grouped.alias("b")
    apart = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
    rest = a.join(b, apart & may_link("a.", "b.")).select(F.col("a.id").alias("u"), F.col("b.id").alias("v")).distinct().join(stars.select(F.col("v").alias("u"), F.col("u").alias("v")), ["u", "v"], "left_anti")
    more = _linked(rest, leaders, texts, words, percent)
    groups = connected_components(more.unionByName(groups.select(F.col("id").alias("u"), F.col("component").alias("v"))))

    named = classes.join(groups.withColumnRenamed("id", "leader"), "leader", "left").select(*key, F.coalesce("component", "leader").alias("component"))
    return sets.select("id", *key).join(named, key, "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_ngrams"), F.coalesce("component", "id").alias("component")
    )
