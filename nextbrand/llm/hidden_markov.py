"""Hidden Markov language model over words, trained by Baum-Welch and scored exactly.

Every word belongs to one class: the ``frequent`` most common words have a class each, all
other words share classes by their last letters. A latent state emits a class, and the class
its word with the word's smoothed share of the class, so every word, seen or not, has
a probability. Word counts cover all training texts.

Rounds over a bounded sample of texts only give the starting values. From there, rounds over
all training texts follow until their likelihood settles. In each round the tasks add up expected
counts, Spark sums them, and only the sums (as many as the model has parameters) reach the
driver. Forward and backward recursions run over blocks of every text at once: each block is
reduced to the matrix that carries state weights across it, so a very long text is
computed exactly and still in short steps.

Words are runs of characters other than blank, tab and line breaks, lower-cased from A-Z,
and each text ends with one end token. NULL or empty text is its end token alone. With no
training text all words are equally unknown. Rows without an id are scored like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbrand.llm.textbytes import LOWER, SubstringHashes, column_bytes, group_count, mix, text_slices, word_bounds
from nextbrand.runtime import materialize

STATES = 4
FREQUENT = 4000
ENDINGS = 1024
BLOCK = 128
SMOOTH = 0.1
# Texts and rounds that give the starting values.
SAMPLE_TEXTS = 1500
SAMPLE_ROUNDS = 12
# Training has settled when a round over all texts raises their log-likelihood by a smaller share.
SETTLED = 1e-5
# Tokens that a task treats at once in training; a longer single text is treated alone.
SLICE_TOKENS = 150_000
# Steps between two rescalings of a block's weights; doubles hold far more.
RESCALE = 12


@dataclass
class Words:
    """The words of some texts: hash and ending class of each, and where each text's words begin."""

    keys: np.ndarray
    endings: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, offsets = column_bytes(column)
        data = LOWER[data]
        starts, ends, firsts = word_bounds(data, offsets)
        last = np.zeros(len(ends), np.uint64)
        for back in (1, 2, 3):
            at = ends - back
            last = last * np.uint64(257) + np.where(at >= starts, data[np.maximum(at, 0)].astype(np.uint64) + np.uint64(1), 0).astype(np.uint64)
        return cls(SubstringHashes(data).of(starts, ends), (mix(last) % np.uint64(ENDINGS)).astype(np.int32), firsts)


@dataclass
class Vocabulary:
    """Frequent words by sorted hash, and the size of every class of rarer words."""

    frequent: np.ndarray
    frequent_counts: np.ndarray
    ending_counts: np.ndarray
    ending_words: np.ndarray
    tokens: int
    distinct: int
    texts: int

    @property
    def classes(self) -> int:
        return len(self.frequent) + ENDINGS + 1

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """Index among the frequent words, -1 for rarer ones."""
        if not len(self.frequent):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.frequent, keys), len(self.frequent) - 1)
        return np.where(self.frequent[at] == keys, at, -1)

    def token_classes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(class of every token, first token of each text), end tokens included."""
        counts = np.diff(words.firsts)
        rank = self.rank(words.keys)
        firsts = words.firsts + np.arange(len(words.firsts))
        classes = np.full(int(firsts[-1]), self.classes - 1, np.int32)
        classes[np.arange(len(rank)) + np.repeat(np.arange(len(counts)), counts)] = np.where(rank >= 0, rank, len(self.frequent) + words.endings)
        return classes, firsts


@dataclass
class HiddenMarkovModel:
    """Weights of the state before the first token, of transitions, and of classes per state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def random(cls, states: int, class_counts: np.ndarray, seed: int) -> HiddenMarkovModel:
        rng = np.random.default_rng(seed)
        emit = (class_counts + 1.0) * rng.uniform(0.5, 1.5, (states, len(class_counts)))
        move = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
        return cls(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int, classes: int) -> HiddenMarkovModel:
        """Re-estimate from expected counts, each with a little added so that nothing is impossible."""
        start, move, emit = np.split(counts, [states, states + states * states])
        start, move, emit = start + 0.1, move.reshape(states, states) + 0.1, emit.reshape(states, classes) + 0.01
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    def _blocks(self, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, first block of each text) of blocks of at most ``BLOCK`` tokens."""
        per_text = -(-np.diff(firsts) // BLOCK)
        first_block = np.concatenate([[0], np.cumsum(per_text)])
        text = np.repeat(np.arange(len(per_text)), per_text)
        start = firsts[text] + (np.arange(len(text)) - first_block[text]) * BLOCK
        return start, np.minimum(firsts[text + 1] - start, BLOCK), first_block

    def _steps(self, classes: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(order, firsts, classes, weights): blocks by falling length, and their tokens step by step.

        The tokens of step ``k`` of all blocks that are long enough lie side by side from ``firsts[k]`` on, in the order
        of the blocks; ``weights`` holds the weight of each token's class by state.
        """
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        live = np.searchsorted(-length, -np.arange(int(length[0]) if len(length) else 0), "left")
        firsts = np.concatenate([[0], np.cumsum(live)])
        at = np.empty(firsts[-1], np.intp)
        for step, n in enumerate(live):
            np.add(start[:n], step, out=at[firsts[step] : firsts[step + 1]])
        classes = classes.take(at)
        return order, firsts, classes, self.emit.take(classes, axis=1)

    def _across(self, order: np.ndarray, firsts: np.ndarray, emitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(matrix that carries state weights across each block, log of what it was scaled by)."""
        states, n = len(self.start), len(order)
        carry, logs = np.repeat(np.eye(states)[:, :, None], n, axis=2), np.zeros(n)
        move = np.ascontiguousarray(self.move.T)
        for step, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
            now = np.matmul(move, carry[:, :, : b - a])
            now *= emitted[:, a:b]
            if step % RESCALE == RESCALE - 1:
                total = now.sum((0, 1))
                now /= total
                logs[: b - a] += np.log(total)
            carry[:, :, : b - a] = now
        by_block, log = np.empty((n, states, states)), np.empty(n)
        by_block[order], log[order] = carry.transpose(2, 0, 1), logs
        return by_block, log

    def log_likelihood(self, classes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Natural log of each text's probability as a sequence of classes, summed over all state paths."""
        start, length, first_block = self._blocks(firsts)
        order, steps, _, emitted = self._steps(classes, start, length)
        carry, logs = self._across(order, steps, emitted)
        return self._enter_blocks(carry, logs, first_block)[1]

    def _enter_blocks(self, carry: np.ndarray, logs: np.ndarray, first_block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(state weights on entering each block, log-likelihood per text)."""
        count = np.diff(first_block)
        total = np.add.reduceat(np.append(logs, 0.0), first_block[:-1]) * (count > 0) if len(count) else np.zeros(0)
        enter = np.zeros((len(logs), len(self.start)))
        weights = np.tile(self.start, (len(count), 1))
        for k in range(int(count.max()) if len(count) else 0):
            text = np.flatnonzero(count > k)
            block = first_block[text] + k
            enter[block] = weights[text]
            now = np.einsum("ns,nst->nt", weights[text], carry[block])
            size = now.sum(1)
            weights[text] = now / size[:, None]
            total[text] += np.log(size)
        return enter, total

    def expected_counts(self, classes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Expected starts, moves and emissions over all state paths, in one flat array."""
        return self.expectation(classes, firsts)[0]

    def expectation(self, classes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, float]:
        """(expected counts, log-likelihood of all texts together)."""
        states, n_classes = self.emit.shape
        start, length, first_block = self._blocks(firsts)
        order, steps, classes, emitted = self._steps(classes, start, length)
        carry, logs = self._across(order, steps, emitted)
        ahead, likelihood = self._enter_blocks(carry, logs, first_block)
        after = np.ones((len(start), states))
        count = np.diff(first_block)
        for k in range(int(count.max()) if len(count) else 0, 1, -1):
            block = first_block[:-1][count >= k] + k - 1
            now = np.einsum("nst,nt->ns", carry[block], after[block])
            after[block - 1] = now / now.sum(1, keepdims=True)

        # From here on by state, then by token in the order of the steps.
        ahead, after = np.ascontiguousarray(ahead[order].T), np.ascontiguousarray(after[order].T)
        before, future = np.empty_like(emitted), np.empty_like(emitted)
        move = np.ascontiguousarray(self.move.T)
        bounds = list(zip(steps[:-1], steps[1:], strict=True))
        for a, b in bounds:
            before[:, a:b] = ahead[:, : b - a]
            now = move @ before[:, a:b]
            now *= emitted[:, a:b]
            now /= now.sum(0)
            ahead[:, : b - a] = now
        for a, b in reversed(bounds):
            np.multiply(emitted[:, a:b], after[:, : b - a], out=future[:, a:b])
            now = self.move @ future[:, a:b]
            now /= now.sum(0)
            after[:, : b - a] = now
        state = move @ before
        state *= future
        whole = state.sum(0)
        state /= whole
        before /= whole
        moves = before @ future.T
        heads = np.empty((len(order), states))
        heads[order] = after.T
        heads = heads[first_block[:-1][count > 0]] * self.start
        starts = (heads / heads.sum(1, keepdims=True)).sum(0) if len(heads) else np.zeros(states)
        by_class = [np.bincount(classes, state[s], n_classes) for s in range(states)]
        return np.concatenate([starts, (moves * self.move).ravel(), *by_class]), float(likelihood.sum())


def count_words(texts: DataFrame) -> DataFrame:
    """(key, ending, count) of every distinct word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words.of(part.column("text"))
            key, one, count = np.unique(words.keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(words.endings[one]), pa.array(count)], names=["key", "ending", "count"])

    return texts.mapInArrow(run, "key long, ending int, count long").groupBy("key", "ending").agg(F.sum("count").alias("count"))


def learn_vocabulary(counts: DataFrame, texts: int, frequent: int = FREQUENT) -> Vocabulary:
    """Classes from all word counts; only frequent words and class sizes reach the driver."""
    top = counts.orderBy(F.desc("count"), "key").limit(frequent).toPandas()
    top["hash"] = top["key"].to_numpy().view(np.uint64)
    top = top.sort_values("hash")
    sizes = counts.groupBy("ending").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("words")).toPandas()
    total, words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    total[sizes["ending"]], words[sizes["ending"]] = sizes["count"], sizes["words"]
    tokens, distinct = int(total.sum()) + texts, int(words.sum()) + (texts > 0)
    np.subtract.at(total, top["ending"].to_numpy(), top["count"].to_numpy())
    np.subtract.at(words, top["ending"].to_numpy(), 1)
    return Vocabulary(top["hash"].to_numpy(), top["count"].to_numpy(), total, words, tokens, distinct, texts)


def token_classes(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The ``classes`` of each text's tokens, as numbers of the smallest type that holds them all."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.min_scalar_type(shared.value.classes)
        for part in text_slices(batches):
            classes, firsts = shared.value.token_classes(Words.of(part.column("text")))
            stored = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(firsts.astype(np.int64) * kind.itemsize), pa.py_buffer(classes.astype(kind))])
            yield pa.RecordBatch.from_arrays([stored.cast(pa.binary())], names=["classes"])

    return texts.select("text").mapInArrow(run, "classes binary")


def train_round(texts: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel) -> tuple[HiddenMarkovModel, float]:
    """One Baum-Welch round over all ``texts``: (next model, log-likelihood in the given one)."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in text_slices(batches, size=SLICE_TOKENS):
            yield shared.value.token_classes(Words.of(part.column("text")))

    return _round(texts, tokens, model)


def train_on_classes(stored: DataFrame, model: HiddenMarkovModel) -> tuple[HiddenMarkovModel, float]:
    """The same over texts given by the ``classes`` of their tokens."""
    kind = np.min_scalar_type(model.emit.shape[1])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in text_slices(batches, "classes", SLICE_TOKENS * kind.itemsize):
            data, offsets = column_bytes(part.column("classes"))
            yield data.view(kind), offsets // kind.itemsize

    return _round(stored, tokens, model)


def _round(rows: DataFrame, tokens: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]], model: HiddenMarkovModel) -> tuple[HiddenMarkovModel, float]:
    """One round over ``rows``, from which ``tokens`` reads classes and first tokens of some texts at a time."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for classes, firsts in tokens(batches):
            counts = np.append(*shared.value.expectation(classes, firsts))
            total = counts if total is None else total + counts
        if total is not None:
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "count"])

    sums = rows.mapInArrow(run, "place long, count double").groupBy("place").agg(F.sum("count").alias("count")).toPandas()
    states, classes = model.emit.shape
    counts = np.zeros(states + states * states + states * classes + 1)
    counts[sums["place"]] = sums["count"]
    return HiddenMarkovModel.from_counts(counts[:-1], states, classes), float(counts[-1])


def starting_texts(texts: DataFrame, size: int, seed: int) -> DataFrame:
    """At most ``size`` of the texts, written once so that all tasks take part in reading the table."""
    chosen = texts.select("id").orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(size)
    return materialize(texts.join(F.broadcast(chosen), "id").select("text"), texts.sparkSession, "starting-texts")


def train(
    texts: DataFrame, vocabulary: Vocabulary, states: int = STATES, sample_texts: int = SAMPLE_TEXTS, sample_rounds: int = SAMPLE_ROUNDS, settled: float = SETTLED, seed: int = 7
) -> HiddenMarkovModel:
    """Fit the model to a table of (id, text)."""
    counts = np.concatenate([vocabulary.frequent_counts, vocabulary.ending_counts, [vocabulary.texts]])
    model = HiddenMarkovModel.random(states, counts, seed)
    sample = starting_texts(texts, sample_texts, seed).coalesce(4).persist()
    for _ in range(sample_rounds):
        model, _ = train_round(sample, vocabulary, model)
    sample.unpersist()
    # Words are looked up once, not in every round.
    tokens = materialize(token_classes(texts, vocabulary), texts.sparkSession, "token-classes")
    before, now = -np.inf, -np.inf
    while before == -np.inf or now - before > settled * abs(now):
        before = now
        model, now = train_on_classes(tokens, model)
    return model


def score_texts(df: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: float) -> DataFrame:
    """Learn from ``training`` and score every text of ``df``, both with id and text columns.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability from smoothed word counts alone) and ``score`` (log10
    probability in the hidden Markov model).
    """
    spark = df.sparkSession
    learn = training.select(training[id_col].alias("id"), training[text_col].alias("text"))
    counts = materialize(count_words(learn), spark, "word-counts")
    vocabulary = learn_vocabulary(counts, learn.count())
    model = train(learn, vocabulary, **settings)
    shared = spark.sparkContext.broadcast((vocabulary, model))

    # Texts meet the counts of their rarer words in groups; ids spread evenly over them.
    groups = group_count(df, text_col)
    group = F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(groups)).cast("int")
    texts = df.select(df[id_col].alias("id"), df[text_col].alias("text")).select(group.alias("part"), "id", "text").repartition("part")

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value[0]
        seen: dict[int, list[np.ndarray]] = {}
        for part in text_slices(batches):
            words = Words.of(part.column("text"))
            of_text = np.repeat(part.column("part").to_numpy(), np.diff(words.firsts))
            rare = known.rank(words.keys) < 0
            for one in np.unique(of_text):
                seen.setdefault(int(one), []).append(np.unique(words.keys[rare & (of_text == one)]))
        for one, keys in seen.items():
            distinct = np.unique(np.concatenate(keys)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), one, np.int32)), pa.array(distinct)], names=["part", "key"])

    needed = texts.mapInArrow(rare_words, "part int, key long").join(counts.select("key", "count"), "key").select("part", "key", "count")

    def score(texts: pa.Table, counted: pa.Table) -> pa.Table:
        known, hmm = shared.value
        keys = counted["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, found = keys[order], counted["count"].to_numpy()[order]
        parts = [_score_slice(part, known, hmm, keys, found) for part in text_slices(texts.combine_chunks().to_batches())]
        return pa.Table.from_batches(parts, _schema(texts.schema.field("id").type)) if parts else _schema(texts.schema.field("id").type).empty_table()

    kind = df.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("part").cogroup(needed.groupBy("part")).applyInArrow(score, schema).withColumnRenamed("id", id_col)


def _schema(id_type: pa.DataType) -> pa.Schema:
    numbers = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
    return pa.schema([("id", id_type), *numbers])


def _score_slice(part: pa.RecordBatch, known: Vocabulary, model: HiddenMarkovModel, keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    words = Words.of(part.column("text"))
    sizes = np.diff(words.firsts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rank = known.rank(words.keys)
    count = np.zeros(len(words.keys), np.int64)
    count[rank >= 0] = known.frequent_counts[rank[rank >= 0]]
    if len(keys):
        at = np.minimum(np.searchsorted(keys, words.keys), len(keys) - 1)
        count = np.where((rank < 0) & (keys[at] == words.keys), found[at], count)
    whole = known.tokens + SMOOTH * (known.distinct + 1)
    base = np.bincount(owner, np.log10((count + SMOOTH) / whole), len(sizes)) + np.log10((known.texts + SMOOTH) / whole)
    in_class = known.ending_counts[words.endings] + SMOOTH * (known.ending_words[words.endings] + 1)
    word_given_class = np.where(rank >= 0, 0.0, np.log10((count + SMOOTH) / in_class))
    score = model.log_likelihood(*known.token_classes(words)) / np.log(10) + np.bincount(owner, word_given_class, len(sizes))
    n_known = np.bincount(owner, count > 0, len(sizes)).astype(np.int64) + (known.texts > 0)
    columns = [part.column("id"), pa.array(sizes + 1), pa.array(n_known), pa.array(np.full(len(sizes), known.tokens)), pa.array(base), pa.array(score)]
    return pa.RecordBatch.from_arrays(columns, schema=_schema(part.column("id").type))
