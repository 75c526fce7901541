"""Language identification with interpolated Kneser-Ney character models.

Every language gets a character n-gram model. Its probabilities and back-off weights lie
in hash arrays sorted for binary search, one per order, shared by all languages. A text goes to
the language with the lowest cross-entropy per character. A text is rejected (``und``)
if it has no letter, or if even its best cross-entropy lies clearly above what three quarters
of that language's own texts reach on rows held out from the counts, so some wrong labels do
no harm. Languages with too few held-out texts share a limit from those of all languages.
Nothing but texts without letters is rejected if no text could be held out at all.

Training rows are a bounded sample: at most ``sample_rows`` texts per language, chosen
by a hash of the id. Characters are lower-cased, and every run of non-letters counts as one blank.

NULL and empty texts have no letter. Rows with a NULL label are never learned from. With
no labelled row at all, every text is ``und`` with score 0, and those with letters are accepted, as
there is nothing to tell them from. Repeated rows are treated one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbrand.llm.textbytes import column_bytes, kept_in_worker, map_texts, mix, text_slices

UNKNOWN = "und"
ORDER = 5
SAMPLE_ROWS = 1000
DISCOUNT = 0.75
# Text bytes treated at once; every character has some ten 64-bit keys.
SLICE_BYTES = 300_000
# Every tenth sampled text calibrates instead of being counted.
CALIBRATE_EVERY = 10
# The limit of plausible texts: a quantile of the held-out ones and a margin, from so many texts at least.
LIMIT_QUANTILE, LIMIT_MARGIN, LIMIT_TEXTS = 0.75, 1.2, 5

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(characters, text of each): lower-case letters, one blank (0) before every run of them."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    text_of_byte = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    owner = text_of_byte[(data & 0xC0) != 0x80]
    letters = kept_in_worker(_letter_table, _letter_table)[points]
    is_letter = letters > 0
    first = is_letter.copy()
    first[1:] &= ~(is_letter[:-1] & (owner[1:] == owner[:-1]))
    keep = np.flatnonzero(is_letter)
    size = 1 + first[keep]
    at = np.cumsum(size) - 1
    out = np.zeros(int(size.sum()), np.uint64)
    out[at] = letters[keep]
    return out, np.repeat(owner[keep], size)


def ngram_keys(chars: np.ndarray, owner: np.ndarray, order: int) -> list[np.ndarray]:
    """For each character the hash of the ``n`` characters that end there, ``n`` from 1 to ``order``.

    ``keys[n - 1]`` holds order ``n``. Characters before the start of a text count as 0.
    """
    keys, total = [], np.zeros(len(chars), np.uint64)
    for back in range(order):
        earlier = np.zeros(len(chars), np.uint64)
        earlier[back:] = chars[: len(chars) - back] + np.uint64(1)
        if back:
            earlier[back:][owner[back:] != owner[: len(chars) - back]] = 1
            earlier[:back] = 1
        total = total + earlier * _FACTORS[back]
        keys.append(mix(total + np.uint64(back)))
    return keys


def context_keys(chars: np.ndarray, owner: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the ``n`` characters before each one, for ``n`` from 1 to ``order - 1``."""
    previous = np.concatenate([[np.uint64(0)], chars[:-1]]).astype(np.uint64)
    previous[1:][owner[1:] != owner[:-1]] = 0
    keys, total = [], np.zeros(len(chars), np.uint64)
    for back in range(1, order):
        earlier = np.ones(len(chars), np.uint64)
        earlier[back:] = chars[: len(chars) - back] + np.uint64(1)
        earlier[back:][owner[back:] != owner[: len(chars) - back]] = 1
        total = total + earlier * _FACTORS[back - 1]
        keys.append(mix(total + np.uint64(back - 1)))
    return keys


@dataclass
class LanguageModels:
    """Sorted hash arrays: probabilities per n-gram and back-off weights per context, by language."""

    languages: list[str]
    ngrams: list[np.ndarray]
    probabilities: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    limits: np.ndarray
    scale: float = 1.0

    def log_probabilities(self, chars: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """log2 probability of each character in each language."""
        keys, before = ngram_keys(chars, owner, len(self.ngrams)), context_keys(chars, owner, len(self.ngrams))
        _, one, back = np.unique(keys[-1], return_index=True, return_inverse=True)
        p = self._find(self.ngrams[0], self.probabilities[0], keys[0][one], 0.0)
        for n in range(1, len(self.ngrams)):
            found = self._find(self.ngrams[n], self.probabilities[n], keys[n][one], 0.0)
            weight = self._find(self.contexts[n - 1], self.backoff[n - 1], before[n - 1][one], 1.0)
            p = np.where(found > 0, found, weight * p)
        return np.log2(np.maximum(p, 2.0**-30))[back]

    @staticmethod
    def _find(table: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float) -> np.ndarray:
        if len(table) == 0:
            return np.full((len(keys), values.shape[1]), default)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return np.where((table[at] == keys)[:, None], values[at], default)

    def cross_entropy(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bits per character of each text in each language, characters per text)."""
        n = len(offsets) - 1
        chars, owner = letter_runs(data, offsets)
        sizes = np.bincount(owner, minlength=n)
        bits = np.zeros((n, len(self.languages)))
        if len(chars):
            logs = self.log_probabilities(chars, owner)
            for k in range(len(self.languages)):
                bits[:, k] = -np.bincount(owner, logs[:, k], n)
        return bits / np.maximum(sizes, 1)[:, None], sizes

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(best language or -1 without letters, score, whether its cross-entropy is plausible)."""
        n = len(offsets) - 1
        if not self.languages:
            _, owner = letter_runs(data, offsets)
            return np.full(n, -1), np.zeros(n), np.bincount(owner, minlength=n) > 0
        entropy, sizes = self.cross_entropy(data, offsets)
        best = np.argmin(entropy, axis=1)
        gap = (entropy - entropy.min(axis=1, keepdims=True)) * np.sqrt(sizes)[:, None] * self.scale
        score = 1.0 / np.exp2(-np.minimum(gap, 60.0)).sum(axis=1)
        some = sizes > 0
        # Short texts vary more, so the limit widens with the inverse root of the length.
        plausible = entropy[np.arange(n), best] <= self.limits[best] * (1 + 4 / np.sqrt(np.maximum(sizes, 1)))
        return np.where(some, best, -1), np.where(some, score, 0.0), some & plausible


def _count_ngrams(rows: DataFrame, order: int) -> DataFrame:
    """Counts per task of (order, language, n-gram), with the n-gram's context and its end as keys."""

    def run(batches):
        for part in text_slices(batches, size=SLICE_BYTES):
            chars, owner = letter_runs(*column_bytes(part.column(1)))
            if not len(chars):
                continue
            keys, before = ngram_keys(chars, owner, order), context_keys(chars, owner, order)
            labels = np.array(part.column(0).to_pylist(), object)
            names, codes = np.unique(labels, return_inverse=True)
            for n in range(order):
                for code, name in enumerate(names):
                    mine = codes[owner] == code
                    key, one, count = np.unique(keys[n][mine], return_index=True, return_counts=True)
                    context = before[n - 1][mine][one] if n else np.zeros(len(key), np.uint64)
                    lower = keys[n - 1][mine][one] if n else np.zeros(len(key), np.uint64)
                    columns = [pa.array(c.view(np.int64)) for c in (key, context, lower)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([n] * len(key), pa.int32()), pa.array([name] * len(key), pa.string()), *columns, pa.array(count, pa.int64())],
                        names=["n", "lang", "key", "context", "lower", "count"],
                    )

    return rows.mapInArrow(run, "n int, lang string, key long, context long, lower long, count long")


def _by_language(parts: list[tuple[np.ndarray, np.ndarray]], default: float) -> tuple[np.ndarray, np.ndarray]:
    """Merge each language's (keys, values) into one sorted key array with a column per language."""
    keys = np.unique(np.concatenate([k for k, _ in parts])) if parts else np.zeros(0, np.uint64)
    values = np.full((len(keys), len(parts)), default, np.float32)
    for column, (k, v) in enumerate(parts):
        values[np.searchsorted(keys, k), column] = v
    return keys, values


def _kneser_ney(counts: dict[str, np.ndarray], order: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per order (keys, probabilities, contexts, back-off weights) of one language.

    The highest order uses counts; lower orders count the different characters that
    precede an n-gram. Each order gives up a discount that its context spends on the order below.
    """
    out = []
    lower_keys, lower_p = np.zeros(0, np.uint64), np.zeros(0)
    for n in range(order):
        mine = counts["n"] == n
        key, context, lower = (counts[c][mine] for c in ("key", "context", "lower"))
        count = counts["count"][mine].astype(float)
        if n < order - 1:
            above = counts["lower"][counts["n"] == n + 1]
            seen, kinds = np.unique(above, return_counts=True)
            at = np.minimum(np.searchsorted(seen, key), len(seen) - 1)
            count = np.where(seen[at] == key, kinds[at], 1).astype(float)
        contexts, group = np.unique(context, return_inverse=True)
        total = np.bincount(group, count)
        kinds = np.bincount(group)
        backoff = DISCOUNT * kinds / total
        if n == 0:
            # What single characters give up is spread over an alphabet of 512 characters.
            p = (count - DISCOUNT) / total[group] + backoff[group] / 512
        else:
            p = (count - DISCOUNT) / total[group] + backoff[group] * lower_p[np.searchsorted(lower_keys, lower)]
        o = np.argsort(key)
        lower_keys, lower_p = key[o], p[o]
        out.append((lower_keys, lower_p, contexts, backoff))
    return out


def draw_per_language(rows: DataFrame, size: int) -> DataFrame:
    """(lang, id, rank) of the ``size`` rows of each language with the smallest hashes of their ids.

    Hashes are counted by magnitude first: each level holds about half as many as the next. So only about
    twice the rows drawn are ever ranked, whatever share of the table a language has.
    """
    draw = F.xxhash64(F.lit("language sample"), "id")
    level = F.floor(-F.log2(F.col("draw") / 2.0**64 + 0.5 + 2.0**-60))
    drawn = rows.select("lang", "id", draw.alias("draw")).withColumn("level", level)
    smaller = Window.partitionBy("lang").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    levels = drawn.groupBy("lang", "level").count().withColumn("before", F.coalesce(F.sum("count").over(smaller), F.lit(0)))
    needed = levels.where(F.col("before") < size).select("lang", "level")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id"))
    return drawn.join(F.broadcast(needed), ["lang", "level"]).withColumn("rank", rank).where(F.col("rank") <= size).select("lang", "id", "rank")


def fit_languages(
    df: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS, order: int = ORDER
) -> LanguageModels:
    """Learn one model per label from at most ``sample_rows`` texts each."""
    rows = df.select(df[lang_col].cast("string").alias("lang"), df[id_col].alias("id"), df[text_col].alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = draw_per_language(rows, sample_rows)
    sample = rows.join(F.broadcast(chosen), ["lang", "id"]).persist()
    counted = sample.where(F.col("rank") % CALIBRATE_EVERY != 0).select("lang", "text")
    sums = _count_ngrams(counted, order).groupBy("n", "lang", "key").agg(
        F.first("context").alias("context"), F.first("lower").alias("lower"), F.sum("count").alias("count")
    )
    table = sums.toArrow()
    columns = {c: table[c].to_numpy() for c in ("n", "key", "context", "lower", "count")}
    columns |= {c: columns[c].view(np.uint64) for c in ("key", "context", "lower")}
    labels = table["lang"].to_numpy(zero_copy_only=False)
    languages = sorted(set(labels))
    per_language = [_kneser_ney({k: v[labels == name] for k, v in columns.items()}, order) for name in languages]
    ngrams, probabilities, contexts, backoff = [], [], [], []
    for n in range(order if languages else 0):
        keys, values = _by_language([(m[n][0], m[n][1]) for m in per_language], 0.0)
        ngrams.append(keys)
        probabilities.append(values)
        if n:
            keys, values = _by_language([(m[n][2], m[n][3]) for m in per_language], 1.0)
            contexts.append(keys)
            backoff.append(values)
    models = LanguageModels(languages, ngrams, probabilities, contexts, backoff, np.full(len(languages), np.inf))
    if languages:
        models.limits = _calibrate(models, sample.where(F.col("rank") % CALIBRATE_EVERY == 0).select("lang", "text"))
    sample.unpersist()
    return models


def _calibrate(models: LanguageModels, held_out: DataFrame) -> np.ndarray:
    """Per language the highest plausible cross-entropy per character, from its held-out texts."""

    def run(batches):
        for part in text_slices(batches, size=SLICE_BYTES):
            entropy, sizes = models.cross_entropy(*column_bytes(part.column(1)))
            labels = part.column(0).to_pylist()
            own = [float(entropy[i, models.languages.index(name)]) if name in models.languages and sizes[i] >= 50 else None for i, name in enumerate(labels)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own, pa.float64())], names=["lang", "bits"])

    # A bounded sample with one number a text.
    rows = held_out.mapInArrow(run, "lang string, bits double").where("bits IS NOT NULL").toPandas()
    if rows.empty:
        return np.full(len(models.languages), np.inf)
    own = [rows.loc[rows["lang"] == name, "bits"] for name in models.languages]
    return np.array([LIMIT_MARGIN * np.quantile(bits if len(bits) >= LIMIT_TEXTS else rows["bits"], LIMIT_QUANTILE) for bits in own])


def identify_languages(
    df: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: id, ``language`` (``und`` without letters), ``score`` and ``accepted``."""
    shared = df.sparkSession.sparkContext.broadcast(models)

    def make():
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)

        def identify(part: pa.RecordBatch) -> pa.RecordBatch:
            best, score, accepted = known.predict(*column_bytes(part.column(1)))
            return pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)], names=["id", "language", "score", "accepted"]
            )

        return identify

    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    return map_texts(rows, make, f"id {kind}, language string, score double, accepted boolean", size=SLICE_BYTES).withColumnRenamed("id", id_col)
