"""Licence scan: a positional index of rare licence words finds notices inside texts.

Every template is a word sequence with mandatory key phrases. Its words of highest
inverse document frequency over the templates are looked up first; each occurrence
proposes the place where the template would start, and places that the rare words
agree on are verified: enough template words at their relative positions, and every key
phrase word for word. Short exact phrases are found by the same index with all words
mandatory. Words are compared in lower case (A-Z only) as runs of ASCII letters, digits
and non-ASCII characters.

NULL or empty text has no words and no hits. Repeated rows are scanned on their own;
other columns of the input are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nextbrand.llm.textbytes import LOWER, SubstringHashes, column_bytes, map_texts, word_bounds

# Bytes that part words: ASCII other than digits and lower-case letters.
SEPARATOR = np.ones(256, dtype=bool)
SEPARATOR[ord("0") : ord("9") + 1] = False
SEPARATOR[ord("a") : ord("z") + 1] = False
SEPARATOR[0x80:] = False

# Short phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    keys: tuple[str, ...]


def _foundation_notices(label: str, name: str, version: str) -> tuple[Template, ...]:
    """The Free Software Foundation's notices: this version or any later one, and this version only."""
    published, numbered = f"gnu {name} as published by the free software foundation", f"version {version} of the license"
    only = f"gnu {name} version {version} as published by the free software foundation"
    return (
        Template(label, f"under the terms of the {published} either {numbered}", (published, numbered)),
        Template(label, f"under the terms of the {published} {numbered}", (published, f"foundation {numbered}")),
        Template(label, f"under the terms of the {only}", (only,)),
    )


def _exact(label: str, text: str) -> Template:
    """A template whose words must all stand in the text."""
    return Template(label, text, (text,))


# Identifiers in SPDX lines of source files, as words.
SPDX_NAMES = {
    "mit": "mit",
    "apache 2 0": "apache-2",
    "gpl 2 0": "gpl-2",
    "gpl 3 0": "gpl-3",
    "lgpl 2 0": "lgpl-2",
    "lgpl 2 1": "lgpl-2.1",
    "lgpl 3 0": "lgpl-3",
    "agpl 3 0": "agpl-3",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "mpl 2 0": "mpl-2",
    "isc": "isc",
    "cc by 4 0": "cc-by",
    "cc by sa 4 0": "cc-by-sa",
    "cc by nc 4 0": "cc-by-nc",
}

# First lines of whole licence texts.
TITLES = {
    "apache license version 2 0 january 2004": "apache-2",
    "gnu general public license version 2 june 1991": "gpl-2",
    "gnu general public license version 3 29 june 2007": "gpl-3",
    "gnu lesser general public license version 2 1 february 1999": "lgpl-2.1",
    "gnu lesser general public license version 3 29 june 2007": "lgpl-3",
    "gnu affero general public license version 3 19 november 2007": "agpl-3",
    "mozilla public license version 2 0": "mpl-2",
}

# Notices by which common public licences are applied to a work.
TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted",)),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", ("apache license version 2",)),
    Template("gpl-2", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    Template("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Template("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1", ("gnu lesser general public license version 2 1",)),
    Template("lgpl-3", "licensed under the gnu lesser general public license version 3", ("gnu lesser general public license version 3",)),
    Template("agpl-3", "licensed under the gnu affero general public license version 3", ("gnu affero general public license version 3",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms",)),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4 0",)),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", ("creative commons attribution sharealike",)),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", ("creative commons attribution noncommercial",)),
    *_foundation_notices("gpl-2", "general public license", "2"),
    *_foundation_notices("gpl-3", "general public license", "3"),
    *_foundation_notices("lgpl-2", "library general public license", "2"),
    *_foundation_notices("lgpl-2", "lesser general public license", "2"),
    *_foundation_notices("lgpl-2.1", "lesser general public license", "2 1"),
    *_foundation_notices("lgpl-3", "lesser general public license", "3"),
    *_foundation_notices("agpl-3", "affero general public license", "3"),
    *(_exact(label, f"spdx license identifier {name}") for name, label in SPDX_NAMES.items()),
    *(_exact(label, title) for title, label in TITLES.items()),
)

# Rare words per template that propose a place, and how many must agree on it.
ANCHORS, AGREE = 4, 2


class LicenseIndex:
    """Word ids of all templates and phrases, and the positions of each template's rare words."""

    def __init__(self, phrases: dict[str, str], templates: tuple[Template, ...]) -> None:
        sequences = [t.text.split() for t in templates]
        frequency = Counter(w for s in sequences for w in set(s))
        vocabulary = sorted({w for s in sequences for w in s} | {w for p in phrases for w in p.split()} | {w for t in templates for k in t.keys for w in k.split()})
        code = {w: i for i, w in enumerate(vocabulary)}
        joined = " ".join(vocabulary).encode()
        data = np.frombuffer(joined, np.uint8)
        starts, ends, _ = word_bounds(data, np.array([0, len(data)]), SEPARATOR)
        hashes = SubstringHashes(data).of(starts, ends)
        order = np.argsort(hashes)
        self.hashes, self.codes = hashes[order], order.astype(np.int32)
        self.phrases = [(np.array([code[w] for w in p.split()]), label) for p, label in phrases.items()]
        self.rarity = np.array([math.log(1 + len(templates) / (1 + frequency[w])) for w in vocabulary])
        self.templates = []
        for t, words in zip(templates, sequences, strict=True):
            rare = sorted(range(len(words)), key=lambda i: (frequency[words[i]], i))[:ANCHORS]
            keys = [np.array([code[w] for w in k.split()]) for k in t.keys]
            self.templates.append((t.label, np.array([code[w] for w in words]), rare, keys))

    def word_codes(self, hashes: np.ndarray) -> np.ndarray:
        """The id of every word, -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.codes[at], -1)


class Postings:
    """Where each known word stands, in one sorted array for all words."""

    def __init__(self, codes: np.ndarray, words: int) -> None:
        self.codes = codes
        known = np.flatnonzero(codes >= 0)
        self.places = known[np.argsort(codes[known], kind="stable")]
        self.bounds = np.searchsorted(codes[self.places], np.arange(words + 1))

    def of(self, word: int) -> np.ndarray:
        return self.places[self.bounds[word] : self.bounds[word + 1]]


def _phrase_starts(postings: Postings, phrase: np.ndarray, rarity: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words where the phrase stands consecutively inside one text, from its rarest word's postings."""
    codes, rare = postings.codes, int(np.argmax(rarity[phrase]))
    start = postings.of(phrase[rare]) - rare
    start = start[(start >= 0) & (start + len(phrase) <= len(codes))]
    for offset, word in enumerate(phrase):
        start = start[codes[start + offset] == word]
    return start[owner[start] == owner[start + len(phrase) - 1]]


def _template_places(
    postings: Postings, template: tuple, owner: np.ndarray, rarity: np.ndarray, coverage: float
) -> tuple[np.ndarray, np.ndarray]:
    """(text, share of template words present) for each verified place of a template."""
    _, words, rare, keys = template
    codes = postings.codes
    proposed = np.concatenate([postings.of(words[i]) - i for i in rare])
    place, votes = np.unique(proposed, return_counts=True)
    place = place[votes >= min(AGREE, len(rare))]
    if not len(place):
        return np.zeros(0, np.int64), np.zeros(0)
    at = place[:, None] + np.arange(len(words))
    inside = (at >= 0) & (at < len(codes))
    at = np.clip(at, 0, len(codes) - 1)
    anchor = np.clip(place + rare[0], 0, len(codes) - 1)
    same = inside & (codes[at] == words) & (owner[at] == owner[anchor][:, None])
    share = same.mean(axis=1)
    ok = share >= coverage
    for key in keys:
        found = _phrase_starts(postings, key, rarity, owner)
        low = np.searchsorted(found, place - 1)
        ok &= (low < len(found)) & (found[np.minimum(low, len(found) - 1)] <= place + len(words)) if len(found) else False
    text = owner[anchor]
    return text[ok], share[ok]


def scan_licenses(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] | None = None,
    templates: tuple[Template, ...] = TEMPLATES,
    coverage: float = 0.8,
) -> DataFrame:
    """One row per input row: id, ``n_words``, exact phrases and verified notices.

    ``phrase_labels`` and ``phrase_starts`` (word positions from 0) list every place of a
    phrase; ``notice_labels`` and ``notice_shares`` list every verified template with the
    share of its words that stand in place.
    """
    phrases = PHRASES if phrases is None else phrases

    def make():
        index = LicenseIndex(phrases, templates)

        def scan(part: pa.RecordBatch) -> pa.RecordBatch:
            data, offsets = column_bytes(part.column(1))
            data = LOWER[data]
            starts, ends, firsts = word_bounds(data, offsets, SEPARATOR)
            codes = index.word_codes(SubstringHashes(data).of(starts, ends))
            postings = Postings(codes, len(index.rarity))
            counts = np.diff(firsts)
            owner = np.repeat(np.arange(len(counts)), counts)
            exact = [(p, label) for words, label in index.phrases for p in _phrase_starts(postings, words, index.rarity, owner)]
            exact.sort()
            notices = []
            for template in index.templates:
                text, share = _template_places(postings, template, owner, index.rarity, coverage)
                notices += [(int(t), template[0], float(s)) for t, s in zip(text, share, strict=True)]
            notices.sort()
            exact_text = owner[np.array([p for p, _ in exact], dtype=np.int64)]
            n = part.num_rows

            def lists(text: np.ndarray, values: pa.Array) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), values)

            notice_text = np.array([t for t, _, _ in notices], dtype=np.int64)
            return pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(counts, pa.int64()),
                    lists(exact_text, pa.array([label for _, label in exact], pa.string())),
                    lists(exact_text, pa.array([int(p - firsts[owner[p]]) for p, _ in exact], pa.int64())),
                    lists(notice_text, pa.array([label for _, label, _ in notices], pa.string())),
                    lists(notice_text, pa.array([s for _, _, s in notices], pa.float64())),
                ],
                names=["id", "n_words", "phrase_labels", "phrase_starts", "notice_labels", "notice_shares"],
            )

        return scan

    kind = df.schema[id_col].dataType.simpleString()
    columns = "n_words long, phrase_labels array<string>, phrase_starts array<long>, notice_labels array<string>, notice_shares array<double>"
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    return map_texts(rows, make, f"id {kind}, {columns}").withColumnRenamed("id", id_col)
