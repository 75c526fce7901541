"""Token files hold exactly what the tokenizer gives, and only wanted documents are read."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from nextbrand.llm.token_files import read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files of TOKENIZER_DIR")

# Texts made up for the test: white space of every kind, ends of text, special tokens.
TEXTS = [
    None, "", " ", "  a", "a ", "a b  c", "it's Don't  we'll", "x y z", "a  b", "é è  ê à", "\t\n a\r\n", "1 2 ab12 cd",
    "日本 語 a", "a \u0085 b", "<|endoftext|> a <|endoftext|>", "wörd " * 3000, "!!! ??? a!b", "a　 b  c", "ſ K", "end ", " end",
]


@pytest.mark.parametrize("file_bytes", [300, 8_000_000])
def test_round_trip(spark, scratch, file_bytes):
    rows = [(3 * i - 7, t, "x") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows[::-1] + [(None, "no id", "x")], "doc_id long, text string, value string")
    write_token_files(df, f"{scratch}/tokens", TOKENIZER, 2, file_bytes=file_bytes)
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    got = {r.id: r for r in read_token_files(spark, f"{scratch}/tokens").collect()}
    assert len(got) == len(rows)
    for key, text, _ in rows:
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(got[key].tokens, "<u4").tolist() == want, repr(text)
        assert (got[key].start, got[key].n_tokens) == (start, len(want))
        start += len(want)
    some = read_token_files(spark, f"{scratch}/tokens", ids=[-7, 2, 999]).collect()
    assert sorted((r.id, r.start) for r in some) == sorted((k, got[k].start) for k in (-7, 2))


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/tokens", TOKENIZER, 2)
    assert read_token_files(spark, f"{scratch}/tokens").count() == 0
