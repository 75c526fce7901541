"""Licence and secret scans against plain readings of their rules, on rows made up for the test."""

from __future__ import annotations

import base64
import re
import time

from nextbrand.llm.licenses import scan_licenses
from nextbrand.llm.secret_scan import find_secrets, is_private_key, scan_secrets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made-up texts, odd ones included.
TEXTS = [
    None,
    "",
    "Released under the MIT License. Then under the MIT license again",
    "under the mit\nlicense",
    "The Apache License, Version 2.0 and CC BY-NC 4.0",
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under the GNU General Public Licence of old",
    "ünder the MIT-License é under",
    "cc by",
    "nc and cc by nc",
    "x " * 50_000 + "cc by nc",
]


def test_licenses_find_every_phrase_and_notice(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string, n_words long")
    found = {r.doc_id: r for r in scan_licenses(df).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = WORD.findall((text or "").lower())
        places = []
        for phrase, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")):
            p = phrase.split()
            places += [(k, label) for k in range(len(words)) if words[k : k + len(p)] == p]
        assert found[i].n_words == len(words)
        assert list(zip(found[i].phrase_starts, found[i].phrase_labels, strict=True)) == sorted(places)
    assert found[5].notice_labels == ["gpl-3"]
    assert found[6].notice_labels == []


def test_standard_notices_of_the_gnu_licenses(spark):
    head = " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU "
    by = " as published by\n * the Free Software Foundation"
    later = " of the License, or\n * (at your option) any later version."
    texts = {
        f"{head}General Public License{by}, either version 3{later}": ["gpl-3"],
        f"{head}General Public License{by}; either version 2{later}": ["gpl-2"],
        f"{head}General Public License{by}; version 2 of the License.": ["gpl-2"],
        f"{head}General Public License version 2{by}.": ["gpl-2"],
        f"{head}Library General Public License{by}; either version 2{later}": ["lgpl-2"],
        f"{head}Lesser General Public License{by}; either version 2{later}": ["lgpl-2"],
        f"{head}Lesser General Public License{by}; either version 2.1{later}": ["lgpl-2.1"],
        f"{head}Lesser General Public License{by}, either version 3{later}": ["lgpl-3"],
        f"{head}Affero General Public License{by}, either version 3{later}": ["agpl-3"],
        f"{head}General Public License{by}.": [],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.notice_labels for r in scan_licenses(df).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_versions_identifiers_and_titles_of_licenses(spark):
    texts = {
        "Licensed under the GNU Lesser General Public License, version 2.1.": ["lgpl-2.1"],
        "Licensed under the GNU Lesser General Public License, version 3.": ["lgpl-3"],
        "Licensed under the GNU Affero General Public License version 1": [],
        "Licensed under the GNU Affero General Public License version 3": ["agpl-3"],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3"],
        "# SPDX-License-Identifier: LGPL-2.1-only": ["lgpl-2.1"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: Made-Up-1.0": [],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n Copyright": ["gpl-3"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999": ["lgpl-2.1"],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: sorted(set(r.notice_labels)) for r in scan_licenses(df).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_licenses_of_an_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _der(tag: int, content: bytes) -> bytes:
    return bytes([tag, len(content)]) + content


def test_secrets_are_confirmed_by_structure():
    # Keys and tokens below are made up for the test.
    key = _der(0x30, _der(0x02, b"\x01") + _der(0x30, _der(0x06, b"\x2a\x86\x48")) + _der(0x04, b"k" * 40))
    assert is_private_key(key) and not is_private_key(key[:-1]) and not is_private_key(b"")
    token = base64.urlsafe_b64encode(b'{"alg":"HS256","typ":"JWT"}').decode().rstrip("=") + ".eyJzdWIiOjF9.c2ln"
    assert [k for _, _, k in find_secrets(f"key {base64.b64encode(key).decode()} end")] == ["der"]
    assert [k for _, _, k in find_secrets(f"see {token}")] == ["jwt"]
    assert find_secrets("eyJhbcd.eyJhbcd.x " + "A" * 60) == []
    assert [k for _, _, k in find_secrets(f"x {key.hex()}")] == ["hex", "der"]


def _wrap(raw: str, line_break: str, width: int = 64) -> str:
    return line_break.join(raw[i : i + width] for i in range(0, len(raw), width))


def test_keys_wrapped_over_lines_are_reported_whole():
    # Keys below are made up for the test: the right structure around filler bytes.
    def field(content: bytes) -> bytes:
        return len(content).to_bytes(4, "big") + content

    def long_der(tag: int, content: bytes) -> bytes:
        return bytes([tag, 0x82]) + len(content).to_bytes(2, "big") + content

    rsa = long_der(0x30, _der(0x02, b"\0") + long_der(0x02, b"n" * 257) + _der(0x02, b"\1\0\1") + long_der(0x02, b"d" * 256))
    elliptic = _der(0x30, _der(0x02, b"\1") + _der(0x04, b"k" * 32) + _der(0xA0, _der(0x06, b"\x2a\x86\x48")) + _der(0xA1, b"p" * 40))
    public = field(b"ssh-ed25519") + field(b"p" * 32)
    private = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4, "big") + field(public) + field(b"s" * 136)
    for key, kind in ((rsa, "der"), (elliptic, "der"), (private, "ssh")):
        for line_break in ("\n", "\r\n", "\n    ", "\\n", "\\r\\n"):
            block = _wrap(base64.b64encode(key).decode(), line_break)
            for before, after in (("-----BEGIN KEY-----", "-----END KEY-----"), ("the key", "end")):
                text = before + line_break + block + line_break + after
                start = len(before + line_break)
                assert find_secrets(text) == [(start, start + len(block), kind)]
        upper = _wrap(key.hex().upper(), "\n")
        assert [s for s in find_secrets(f"x {upper}\nx") if s[2] != "hex"] == [(2, 2 + len(upper), kind)]
    assert find_secrets("-----BEGIN KEY-----\n" + _wrap(base64.b64encode(rsa[:-70]).decode(), "\n")) == []


def test_public_keys_and_certificates_are_no_secrets():
    # Made up for the test: the right structure around filler bytes.
    def seq(*parts: bytes) -> bytes:
        content = b"".join(parts)
        return b"\x30\x82" + len(content).to_bytes(2, "big") + content

    algorithm = _der(0x30, _der(0x06, b"\x2a\x86\x48"))
    public = seq(algorithm, _der(0x03, b"\0" + b"p" * 90))
    certificate = seq(seq(_der(0xA0, _der(0x02, b"\2")), _der(0x02, b"s" * 9), algorithm, public), algorithm, _der(0x03, b"g" * 90))
    numbers = seq(_der(0x02, b"n" * 120), _der(0x02, b"\1\0\1"))
    ssh = (11).to_bytes(4, "big") + b"ssh-ed25519" + (32).to_bytes(4, "big") + b"p" * 32
    encrypted = seq(algorithm, _der(0x04, b"e" * 90))
    for data in (public, certificate, numbers, ssh):
        assert find_secrets("x\n" + _wrap(base64.b64encode(data).decode(), "\n") + "\nx") == []
    assert [k for _, _, k in find_secrets(_wrap(base64.b64encode(encrypted).decode(), "\n"))] == ["der"]


def test_lines_that_claim_long_keys_are_scanned_in_linear_time():
    # Made up for the test: every line claims a private key of 3 GB, or one of 60,000 bytes.
    for size in (b"\x84\xb0\0\0\0", b"\x82\xea\x60"):
        line = base64.b64encode(b"\x30" + size + b"\x02\x01\x00\x02" + b"z" * 38).decode()[:64]
        began = time.process_time()
        assert find_secrets("\n".join([line] * 16_000)) == []
        assert time.process_time() - began < 5


def test_secrets_of_an_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_secret_spans_follow_the_patterns(spark):
    # Made-up credentials.
    texts = [None, "", 'é Password : "abc123" token=ab secret: token: abcdef', "AKIA" + "B7" * 8, "AKIA123", "f" * 23, "é " + "0a" * 12, "api_key='zzzzzz'"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.secrets] for r in scan_secrets(df).collect()}
    assert got == {0: [], 1: [], 2: [(2, 20, "assign")], 3: [(0, 20, "access")], 4: [], 5: [], 6: [(2, 26, "hex")], 7: [(0, 15, "assign")]}
