"""Language models tell held-out texts of languages made up for the test apart."""

from __future__ import annotations

import random

from nextbrand.llm.language_id import draw_per_language, fit_languages, identify_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "ter", "un"], "bb": ["sch", "ei", "ung", "ge", "ter"], "cc": ["да", "не", "ло", "ми", "ка"]}


def text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_held_out_accuracy_and_rejection(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, lang, 40), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 34 !!", None), (903, text(rng, "bb", 9000), None), (904, "qqqq xxyxy wwqw " * 30, None)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "doc_id long, text string, lang string, score double")
    models = fit_languages(df.where("doc_id % 4 != 2 OR doc_id >= 900"), sample_rows=40)
    got = {r.doc_id: r for r in identify_languages(df, models).collect()}
    held_out = [r for r in rows if r[0] % 4 == 2]
    assert sum(got[i].language == lang for i, _, lang in held_out) >= 0.98 * len(held_out)
    assert all(got[i].accepted and 0 <= got[i].score <= 1 for i, _, _ in held_out)
    assert [got[i].language for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    assert got[903].accepted and not got[904].accepted and not got[900].accepted


def test_wrong_labels_and_rare_languages_leave_foreign_texts_out(spark):
    rng = random.Random(6)

    def foreign() -> str:
        return "".join(rng.choices("qwxyzvjkhpfbd ", k=300))

    # Made-up rows: every twentieth label is wrong, and "rare" has too few texts to hold one out.
    rows = [(i, foreign() if i % 40 < 2 else text(rng, ("aa", "bb")[i % 2], 40), ("aa", "bb")[i % 2]) for i in range(1200)]
    rows += [(2000 + i, text(rng, "cc", 40), "rare") for i in range(6)]
    new = [(3000 + i, foreign() if i % 3 == 2 else text(rng, ("aa", "bb")[i % 3], 40), None) for i in range(90)]
    new += [(4000 + i, "".join(rng.choices("дабвгежз ", k=300)), None) for i in range(20)]
    df = spark.createDataFrame(rows + new, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(df, fit_languages(df)).collect()}
    assert [got[i].accepted for i, _, _ in new[:90]] == [True, True, False] * 30
    assert not any(got[i].accepted for i, _, _ in new[90:])


def test_without_labels_all_texts_with_letters_are_accepted(spark):
    df = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    got = identify_languages(df, fit_languages(df)).orderBy("doc_id").collect()
    assert [(r.language, r.score, r.accepted) for r in got] == [("und", 0.0, True), ("und", 0.0, False), ("und", 0.0, False)]
    assert identify_languages(df.limit(0), fit_languages(df.limit(0))).count() == 0


def test_sample_is_the_smallest_hashes_of_each_language(spark):
    # One language has nearly all rows; one has fewer than are drawn; one id occurs twice.
    rows = [(i, "aa" if i % 50 else "bb") for i in range(5000)] + [(7000, "cc"), (7001, "cc"), (7001, "cc")]
    df = spark.createDataFrame(rows, "id long, lang string")
    hashed = df.selectExpr("lang", "id", "xxhash64('language sample', id) AS draw").collect()
    want = {(lang, i) for lang in ("aa", "bb", "cc") for _, i in sorted((r.draw, r.id) for r in hashed if r.lang == lang)[:60]}
    got = draw_per_language(df, 60).collect()
    assert {(r.lang, r.id) for r in got} == want
    assert sorted(r["rank"] for r in got if r.lang == "aa") == list(range(1, 61))
