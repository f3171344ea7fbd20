"""Personal data, quality and language of texts that are made up here."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import language, personal_data, quality

# Addresses, numbers and keys below are made up for the test.
CARD = "4539 1488 0343 6467"
PATTERNS = [
    ("write to ann.b@mail.example.org.", [("email", 9, 31)]),
    ("@x.com a@b a@@b.c", []),
    ("host 10.0.0.255 or 10.0.0.256", [("ip", 5, 15)]),
    (f"card {CARD}, {CARD[:-1]}8", [("card", 5, 24)]),
    ("call +44 (20) 7946-0958 or +1 2", [("phone", 5, 23)]),
]


@pytest.mark.parametrize("text, spans", PATTERNS)
def test_exact_patterns(text, spans):
    assert personal_data.find_patterns(text) == spans


def test_the_field_adds_to_the_patterns_and_masks(spark):
    rng = random.Random(2)
    key = lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16))
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
    lines = [f"{word()} {word()} AKIA{key()} {word()} {word()}" for _ in range(150)]
    lines += [f"{word()} {word()} joe{i}@example.com {word()}" for i in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, "", *lines])], "doc_id long, text string, spans string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs, personal_data.train_field(docs)).collect()}
    assert masked[0] is None and masked[1] == ""
    assert all("[email]" in masked[i] and "@" not in masked[i] for i in range(152, 302))
    assert sum("AKIA" not in masked[i] for i in range(2, 152)) >= 140
    none = personal_data.mask_personal_data(docs.limit(0), personal_data.train_field(docs.limit(0)))
    assert none.count() == 0 and none.columns == docs.columns


def test_a_long_line_is_judged_in_parts(monkeypatch):
    # the keys are made up for the test
    rng = random.Random(5)
    key = lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=14)) + "42"
    words = [key() if rng.random() < 0.3 else f"no{i % 10}" for i in range(3000)]
    line = " ".join(words)
    field = personal_data.SegmentField()
    secret = personal_data.KINDS.index("secret")
    for feature, weight in {"run 16+ with digits": 4.0, "run short with digits": -4.0}.items():
        field.weights[feature] = np.eye(personal_data.OTHER + 1)[secret] * weight
    for feature in ("words 2", "words 3", "words 4"):
        field.weights[feature] = np.full(personal_data.OTHER + 1, -9.0)
    whole = field.find(line)
    monkeypatch.setattr(personal_data, "CHAIN_WORDS", 100)
    assert max(len(c.words) for c in personal_data.chains(line)) == 100
    assert field.find(line) == whole
    assert [line[a:b] for kind, a, b in whole if kind == "secret"] == [w for w in words if len(w) == 16]


def test_credentials_of_letters_alone_are_masked(spark):
    # the passwords are made up for the test
    rng = random.Random(3)
    letters = lambda low, high: "".join(rng.choices("aeioulmnrst", k=rng.randint(low, high)))
    lines = [f"{letters(2, 8)} {letters(2, 8)} password{sign}{letters(12, 20)} {letters(2, 8)}" for sign in ("=", ": ") for _ in range(60)]
    lines += [f"{letters(2, 8)} {letters(2, 8)}: {letters(2, 8)} {letters(2, 8)}" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs, personal_data.train_field(docs)).collect()}
    assert all("[secret]" in masked[i] and "password" not in masked[i] for i in range(120))
    assert all(masked[i] == lines[i] for i in range(120, 180))


def quality_rows(count):
    rng = random.Random(4)
    good, bad = [f"{c}en{d}" for c in "abcdfg" for d in "rstlmn"], [f"{c}xq{d}" for c in "abcdfg" for d in "zkjvwy"]
    return [(i, " ".join(rng.choices(good if i % 2 else bad, k=70)), i % 2) for i in range(count)]


def test_quality_counts_and_held_out_verdicts(spark):
    rows = spark.createDataFrame(quality_rows(600), "doc_id long, text string, quality int")
    model = quality.train_quality(rows.where("doc_id < 400").select("doc_id", "text", "quality"))
    found = quality.rate_quality(rows.where("doc_id >= 400"), model).where("NOT base_failed").collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in found) >= 0.95 * len(found) > 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a #b\na #b\n\n"), (4, "x y z " * 30)], "doc_id long, text string")
    counts = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"], r["kept"])
              for r in quality.rate_quality(odd, None).collect()}
    assert counts == {1: (0, 0, 0, 0, 0, True, False), 2: (0, 0, 0, 0, 0, True, False), 3: (4, 6, 2, 1, 0, True, False), 4: (90, 90, 0, 0, 90, True, False)}


def test_the_best_path_is_best_among_all():
    assert language.best_path(np.array([[0.0, -30, -12], [-30, 0, -12]]), 20.0).tolist() == [0, 1]
    rng = np.random.default_rng(7)
    value = lambda scores, path: sum(scores[i, k] for i, k in enumerate(path)) - 20 * sum(a != b for a, b in itertools.pairwise(path))
    for _ in range(300):
        scores = rng.uniform(-30, 0, (4, 3))
        best = max(value(scores, path) for path in itertools.product(range(3), repeat=4))
        assert value(scores, language.best_path(scores, 20.0)) == pytest.approx(best)


def test_languages_and_spans(spark):
    rng = random.Random(6)
    words = {"aa": ["tkir", "tkorn", "skatl", "rtuk"], "bb": ["eloa", "uioma", "aleio", "omau"], "cc": ["где", "это", "был", "они"]}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(docs.where("doc_id < 90"))
    found = language.identify_languages(docs.where("doc_id >= 90"), model)
    assert found.where("lang <> lang_pred").count() == 0
    odd = [(1, None), (2, ""), (3, "12 ?!"), (4, f"{text('aa', 60)} {text('bb', 40)}")]
    labelled = {r["doc_id"]: r for r in language.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [labelled[i]["lang_pred"] for i in range(1, 5)] == ["und", "und", "und", "aa"]
    assert [(s["first"], s["end"], s["lang"]) for s in labelled[4]["lang_spans"]] == [(0, 60, "aa"), (60, 100, "bb")]
    unlearned = language.train_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in language.identify_languages(docs, unlearned).collect()} == {"und"}


def test_fractions_and_powers_are_no_letters(spark):
    docs = spark.createDataFrame([(0, "½ ²"), (1, "½ kg"), (2, None)], "doc_id long, text string")
    model = language.train_languages(spark.createDataFrame([("a few words", "en")], "text string, lang string"))
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, model).collect()} == {0: "und", 1: "en", 2: "und"}
    assert language.identify_languages(docs.limit(0), model).collect() == []
