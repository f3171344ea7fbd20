"""Stages of the document pipeline over texts that are made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cadence.sources.storage import stored

TEXTS = [None, "", " \n", "12 ?!", "one two three", "где это", "4 all"]


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_a_known_language_stay(spark, label):
    docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 5, 6]


def test_documents_keep_their_own_columns(spark, vocabularies, tmp_path):
    rng = random.Random(4)
    words = ["the", "of", "and", "le", "des", "une", *(f"{a}{b}" for a in "bcdfg" for b in ("oro", "ane", "ilt", "umpo"))]
    text = lambda: " ".join(rng.choices(words, k=60))
    copied = text()
    texts = [text() for _ in range(40)] + [copied, copied.upper(), None, "½ ²", f"{text()} {copied} {text()}"]
    docs = spark.createDataFrame([(i, t, "en", 0.5 + i, f"own {i}", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, Score double, lang_pred string, language int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.dtypes == docs.dtypes, name
        kept = stored(kept, "stage")
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert set(rows) == set(range(45)) - {41, 42, 43}
    assert all((r["lang"], r["Score"], r["lang_pred"], r["language"]) == ("en", 0.5 + i, f"own {i}", i) for i, r in rows.items())
    assert copied in rows[40]["text"] and copied not in rows[44]["text"]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(rows)
