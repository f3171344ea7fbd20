"""Rows made up for the text operators, and the folder of vocabulary files."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

# Spark's Python workers import the library too, wherever the tests are started from.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))

DOCS = "doc_id long, text string, lang string, source string, fingerprint string, passages string, text_key string, kept_id string"


@pytest.fixture(scope="session")
def vocabularies() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return folder


@pytest.fixture(scope="session")
def made_up_texts() -> list[tuple[int, str | None]]:
    """Random texts that share passages, with copies, near copies, odd spaces and texts without words."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Ångström", "中文", "it's", "<|", "\x1f", "a\xa0b"]
    passages = [" ".join(rng.choices(words, k=n)) for n in (19, 20, 21, 60)]
    texts: list[str | None] = [None, "", "  \n", "one", "one two three", "x " * 90, "X " * 90]
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(1, 80))), rng.choice(passages), " ".join(rng.choices(words, k=rng.randint(0, 30)))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += [texts[20], texts[20].upper(), texts[21] + " end", " ".join(rng.choices(words, k=20_000))]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


@pytest.fixture(scope="session")
def documents(spark, made_up_texts):
    """The texts as a table, with columns named like some results."""
    return spark.createDataFrame([(i, t, None, "s", *"abcd") for i, t in made_up_texts], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)
