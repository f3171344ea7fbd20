"""Near copies and repeated passages against plain versions that compare everything."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cadence.llm import near_copies, repeated_passages
from cadence.llm.components import connected_components


def words_left(texts):
    seen, left = set(), {}
    for name, text in sorted(texts):
        words = (text or "").encode().split()
        kept = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                kept[i:i + 20] = [False] * 20
            seen.add(window)
        left[name] = b" ".join(w for w, k in zip(words, kept) if k).decode()
    return left


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_passages_go_but_for_their_first_place(documents, made_up_texts):
    def describe(words, kept):
        return {"left": repeated_passages.kept_text(words, kept).decode()}

    found = repeated_passages.drop_repeated_passages(documents, describe, "left string", keep=["doc_id"])
    assert {r["doc_id"]: r["left"] for r in found.collect()} == words_left(made_up_texts)


def test_cut_texts_keep_their_spaces_and_emptied_rows_go(documents, made_up_texts):
    cut = {r["doc_id"]: r["text"] for r in repeated_passages.cut_repeated_passages(documents).collect()}
    left, texts = words_left(made_up_texts), dict(made_up_texts)
    assert set(texts) - set(cut) == {i for i, t in left.items() if not t and (texts[i] or "").encode().split()}
    assert all(b" ".join((t or "").encode().split()).decode() == left[i] for i, t in cut.items())
    whole = [i for i in cut if len(left[i].encode().split()) == len((texts[i] or "").encode().split())]
    assert whole and all(cut[i] == texts[i] for i in whole)


def test_documents_around_a_common_line_do_not_meet_in_one_group(spark):
    rng = random.Random(8)
    some = lambda n: " ".join(f"w{rng.randrange(10_000)}" for _ in range(n))
    line, passage = some(9), some(25)
    texts = [(i, f"{some(20)} {line} {some(20)} {passage if i % 9 == 0 else ''}") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("text_key", F.xxhash64("text")).repartition(4)
    largest = lambda **most: repeated_passages.edge_runs(docs, 20, **most).groupBy("anchor").count().agg(F.max("count")).first()[0]
    assert largest() >= 100 and largest(most_runs=50) <= 50
    removed = {}
    for r in repeated_passages.repeated_edges(docs, 20, most_runs=20).collect():
        removed.setdefault(r["doc_id"], set()).update(range(r["start"], r["start"] + r["edges"] + 19))
    left = {i: " ".join(w for k, w in enumerate(t.split()) if k not in removed.get(i, ())) for i, t in texts}
    assert removed and left == words_left(texts)


def test_near_copies_are_all_pairs_within_the_radius(documents, made_up_texts):
    prints = {i: plain_fingerprint(t) for i, t in made_up_texts}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in near_copies.near_copy_groups(documents).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    kept = near_copies.drop_near_copies(documents)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == documents.columns


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_some_mask_leaves_out_any_few_bits(radius):
    rng, masks = np.random.default_rng(1), near_copies.covering_masks(radius)
    for _ in range(2000):
        bits = sum(1 << int(b) for b in rng.choice(64, radius, replace=False))
        assert any(m & bits == 0 for m in masks)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(900, 930)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 900 for i in [*range(900, 930), 1000]}


def test_no_rows(no_documents):
    assert near_copies.drop_near_copies(no_documents).count() == 0
    assert repeated_passages.cut_repeated_passages(no_documents).count() == 0
