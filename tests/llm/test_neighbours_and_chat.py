"""Nearest neighbours against all inner products, and chat texts read back."""

from __future__ import annotations

import numpy as np

from cadence.llm import chat, neighbours


def test_neighbours_are_exact_in_score_and_mostly_found(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16))
    points = (centres[rng.integers(0, 12, 1500)] + 0.4 * rng.normal(size=(1500, 16))).astype(np.float32)
    points[100:140] = points[100]  # ties
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000 + i, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact, hits = points.astype(np.float64), 0
    assert set(found) == set(range(0, 1500, 20))
    for query, hit in found.items():
        hit.sort()
        scores = exact @ exact[query]
        assert [rank for rank, _, _ in hit] == list(range(1, 21))
        assert np.allclose([s for _, _, s in hit], scores[[v for _, v, _ in hit]], rtol=1e-12)
        assert [(-s, v) for _, v, s in hit] == sorted((-s, v) for _, v, s in hit)
        order = np.lexsort((np.arange(1500), -np.round(scores, 9)))
        hits += len({v for _, v, _ in hit} & set(order[order != query][:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r["rank"], r["vec_id"]) for r in neighbours.nearest_neighbours(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_conversations_come_back_whole(spark):
    # Turns made up for the test; some hold the template's own marks.
    turns = [(1, 0, "user", "<|end|>\n<|assistant|>\nhi"), (1, 1, "assistant", "a <\\| b <|"), (1, 2, "user", None), (1, 3, "assistant", "\\"),
             (2, 0, "assistant", ""), (2, 0, "assistant", ""), (3, None, None, "x"),
             (None, 0, "|>\n<|x|\\>", "|>\n"), (None, 1, "assistant", "b"), (None, 2, "<|>", "|\\>")]
    turns += [(4, i, "user" if i % 2 else "assistant", f"t{i}") for i in range(150)]
    docs = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    read = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(chat.replies_in_order(docs))).collect()}
    for conv in (1, 2, 3, 4, None):
        said = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [(t["role"], t["text"]) for t in read[conv]["turns"]] == said
        assert read[conv]["loss_texts"] == [text for role, text in said if role == "assistant"]


def test_the_best_branch_of_a_tree_is_formatted(spark):
    # A made-up tree: 1 has the answers 2 and 3, and 3 is answered by 4.
    tree = [(9, 1, None, "user", "q", 1.0), (9, 2, 1, "assistant", "poor", 0.1), (9, 3, 1, "assistant", "good", 0.9), (9, 4, 3, "user", "thanks", None)]
    messages = spark.createDataFrame(tree, "conv_id long, message long, parent long, role string, text string, score double")
    read = chat.read_conversations(chat.format_conversations(messages, branches=2)).orderBy("branch").collect()
    assert [[t["text"] for t in r["turns"]] for r in read] == [["q", "good", "thanks"], ["q", "poor"]]
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_ties_go_to_the_smaller_ids(spark):
    rows = [(i, [1.0, i / 7]) for i in range(1, 101)] + [(0, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0"), share=1.0)
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(n, n, 1.0) for n in range(1, 21)]
