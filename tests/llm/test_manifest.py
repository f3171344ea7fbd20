"""The manifest against a plain hash tree over the same rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadence.llm import manifest

DOCS = "doc_id long, lang string, text string, position int, tree string"


def plain(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, proofs):
    """The root over (digest, leaves below) nodes; adds every run's others to the proofs of the leaves below."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append(([d for d, _ in run[:k]], [d for d, _ in run[k + 1:]]))
        nodes = [(plain(*(d for d, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0]


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of (doc_id, lang, text, text found)."""
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, lang, text: plain(value(i), value(lang), value(text))
    ordered = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(*r[:3])))
    proofs = {k: [] for k in range(len(ordered))}
    langs = list(dict.fromkeys(r[1] for r in ordered))
    subroots = {x: plain_tree([(leaf(*r[:3]), [k]) for k, r in enumerate(ordered) if r[1] == x], proofs) for x in langs}
    root = plain_tree(list(subroots.values()), proofs)[0]
    out = []
    for k, (i, lang, text, found) in enumerate(ordered):
        folded = leaf(i, lang, found)
        for before, after in proofs[k]:
            folded = plain(*before, folded, *after)
        out.append((i, leaf(i, lang, text), subroots[lang][0], root, plain(*(d for b, a in proofs[k] for d in b + a)), folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "": 9, "a": 64, "é": 65}, {"en": 700, None: 3}, {f"l{n}": 2 for n in range(70)}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(n, lang, [None, "", f"Text {n} é"][n % 3]) for lang, size in sizes.items() for n in range(size)]
    rows = [(*r, r[2] and r[2].lower() if (r[0] or 0) % 4 else r[2]) for r in [*rows, rows[0], (None, *rows[0][1:])]]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], DOCS.replace("position", "found string, position")).repartition(3)
    columns = {c: F.col(c) for c in ("doc_id", "lang", "text")}
    leaves = table.withColumns({"leaf": manifest.row_digest(columns), "found": manifest.row_digest(columns | {"text": F.col("found")})})
    key = lambda r: [str(x) for x in r]
    assert sorted(map(tuple, manifest.verify_rows(leaves, height=1).collect()), key=key) == sorted(plain_manifest(rows), key=key)


def test_versions_share_untouched_nodes():
    tree = manifest.grow([str(n) for n in range(512)], 3)
    changed = manifest.with_leaf(tree, 3, 77, "x")
    assert changed == manifest.grow([str(n) if n != 77 else "x" for n in range(512)], 3) != tree
    assert [a is b for a, b in zip(tree.children, changed.children)] == [n != 1 for n in range(8)]


def test_a_missing_row_is_not_verified_and_no_rows_give_none(spark):
    leaves = spark.createDataFrame([(1, "en", "a" * 64, None), (2, "en", "b" * 64, "b" * 64)], "doc_id long, lang string, leaf string, found string")
    assert {r["doc_id"]: (r["folded_root"] is None, r["verified"]) for r in manifest.verify_rows(leaves).collect()} == {1: (True, False), 2: (False, True)}
    assert manifest.verify_rows(leaves.limit(0)).collect() == []
