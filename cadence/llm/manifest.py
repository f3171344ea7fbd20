"""A manifest of a dataset as a hash tree, against which single rows can be checked later.

Every row is a leaf; runs of eight nodes are hashed to their parent until one is left, first within each
group of rows, then over the groups. The tree is built in aligned blocks: each task hashes one block to its
top node, and the top nodes form the next, smaller tree.

Nodes never change. A row that differs from its recorded state makes a new version of the tree, which copies
only the leaf's ancestors and shares all other nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.numbering import numbered
from cadence.sources.storage import stored

ARITY = 8
#: Levels that one task builds at once.
HEIGHT = 3

PATH = "array<struct<before:string,after:string>>"
PATHS = f"tree string, position long, digest string, path {PATH}, subroot string, root string"


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(hashed("".join(c.digest for c in children)), children)


def levels_above(total: int, most: int) -> int:
    """Levels of one block above ``total`` nodes: ``most``, or fewer if one node is left before."""
    levels = 0
    while levels < most and ARITY**levels < total:
        levels += 1
    return levels


def grow(digests: list[str], levels: int) -> Node:
    """The top node over a block's leaves."""
    nodes = [Node(d) for d in digests]
    for _ in range(levels):
        nodes = [parent(tuple(nodes[i:i + ARITY])) for i in range(0, len(nodes), ARITY)]
    return nodes[0]


def with_leaf(node: Node, levels: int, at: int, digest: str) -> Node:
    """A version of the tree with another leaf: its ancestors are copied, everything else is shared."""
    if not levels:
        return Node(digest)
    child, below = divmod(at, ARITY**(levels - 1))
    changed = with_leaf(node.children[child], levels - 1, below, digest)
    return parent((*node.children[:child], changed, *node.children[child + 1:]))


def siblings(node: Node, levels: int, at: int) -> list[tuple[str, str]]:
    """From the leaf upwards, the digests before and after its ancestor in each run."""
    out = []
    for level in range(levels - 1, -1, -1):
        child, at = divmod(at, ARITY**level)
        out.append(tuple("".join(c.digest for c in part) for part in (node.children[:child], node.children[child + 1:])))
        node = node.children[child]
    return out[::-1]


def continued(digest: str, path: list[tuple[str, str]]) -> str:
    """The root of a version whose node below ``path`` is ``digest``: its copied ancestors beside the shared nodes."""
    for before, after in path:
        digest = hashed(before + digest + after)
    return digest


def row_digest(columns: dict[str, Column]) -> Column:
    """The leaf of a row: each value in order as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    text = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]), 256)


def _tops(nodes: DataFrame, most: int) -> DataFrame:
    """The top node of every block: ``tree``, ``position``, ``total``, ``digest``."""
    block = ARITY**most

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        total, at = rows["total"][0].as_py(), rows["position"][0].as_py()
        return pa.table({"tree": rows["tree"][:1], "position": [at // block], "total": [-(-total // block)],
                         "digest": [grow(rows["digest"].to_pylist(), levels_above(total, most)).digest]})

    return (nodes.select("tree", "position", "total", "digest").groupBy("tree", F.expr(f"position div {block}"))
            .applyInArrow(build, "tree string, position long, total long, digest string"))


def _stages(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those, and so on, until each tree has one node."""
    out = [nodes, stored(_tops(nodes, most), "tree")]
    while not out[-1].where("total > 1").isEmpty():
        out.append(stored(_tops(out[-1], most), "tree"))
    return out


def _upper(top: dict) -> list[tuple[str, str]]:
    return [(p["before"], p["after"]) for p in top["path"]]


def _blocks_below(nodes: DataFrame, above: DataFrame, most: int):
    """Each block of ``nodes`` with its top node in ``above``."""
    return nodes.groupBy("tree", F.expr(f"position div {ARITY**most}")).cogroup(above.groupBy("tree", "position"))


def _with_paths(nodes: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """``nodes`` with the path of each to the root, and the roots that its block's top in ``above`` knows."""

    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, (top,) = nodes.sort_by("position"), above.to_pylist()
        levels = levels_above(nodes["total"][0].as_py(), most)
        tree, upper = grow(nodes["digest"].to_pylist(), levels), _upper(top)
        paths = [[{"before": b, "after": a} for b, a in siblings(tree, levels, i) + upper] for i in range(len(nodes))]
        return pa.table({"tree": nodes["tree"], "position": nodes["position"], "digest": nodes["digest"],
                         "path": pa.array(paths, above.schema.field("path").type),
                         **{c: pa.array([top[c]] * len(nodes), pa.string()) for c in ("subroot", "root")}})

    return _blocks_below(nodes.select("tree", "position", "total", "digest"), above, most).applyInArrow(extend, PATHS)


def _rows_checked(leaves: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """The result for every leaf, from its block and the path of the block's top."""

    def check(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves, (top,) = leaves.sort_by("position"), above.to_pylist()
        levels, upper = levels_above(leaves["total"][0].as_py(), most), _upper(top)
        digests, found = leaves["digest"].to_pylist(), leaves["found"].to_pylist()
        tree = grow(digests, levels)
        unchanged, shared = continued(tree.digest, upper), "".join(b + a for b, a in upper)
        folded, proofs = [], []
        for i, (digest, now) in enumerate(zip(digests, found)):
            proofs.append(hashed("".join(b + a for b, a in siblings(tree, levels, i)) + shared))
            folded.append(None if now is None else unchanged if now == digest else continued(with_leaf(tree, levels, i, now).digest, upper))
        count = len(leaves)
        return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": [top["subroot"]] * count, "root": [top["root"]] * count,
                         "proof_sha256": proofs, "folded_root": pa.array(folded, pa.string()), "verified": [f == top["root"] for f in folded]})

    id_type = leaves.schema["doc_id"].dataType.simpleString()
    return _blocks_below(leaves, above, most).applyInArrow(
        check, f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def verify_rows(rows: DataFrame, group: str = "lang", height: int = HEIGHT) -> DataFrame:
    """Builds the manifest of ``rows`` and checks what was found later against it.

    ``rows`` have a ``doc_id``, the ``group`` by which the tree is divided, the row's recorded ``leaf`` and the one
    ``found`` later (see row_digest). Returned are, per row, ``doc_id``, ``leaf``, the ``subroot`` of its group, the
    ``root`` of all, ``proof_sha256`` (a digest of all siblings up to the root, lowest first), ``folded_root`` (the
    root of the version that holds the found leaf) and ``verified``, whether that is the root.

    Leaves lie in order of ``doc_id``, null first; equal ids in order of their leaves. Groups are ordered by the
    bytes of their names, null first. Repeated rows are leaves of their own. A null ``found`` means that the row is
    gone: it has no folded root and isn't verified. Without rows the result is empty. Other columns are ignored.

    One task hashes ``height`` levels at once, so a block has 8**height leaves.
    """
    # a sign before each name tells null from the empty string and keeps the order
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("+"), F.col(group).cast("string")))
    leaves = stored(rows.select("doc_id", tree.alias("tree"), F.col("leaf").alias("digest"), "found"), "leaves")
    groups = _stages(numbered(leaves, ["tree"], ["doc_id", "digest"]), height)
    names = stored(numbered(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["tree"], ["name"]), "groups")
    over_groups = _stages(names.drop("name"), height)
    top = over_groups[-1].select("tree", "position", F.from_json(F.lit("[]"), PATH).alias("path"),
                                 F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in over_groups[-2::-1]:
        top = stored(_with_paths(nodes, top, height), "paths")
    top = top.join(names.select("position", "name"), "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root")
    for nodes in groups[-2:0:-1]:
        top = stored(_with_paths(nodes, top, height), "paths")
    return _rows_checked(groups[0], top, height)
