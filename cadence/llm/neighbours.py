"""Nearest neighbours by inner product over an inverted multi-index.

The two halves of a vector are quantised apart, and each pair of centroids is a cell. A query visits the
cells in order of the summed closeness of its halves, taken from a heap, until they hold a given share of
all vectors; the entries of those cells are ranked by their exact inner product.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.frames import add_columns
from cadence.sources.storage import stored
from cadence.sources.tables import read_table

#: Vectors, and queries, that one task compares with each other at most, within a factor of two.
BLOCK = 4096


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by k-means."""
    rng = np.random.default_rng(7)
    centroids = points[rng.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(sizes, sums / np.maximum(1, sizes), centroids)
    return centroids


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def visit_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells (first half's centroid * count + second half's) by summed closeness, until they hold ``wanted``."""
    by_first, by_second = np.argsort(-first), np.argsort(-second)
    one, two = first[by_first].tolist(), second[by_second].tolist()
    cells, held, heap = [], 0, [(-one[0] - two[0], 0, 0)]
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(by_first[i]) * len(two) + int(by_second[j])
        cells.append(cell)
        held += int(sizes[cell])
        if j + 1 < len(two):
            heapq.heappush(heap, (-one[i] - two[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
    return cells


def best_entries(scores: np.ndarray, asked: np.ndarray, points: np.ndarray, keys: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """(query, entry, exact score) of each query's ``most`` best entries, ties going to the smaller key.

    ``scores`` may be off by rounding, so all entries near the last place are compared exactly.
    """
    place = max(0, scores.shape[1] - most)
    least = np.partition(scores, place, axis=1)[:, place]
    rounding = 1e-12 * np.linalg.norm(asked, axis=1) * np.linalg.norm(points, axis=1).max()
    row, entry = np.nonzero((scores >= (least - rounding)[:, None]) & np.isfinite(scores))
    exact = np.concatenate([np.zeros(0), *((asked[row[i:i + BLOCK]] * points[entry[i:i + BLOCK]]).sum(axis=1) for i in range(0, len(row), BLOCK))])
    order = np.lexsort((keys[entry], -exact, row))
    row, entry, exact = row[order], entry[order], exact[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[kept], entry[kept], exact[kept]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors without null or non-finite components that aren't zero, and
    that have as many components as most."""
    kept = vectors.select("vec_id", "embedding").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0))
    usual = kept.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return kept.where(F.size("embedding") == (usual["size"] if usual else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, centroids: int = 32, share: float = 0.6,
                       sample: int = 20_000) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest found for each query's ``vec_id``.

    ``queries`` are rows of ``vectors``; a query isn't its own neighbour. Centroids are fitted to about
    ``sample`` vectors chosen by hash; every vector is indexed. Equal vectors are compared once: they share a
    score, so the ``k + 1`` least ids of each are all that any query can return. Ties go to the smaller id.
    """
    spark = vectors.sparkSession
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    usable = usable_vectors(vectors)
    distinct = stored(usable.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
                      .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                      .select(F.col("ids")[0].alias("key"), "embedding", "ids"), "vectors")
    result = "query_id long, rank int, vec_id long, score double"
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], result)
    part = distinct.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) <= min(1.0, sample / total) * 1_000_000)
    points = _matrix(part.select("embedding").toArrow()["embedding"].combine_chunks()) if part.count() else None
    points = points if points is not None else _matrix(distinct.limit(1).toArrow()["embedding"].combine_chunks())
    half = max(1, points.shape[1] // 2)
    books = [fit_centroids(p, centroids) for p in (points[:, :half], points[:, half:])]
    count = len(books[1])

    def place(batch):
        found = _matrix(batch.column("embedding"))
        one, two = (np.argmin((b**2).sum(axis=1) - 2 * p @ b.T, axis=1) for b, p in zip(books, (found[:, :half], found[:, half:])))
        return {"cell": one * count + two}

    indexed = stored(add_columns(distinct, place, "cell int", keep=["key", "embedding"]), "index")
    sizes = np.zeros(len(books[0]) * count, np.int64)
    for row in indexed.groupBy("cell").count().collect():  # one row for each pair of centroids at most
        sizes[row["cell"]] = row["count"]
    # small cells share a block, large ones are split over several
    splits = np.maximum(1, -(-sizes // BLOCK))
    first_block = np.where(splits > 1, 0, np.cumsum(np.where(splits > 1, 0, sizes)) // BLOCK)
    base = int(first_block.max()) + 1
    for cell in np.flatnonzero(splits > 1):
        first_block[cell], base = base, base + int(splits[cell])

    wanted = usable.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    asked = stored(wanted.join(distinct.select("key", "embedding"), "embedding").select(F.col("vec_id").alias("query_id"), "key"), "queries")
    asking = distinct.join(asked.select("key").distinct(), "key", "left_semi")
    chunks = max(1, asked.count() // BLOCK)

    def visit(batch):
        found = _matrix(batch.column("embedding"))
        ones, twos = found[:, :half] @ books[0].T, found[:, half:] @ books[1].T
        blocks, cells = [], []
        for one, two in zip(ones, twos):
            visited = visit_cells(one, two, sizes, int(np.ceil(share * total)) + k)
            marks = np.zeros(len(sizes), bool)
            marks[visited] = True
            cells.append(np.packbits(marks).tobytes())
            blocks.append(sorted({int(first_block[c]) + s for c in visited if sizes[c] for s in range(int(splits[c]))}))
        return {"blocks": blocks, "cells": cells}

    chunk = F.pmod(F.xxhash64("key"), F.lit(chunks)).cast("int")
    visits = (add_columns(asking.select("key", "embedding"), visit, "blocks array<int>, cells binary")
              .select(F.explode("blocks").alias("block"), chunk.alias("chunk"), "key", "embedding", "cells"))

    def locate(batch):
        cells, keys = batch.column("cell").to_numpy(), batch.column("key").to_numpy()
        return {"block": first_block[cells] + keys % splits[cells]}

    entries = add_columns(indexed, locate, "block int").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    def rank(entries: pa.Table, visits: pa.Table) -> pa.Table:
        out = {"query": [], "key": [], "score": []}
        if len(entries) and len(visits):
            points, keys, cells = _matrix(entries["embedding"].combine_chunks()), entries["key"].to_numpy(), entries["cell"].to_numpy()
            for at in range(0, len(visits), 512):
                some = visits.slice(at, 512)
                asked = _matrix(some["embedding"].combine_chunks())
                marks = np.unpackbits(np.frombuffer(b"".join(some["cells"].to_pylist()), np.uint8).reshape(len(some), -1), axis=1)
                scores = np.where(marks[:, cells] > 0, asked @ points.T, -np.inf)
                row, best, exact = best_entries(scores, asked, points, keys, k + 1)
                out["query"].append(some["key"].to_numpy()[row])
                out["key"].append(keys[best])
                out["score"].append(exact)
        return pa.table({n: pa.array(np.concatenate(v) if v else np.zeros(0), t) for (n, v), t in zip(out.items(), (pa.int64(), pa.int64(), pa.float64()))})

    ranked = (entries.groupBy("block", "chunk").cogroup(visits.groupBy("block", "chunk"))
              .applyInArrow(rank, "query long, key long, score double"))
    best = ranked.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))).where(F.col("n") <= k + 1)
    lists = best.join(distinct.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = (lists.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
             .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found")))
    # equal queries share a list and each leaves itself out
    own = asked.join(lists, asked["key"] == lists["query"]).select(
        "query_id", F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k).alias("found"))
    return own.select("query_id", F.posexplode("found").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
