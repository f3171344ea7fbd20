"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Anchors and candidates are compared tile by tile. A tile's scores are one integer matrix product, computed by
Strassen's recursion, so they are exact. Each task keeps the best of what it saw in heaps, one for each anchor
or for each window below a positive, and the heaps of all tasks are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.frames import map_batches
from cadence.operators.numbering import numbered

#: Rows of a tile.
ANCHORS, CANDIDATES = 512, 2048
#: Tiles of anchors, and of candidates, that one task compares at most.
ANCHOR_TILES, CANDIDATE_TILES = 16, 64
#: Tasks that the candidates are spread over at least, if they have as many tiles.
SPREAD = 64
MOST_TASKS = 10_000
#: The square of this fits 64 bits; vectors whose scores might not are left out.
LARGEST = 3.0e9

Heaps = dict[tuple, list[tuple[int, int]]]


def strassen(a: np.ndarray, b: np.ndarray, smallest: int = 32) -> np.ndarray:
    """The inner products of the rows of ``a`` with those of ``b``, both int64, by seven products of halves.

    Odd sides are padded with zeros. Sums may wrap on the way, but a product that fits 64 bits is exact.
    """
    (n, d), m = a.shape, len(b)
    if min(n, m, d) <= smallest:
        return a @ b.T
    a, b = (np.pad(x, [(0, side % 2) for side in x.shape]) for x in (a, b))
    (r, k), s = (side // 2 for side in a.shape), len(b) // 2
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b21, b12, b22 = b[:s, :k], b[:s, k:], b[s:, :k], b[s:, k:]  # b is transposed
    m1 = strassen(a11 + a22, b11 + b22, smallest)
    m2 = strassen(a21 + a22, b11, smallest)
    m3 = strassen(a11, b12 - b22, smallest)
    m4 = strassen(a22, b21 - b11, smallest)
    m5 = strassen(a11 + a12, b22, smallest)
    m6 = strassen(a21 - a11, b11 + b12, smallest)
    m7 = strassen(a12 - a22, b21 + b22, smallest)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:n, :m]


def best_of_rows(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``most`` highest allowed scores of each row; ties go to the first columns."""
    width = scores.shape[1]
    if width > most:
        least = np.partition(np.where(allowed, scores, np.iinfo(np.int64).min), width - most, axis=1)[:, width - most]
        allowed = allowed & (scores >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < most], column[place < most]


def merge(heaps: Heaps, key: tuple, found: Iterator[tuple[int, int]], most: int) -> None:
    """Adds (score, -id) pairs to a heap that keeps the ``most`` greatest."""
    heap = heaps.setdefault(key, [])
    for entry in found:
        if len(heap) < most:
            heapq.heappush(heap, entry)
        elif entry > heap[0]:
            heapq.heapreplace(heap, entry)


def _by_anchor(heaps: Heaps, keys: list[tuple], row: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> None:
    edges = np.searchsorted(row, np.arange(len(keys) + 1)).tolist()
    pairs = list(zip(scores.tolist(), (-ids).tolist()))
    for key, a, b in zip(keys, edges, edges[1:]):
        if b > a:
            merge(heaps, key, pairs[a:b], most)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of integers; shorter ones end with zeros."""
    lists = column.combine_chunks()
    sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, [(0, 0), (0, width - x.shape[1])]) for x in (a, b))


def find_positives(heaps: Heaps, anchors: pa.Table, candidates: pa.Table, most: int) -> None:
    """The best candidates of each anchor's own label; only rows of one label are multiplied."""
    a, b = _same_width(_matrix(anchors["codes"]), _matrix(candidates["codes"]))
    a_labels, b_labels = anchors["label"].to_numpy(), candidates["label"].to_numpy()
    a_ids, b_ids = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    for label in np.intersect1d(a_labels, b_labels):
        ours, theirs = np.flatnonzero(a_labels == label), np.flatnonzero(b_labels == label)
        scores = strassen(a[ours], b[theirs])
        row, column = best_of_rows(scores, a_ids[ours][:, None] != b_ids[theirs], most)
        _by_anchor(heaps, [(i,) for i in a_ids[ours].tolist()], row, b_ids[theirs][column], scores[row, column], most)


def window(positive: np.ndarray, lowest: int, highest: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest n with lowest * positive <= 100 * n <= highest * positive, without overflow."""
    whole, rest = positive // 100, positive % 100
    return lowest * whole - (-lowest * rest) // 100, highest * whole + highest * rest // 100


def find_negatives(heaps: Heaps, anchors: pa.Table, candidates: pa.Table, most: int, lowest: int, highest: int) -> None:
    """The best candidates of other labels within the window below each of an anchor's positives."""
    scores = strassen(*_same_width(_matrix(anchors["codes"]), _matrix(candidates["codes"])))
    other = anchors["label"].to_numpy()[:, None] != candidates["label"].to_numpy()
    ids, found = candidates["vec_id"].to_numpy(), anchors["positives"].to_pylist()
    for n in range(max(map(len, found))):
        with_one = np.array([i for i, p in enumerate(found) if len(p) > n])
        low, high = window(np.array([found[i][n]["score"] for i in with_one]), lowest, highest)
        some = scores[with_one]
        row, column = best_of_rows(some, other[with_one] & (some >= low[:, None]) & (some <= high[:, None]), most)
        keys = [(anchors["vec_id"][int(i)].as_py(), found[i][n]["vec_id"], found[i][n]["score"]) for i in with_one]
        _by_anchor(heaps, keys, row, ids[column], some[row, column], most)


def tiles(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` with their ``vec_id``, packed into ``tile``s of at most ``size`` rows in order of ``vec_id``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = pa.Table.from_batches([batch.slice(at, size)]).sort_by("vec_id")
                with pa.BufferOutputStream() as sink:
                    with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
                        writer.write_table(part)
                    yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["tile"])

    return numbered(map_batches(rows, pack, "tile binary"))


def compare(anchors: DataFrame, candidates: DataFrame, find: Callable[[Heaps, pa.Table, pa.Table], None], keys: list[str]) -> DataFrame:
    """``find`` run on every pair of an anchor tile and a candidate tile: ``keys``, ``vec_id`` and ``score`` of its heaps.

    Tiles meet in the cells of a grid, so that each is sent to one row or column of tasks and not to all.
    """
    a_tiles, c_tiles = anchors.count(), candidates.count()
    rows, columns = max(1, -(-a_tiles // ANCHOR_TILES)), max(1, min(c_tiles, SPREAD), -(-c_tiles // CANDIDATE_TILES))
    tasks = min(rows * columns, MOST_TASKS)
    row, column = F.col("position") % rows, F.col("position") % columns
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    ours = anchors.select(row.alias("row"), every(columns).alias("column"), F.col("tile").alias("anchors"))
    theirs = candidates.select(column.alias("column"), every(rows).alias("row"), "tile")
    cell = (F.col("row") * columns + F.col("column")).alias("cell")
    pairs = (theirs.select(cell, "tile").repartition(tasks, "cell")
             .join(ours.select(cell, "anchors").repartition(tasks, "cell"), "cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps, at = {}, None

        def found() -> pa.RecordBatch:
            entries = [(*key, -minus, score) for key, heap in heaps.items() for score, minus in heap]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*entries)] or [pa.array([], pa.int64())] * (len(keys) + 2),
                                              names=[*keys, "vec_id", "score"])

        for batch in batches:
            for cell, *both in zip(*(batch.column(c) for c in ("cell", "anchors", "tile"))):
                if cell != at:
                    yield found()
                    heaps, at = {}, cell
                find(heaps, *(pa.ipc.open_stream(t.as_buffer()).read_all() for t in both))
        yield found()

    return map_batches(pairs, run, ", ".join(f"{c} long" for c in [*keys, "vec_id", "score"]))


def usable_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the integer ``codes`` of the vectors that take part, each id once."""
    value = lambda x: x.cast("double") * scale
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(value(x)) * F.sqrt(F.greatest(F.size("embedding"), F.lit(1))) < LARGEST)
    kept = (vectors.select("vec_id", "label", "embedding").where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
            .where(F.forall("embedding", fits)))
    once = kept.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    return once.select("vec_id", F.col("row.label").cast("long").alias("label"), F.transform("row.embedding", lambda x: F.floor(value(x))).alias("codes"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90, scale: int = 256) -> DataFrame:
    """The hardest negatives for each positive of each anchor.

    ``vectors`` have a ``vec_id``, an integer ``label`` and an ``embedding``; ``anchors`` lists the ``vec_id`` of the
    anchors. A component x counts as floor(``scale`` * x), a score is the inner product of two such vectors, and
    ties go to the smaller id. An anchor's positives are the ``positives`` best others of its label. For each of
    them, the ``negatives`` best rows of other labels are returned whose score lies between ``lowest`` and
    ``highest`` percent of the positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows with a null id, label, vector or component take no part, nor do those with a component that isn't finite
    or so large that scores might not fit 64 bits. A shorter vector ends with zeros. Of rows that share an id the
    one with the least label, then vector, counts. Other columns are ignored.
    """
    rows = usable_rows(vectors, scale)
    candidates = tiles(rows, CANDIDATES)
    asked = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    found = compare(tiles(asked, ANCHORS), candidates, lambda *t: find_positives(*t, positives), ["anchor_id"])
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = (found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
              .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("positives")))
    with_positives = tiles(asked.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), ANCHORS)
    found = compare(with_positives, candidates, lambda *t: find_negatives(*t, negatives, lowest, highest),
                    ["anchor_id", "positive_id", "positive_score"])
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
