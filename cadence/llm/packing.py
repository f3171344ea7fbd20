"""Packing of token sequences into fixed lengths by a grouping genetic algorithm.

A solution is a set of bins. Crossover puts well-filled bins of one parent whole into the other, removes
the bins that now hold a piece twice, and best-fits the pieces that lost their place. Islands evolve apart
as separate tasks, and the best solution of each moves on to the next island between the eras.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.frames import free_name, map_batches
from cadence.llm.tokens import library_texts, tokenizer_file
from cadence.sources.storage import stored
from cadence.sources.tables import read_table

#: Pieces that are packed together.
BLOCK_PIECES = 30_000
#: Sequences filled less than this are opened once more, to meet those of other blocks.
WELL_FILLED = 0.9
PIECE = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, path: str, capacity: int, end_id: int = 2) -> DataFrame:
    """Token pieces of each whole ``text``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    The text's ids and ``end_id`` are cut only if they exceed ``capacity``; the first piece is then the
    shorter one. A null or empty text gives one piece, the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_texts(path)
        last = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                data = encoder.encode(text.as_py() or "").tobytes() + last
                count = len(data) // 4
                edges = [0, *range(count % capacity or capacity, count + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(i), pieces.append(k), starts.append(a), lengths.append(b - a)
                    sums.append(zlib.crc32(data[4 * a:4 * b]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                                              *[pa.array(x, pa.int64()) for x in (starts, lengths, sums)]],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), cut, PIECE.format(id=id_type))


class Bins:
    """Bins with room, found by best fit: the one with the least room that is enough."""

    def __init__(self, sizes: list[int], capacity: int, bins: list[list[int]] = ()):
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[list[int]] = []
        self.with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if a bin has room r
        for pieces in bins:
            self._place(list(pieces), capacity - sum(sizes[i] for i in pieces))

    def _place(self, pieces: list[int], room: int) -> None:
        self.with_room[room].append(len(self.bins))
        self.rooms |= 1 << room
        self.bins.append(pieces)

    def add(self, piece: int) -> None:
        size = self.sizes[piece]
        enough = self.rooms >> size
        if not enough:
            self._place([piece], self.capacity - size)
            return
        room = size + (enough & -enough).bit_length() - 1
        at = self.with_room[room].pop()
        if not self.with_room[room]:
            self.rooms ^= 1 << room
        self.bins[at].append(piece)
        self.with_room[room - size].append(at)
        self.rooms |= 1 << (room - size)


def best_fit(sizes: list[int], capacity: int, order: list[int], bins: list[list[int]] = ()) -> list[list[int]]:
    packed = Bins(sizes, capacity, bins)
    for piece in order:
        packed.add(piece)
    return packed.bins


def fewest(sizes: np.ndarray, capacity: int) -> int:
    """A bound that no packing can beat: pieces over half the capacity never share, nor do those in them
    that leave too little room for the rest."""
    ordered = np.sort(sizes)
    total = int(np.ceil(ordered.sum() / capacity))
    large = int((2 * ordered > capacity).sum())
    best = max(total, large)
    for small in np.unique(ordered[2 * ordered <= capacity])[::16]:
        tight = int((ordered > capacity - small).sum())
        middle = ordered[(ordered >= small) & (ordered <= capacity - small)]
        halves = int((2 * middle > capacity).sum())
        best = max(best, tight + max(halves, int(np.ceil(middle.sum() / capacity))))
    return best


def fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among as many, fuller ones."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def cross(one: list[list[int]], other: list[list[int]], sizes: list[int], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """``one`` with a share of the fullest bins of ``other``; displaced pieces are placed by best fit."""
    full = [b for b in other if sum(sizes[i] for i in b) >= 0.995 * capacity]
    chosen = [full[i] for i in np.flatnonzero(rng.random(len(full)) < rng.uniform(0.1, 0.5))]
    placed = {i for b in chosen for i in b}
    untouched = [b for b in one if placed.isdisjoint(b)]
    # the least full of the rest are opened as well, so that their pieces can meet others
    untouched.sort(key=lambda b: -sum(sizes[i] for i in b))
    stay = untouched[:len(untouched) - max(1, len(untouched) // 20)]
    placed.update(i for b in stay for i in b)
    displaced = [i for b in one for i in b if i not in placed]
    noise = rng.uniform(0, 0.05 * capacity, len(displaced))
    order = [displaced[k] for k in np.argsort(-(np.array([sizes[i] for i in displaced]) + noise))] if displaced else []
    return best_fit(sizes, capacity, order, chosen + stay)


def evolve(sizes: np.ndarray, capacity: int, elites: list[np.ndarray], seed: int, generations: int, population: int = 4) -> np.ndarray:
    """The best solution found, as the bin number of each piece; stops at a packing proven to be best."""
    rng = np.random.default_rng(seed)
    plain, bound = sizes.tolist(), fewest(sizes, capacity)
    people = [[p.tolist() for p in np.split(np.argsort(e, kind="stable"), np.cumsum(np.bincount(e))[:-1])] for e in elites]
    if not people:
        people = [best_fit(plain, capacity, np.argsort(-sizes, kind="stable").tolist())]
    while len(people) < population and len(people[0]) > bound:
        people.append(best_fit(plain, capacity, np.argsort(-(sizes + rng.uniform(0, 0.1 * capacity, len(sizes)))).tolist()))
    score = lambda bins: fitness(bins, plain, capacity)
    people.sort(key=score, reverse=True)
    for _ in range(generations):
        if len(people[0]) <= bound:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people.append(cross(people[a], people[b], plain, capacity, rng))
        people.sort(key=score, reverse=True)
        people.pop()
    out = np.empty(len(sizes), np.int32)
    for number, pieces in enumerate(people[0]):
        out[pieces] = number
    return out


def pack_pieces(pieces: DataFrame, capacity: int, islands: int = 2, eras: int = 2, generations: int = 6,
                block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Blocks of about ``block_pieces`` pieces are packed on their own, each by all islands, so that no task
    grows with the data. Pieces are dealt evenly to the blocks, so that each has the mix of lengths of them
    all, however they are stored. Poorly filled sequences of all blocks are then packed once more together,
    which counts if it takes fewer. Equal pieces, as of repeated rows, are packed one by one.
    """
    filled, names = free_name(pieces, "filled"), [*pieces.columns, "sequence_id", "offset"]

    def pack(some: DataFrame, blocks: int) -> DataFrame:
        return _pack_blocks(some.repartition(max(1, blocks)), capacity, islands, eras, generations, block_pieces, filled)

    blocks = -(-pieces.count() // block_pieces)
    packed = pack(pieces, blocks)
    if blocks <= 1:
        return packed.select(names)
    packed = stored(packed, "packed")
    poor = packed.where(F.col(filled) < WELL_FILLED * capacity)
    again = stored(pack(poor.select(pieces.columns), -(-poor.count() // block_pieces)), "packed-again")
    if again.select("sequence_id").distinct().count() >= poor.select("sequence_id").distinct().count():
        return packed.select(names)
    again = again.withColumn("sequence_id", F.col("sequence_id") + F.lit(1 << 62))
    return packed.where(F.col(filled) >= WELL_FILLED * capacity).unionByName(again).select(names)


def _pack_blocks(pieces: DataFrame, capacity: int, islands: int, eras: int, generations: int, block_pieces: int, filled: str) -> DataFrame:
    """Packs each partition as a block, or as several if it is large; ``filled`` names the column of a sequence's tokens."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, made, held = TaskContext.get().partitionId(), 0, None

        def row(rows: pa.Table, number: int) -> pa.RecordBatch:
            with pa.BufferOutputStream() as sink:
                with pa.ipc.new_stream(sink, rows.schema) as writer:
                    writer.write_table(rows)
                data = sink.getvalue().to_pybytes()
            return pa.RecordBatch.from_arrays([pa.array([task << 32 | number]), pa.array([rows["length"].to_numpy().astype("<i4").tobytes()]),
                                               pa.array([data])], names=["block", "sizes", "rows"])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            while len(held) >= 2 * block_pieces:
                yield row(held.slice(0, block_pieces), made)
                held, made = held.slice(block_pieces), made + 1
        if held is not None and len(held):
            yield row(held, made)

    blocks = stored(map_batches(pieces, block, "block long, sizes binary, rows binary"), "blocks")
    sizes = blocks.select("block", "sizes")

    def live(era: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, island, data, elites in zip(*(batch.column(c).to_pylist() for c in ("block", "island", "sizes", "elites"))):
                    best = evolve(np.frombuffer(data, "<i4"), capacity, [np.frombuffer(e, "<i4") for e in elites or []],
                                  hash((number, island, era)) % 2**32, generations)
                    yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([island], pa.int32()), pa.array([best.astype("<i4").tobytes()]),
                                                      pa.array([int(best.max()) + 1], pa.int32())], names=["block", "island", "best", "bins"])
        return run

    count = max(1, islands * blocks.count())
    lands = sizes.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))).withColumn("elites", F.lit(None).cast("array<binary>"))
    for era in range(eras):
        # few bytes but much work: each block and island is a task of its own
        spread = lands.repartitionByRange(count, "block", "island")
        found = stored(map_batches(spread, live(era), "block long, island int, best binary, bins int"), "islands")
        moved = found.select("block", ((F.col("island") + 1) % islands).alias("island"), "best")
        elites = found.select("block", "island", "best").unionByName(moved).groupBy("block", "island").agg(F.collect_set("best").alias("elites"))
        lands = sizes.join(elites, "block")
    winners = found.groupBy("block").agg(F.min_by("best", F.struct("bins", "island")).alias("best"))

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data, best in zip(*(batch.column(c).to_pylist() for c in ("block", "rows", "best"))):
                rows = pa.ipc.open_stream(data).read_all()
                bins, lengths = np.frombuffer(best, "<i4").astype(np.int64), rows["length"].to_numpy()
                order = np.argsort(bins, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                first = np.flatnonzero(np.concatenate([[True], np.diff(bins[order]) != 0]))
                offsets = np.empty(len(bins), np.int64)
                offsets[order] = before - np.repeat(before[first], np.diff([*first, len(bins)]))
                rows = rows.append_column("sequence_id", pa.array((number >> 32 << 40) + ((number & 0xFFFFFFFF) * 2 * block_pieces) + bins))
                rows = rows.append_column(filled, pa.array(np.bincount(bins, weights=lengths).astype(np.int64)[bins]))
                yield from rows.append_column("offset", pa.array(offsets)).combine_chunks().to_batches()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return map_batches(blocks.join(winners, "block").select("block", "rows", "best"), unfold, f"{fields}, sequence_id long, {filled} long, offset long")


def pack_texts(docs: DataFrame, path: str, capacity: int = 1024) -> DataFrame:
    """The place of every token piece of ``docs`` in sequences of at most ``capacity`` tokens."""
    return pack_pieces(stored(cut_pieces(docs, path, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_texts(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json", folder))
