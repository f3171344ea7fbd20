"""Passages that documents repeat, removed from all but the first place where they stand.

Runs of WINDOW words are the edges of a De Bruijn graph. An edge seen before leads back to its first
place. Edges that follow each other there as they do here form one unbranched path, which is kept as one
span, and a join brings the spans to their texts. To meet without sending every edge on its own, edges
travel in runs that share an anchor, the least hash of the short word groups inside each of them. Edges
around a line that very many documents hold would all share its anchor; those go by their own hash instead.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.frames import add_columns, free_name, map_batches, text_steps
from cadence.llm.words import Words, find_words, mix, range_hashes, word_hashes
from cadence.sources.tables import read_table

#: Words of the groups that anchors are chosen from.
GROUP = 6
#: Bytes of an edge's hash that travel. Hashes only meet under one anchor, whose 31 bits count as well.
HASH_BYTES = 7
#: Runs of one anchor that may meet in a task.
MOST_RUNS = 10_000
#: Anchors that are counted at once in a task.
COUNTED_AT_ONCE = 1 << 22


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _runs(place: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of successive places in which the other arrays don't change."""
    if not len(place):
        return place, place
    cut = np.diff(place) != 1
    for values in same:
        cut |= values[1:] != values[:-1]
    edges = np.concatenate([[0], np.flatnonzero(cut) + 1, [len(place)]])
    return edges[:-1], edges[1:]


def _packed(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each hashes[start:end], the runs being adjacent, as one binary value of HASH_BYTES a hash."""
    offsets = np.concatenate([starts[:1], ends]).astype(np.int32) * HASH_BYTES
    data = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _unpacked(values: list[bytes]) -> np.ndarray:
    """The hashes of all ``values`` in a row."""
    data = np.frombuffer(b"".join(values), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(data, ((0, 0), (0, 8 - HASH_BYTES))).view("<u8").ravel()


#: ``edges`` is 0 where ``hashes`` tells their number. Anchors are cut to 31 bits: they only bring runs together.
RUN_COLUMNS = "anchor int, text_key long, start int, edges int, hashes binary"


class Edges(NamedTuple):
    words: Words
    row: np.ndarray  # text of each word
    begins: np.ndarray  # first word of each edge
    codes: np.ndarray  # hash of each word
    anchors: np.ndarray  # anchor of each edge


def _edges(texts: list[bytes], window: int) -> Edges:
    words = find_words(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    begins = np.flatnonzero(row[:len(row) - window + 1] == row[window - 1:]) if len(row) >= window else np.zeros(0, np.int64)
    if not len(begins):
        return Edges(words, row, begins, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    codes = word_hashes(words)
    groups = range_hashes(codes, np.arange(len(codes) - GROUP + 1), np.arange(GROUP, len(codes) + 1))
    return Edges(words, row, begins, codes, _least_of(groups, window - GROUP + 1)[begins])


def _short(keys: np.ndarray) -> np.ndarray:
    """The 31 bits of anchors that travel."""
    return (keys >> np.uint64(33)).astype(np.int32)


def frequent_anchors(docs: DataFrame, window: int, most_runs: int) -> np.ndarray:
    """The anchors of more than ``most_runs`` runs in ``text``, cut to 31 bits, in order.

    Each task leaves out anchors that are rare among those it counts at once, so that few are sent.
    """
    least = max(2, most_runs // 1000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def often() -> pa.RecordBatch:
            anchors, counts = np.unique(np.concatenate([np.zeros(0, np.int32), *held]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(anchors[counts >= least]), pa.array(counts[counts >= least])], names=["anchor", "runs"])

        for batch in batches:
            for _, texts in text_steps(batch.column("text")):
                edges = _edges(texts, window)
                starts, _ = _runs(edges.begins, edges.anchors)
                held.append(_short(edges.anchors[starts]))
                if sum(map(len, held)) >= COUNTED_AT_ONCE:
                    yield often()
        yield often()

    counted = map_batches(docs.select("text"), count, "anchor int, runs long").groupBy("anchor").agg(F.sum("runs").alias("runs"))
    return np.sort(counted.where(F.col("runs") > most_runs).select("anchor").toPandas()["anchor"].to_numpy(np.int32))


def edge_runs(docs: DataFrame, window: int, most_runs: int = MOST_RUNS) -> DataFrame:
    """The edges of ``docs`` in runs of one anchor: ``doc_id`` and RUN_COLUMNS.

    Edges of an anchor with more than ``most_runs`` runs are sent one by one, with their own hash as the
    anchor, so that only equal ones meet.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_anchors(docs, window, most_runs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_keys = batch.column("doc_id"), batch.column("text_key").to_pylist()
            plain_ids = ids.to_pylist()
            for first, texts in text_steps(batch.column("text")):
                rows = sorted(range(first, first + len(texts)), key=lambda i: (plain_ids[i] is not None, plain_ids[i] or 0, text_keys[i]))
                words, row, begins, codes, anchors = _edges([texts[i - first] for i in rows], window)
                if not len(begins):
                    continue
                hashes = range_hashes(codes, begins, begins + window)
                if len(frequent.value):
                    anchors = np.where(np.isin(_short(anchors), frequent.value), mix(hashes + anchors), anchors)
                # rows of one id and text are one document
                same = [i > 0 and plain_ids[rows[i]] == plain_ids[rows[i - 1]] and text_keys[rows[i]] == text_keys[rows[i - 1]] for i in range(len(rows))]
                number = np.cumsum(~np.array(same))
                place = number[row[begins]] << 40 | (begins - words.first[row[begins]])
                _, earliest, which = np.unique(hashes, return_index=True, return_inverse=True)
                seen = place[earliest[which]] != place
                copy = earliest[which] != np.arange(len(begins))
                for chosen, own in ((np.flatnonzero(~copy), True), (np.flatnonzero(seen), False)):
                    starts, ends = _runs(begins[chosen], row[begins[chosen]], *([anchors[chosen]] if own else []))
                    if not len(starts):
                        continue
                    at = begins[chosen[starts]]
                    keys = anchors[chosen[starts]] if own else mix(hashes[chosen[starts]] + at.astype(np.uint64))
                    picked = np.array(rows)[row[at]]
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(picked)), pa.array(_short(keys)), batch.column("text_key").take(pa.array(picked)),
                        pa.array((at - words.first[row[at]]).astype(np.int32)), pa.array((0 if own else 1) * (ends - starts).astype(np.int32)),
                        _packed(hashes[chosen], starts, ends) if own else pa.array([b""] * len(starts), pa.binary()),
                    ], names=["doc_id", "anchor", "text_key", "start", "edges", "hashes"])

    return map_batches(docs.select("doc_id", "text", "text_key"), cut, f"doc_id {id_type}, {RUN_COLUMNS}")


def repeated_edges(docs: DataFrame, window: int, most_runs: int = MOST_RUNS) -> DataFrame:
    """Paths of repeated edges: ``doc_id``, ``text_key``, ``start`` (first word) and ``edges``.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``. The first place of an edge, by id, text and word,
    is not reported.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def later(rows: pa.Table) -> pa.RecordBatch:
            """Runs of edges that the same rows hold earlier, and runs found to be so before."""
            hashed = pc.binary_length(rows["hashes"]).to_numpy() // HASH_BYTES
            own = hashed > 0
            counts = np.where(own, hashed, rows["edges"].to_numpy())
            row = np.repeat(np.flatnonzero(own), counts[own])
            first = np.concatenate([[0], np.cumsum(counts[own])])[:-1]
            step = np.arange(len(row)) - np.repeat(first, counts[own])
            keys = mix(_unpacked(rows["hashes"].to_pylist()) + mix(rows["anchor"].to_numpy().astype(np.uint64)[row]))
            start = rows["start"].to_numpy()
            _, earliest, which = np.unique(keys, return_index=True, return_inverse=True)
            source = earliest[which]
            texts = rows["text_key"].to_numpy()
            ids = rows["doc_id"].combine_chunks().dictionary_encode(null_encoding="encode")
            ids = (ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids).indices.to_numpy()
            word = start[row] + step
            repeated = np.flatnonzero((ids[row] != ids[row[source]]) | (texts[row] != texts[row[source]]) | (word != word[source]))
            # a path goes on while here and at the source the next edge follows
            begins, ends = _runs(word[repeated], row[repeated], word[repeated] - word[source[repeated]])
            found = repeated[begins]
            picked = np.concatenate([row[found], np.flatnonzero(~own)])
            table = rows.take(pa.array(picked))
            return pa.RecordBatch.from_arrays([
                table["doc_id"].combine_chunks(), table["text_key"].combine_chunks(),
                pa.array(np.concatenate([word[found], start[~own]]).astype(np.int32)),
                pa.array(np.concatenate([ends - begins, counts[~own]]).astype(np.int32)),
            ], names=["doc_id", "text_key", "start", "edges"])

        for batch in batches:
            last = batch.column("anchor")[-1].as_py()
            anchors = batch.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchors, last))
            if whole or (held and held[0].column("anchor")[0].as_py() != last):
                yield later(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield later(pa.Table.from_batches(held))

    runs = edge_runs(docs, window, most_runs).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_key", "start")
    return map_batches(runs, meet, f"doc_id {id_type}, text_key long, start int, edges int")


def drop_repeated_passages(docs: DataFrame, describe: Callable[[list[bytes], np.ndarray], dict], ddl: str, window: int = 20,
                           keep: list[str] | None = None) -> DataFrame:
    """Adds what ``describe(words, kept)`` makes of each ``text``; ``kept`` marks the words that stay.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a document with a
    smaller ``doc_id`` (null before all, the same id by text) or earlier in its own. Rows with the same id
    and text are one document and get the same result. Null, empty and short texts lose nothing.
    """
    text_key, found = F.xxhash64("text"), free_name(docs, "passages")
    spans = (repeated_edges(docs.select("doc_id", "text", text_key.alias("text_key")), window).groupBy("doc_id", "text_key")
             .agg(F.collect_set(F.struct("start", "edges")).alias(found)))
    keyed = docs.withColumn(free_name(docs, "text_key"), text_key)
    joined = keyed.join(spans, keyed["doc_id"].eqNullSafe(spans["doc_id"]) & (keyed[keyed.columns[-1]] == spans["text_key"]), "left")
    joined = joined.select(*[keyed[c] for c in docs.columns], spans[found])

    def run(batch):
        rows = []
        for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column(found)):
            words = (text.as_py() or b"").split()
            kept = np.ones(len(words), bool)
            for span in spans.as_py() or ():
                kept[span["start"]:span["start"] + span["edges"] + window - 1] = False
            rows.append(describe(words, kept))
        return {name: [r[name] for r in rows] for name in (rows[0] if rows else ())}

    return add_columns(joined, run, ddl, keep if keep is not None else docs.columns)


def kept_text(words: list[bytes], kept: np.ndarray) -> bytes:
    return b" ".join(words if kept.all() else [w for w, k in zip(words, kept.tolist()) if k])


#: White space with the word before it, to cut a text at its words and leave the rest as it was.
SPACED_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def cut_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; what stays keeps its line breaks and spaces.

    A row of which nothing stays is left out; a text without words, null ones included, stays as it is.
    """
    marks, emptied = free_name(docs, "kept_words"), free_name(docs, "emptied")
    marked = drop_repeated_passages(docs, lambda words, kept: {marks: None if kept.all() else np.packbits(kept).tobytes()}, f"{marks} binary", window)
    return _cut(marked, marks, emptied).where(f"NOT {emptied}").select(docs.columns)


def _cut(marked: DataFrame, marks_name: str, emptied: str) -> DataFrame:
    def run(batch):
        texts = []
        for text, marks in zip(batch.column("text"), batch.column(marks_name)):
            if not marks.is_valid:
                texts.append(text.as_py())
                continue
            words = SPACED_WORD.findall(text.as_py().encode())
            kept = np.unpackbits(np.frombuffer(marks.as_py(), np.uint8), count=len(words))
            texts.append(b"".join(w for w, k in zip(words, kept.tolist()) if k).decode() if kept.any() else None)
        return {"text": texts, emptied: [m.is_valid and t is None for t, m in zip(texts, batch.column(marks_name))]}

    return add_columns(marked, run, f"text string, {emptied} boolean")


def document_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from every document, and the digest of those that stay."""

    def describe(words, kept):
        return {"n_words": len(words), "n_removed": int((~kept).sum()), "kept_sha256": hashlib.sha256(kept_text(words, kept)).hexdigest()}

    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, describe, "n_words long, n_removed long, kept_sha256 string", keep=["doc_id"])
