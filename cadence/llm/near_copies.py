"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few bits, found without loss.

The masks of a covering family keep half of the bits each. For any few differing bits some mask leaves
them all out, so that every pair within the radius agrees under at least one mask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.frames import add_columns, map_batches
from cadence.sources.storage import stored
from cadence.sources.tables import read_table

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the hashes of all runs of ``shingle`` words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int, keep: list[str] | None = None) -> DataFrame:
    """Adds ``fingerprint`` (the 64 bits as a signed long) of each whole ``text``; null is empty."""

    def run(batch):
        texts = batch.column("text").cast(pa.large_binary())
        prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
        return {"fingerprint": prints.view(np.int64)}

    return add_columns(docs, run, "fingerprint long", keep)


def covering_masks(radius: int) -> list[int]:
    """2**(radius+1) - 1 masks such that any ``radius`` bits lie wholly outside one of them.

    Each bit has a vector of radius + 1 binary places, and mask v holds the bits whose vector has an odd
    product with v. At most ``radius`` vectors leave some v, not 0, with an even product with them all.
    """
    vectors = [i % (2 << radius) for i in range(BITS)]
    masks = (sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 2 << radius))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _group_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """(print, least print) of those in a group that chains of links connect, each print once at most."""
    left = np.sort(prints).view(np.uint64)  # bits of negative numbers count as they stand
    while len(left) > 1:
        root, left = left[0], left[1:]
        waiting = [root]
        while waiting and len(left):
            near = np.bitwise_count(left ^ waiting.pop()) <= radius
            if near.any():
                found = left[near]
                left = left[~near]
                waiting.extend(found)
                yield from ((int(x), int(root.view(np.int64))) for x in found.view(np.int64))


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other.

    Values that agree under a mask meet in one group. A group yields one link for each value at most, not
    one for each pair.
    """
    masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
    # a number of partitions keeps small rows, of which each becomes many, from being merged into a few tasks
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (prints.select("fingerprint").distinct().repartition(tasks, "fingerprint")
             .select("fingerprint", F.posexplode(masks).alias("mask", "bits"))
             .select("fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("bits"))).alias("key")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys = held = np.zeros(0, np.int64)

        def links(keys, values):
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            many = np.flatnonzero(np.diff(edges) > 1)
            found = [x for i in many for x in _group_links(values[edges[i]:edges[i + 1]], radius)]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([held_keys, batch.column("key").to_numpy()])
            values = np.concatenate([held, batch.column("fingerprint").to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
            if whole:
                yield links(keys[:whole], values[:whole])
            held_keys, held = keys[whole:], values[whole:]
        if len(held):
            yield links(held_keys, held)

    return map_batches(keyed.repartition(tasks, "key").sortWithinPartitions("key"), link, "a long, b long")


def near_copy_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row with a ``doc_id`` and a ``text``.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and ``component_id`` is the least
    id that links lead to, the row's own included. Rows without words have fingerprint 0 and link like
    others. Exact copies share a fingerprint and so meet as one; null ids count only if a group has no other.
    """
    prints = stored(add_fingerprints(docs.select("doc_id", "text"), shingle, keep=["doc_id"]), "fingerprints")
    groups = connected_components(link_fingerprints(prints, radius))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    firsts = stored(firsts.join(groups, F.col("fingerprint") == F.col("node"), "left")
                    .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "firsts")
    least = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(firsts.join(least, "component").select("fingerprint", "component_id"), "named")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without near copies: of each group the row with the least ``doc_id`` stays.

    Rows that share an id stay or go together. A null id is no reason to go: rows with one stay if some
    group has null ids only.
    """
    groups = near_copy_groups(docs, shingle, radius)
    kept = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = near_copy_groups(read_table(spark, tables, "documents"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
