"""Packing without padding: every document is cut into pieces whose lengths are powers of two.

A piece is a sequence of its own, so none crosses documents. Sequences of equal length share a bucket, from
which training takes batches of equal shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.frames import map_batches
from cadence.llm.tokens import library_texts, tokenizer_file
from cadence.operators.numbering import numbered
from cadence.sources.tables import read_table

#: Token bytes that are sent on at once; a longer text is sent on its own.
STEP_BYTES = 4_000_000


def binary_lengths(count: int, longest: int) -> list[int]:
    """Powers of two that add up to ``count``, largest first, none above ``longest``, itself a power of two."""
    return [longest] * (count // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if count >> b & 1]


def cut_texts(docs: DataFrame, path: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of every whole ``text``: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers, of which a document's last is ``end_id``; a null or empty
    text has that one alone. ``start`` counts the document's ids before the piece, ``doc_tokens`` all of them.
    Each of several equal rows is cut on its own; a null ``doc_id`` stays null. Other columns are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_texts(path)
        last = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, starts, lengths, totals, ids, size = [], [], [], [], [], 0

            def pieces() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in (starts, lengths, totals)),
                                                   pa.array(ids, pa.binary())], names=names)

            for i, text in enumerate(batch.column("text")):
                data = encoder.encode(text.as_py() or "").tobytes() + last
                at = 0
                for length in binary_lengths(len(data) // 4, longest):
                    rows.append(i), starts.append(at), lengths.append(length), totals.append(len(data) // 4)
                    ids.append(data[4 * at:4 * (at + length)])
                    at += length
                size += len(data)
                if size > STEP_BYTES:
                    yield pieces()
                    rows, starts, lengths, totals, ids, size = [], [], [], [], [], 0
            yield pieces()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), cut, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")


def bucket_sequences(pieces: DataFrame, batch_tokens: int = 1 << 19) -> DataFrame:
    """Adds ``sequence_id``, ``offset`` and ``batch`` to pieces whose ``length`` is a power of two.

    Each piece is a sequence, so its offset is 0. A bucket holds the sequences of one length; they are numbered
    without gaps and dealt in order to batches of ``batch_tokens`` tokens, of which only a bucket's last may
    have fewer. Numbers of different buckets differ in their remainder modulo 64.
    """
    placed = numbered(pieces, ["length"])
    bucket = (F.length(F.bin("length")) - 1).cast("long")
    size = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("length")))
    return placed.select(*pieces.columns, (F.col("position") * 64 + bucket).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                         (F.floor(F.col("position") / size) * 64 + bucket).alias("batch"))


def decomposed_documents(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """All documents as sequences of up to 2048 tokens without padding, each with the checksum of its ids."""
    pieces = cut_texts(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json", folder))
    return bucket_sequences(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
