"""Token files: ids renumbered by frequency and written in one to four bytes, with their lengths apart.

Four ids share a control byte that holds their byte counts, two bits each. Frequent ids have low numbers
and so take one byte. Reading looks the byte counts up by control byte for all ids at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.frames import add_columns, map_batches
from cadence.llm.tokens import library_texts, tokenizer_file
from cadence.sources.storage import new_location, stored
from cadence.sources.tables import read_table

#: Ids in one block of a file, unless a single document has more.
BLOCK_IDS = 500_000
#: Byte counts of the four ids that each control byte stands for.
BYTE_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    more = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    groups = np.concatenate([more, np.zeros(-len(more) % 4, np.uint8)]).astype(np.uint8).reshape(-1, 4)
    control = groups[:, 0] | groups[:, 1] << 2 | groups[:, 2] << 4 | groups[:, 3] << 6
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), data[np.arange(4) <= more[:, None]].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack_numbers`` packed."""
    sizes = BYTE_COUNTS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    data = np.frombuffer(data + bytes(3), np.uint8)
    out = data[starts].astype(np.uint32)
    for k in range(1, int(sizes.max(initial=1))):
        longer = np.flatnonzero(sizes > k)
        out[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def encode_documents(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` of each whole ``text`` with ``end_id`` after it, as 16- or 32-bit numbers."""

    def run(batch):
        encoder = library_texts(path)
        out = []
        for text in batch.column("text"):
            ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id))
            # an odd count of 16-bit numbers tells them from 32-bit ones, so one is added where needed
            out.append(ids.astype("<u2").tobytes() + b"s" if ids.max() < 65536 else ids.astype("<u4").tobytes() + b"l")
        return {"ids": out}

    return add_columns(docs.select("doc_id", "text"), run, "ids binary", keep=["doc_id"])


def ids_of(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u2" if data[-1:] == b"s" else "<u4", (len(data) - 1) // (2 if data[-1:] == b"s" else 4))


def frequency_order(encoded: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first; a vocabulary bounds their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch.column("ids"):
                found = np.bincount(ids_of(data.as_py()), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    counts = map_batches(encoded.select("ids"), count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


BLOCK = "file int, block int, control binary, data binary, n_ids long, doc_ids array<{id}>, lengths array<int>"


def write_token_files(docs: DataFrame, path: str, target: str, end_id: int = 2) -> None:
    """Writes the tokens of ``docs`` to ``target`` in ascending order of ``doc_id``, nulls first.

    ``target`` gets two Parquet datasets, so that any store that Spark can write holds them: ``blocks``, numbered
    by ``file`` and ``block``, and ``ids``, the token id that each number stands for. Nothing else is needed to
    read them. A null or empty text is the end id alone; rows with the same id follow each other.
    """
    encoded = stored(encode_documents(docs, path, end_id), "ids")
    order = frequency_order(encoded)
    spark = docs.sparkSession
    numbers = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
    numbers[order] = np.arange(len(order))
    numbers = spark.sparkContext.broadcast(numbers)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        file, block = TaskContext.get().partitionId(), 0
        ids, names, size = [], [], 0

        def packed():
            control, data = pack_numbers(numbers.value[np.concatenate(ids)])
            values = [file, block, control, data, size, names, [len(i) for i in ids]]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=columns)

        columns = ["file", "block", "control", "data", "n_ids", "doc_ids", "lengths"]
        for batch in batches:
            types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.list_(batch.column("doc_id").type), pa.list_(pa.int32())]
            for name, data in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                new = ids_of(data.as_py())
                if ids and size + len(new) > BLOCK_IDS:
                    yield packed()
                    ids, names, size, block = [], [], 0, block + 1
                ids.append(new), names.append(name)
                size += len(new)
        if ids:
            yield packed()

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (encoded.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, BLOCK.format(id=id_type)).write.parquet(f"{target}/blocks"))
    ids = spark.createDataFrame(list(enumerate(order.tolist())), "number long, id long")
    ids.coalesce(1).write.parquet(f"{target}/ids")


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (32-bit) of each document."""
    blocks = spark.read.parquet(f"{target}/blocks")
    # as many as the vocabulary has at most
    order = spark.read.parquet(f"{target}/ids").toPandas().sort_values("number")["id"].to_numpy(np.uint32)
    sizes = blocks.select("file", "block", "n_ids")
    files = {r["file"]: r["n"] for r in sizes.groupBy("file").agg(F.sum("n_ids").alias("n")).collect()}
    before, total = {}, 0
    for file in sorted(files):
        before[file] = total
        total += files[file]
    context = spark.sparkContext.broadcast((order, before))
    so_far = F.sum("n_ids").over(Window.partitionBy("file").orderBy("block"))
    earlier = sizes.select("file", "block", (so_far - F.col("n_ids")).alias("earlier"))
    doc_id = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, before = context.value
        for batch in batches:
            for i in range(len(batch)):
                file, control, data, earlier = (batch.column(c)[i].as_py() for c in ("file", "control", "data", "earlier"))
                names, lengths = batch.column("doc_ids")[i].values, batch.column("lengths")[i].values.to_numpy()
                ids = order[unpack_numbers(control, data, int(lengths.sum()))].astype("<u4")
                ends = np.cumsum(lengths, dtype=np.int64)
                texts = [ids[b - n:b].tobytes() for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([names, pa.array(before[file] + earlier + ends - lengths), pa.array(lengths.astype(np.int64)),
                                                  pa.array(texts, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(earlier, ["file", "block"]).select("file", "control", "data", "earlier", "doc_ids", "lengths")
            .mapInArrow(read, f"doc_id {doc_id}, start long, n_tokens long, ids binary"))


def document_token_files(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns what these hold of each."""
    target = new_location(spark, "tokens")
    docs = read_table(spark, tables, "documents")
    write_token_files(docs, tokenizer_file("word_bpe_49k.json", folder), target)
    return read_token_files(spark, target).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
