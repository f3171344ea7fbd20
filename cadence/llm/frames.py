"""Helpers the text operators share: Arrow batches, the columns made from them, and the memory they leave."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Characters of text that one step handles at once; a longer text is a step of its own.
STEP_CHARS = 1_000_000
#: Empties what this Python process remembers from batch to batch.
FORGET: list[Callable[[], None]] = []


def free_memory() -> None:
    """Gives back what a finished task filled. Spark keeps its Python workers, which otherwise hold on to it."""
    for forget in FORGET:
        forget()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``df.mapInArrow(run, schema)``, after which each task frees its memory."""

    def run_and_free(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            free_memory()

    return df.mapInArrow(run_and_free, schema)


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, list]], ddl: str,
                keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns of ``ddl``, which ``compute`` makes from each Arrow batch.

    An existing column of the same name, in any case, is replaced. ``keep`` lists the input columns to return; by
    default all are.
    """
    added = StructType.fromDDL(ddl)
    replaced = set(map(str.lower, added.names))
    kept = [f for f in df.schema.fields if f.name.lower() not in replaced and (keep is None or f.name in keep)]
    schema = StructType([*kept, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(added)
        for batch in batches:
            made = compute(batch)
            arrays = [batch.column(f.name) for f in kept]
            arrays += [pa.array(made[f.name], type=types.field(f.name).type) for f in added.fields]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return map_batches(df, run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it where ``df`` has such a column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def text_steps(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as UTF-8) of runs of rows with about STEP_CHARS together; null is empty."""
    texts, first, size = [], 0, 0
    for i, value in enumerate(column.cast(pa.large_binary())):
        text = value.as_py() or b""
        if texts and size + len(text) > STEP_CHARS:
            yield first, texts
            texts, first, size = [], i, 0
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts
