"""Prepares the documents table for training: language, near copies, repeated passages, personal data, packing.

Each stage takes (spark, docs, tables) and returns a DataFrame with the columns of the documents, except the
last, which returns the place of every token piece in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import language, near_copies, packing, personal_data, repeated_passages
from cadence.llm.tokens import tokenizer_file
from cadence.sources.storage import stored


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go.

    A label of ``und`` teaches no language. If no document teaches one, all texts with letters stay.
    """
    model = language.train_languages(docs.where(~language.is_held_out(F.col("doc_id")) & (F.col("lang") != language.UNKNOWN)))
    return language.drop_unknown_languages(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id."""
    return near_copies.drop_near_copies(docs, shingle=4, radius=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without passages of 20 words or more that an earlier document holds; others stay as they are."""
    return repeated_passages.cut_repeated_passages(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs, personal_data.train_field(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of each document's token pieces in sequences of 1024 tokens."""
    return packing.pack_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents under ``tables``, each written before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
