"""Input tables: one Parquet dataset per table under a common root.

``InputTables(spark, root)`` reads lazily; each attribute access is a fresh ``DataFrame`` so that
Catalyst prunes columns and pushes filters into every scan separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.functions.columns import DateLike, as_date

INPUT_TABLES = (
    "plays",
    "plays_postal",
    "postal_loads",
    "track_history",
    "track_products",
    "track_resources",
    "artist_names",
    "postcode_regions",
    "zip_dma",
    "delivered_files",
)


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads a whole fact or dimension table."""
    return spark.read.parquet(table_path(root, name))


class InputTables:
    """Named access to the input tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def register_views(self, names=INPUT_TABLES) -> None:
        """Registers each table as a temporary view under its own name, for SQL text."""
        for name in names:
            read_table(self.spark, self.root, name).createOrReplaceTempView(name)


def scan_partitions(plays: DataFrame, first: DateLike, last: DateLike | None = None,
                    column: str = "partition_date") -> DataFrame:
    """Rows of one ingestion day, an inclusive range, or everything from ``first`` on (``last=None``).

    The predicate is on the partition column only, so it reaches the scan as a pushed filter or a
    partition filter; the play date plays no part.
    """
    day = plays[column]
    if last is None:
        return plays.where(day >= as_date(first))
    return plays.where(day.between(as_date(first), as_date(last)))
