"""Stored results: day-partitioned catalog tables, date shards, NDJSON exports and file manifests.

Result tables are Parquet catalog tables at an explicit location. A partition rewrite uses dynamic
partition overwrite, so only the partitions present in the new rows are replaced; a requested day
that now yields no rows is cleared with a static ``INSERT OVERWRITE ... PARTITION`` of no rows.
Plain Parquet offers no atomic commit for readers; a partition is replaced when its job commits.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from cadence.functions.columns import DateLike, TimestampLike, as_timestamp

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
#: Stored tables are written far more often than read, and their texts repeat: this takes a sixth less disk than Snappy.
CODEC = "zstd"


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints: the session's ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh temporary folder of its own, which is then
    also made the checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cadence-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root, unique to this call."""
    return f"{work_root(spark)}/cadence/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new Parquet folder under the work root, and read from there."""
    location = new_location(df.sparkSession, label)
    df.write.parquet(location, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def stored_dealt(df: DataFrame, label: str, tasks: int, column: str) -> DataFrame:
    """As ``stored``, for rows dealt out by ``column`` to ``tasks`` tasks: every read deals them out alike.

    Joins and groups by that column then shuffle nothing, however often the rows are read.
    """
    spark, name = df.sparkSession, unique_name(label)
    df.write.options(path=new_location(spark, label), compression=CODEC).bucketBy(tasks, column).saveAsTable(name)
    return spark.table(name)


def unique_name(label: str) -> str:
    """A catalog table name unique to this call."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


@contextmanager
def partition_overwrite(spark: SparkSession, mode: str):
    """Within the block an overwrite replaces only the partitions it produces (``dynamic``) or all (``static``)."""
    previous = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, mode)
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, previous)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _literal(value, data_type) -> str:
    if isinstance(data_type, DateType):
        return f"DATE'{value}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "\\'") + "'"
    return str(value)


class PartitionedTable:
    """A Parquet catalog table partitioned by one column, stored at ``location``.

    ``schema`` lists the columns in their output order, the partition column included; reads return
    that order. Writes take any DataFrame holding those columns. With ``part_column`` each partition has
    parts, one per value of that column, and ``overwrite_partitions`` replaces only the parts it gets rows for.
    Each file holds its rows in the order of the columns ``order``, if given: equal values that follow each other
    take hardly any disk.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, schema: StructType, partition_column: str,
                 part_column: str | None = None, order: Sequence[str] = ()):
        self.spark = spark
        self.name = name
        self.location = location
        self.schema = schema
        self.partition_column = partition_column
        self.folders = [partition_column, *([part_column] if part_column else [])]
        self.order = list(order)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def _partition_type(self):
        return self.schema[self.partition_column].dataType

    @property
    def _stored_order(self) -> list[str]:
        return [c for c in self.columns if c not in self.folders] + self.folders

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def ensure(self) -> bool:
        """Creates the table unless it exists; returns whether it was created.

        Over a location that already holds data the existing partitions are registered and the
        files left untouched.
        """
        if self.exists():
            return False
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(self.schema)}) USING parquet OPTIONS (compression '{CODEC}') "
            f"PARTITIONED BY ({', '.join(f'`{c}`' for c in self.folders)}) LOCATION '{self.location}'"
        )
        try:
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        except Exception as err:
            # A new location holds no folder yet: there is nothing to register.
            if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
                raise
        return True

    def read(self) -> DataFrame:
        self.ensure()
        return self.spark.table(self.name).select(*self.columns)

    def partitions(self) -> list:
        """Partition values registered in the catalog (metadata only, no data read)."""
        self.ensure()
        values = []
        for raw in dict.fromkeys(r[0].split("/")[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()):
            if isinstance(self._partition_type, DateType):
                values.append(dt.date.fromisoformat(raw))
            elif raw.lstrip("-").isdigit():
                values.append(int(raw))
            else:
                values.append(raw)
        return values

    def _conform(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Rows in stored column order, rebalanced by partition value unless they are to stay in their tasks.

        Without the rebalance every task would write one file per partition value it holds; with it,
        each value's rows are hashed to one writer, which adaptive execution splits when the value is
        large. The writer count is the session's shuffle partition count, so writers stay parallel.
        """
        rows = df.select(*[F.col(c).cast(self.schema[c].dataType) for c in self._stored_order])
        if rebalance:
            writers = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.hint("rebalance", writers, self.partition_column)
        # A task writes one partition after the other, so its rows are sorted by the folders in any case.
        return rows.sortWithinPartitions(*self.folders, *self.order) if self.order else rows

    def overwrite_partitions(self, df: DataFrame, requested: Iterable | None = None,
                             produced: Iterable | None = None, rebalance: bool = True) -> None:
        """Replaces every partition present in ``df`` and leaves all others.

        With ``requested``, each requested partition that exists but receives no rows is cleared, so a
        rebuilt day that became empty does not keep its old rows. A caller that knows the new rows'
        partition values passes them as ``produced``; otherwise they are counted while the rows are written.
        With ``rebalance=False`` each task writes the rows it holds, a file per partition value: for rows
        that are many times larger than what they were made from, so that they are never shuffled.
        """
        self.ensure()
        stale = []
        if requested is not None:
            stale = sorted({_normalise(v) for v in requested} & {_normalise(v) for v in self.partitions()})
        rows, seen = self._conform(df, rebalance), None
        if stale and produced is not None:
            produced = {_normalise(v) for v in produced}
            stale = [v for v in stale if v not in produced]
        elif stale:
            seen = Observation()
            rows = rows.observe(seen, *[F.count_if(F.col(self.partition_column) == F.lit(v)).alias(f"n{i}") for i, v in enumerate(stale)])
        # The rows of a streamed batch have a session of their own, and the write follows its settings.
        with partition_overwrite(df.sparkSession, "dynamic"):
            rows.write.insertInto(self.name, overwrite=True)
        for i, value in enumerate(stale):
            if seen is None or not seen.get[f"n{i}"]:
                self.clear_partition(value)

    def clear_partition(self, value) -> None:
        """Empties one partition with a static overwrite of no rows."""
        empty = unique_name("empty")
        fields = [f for f in self.schema.fields if f.name != self.partition_column]
        self.spark.createDataFrame([], StructType(fields)).createOrReplaceTempView(empty)
        cols = ", ".join(f"`{f.name}`" for f in fields)
        literal = _literal(value, self._partition_type)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name} PARTITION (`{self.partition_column}` = {literal}) "
            f"SELECT {cols} FROM {empty}"
        )
        self.spark.catalog.dropTempView(empty)

    def append(self, df: DataFrame) -> None:
        """Adds rows to their partitions; nothing is replaced."""
        self.ensure()
        self._conform(df).write.insertInto(self.name, overwrite=False)

    def replace_all(self, df: DataFrame) -> None:
        """Replaces the whole table, dropping partitions the new rows do not have."""
        self.ensure()
        with partition_overwrite(self.spark, "static"):
            self._conform(df).write.insertInto(self.name, overwrite=True)

    def has_rows(self, value) -> bool:
        """Whether a stored partition holds any row."""
        return not self.read().where(F.col(self.partition_column) == F.lit(value)).isEmpty()


def _normalise(value):
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, str) and len(value) == 10 and value[4] == "-":
        return dt.date.fromisoformat(value)
    return value


class FlatTable:
    """An unpartitioned Parquet result replaced as a whole on every write."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def replace(self, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.location)
        return self.read()

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.location)


def shard_location(base: str, day: DateLike) -> str:
    """``<base>_YYYYMMDD`` for a day."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return f"{base}_{day.strftime('%Y%m%d')}"


def write_shard(df: DataFrame, base: str, day: DateLike) -> str:
    """Writes one day's rows to its own date-suffixed table, replacing an earlier shard."""
    location = shard_location(base, day)
    df.write.mode("overwrite").parquet(location)
    return location


def export_ndjson(df: DataFrame, location: str, compression: str | None = None) -> None:
    """Writes newline-delimited JSON, one object per row, replacing an earlier export.

    NULL fields are omitted, dates are ``yyyy-MM-dd`` and timestamps ISO-8601 in UTC
    with microseconds, whatever the session's zone; text is written as UTF-8 without escaping.
    """
    writer = (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timeZone", "UTC")
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.json(location)


def read_ndjson(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Reads an NDJSON export back with a known schema."""
    return (
        spark.read.schema(schema)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timeZone", "UTC")
        .json(location)
    )


def file_manifest(listing: DataFrame, prefix: str, updated_after: TimestampLike | None = None) -> DataFrame:
    """Listed files whose path starts with ``prefix`` and, if given, modified strictly after a time."""
    out = listing.where(F.col("path").startswith(prefix))
    if updated_after is not None:
        out = out.where(F.col("modified_at") > as_timestamp(updated_after))
    return out.select("path", "size_bytes", "modified_at")


def schema_of(df: DataFrame, columns: Sequence[str] | None = None) -> StructType:
    """The schema of ``df`` (optionally a column subset), all fields nullable."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    if columns is not None:
        by_name = {f.name: f for f in fields}
        fields = [by_name[c] for c in columns]
    return StructType([type(f)(f.name, f.dataType, True) for f in fields])
