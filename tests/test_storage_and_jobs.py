"""Storage round trips and job invariants: partition isolation, empty days, reruns, backfill = daily runs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from cadence.operators.archive import archive_rows, first_stream_dates, ingestion_days
from cadence.plans import archive_jobs, archive_runs, load_jobs
from cadence.sources import storage
from cadence.sources.tables import InputTables
from support import compare_rows

SCHEMA = StructType([StructField("partition_date", DateType()), StructField("k", StringType()),
                     StructField("n", LongType())])


def table(spark, tmp_path, name):
    return storage.PartitionedTable(spark, storage.unique_name(name), str(tmp_path / name), SCHEMA, "partition_date")


def rows(t):
    return sorted((r.partition_date.day, r.k, r.n) for r in t.read().collect())


def frame(spark, data):
    return spark.createDataFrame([(dt.date(2024, 1, d), k, n) for d, k, n in data], SCHEMA)


def test_overwrite_replaces_only_present_days(spark, tmp_path):
    t = table(spark, tmp_path, "t")
    t.overwrite_partitions(frame(spark, [(1, "a", 1), (2, "b", 2), (3, "c", 3)]))
    t.overwrite_partitions(frame(spark, [(2, "x", 9)]), [dt.date(2024, 1, 2)])
    assert rows(t) == [(1, "a", 1), (2, "x", 9), (3, "c", 3)]


def test_files_hold_rows_in_the_order_asked_for(spark, tmp_path):
    name = storage.unique_name("ordered")
    t = storage.PartitionedTable(spark, name, str(tmp_path / name), SCHEMA, "partition_date", order=["k", "n"])
    given = [(1 + i % 2, "cab"[i % 3], i * 7 % 10) for i in range(60)]
    for rebalance in (True, False):
        t.overwrite_partitions(frame(spark, given), rebalance=rebalance)
        files = [pq.ParquetFile(f.removeprefix("file://")) for f in t.read().inputFiles()]
        assert files and {f.metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
        for f in files:
            stored = [(r["k"], r["n"]) for r in f.read().to_pylist()]
            assert stored == sorted(stored)
        assert rows(t) == sorted(given)


def test_requested_day_without_rows_is_cleared(spark, tmp_path):
    t = table(spark, tmp_path, "t")
    t.overwrite_partitions(frame(spark, [(1, "a", 1), (2, "b", 2)]))
    t.overwrite_partitions(frame(spark, [(1, "z", 5)]), [dt.date(2024, 1, 1), dt.date(2024, 1, 2)])
    assert rows(t) == [(1, "z", 5)]
    t.overwrite_partitions(frame(spark, []), [dt.date(2024, 1, 1)])
    assert rows(t) == []


def test_append_adds_and_rerun_doubles_one_day(spark, tmp_path):
    t = table(spark, tmp_path, "t")
    t.overwrite_partitions(frame(spark, [(1, "a", 1)]))
    t.append(frame(spark, [(2, "b", 2)]))
    t.append(frame(spark, [(2, "b", 2)]))
    assert rows(t) == [(1, "a", 1), (2, "b", 2), (2, "b", 2)]


def test_ensure_creates_empty_table_and_keeps_existing(spark, tmp_path):
    t = table(spark, tmp_path, "t")
    assert t.ensure() and t.read().isEmpty()
    assert [f.name for f in t.read().schema.fields] == ["partition_date", "k", "n"]
    t.overwrite_partitions(frame(spark, [(1, "a", 1)]))
    again = storage.PartitionedTable(spark, storage.unique_name("again"), t.location, SCHEMA, "partition_date")
    assert again.ensure() and rows(again) == [(1, "a", 1)]
    assert not again.ensure()


def test_ndjson_export_omits_nulls_and_round_trips(spark, tmp_path):
    ts = dt.datetime(2024, 5, 1, 0, 0, 0, 250)
    schema = "d date, s string, n bigint, t timestamp"
    df = spark.createDataFrame([(dt.date(2024, 1, 2), "Déjà 東京", None, ts), (None, None, 3, None)], schema)
    out = str(tmp_path / "export")
    storage.export_ndjson(df, out)
    lines = [json.loads(x) for f in sorted(os.listdir(out)) if f.endswith(".json")
             for x in open(os.path.join(out, f), encoding="utf-8")]
    assert {"d": "2024-01-02", "s": "Déjà 東京", "t": "2024-05-01T00:00:00.000250Z"} in lines
    assert {"n": 3} in lines
    back = storage.read_ndjson(spark, out, df.schema)
    assert compare_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()]) is None


def test_ndjson_times_are_utc_in_any_session_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("SELECT TIMESTAMP'2024-05-01 00:00:00Z' AS at")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        storage.export_ndjson(df, str(tmp_path / "out"))
        text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
        back = storage.read_ndjson(spark, str(tmp_path / "out"), df.schema).collect()
        assert json.loads(text)["at"] == "2024-05-01T00:00:00.000000Z"
        assert back == df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_whole_replacement_drops_old_partitions_in_a_dynamic_session(spark, tmp_path):
    t = table(spark, tmp_path, "t")
    t.overwrite_partitions(frame(spark, [(1, "a", 1), (2, "b", 2)]))
    with storage.partition_overwrite(spark, "dynamic"):
        t.replace_all(frame(spark, [(2, "x", 9)]))
    assert rows(t) == [(2, "x", 9)]


def test_age_copy_holds_days_of_any_date(spark, tiny, tmp_path):
    """A play made up for a day long after the others is in the copy."""
    inputs = InputTables(spark, tiny)
    late = inputs.plays.where("isrc IS NOT NULL AND user_id IS NOT NULL").join(first_stream_dates(inputs.track_history), "isrc").limit(1)
    late = late.withColumn("partition_date", F.date_add("first_stream_date", 4000)).withColumn("stream_date", F.date_add("first_stream_date", 3))
    day = late.select("partition_date").first()[0]
    inputs.plays.unionByName(late.drop("first_stream_date")).write.parquet(str(tmp_path / "plays.parquet"))
    inputs.track_history.write.parquet(str(tmp_path / "track_history.parquet"))
    copy = archive_runs.archive_age_copy(spark, str(tmp_path))
    assert copy.where(F.col("partition_date") == F.lit(day)).count() == 1


def test_shard_is_replaced(spark, tmp_path):
    base = str(tmp_path / "plays")
    storage.write_shard(frame(spark, [(1, "a", 1)]), base, "2024-01-01")
    loc = storage.write_shard(frame(spark, [(1, "b", 2)]), base, "2024-01-01")
    assert loc.endswith("_20240101")
    assert [tuple(r) for r in spark.read.parquet(loc).select("k", "n").collect()] == [("b", 2)]


def test_archive_backfill_equals_daily_runs_and_rerun_is_stable(spark, tiny):
    t = InputTables(spark, tiny)
    first = first_stream_dates(t.track_history)
    tables = archive_jobs.ArchiveTables.create(spark, t)
    archive_jobs.archive_backfill(t.plays, first, tables.by_date, "2024-03-01", "2024-03-04", "2024-05-01 00:00:00")
    once = [tuple(r) for r in tables.by_date.read().collect()]
    daily = []
    for day in ("2024-03-01", "2024-03-02", "2024-03-03"):
        daily += [tuple(r) for r in archive_rows(ingestion_days(t.plays, day), first, "2024-05-01 00:00:00")
                  .select(*archive_jobs.STORED_COLUMNS).collect()]
    assert compare_rows(once, daily) is None
    archive_jobs.refresh_partitions(t.plays, first, tables.by_date, ["2024-03-02"], "2024-05-01 00:00:00")
    assert compare_rows([tuple(r) for r in tables.by_date.read().collect()], once) is None
    archive_jobs.refresh_partitions(t.plays, first, tables.by_date, [], "2024-06-01 00:00:00")
    assert compare_rows([tuple(r) for r in tables.by_date.read().collect()], once) is None


def test_watermark_load_appends_once(spark, tiny):
    t = InputTables(spark, tiny)
    plays = t.plays
    name = storage.unique_name("feed")
    dest = storage.PartitionedTable(spark, name, storage.new_location(spark, name), storage.schema_of(plays),
                                    "partition_date")
    cut = F.to_timestamp(F.lit("2024-04-20 00:00:00"))
    dest.overwrite_partitions(plays.where(F.col("load_datetime") <= cut))
    first = load_jobs.incremental_watermark_load(plays, dest, "2024-04-20 00:00:00")
    assert first.appended and dest.read().count() == plays.count()
    load_jobs.incremental_watermark_load(plays, dest, "2024-12-31 00:00:00")
    assert dest.read().count() == plays.count()
    blocked = load_jobs.incremental_watermark_load(plays, dest, "2024-04-01 00:00:00")
    assert not blocked.appended and blocked.backoff


def test_reduced_backfill_leaves_only_the_day_count_empty(spark, tiny):
    t = InputTables(spark, tiny)
    first = first_stream_dates(t.track_history)
    full = archive_jobs.ArchiveTables.create(spark, t).by_date
    cheap = archive_jobs.ArchiveTables.create(spark, t).by_date
    archive_jobs.archive_backfill(t.plays, first, full, "2024-03-01", "2024-03-03", "2024-05-01 00:00:00")
    archive_jobs.archive_backfill(t.plays, first, cheap, "2024-03-01", "2024-03-03", "2024-05-01 00:00:00",
                                  reduced=True)
    assert cheap.read().where(F.col("users_isrc_day").isNotNull()).isEmpty()
    cols = [c for c in archive_jobs.STORED_COLUMNS if c != "users_isrc_day"]
    assert compare_rows([tuple(r) for r in cheap.read().select(cols).collect()],
                        [tuple(r) for r in full.read().select(cols).collect()]) is None
