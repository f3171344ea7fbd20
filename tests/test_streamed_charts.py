"""Charts kept current from delivered files, with a missing day, a late first day and a restart."""

from __future__ import annotations

import datetime as dt
from cadence.sources import storage
from cadence.sources.tables import InputTables
from cadence.streaming import feed_jobs


def test_a_batch_leaves_the_mirrored_rows_of_other_batches_alone(spark, tiny):
    """Two batches bring rows of the same day; the second is replayed. Each is stored once, in files of its own."""
    plays = InputTables(spark, tiny).plays.where("partition_date = '2024-03-05'")
    mirror = feed_jobs.mirror_table(spark, plays.schema)
    feed_jobs.add_to_mirror(mirror, plays.where("isrc < 'X'"), 0)
    before = set(mirror.read().inputFiles())
    for _ in range(2):
        days, rows = feed_jobs.add_to_mirror(mirror, plays.where("isrc >= 'X' OR isrc IS NULL"), 1)
    assert days == [dt.date(2024, 3, 5)] == mirror.partitions()
    assert before < set(mirror.read().inputFiles())
    assert rows.exceptAll(plays).isEmpty() and plays.exceptAll(rows).isEmpty()
