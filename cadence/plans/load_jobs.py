"""Feed loads: watermark-guarded incremental appends into a day-partitioned copy of a feed."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import TimestampLike
from cadence.operators.upkeep import backoff_partitions, last_update
from cadence.sources.storage import PartitionedTable


@dataclass
class LoadResult:
    """What a watermark load did: the watermark, any back-off partitions, and whether it appended."""

    watermark: dt.datetime
    backoff: list
    appended: bool


def incremental_watermark_load(source: DataFrame, destination: PartitionedTable, expected_watermark: TimestampLike,
                               load_column: str = "load_datetime") -> LoadResult:
    """Appends the source rows loaded after the destination's watermark, unless a load failed earlier.

    The watermark is the destination's highest load time (microseconds kept, the epoch when empty).
    Destination partitions already holding rows newer than ``expected_watermark`` mean an earlier
    load went wrong: they are reported and nothing is loaded. A second run appends nothing.
    """
    current = destination.read()
    watermark = last_update(current, load_column=load_column).first()[0]
    part = destination.partition_column
    backoff = [r[0] for r in backoff_partitions(current, expected_watermark, part, load_column).collect()]
    if backoff:
        return LoadResult(watermark, sorted(backoff), False)
    destination.append(source.where(F.col(load_column) > F.lit(watermark)))
    return LoadResult(watermark, [], True)
