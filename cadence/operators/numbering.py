"""Gapless numbers for the rows of groups, without bringing a group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.sources.storage import stored


def numbered(df: DataFrame, group: Sequence[str] = (), order: Sequence[str] = ()) -> DataFrame:
    """``df`` stored, with ``position`` (from 0) of each row in its group and the group's ``total`` of rows.

    Rows are sorted by range over all tasks; each task's share of a group is then moved up by the shares
    before it. Without ``order`` the numbers follow the rows as they lie. Columns of ``group`` hold no null;
    the names ``position``, ``total`` and those that begin with ``numbered_`` must be free.
    """
    at, part = "numbered_at", "numbered_part"
    rows = df.repartitionByRange(*group, *order) if order else df
    keys = [*group, *order]
    rows = stored((rows.sortWithinPartitions(*keys) if keys else rows).withColumn(at, F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn(part, F.shiftright(at, 33))
    shares = rows.groupBy(part, *group).agg(F.min(at).alias("first"), F.count("*").alias("n"))
    of_group = Window.partitionBy(*group)
    shares = shares.select(part, *group, (F.sum("n").over(of_group.orderBy(part)) - F.col("n") - F.col("first")).alias("shift"),
                           F.sum("n").over(of_group).alias("total"))
    return rows.join(shares, [part, *group]).select(*df.columns, (F.col(at) + F.col("shift")).alias("position"), "total")
