"""Ranking rows inside groups that may be arbitrarily large.

A window partitioned by the group alone puts a whole group into one task, so
a group holding a third of all rows would hold up the job.  Here every group
is cut into blocks of its ordering value; rows are ranked inside their
(group, block) and shifted by the number of rows in the group's earlier
blocks.  Window partitions are bounded by the block width, and the running
counts come from a small per-block aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def blocked_rank(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    block_width: int,
    rank_name: str = "rank",
    group_min_name: str | None = None,
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_name`` = 1 + number of rows of the same group with a
    smaller ``order`` value (equal values share a rank).

    With ``group_min_name`` the smallest ``order`` value of the group is
    added too.  ``order`` must be a non-negative integer column; a row
    without an ``order`` value gets no rank.  With ``distinct_on``, rows
    equal in the group, ``order`` and those columns count once.

    The rows are shuffled once, on (group, block).  One window over that
    partitioning ranks each row in its block and counts its block; the
    per-block counts, one row per block, are the only data shuffled again,
    by group, for their running sum, and are joined back on
    (group, block), which the rows are already partitioned by.  Rows with a
    NULL group value are kept without a rank.
    """
    if block_width <= 0:
        raise ValueError("block_width must be positive")
    group = list(group)
    keys = group + ["_block"]
    block = F.coalesce(F.floor(F.col(order) / F.lit(block_width)).cast("long"), F.lit(-1))
    has_group = reduce(lambda a, b: a & b, [F.col(g).isNotNull() for g in group])
    blocked = df.where(has_group).withColumn("_block", block).repartition(*keys)
    if distinct_on:
        blocked = blocked.dropDuplicates(keys + [order] + list(distinct_on))
    in_block = Window.partitionBy(*keys)
    ranked = blocked.select(
        "*",
        F.rank().over(in_block.orderBy(order)).alias("_rank"),
        F.count(F.col(order)).over(in_block).alias("_n"),
        F.min(order).over(in_block).alias("_block_min"),
    )
    per_block = ranked.select(*keys, "_n", "_block_min").dropDuplicates(keys)
    by_group = Window.partitionBy(*group)
    earlier = by_group.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    start_cols = [F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")]
    if group_min_name:
        start_cols.append(F.min("_block_min").over(by_group).alias(group_min_name))
    starts = per_block.select(*keys, *start_cols)
    rank = F.when(F.col(order).isNotNull(), F.col("_start") + F.col("_rank"))
    # The join keeps the rows' partitioning on (group, block): only
    # ``starts`` moves.  Both sides share one shuffle of the rows.
    out = (
        ranked.join(starts, keys)
        .withColumn(rank_name, rank.cast("long"))
        .drop("_block", "_rank", "_start", "_n", "_block_min")
    )
    # Rows without a group value are kept, unranked.
    loose = df.where(~has_group).withColumn(rank_name, F.lit(None).cast("long"))
    if group_min_name:
        loose = loose.withColumn(group_min_name, F.lit(None).cast(out.schema[group_min_name].dataType))
    if distinct_on:
        loose = loose.dropDuplicates(group + [order] + list(distinct_on))
    return out.unionByName(loose)
