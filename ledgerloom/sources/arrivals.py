"""The arrival registry: one row per delivery of one book."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.names import default_attempt, is_uuid, normal_arrival_id


class Arrivals(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame


def read_arrivals(arrivals: DataFrame) -> Arrivals:
    """Normalise identities and attempts; set invalid ids aside.

    The id is lower-cased and must then be a UUID, without trimming; a NULL
    attempt means 1.  Exact repeated rows count once.  When one
    (arrival_id, attempt) has several distinct rows, the latest
    ``registered_at`` wins, then the smallest path, then the smallest
    original name with NULL last.  Rows with an invalid id go unchanged to
    ``quarantine`` and nowhere else.

    The choice is one hash aggregation on the pair: a ``min`` over an
    ordering struct, combined map-side before the shuffle.
    """
    marked = arrivals.withColumn("_id", normal_arrival_id(F.col("arrival_id")))
    quarantine = marked.where(~is_uuid(F.col("_id"))).drop("_id")
    valid = marked.where(is_uuid(F.col("_id"))).select(
        F.col("_id").alias("arrival_id"),
        default_attempt(F.col("attempt")).alias("attempt"),
        "path",
        "original_name",
        "registered_at",
    )
    order = F.struct(
        F.coalesce(F.lit(0) - F.unix_micros("registered_at"), F.lit(2**62)).alias("k1"),
        F.col("path").alias("k2"),
        F.col("original_name").isNull().alias("k3"),
        F.col("original_name").alias("k4"),
        F.col("path"),
        F.col("original_name"),
        F.col("registered_at"),
    )
    chosen = valid.groupBy("arrival_id", "attempt").agg(F.min(order).alias("_w"))
    normal = chosen.select(
        "arrival_id",
        "attempt",
        F.col("_w.path").alias("path"),
        F.col("_w.original_name").alias("original_name"),
        F.col("_w.registered_at").alias("registered_at"),
    )
    return Arrivals(normal, quarantine)
