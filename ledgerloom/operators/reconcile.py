"""Registry, outcomes, headers and entries held against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.names import normal_arrival_id
from ledgerloom.operators.checks import ACCEPTED
from ledgerloom.session import broadcast_if_small


def reconcile_stores(
    arrivals: DataFrame, run_outcomes: DataFrame, headers: DataFrame, entries: DataFrame
) -> DataFrame:
    """One row per arrival that any of the four tables knows, with the first thing
    found wrong with it, or NULL.

    A run stores entries, then headers, then outcomes, so one that stopped leaves
    entries without a header or a header without acceptance.  ``missing_entries``
    counts the sequences up to the header's count that are not stored; entries
    beyond it come from a longer earlier delivery and are no finding.  Each table
    is reduced to a row per arrival before they meet.
    """
    name = normal_arrival_id(F.col("arrival_id")).alias("arrival_id")
    known = arrivals.select(name).distinct().withColumn("registered", F.lit(True))
    accepted = run_outcomes.where(F.col("verdict") == ACCEPTED).select(name).distinct()
    other = run_outcomes.select(name).distinct()
    counts = headers.groupBy(name).agg(F.max("tx_count").alias("tx_count")).withColumn("has_header", F.lit(True))

    # A large arrival's sequences are counted by many tasks.
    stored = entries.select(name, "sequence").distinct()
    stored = stored.join(broadcast_if_small(counts.select("arrival_id", "tx_count")), "arrival_id", "left")
    stored = stored.groupBy("arrival_id").agg(
        F.count("sequence").alias("entries"),
        F.count_if(F.col("sequence").between(1, F.col("tx_count"))).alias("expected"),
    )
    tables = [known, accepted.withColumn("accepted", F.lit(True)), other, counts, stored]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    merged = both.groupBy("arrival_id").agg(
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("registered", "accepted", "has_header")],
        F.max("tx_count").alias("tx_count"),
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("entries", "expected")],
    )
    missing = F.greatest(F.coalesce("tx_count", F.lit(0)), F.lit(0)) - F.col("expected")
    finding = (
        F.when(F.col("accepted") & ~F.col("has_header"), "accepted without header")
        .when(F.col("has_header") & ~F.col("accepted"), "header without acceptance")
        .when((F.col("entries") > 0) & ~F.col("has_header"), "entries without header")
        .when(missing > 0, "entries missing")
    )
    return merged.select(
        "arrival_id", "registered", "accepted", "tx_count", "entries",
        missing.cast("long").alias("missing_entries"), finding.alias("finding"),
    )
