"""Books sent again under another arrival id, whole or in part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialise

# Payments found under more arrivals than this are compared by combination, not
# arrival by arrival.
COMMON = 200


def _set_of(value: Column) -> Column:
    """Names a set of distinct values: equal sets, and only they, get the same name."""
    return F.struct(
        F.count(F.lit(1)).alias("size"),
        F.bit_xor(F.xxhash64(value)).alias("first"),
        F.bit_xor(F.xxhash64(value, F.lit(1))).alias("second"),
    )


def _bundles(entries: DataFrame) -> DataFrame:
    """(arrival_id, bundle, weight): fingerprints that stand under the very same
    arrivals form one bundle; its weight is their number."""
    held = entries.where("content_hash is not null and arrival_id is not null")
    held = held.select("arrival_id", "content_hash").distinct()
    bundles = held.groupBy("content_hash").agg(_set_of(F.col("arrival_id")).alias("bundle"))
    return held.join(bundles, "content_hash").groupBy("arrival_id", "bundle").agg(F.count("*").alias("weight"))


def _overlaps(parts: DataFrame, key: str) -> DataFrame:
    """(key, other, shared) for every two different keys with a bundle in common."""
    others = parts.select(F.col(key).alias("other"), "bundle")
    both = parts.join(others, "bundle").where(F.col(key) != F.col("other"))
    return both.groupBy(key, "other").agg(F.sum("weight").alias("shared"))


def resent_books(entries: DataFrame, work: str, common: int = COMMON) -> DataFrame:
    """Every arrival that has a payment fingerprint in common with another one: its
    distinct fingerprints, how many of them other arrivals have too, and the arrival
    that shares most of them (ties: the smallest id).

    Rows without a fingerprint don't count.  A book sent twice is one bundle of
    fingerprints, however long it is.  Arrivals are paired over bundles that at most
    ``common`` arrivals have.  More common ones, such as a fee in every book, are
    compared once for each combination in which arrivals hold them, so the work
    grows with the number of different combinations and not with the arrivals behind
    them.  Nothing is left out: the result is the same for every ``common``.
    Intermediate tables are written to ``work``.
    """
    work = work.rstrip("/")
    parts = materialise(_bundles(entries), f"{work}/bundles")
    repeated = F.col("bundle.size") > 1
    books = parts.groupBy("arrival_id").agg(
        F.sum("weight").alias("fingerprints"), F.sum(F.when(repeated, F.col("weight"))).alias("repeated")
    ).where("repeated is not null")

    often = parts.where(F.col("bundle.size") > common)
    holders = materialise(
        often.groupBy("arrival_id").agg(_set_of(F.col("bundle")).alias("combination"), F.sum("weight").alias("total")),
        f"{work}/holders",
    )
    smallest = holders.groupBy("combination").agg(F.min("arrival_id").alias("lowest"))
    combined = often.join(smallest, F.col("arrival_id") == F.col("lowest")).select("combination", "bundle", "weight")
    between = materialise(_overlaps(combined, "combination"), f"{work}/combinations")

    # Pairs over rarer bundles, with what the two hold in common besides.
    pairs = _overlaps(parts.where(repeated & (F.col("bundle.size") <= common)), "arrival_id")
    mine = holders.select("arrival_id", "combination", "total")
    theirs = holders.select(F.col("arrival_id").alias("other"), F.col("combination").alias("other_combination"))
    alike = between.select("combination", F.col("other").alias("other_combination"), F.col("shared").alias("besides"))
    pairs = pairs.join(mine, "arrival_id", "left").join(theirs, "other", "left")
    pairs = pairs.join(alike, ["combination", "other_combination"], "left")
    besides = F.when(F.col("combination") == F.col("other_combination"), F.col("total")).otherwise(F.col("besides"))
    pairs = pairs.select("arrival_id", "other", (F.col("shared") + F.coalesce(besides, F.lit(0))).alias("shared"))

    # Arrivals with the same combination share all of it: the smallest other one.
    ranked = holders.join(smallest, "combination")
    rest = ranked.where("arrival_id != lowest").groupBy("combination").agg(F.min("arrival_id").alias("next"))
    same = ranked.join(rest, "combination").select(
        "arrival_id", F.when(F.col("arrival_id") == F.col("lowest"), F.col("next")).otherwise(F.col("lowest")).alias("other"),
        F.col("total").alias("shared"),
    )
    # Of the other combinations, the one that shares most, by its smallest arrival.
    closest = F.min(F.struct((-F.col("shared")).alias("less"), "other"))
    named = smallest.select(F.col("combination").alias("other_combination"), F.col("lowest").alias("other"))
    nearest = alike.withColumnRenamed("besides", "shared").join(named, "other_combination")
    nearest = nearest.groupBy("combination").agg(closest.alias("best"))
    unlike = holders.join(nearest, "combination").select("arrival_id", "best.other", (-F.col("best.less")).alias("shared"))

    best = pairs.unionByName(same).unionByName(unlike).groupBy("arrival_id").agg(closest.alias("best"))
    return books.join(best, "arrival_id").select(
        "arrival_id",
        "fingerprints",
        "repeated",
        F.col("best.other").alias("closest_arrival_id"),
        (-F.col("best.less")).alias("shared"),
    )
