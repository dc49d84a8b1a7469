"""Connected components of a link table, by alternating star contractions.

Each round links every node of a neighbourhood to the neighbourhood's smallest
node, first over larger neighbours, then over smaller ones, until nothing
changes; the number of rounds grows with the logarithm of a component's size.
Links stay distributed and each round is written to the checkpoint folder, so
a lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import shared_folder


def _to_smallest(links: DataFrame) -> DataFrame:
    """For rows (at, other), link each ``other`` and ``at`` to the smallest
    node among them."""
    smallest = links.groupBy("at").agg(F.least("at", F.min("other")).alias("low"))
    return links.join(smallest, "at")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b), two long columns;
    a component is named by its smallest node.  Repeated links, links of a
    node to itself and an empty table are fine; links with a null are
    ignored."""
    shared_folder(links.sparkSession)
    complete = links.where("a is not null and b is not null and a != b")
    edges = complete.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        both = edges.select(F.col("a").alias("at"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("at"), F.col("a").alias("other"))
        )
        large = (
            _to_smallest(both)
            .where("other > at")
            .select(F.col("other").alias("at"), F.col("low").alias("other"))
            .where("at != other")
            .distinct()
        )
        small = _to_smallest(large)
        edges = (
            small.select(F.col("other").alias("a"), F.col("low").alias("b"))
            .union(small.select(F.col("at").alias("a"), F.col("low").alias("b")))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b")).distinct()
