"""SimHash near-duplicate detection with bit-sliced comparison.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in few bits agree fully on at least one of several slices of their
bits, so the distinct fingerprints are grouped by slice.  Each group is stored
as vertical bit planes, and a fingerprint is compared with 64 others per
machine word: carry-save counters add up the differing bits plane by plane,
and a block is abandoned once all its distances exceed the radius.

A null, empty or blank text has fingerprint zero, linked like any other.  Rows
with a null id take part and may get a null component.  Only the id and text
columns are read, so others may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.words import free_name, words_of
from ledgerloom.session import materialise, new_work_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Fingerprints compared as one block; groups are joined up to this size.
BLOCK_ROWS = 1024
# A group with more fingerprints is divided by further slices.
CROWDED_ROWS = 8192


def fingerprint_of(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 when it is set in over half of the shingles' hashes.  Fewer
    words than a shingle make one shingle; none give zero."""
    words = words_of(text, fold_case=True)
    if not words:
        return 0
    starts = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(
        (xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in zip(*starts, strict=False)),
        np.uint64,
    )
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Sums of up to 255 rows fit a byte, which keeps the addition fast.
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8)
    majority = counts.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(t.as_py(), shingle_words) for t in texts), pa.int64())

    return fingerprints(text.cast("binary"))


def within_radius(values: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the unsigned 64-bit ``values``, its position and those of
    later values that differ from it in at most ``radius`` bits."""
    n = len(values)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    lanes = np.packbits(np.arange(len(padded)) < n, bitorder="little").view(np.uint64)
    own = bits[:n].astype(bool)
    # counters[i] holds bit i of every lane's distance; ``over`` is set for good
    # once a distance needs more bits than the counters have.
    counters = [np.zeros((n, len(lanes)), np.uint64) for _ in range(radius.bit_length())]
    over = np.broadcast_to(~lanes, (n, len(lanes))).copy()
    active = np.arange(n)
    for plane in range(64):
        carry = np.where(own[active, plane, None], ~planes[plane], planes[plane])
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        over |= carry
        if plane % 8 == 7 and plane < 63:
            # Each value has distance zero from itself, so its block is left
            # when no other lane is within the radius.
            near = ~(over | _exceeds(counters, radius))
            alive = np.bitwise_count(near).sum(axis=1) > 1
            active, over = active[alive], over[alive]
            counters = [c[alive] for c in counters]
            if not len(active):
                return
    near = ~(over | _exceeds(counters, radius))
    found = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")
    for position, row in zip(active, found, strict=True):
        later = np.flatnonzero(row[position + 1 :]) + position + 1
        if len(later):
            yield int(position), later


def _exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose binary counter is above ``radius``."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for bit in reversed(range(len(counters))):
        if radius >> bit & 1:
            equal &= counters[bit]
        else:
            above |= equal & counters[bit]
            equal &= ~counters[bit]
    return above


def _linked_to_first(values: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that join the near values of one block with as few rows as
    values: each value with the first of its cluster."""
    first = list(range(len(values)))

    def root(i: int) -> int:
        while first[i] != i:
            first[i] = first[first[i]]
            i = first[i]
        return i

    for position, later in within_radius(values, radius):
        for other in later.tolist():
            a, b = root(position), root(other)
            first[max(a, b)] = min(a, b)
    joined = [i for i in range(len(values)) if root(i) != i]
    return joined, [root(i) for i in joined]


def _slices(mask: int, parts: int) -> list[int]:
    """Masks that add to ``mask`` one of ``parts`` slices of the other bits."""
    free = [b for b in range(64) if not mask >> b & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[lo:hi]) for lo, hi in pairwise(cuts)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_fingerprints(distinct: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all values of the long column ``fp`` lying
    within ``radius`` bits of each other.  Two such values agree on one of
    radius + 1 slices; within a crowded group they also agree on one of as
    many slices of the remaining bits, so groups divide until they are small.
    """
    spark, parts = distinct.sparkSession, radius + 1
    masks, placed, pending = [0], [], distinct.select("fp", F.lit(0).cast("long").alias("mask"))
    while masks:
        children = {m: _slices(m, parts) for m in masks}
        masks = [c for cs in children.values() for c in cs if c != (1 << 64) - 1]
        options = F.create_map(*(
            F.lit(x) for m, cs in children.items() for x in (_signed(m), [_signed(c) for c in cs])
        ))
        level = pending.select("fp", F.explode(options[F.col("mask")]).alias("mask"))
        level = level.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        level = materialise(level, new_work_folder(spark, "simhash"))
        crowded = level.groupBy("mask", "key").count().where(F.col("count") > CROWDED_ROWS)
        crowded = materialise(crowded.drop("count"), new_work_folder(spark, "simhash"))
        if not masks or crowded.isEmpty():
            placed.append(level)
            break
        placed.append(level.join(crowded, ["mask", "key"], "left_anti"))
        pending = level.join(crowded, ["mask", "key"], "left_semi").select("fp", "mask")
        used = {r[0] for r in crowded.select("mask").distinct().collect()}
        masks = [m for m in masks if _signed(m) in used]
    groups = placed[0]
    for level in placed[1:]:
        groups = groups.unionByName(level)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fps in _blocks(batches):
            at, to = _linked_to_first(fps.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(fps[at]), pa.array(fps[to])], ["a", "b"])

    ordered = groups.repartition("mask", "key").sortWithinPartitions("mask", "key")
    return ordered.mapInArrow(compare, "a long, b long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Fingerprints of whole groups, several small groups to a block."""
    held = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("fp", "mask", "key")])
        held = np.concatenate([held, rows], axis=1)
        changes = np.flatnonzero((held[1:, 1:] != held[1:, :-1]).any(axis=0)) + 1
        start = 0
        for i, end in enumerate(changes.tolist()):
            last = i + 1 == len(changes)
            if end - start >= BLOCK_ROWS or last or changes[i + 1] - start > 2 * BLOCK_ROWS:
                yield np.unique(held[0, start:end])
                start = end
        held = held[:, start:]
    if held.shape[1]:
        yield np.unique(held[0])


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, fp, component) for every row: the fingerprint, and the smallest id
    reachable over links of at most ``radius`` differing bits."""
    spark = documents.sparkSession
    fps = documents.select(
        F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fp")
    )
    fps = materialise(fps, new_work_folder(spark, "simhash"))
    classes = fps.groupBy("fp").agg(F.min("id").alias("first"))
    found = connected_components(near_fingerprints(classes.select("fp"), radius))
    classes = classes.join(found.withColumnRenamed("node", "fp"), "fp", "left")
    classes = classes.withColumn("component", F.coalesce("component", "fp"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("smallest"))
    classes = classes.join(smallest, "component").select("fp", F.col("smallest").alias("component"))
    return fps.join(classes, "fp").select("id", "fp", "component")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: the one
    with the smallest doc_id.  Repeated rows of that id stay as they are, and
    so do rows whose id is null."""
    found = near_duplicates(documents).where("id != component").select("id").distinct()
    name = free_name(documents, "dropped_id")
    found = found.withColumnRenamed("id", name)
    return documents.join(found, documents["doc_id"] == found[name], "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
