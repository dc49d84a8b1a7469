"""Equal shards by histogram sort.

Rows are ordered by a hash of their text, then by id, so equal texts lie next
to each other.  Shards are consecutive stretches of that order.  Their
boundaries are found by counting: each round sums the exact bytes under every
next group of key bits, for the stretches that still hold an open boundary, and
narrows the probes until the bytes below each boundary meet the tolerance.
Then every row is numbered and placed with one exchange.

Null texts have no bytes but take a place.  Rows equal in text and id share a
key and stay in one shard.  Columns of any name are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import free_name
from ledgerloom.session import materialise, new_work_folder

SHARDS = 40
ROW_BYTES = 16
# A boundary may lie off its place by this part of a shard.
TOLERANCE = 0.001
# Copies of one text stay in one shard when all have at most this part of a shard.
WHOLE_TEXT = 0.02
# Key bits that one round of counting resolves.
ROUND_BITS = 12
# Rows of a shard are numbered in stretches of about this many rows.
STRETCH_ROWS = 100_000


def _key_bits(high: Column, low: Column, start: int) -> Column:
    """The ROUND_BITS key bits from bit ``start`` of the 128-bit key.  The sign
    bit is turned, so that digits have the order of the signed halves."""
    word, at = (high, start) if start < 64 else (low, start - 64)
    width = min(ROUND_BITS, 64 - at)
    ordered = word.bitwiseXOR(F.lit(-(1 << 63)))
    return F.shiftrightunsigned(ordered, 64 - at - width).bitwiseAND((1 << width) - 1)


def _round_starts() -> list[int]:
    return [*range(0, 64, ROUND_BITS), *range(64, 128, ROUND_BITS)]


def _first_key(digits: tuple[int, ...]) -> tuple[int, int]:
    """(high, low) of the smallest key with these leading digits."""
    ends = [min(s + ROUND_BITS, 64 if s < 64 else 128) for s in _round_starts()]
    key = sum(d << 128 - end for d, end in zip(digits, ends, strict=False))
    key = min(key, (1 << 128) - 1)
    return (key >> 64) - (1 << 63), (key & (1 << 64) - 1) - (1 << 63)


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The boundaries between shards of near equal bytes, for ``keys`` (high,
    low, size): the first key (high, low) of every shard but the first."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    goals = [total * i / shards for i in range(1, shards)]
    allowed, whole_text = tolerance * total / shards, WHOLE_TEXT * total / shards
    digits = [_key_bits(F.col("high"), F.col("low"), s).alias(f"d{i}") for i, s in enumerate(_round_starts())]
    keys = keys.select("size", *digits)
    # The stretch that holds each open boundary, and the bytes below it.
    open_in, below, found = {g: () for g in range(len(goals))}, {(): 0}, {}
    for depth in range(len(digits)):
        stretches = set(open_in.values())
        if not stretches:
            break
        inside = reduce(Column.__or__, (
            reduce(Column.__and__, (F.col(f"d{i}") == d for i, d in enumerate(s)), F.lit(True)) for s in stretches
        ))
        names = [f"d{i}" for i in range(depth + 1)]
        counted: dict[tuple[int, ...], list[tuple[int, int, int]]] = {}
        # At most one row for each open stretch and probe.
        probed = keys.where(inside).groupBy(*names).agg(F.sum("size"), F.count("*"))
        for *digit, size, rows in probed.collect():
            counted.setdefault(tuple(digit[:-1]), []).append((digit[-1], size, rows))
        for goal, stretch in list(open_in.items()):
            at = below[stretch]
            probes = sorted(counted[stretch])
            for digit, size, rows in probes:
                if at + size > goals[goal] or digit == probes[-1][0]:
                    break
                at += size
            before, after = goals[goal] - at, at + size - goals[goal]
            one_text = _round_starts()[depth] + ROUND_BITS >= 64
            last = rows == 1 or depth + 1 == len(digits) or one_text and size <= whole_text
            if before <= allowed or (last and before <= after):
                found[goal] = (*stretch, digit)
            elif after <= allowed or last:
                found[goal] = (*stretch, digit + 1)
            else:
                below[(*stretch, digit)] = at
                open_in[goal] = (*stretch, digit)
                continue
            del open_in[goal]
    return [_first_key(found[g]) for g in sorted(found)]


def _beyond(splitter: tuple[int, int], high: Column, low: Column) -> Column:
    """Whether a row's key is at or above a splitter."""
    return (high > splitter[0]) | ((high == splitter[0]) & (low >= splitter[1]))


def shard_by_bytes(
    documents: DataFrame,
    shards: int = SHARDS,
    tolerance: float = TOLERANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, str]:
    """``documents`` with a struct column, whose name is returned too: the
    row's size, its shard (from 0) and its slot there (from 0, without gaps)."""
    spark, name = documents.sparkSession, free_name(documents, "placed")
    text, low = F.col(text_column), F.coalesce(F.col(id_column).cast("long"), F.lit(0))
    key = F.struct(
        F.coalesce(F.xxhash64(text), F.lit(0)).alias("high"),
        low.alias("low"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_BYTES)).cast("long").alias("size"),
    )
    keyed = documents.withColumn(name, key)
    keys = materialise(keyed.select(f"{name}.*"), new_work_folder(spark, "sharding"))
    splitters = find_splitters(keys, shards, tolerance)

    high, low = F.col(f"`{name}`.high"), F.col(f"`{name}`.low")
    shard = reduce(Column.__add__, (_beyond(s, high, low).cast("int") for s in splitters), F.lit(0))
    stretches = keys.count() // STRETCH_ROWS + 1
    stretch = F.pmod(F.xxhash64(high, low), F.lit(stretches))
    placed = keyed.withColumn(
        name, F.struct(f"`{name}`.*", shard.alias("shard"), stretch.alias("stretch"))
    )
    in_stretch = [F.col(f"`{name}`.shard"), F.col(f"`{name}`.stretch")]
    row = F.row_number().over(Window.partitionBy(*in_stretch).orderBy(high, low))
    placed = placed.withColumn(name, F.struct(f"`{name}`.*", row.alias("row")))

    # Rows in a shard's earlier stretches come before those of this one.
    counted = keys.withColumn(name, F.struct("high", "low"))
    counted = counted.groupBy(shard.alias("in_shard"), stretch.alias("in_stretch")).count()
    earlier = F.sum("count").over(Window.partitionBy("in_shard").orderBy("in_stretch")) - F.col("count")
    first = counted.select(F.struct("in_shard", "in_stretch", earlier.alias("rows")).alias(f"{name}first"))
    joined = placed.join(
        first,
        (in_stretch[0] == F.col(f"`{name}first`.in_shard")) & (in_stretch[1] == F.col(f"`{name}first`.in_stretch")),
    )
    slot = F.col(f"`{name}first`.rows") + F.col(f"`{name}`.row") - 1
    result = F.struct(f"`{name}`.size", f"`{name}`.shard", slot.alias("slot"))
    return joined.withColumn(name, result).drop(f"{name}first"), name


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard and slot; shards have near equal bytes."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    checked = documents.select("doc_id", "text", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    placed, name = shard_by_bytes(checked)
    return placed.select(
        "doc_id",
        F.col(f"`{name}`.size").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col(f"`{name}`.shard").alias("shard"),
        F.col(f"`{name}`.slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
