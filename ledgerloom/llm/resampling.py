"""Importance resampling: draw the documents that look most like a target.

A text's features are its runs of one to three words, hashed into buckets.  A
bucket weighs more the more often the target texts use it compared with all
documents; a document's weight is the sum over its features.  Adding Gumbel
noise to the weights and keeping the highest scores draws without replacement,
with chances in proportion to the weights.

Features are hashed many at a time: those of equal length form a matrix of bytes,
one row each, and the CRCs of all rows advance column by column.

Null and empty texts have no features and the weight 0.  A document without an id
has no score and is never drawn.  Repeated rows are drawn each on their own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import plain_words, slices
from ledgerloom.session import materialise, new_work_folder

BUCKETS = 10_000
RUN_WORDS = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
# Characters of text whose features are hashed together.
SLICE = 1 << 20
# Features of more bytes are rare and hashed one at a time.
MATRIX_BYTES = 256


def _crc_table() -> np.ndarray:
    """What each value of the lowest byte adds to a reflected CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32s(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each stretch of ``text`` (bytes as uint8)."""
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    ends = np.flatnonzero(np.diff(lengths[order], append=-1)) + 1
    for rows in np.split(order, ends[:-1]):
        length = int(lengths[rows[0]]) if len(rows) else 0
        if length > MATRIX_BYTES:
            found[rows] = [zlib.crc32(text[s : s + length]) for s in starts[rows]]
        elif length:
            matrix = np.lib.stride_tricks.sliding_window_view(text, length)[starts[rows]]
            crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
            for column in np.ascontiguousarray(matrix.T):
                crc = _CRC[crc.astype(np.uint8) ^ column] ^ crc >> np.uint32(8)
            found[rows] = ~crc
    return found


def feature_buckets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words of each text, bucket of each feature, text of each feature)."""
    per_text = [plain_words(t) for t in texts]
    sizes = np.array([len(w) for w in per_text], np.int64)
    words = [w for found in per_text for w in found]
    joined = np.frombuffer(b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    owner = np.repeat(np.arange(len(texts)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))  # words to the text's end

    # Equal features get equal codes; a word's code is where it first stands.
    first: dict[bytes, int] = {}
    code = word = np.fromiter(map(first.setdefault, words, count()), np.int64, len(words))
    buckets, owners = [], []
    for run in range(1, RUN_WORDS + 1):
        at = np.flatnonzero(left >= run)
        if run > 1:
            code = code * len(words) + np.roll(word, 1 - run)
        _, sample, same = np.unique(code[at], return_index=True, return_inverse=True)
        sample = at[sample]
        last = sample + run - 1
        crc = crc32s(joined, starts[sample], starts[last] + lengths[last] - starts[sample])
        buckets.append((crc % BUCKETS).astype(np.int64)[same])
        owners.append(owner[at])
        code = np.zeros(len(words), np.int64)
        code[at] = same
    return sizes, np.concatenate(buckets), np.concatenate(owners)


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0), SLICE):
                total += np.bincount(feature_buckets(part)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(counted, "bucket long, features long")
    found = np.zeros(BUCKETS, np.int64)
    for bucket, features in rows.groupBy("bucket").agg(F.sum("features")).collect():  # a row for each bucket
        found[bucket] = features
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares, rounded down."""
    of_documents, of_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((t + 1) * of_documents / ((s + 1) * of_target)))
        for s, t in zip(documents.tolist(), target.tolist(), strict=True)
    ], np.int64)


def weigh(spark: SparkSession, gains: np.ndarray, text: Column) -> Column:
    """Struct of a text's ``words``, ``features`` and ``weight``."""
    shared = spark.sparkContext.broadcast(gains)

    @F.arrow_udf("words long, features long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts, SLICE):
            words, buckets, owner = feature_buckets(part)
            # Whole numbers far below 2**53 add exactly.
            weight = np.bincount(owner, shared.value[buckets], minlength=len(part))
            parts.append((words, np.bincount(owner, minlength=len(part)), weight.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["words", "features", "weight"])

    return weighed(text.cast("binary"))


def _noise(doc_id: Column) -> Column:
    """Thousandths of Gumbel noise that depends on the id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), doc_id.cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Every document's doc_id, n_features, weight and score, and its rank if it is
    drawn, else null.  Documents of 20 words or more take part; of equal scores the
    smaller id comes first.

    Rows are dealt by ranges of the score; a row's rank is its place in its range
    after the rows of the ranges before it, so no task ranks all."""
    spark = documents.sparkSession
    gains = bucket_gains(count_buckets(documents), count_buckets(target))
    found = documents.select("doc_id", weigh(spark, gains, F.col("text")).alias("found"))
    score = F.col("found.weight") + _noise(F.col("doc_id"))
    found = found.select(
        "doc_id",
        F.col("found.features").alias("n_features"),
        F.col("found.weight").alias("weight"),
        score.alias("score"),
        ((F.col("found.words") >= LEAST_WORDS) & F.col("doc_id").isNotNull()).alias("takes_part"),
    )
    found = materialise(found, new_work_folder(spark, "resampling"))
    order = [F.desc("takes_part"), F.desc("score"), F.asc("doc_id")]
    dealt = found.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    dealt = materialise(dealt, new_work_folder(spark, "resampling"))

    ranges = dealt.groupBy("range").agg(F.count("*").alias("rows"), F.count_if("takes_part").alias("able"))
    before, able, ranges = 0, 0, sorted(ranges.collect())  # a row for each partition
    starts = []
    for number, rows, takes_part in ranges:
        starts.append((number, before))
        before, able = before + rows, able + takes_part
    starts = spark.createDataFrame(starts, "range int, before long")
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("before")
    drawn = F.col("takes_part") & (F.col("place") <= DRAWN_PERCENT * able // 100)
    return dealt.join(F.broadcast(starts), "range").withColumn("place", place).select(
        "doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place")).alias("rank")
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, with the rank of those drawn for their likeness to the
    benchmark's texts."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return resample(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
