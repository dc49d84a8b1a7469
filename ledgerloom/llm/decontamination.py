"""Benchmark decontamination by winnowing.

A text's fingerprints are the smallest k-gram hashes of its sliding windows,
so any two texts that share 13 consecutive words share a fingerprint at the
same place of the shared span.  Where a document has a fingerprint of the
benchmark, the hit is extended to the 13-word windows around it, and those that
are windows of an item count.  An item of fewer words is one window of its own
length.  Windows are kept once each with their items, so a phrase that many items
share costs a document no more memory than a rare one.

The benchmark is taken in blocks of bounded size: each is sent to the workers
and probed while documents are read, so documents are never shuffled.  Null and
empty texts have no words; an item without words matches nothing.  Repeated
items of one id count once, and a null id counts as an item named "null".
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import free_name, gram_hashes, hash_words, sliding
from ledgerloom.session import materialise, new_work_folder

WINDOW_WORDS = 13
GRAM_WORDS = 5
# A document is contaminated when at least one word in so many is in a window
# of the benchmark.
WORDS_PER_HIT = 20
# Benchmark bytes sent to the workers at a time.
BLOCK_BYTES = 32 << 20

# Words are runs of letters, digits and bytes beyond ASCII; the rest separates.
_TO_WORDS = bytes(
    b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower()
)

RESULT = "struct<n_words:long,starts:array<int>,ends:array<int>,items:array<string>>"


def item_words(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words, A to Z lower-cased."""
    return hash_words(text.translate(_TO_WORDS).split()) if text else np.empty(0, np.uint64)


def winnow(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, fingerprints): every k-gram that is the smallest of some
    window, ties included."""
    grams = gram_hashes(hashes, gram)
    width = window - gram + 1
    if len(grams) < width:
        return np.empty(0, np.int64), grams[:0]
    smallest = sliding(np.minimum, grams, width)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, smallest, edge]), width) == grams)
    return chosen, grams[chosen]


@dataclass
class Windows:
    """Distinct windows by their hashes, each with the items that hold it."""

    hashes: np.ndarray  # sorted
    first: np.ndarray  # a window's items start here; one more for the end
    items: np.ndarray

    @classmethod
    def build(cls, hashes: list[np.ndarray], items: list[np.ndarray]) -> Windows:
        hashes, items = np.concatenate(hashes), np.concatenate(items)
        order = np.lexsort((items, hashes))
        hashes, items = hashes[order], items[order]
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (items[1:] == items[:-1])
        names, first = np.unique(hashes[~again], return_index=True)
        return cls(names, np.append(first, np.count_nonzero(~again)), items[~again])

    def find(self, hashes: np.ndarray, holders: np.ndarray) -> np.ndarray:
        """The positions of ``hashes`` that are windows; ``holders`` (a flag for
        each item) gets the items of all of them."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = np.flatnonzero(self.hashes[at] == hashes)
        for window in np.unique(at[found]):
            holders[self.items[self.first[window] : self.first[window + 1]]] = True
        return found


@dataclass
class BenchmarkBlock:
    """The windows of items by length, and the fingerprints of the full ones."""

    names: list[str]
    fingerprints: np.ndarray
    windows: dict[int, Windows]

    @classmethod
    def build(cls, rows: list[tuple[str, bytes | None]]) -> BenchmarkBlock:
        prints, by_length = [np.empty(0, np.uint64)], {}
        for number, (_, text) in enumerate(rows):
            words = item_words(text)
            length = min(len(words), WINDOW_WORDS)
            if length:
                hashes = gram_hashes(words, length)
                held = by_length.setdefault(length, ([], []))
                held[0].append(hashes)
                held[1].append(np.full(len(hashes), number))
                prints.append(winnow(words, WINDOW_WORDS, GRAM_WORDS)[1])
        windows = {length: Windows.build(*held) for length, held in by_length.items()}
        return cls([name for name, _ in rows], np.unique(np.concatenate(prints)), windows)

    def windows_in(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, lengths, items) of the item windows that occur in a document."""
        holders, starts, lengths = np.zeros(len(self.names), bool), [], []
        for length, windows in self.windows.items():
            # Fingerprints tell where to look for full windows.
            near = self._near_hits(words) if length == WINDOW_WORDS else np.arange(len(words) - length + 1)
            if len(near):
                starts.append(near[windows.find(gram_hashes(words, length)[near], holders)])
                lengths.append(np.full(len(starts[-1]), length))
        none = [np.empty(0, np.int64)]
        return np.concatenate(none + starts), np.concatenate(none + lengths), np.flatnonzero(holders)

    def _near_hits(self, words: np.ndarray) -> np.ndarray:
        """Starts of the full windows that contain a fingerprint of the benchmark."""
        chosen, prints = winnow(words, WINDOW_WORDS, GRAM_WORDS)
        hits = chosen[np.isin(prints, self.fingerprints)]
        reached = np.zeros(max(len(words) - WINDOW_WORDS + 1, 0), bool)
        for step in range(WINDOW_WORDS - GRAM_WORDS + 1):
            start = hits - step
            reached[start[(start >= 0) & (start < len(reached))]] = True
        return np.flatnonzero(reached)


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """The same words as spans that do not touch, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    first = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])[: len(starts)])
    return starts[first].tolist(), ends[np.append(first[1:] - 1, len(ends) - 1)[: len(first)]].tolist()


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, str]:
    """``documents`` with a struct column, whose name is returned too: the
    number of words, the spans of words (start, end) inside item windows, and
    the sorted ids of the items whose windows occur.  ``benchmark`` has item_id
    and text; documents may have any other columns."""
    spark, name = documents.sparkSession, free_name(documents, "overlap")
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"),
        F.col("text").cast("binary").alias("text"),
    ).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = documents.withColumn(name, F.lit(None).cast(RESULT))
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        block = spark.sparkContext.broadcast(BenchmarkBlock.build([tuple(r) for r in rows]))
        found = found.withColumn(name, _probe(block)(F.col(text_column).cast("binary"), F.col(name)))
        if number < blocks - 1:  # so that workers hold one block at a time
            found = materialise(found, new_work_folder(spark, "decontamination"))
    return found, name


def _probe(block: Broadcast) -> Callable[..., Column]:
    @F.arrow_udf(RESULT)
    def probe(texts: pa.Array, before: pa.Array) -> pa.Array:
        pairs = zip(texts, before, strict=True)
        return pa.array([_probed(t.as_py(), b.as_py(), block.value) for t, b in pairs], before.type)

    return probe


def _probed(text: bytes | None, before: dict | None, block: BenchmarkBlock) -> dict:
    words = item_words(text)
    starts, lengths, items = block.windows_in(words)
    before = before or {"starts": [], "ends": [], "items": []}
    names = {block.names[i] for i in items}
    starts, ends = _merged(
        np.append(starts, np.array(before["starts"], np.int64)),
        np.append(starts + lengths, np.array(before["ends"], np.int64)),
    )
    return {"n_words": len(words), "starts": starts, "ends": ends, "items": sorted(names.union(before["items"]))}


def _hit_words(overlap: str) -> Column:
    total = F.aggregate(
        F.zip_with(f"`{overlap}`.starts", f"`{overlap}`.ends", lambda a, b: (b - a).cast("long")),
        F.lit(0).cast("long"), lambda a, b: a + b,
    )
    return total


def _is_contaminated(overlap: str) -> Column:
    hit = _hit_words(overlap)
    return (hit > 0) & (hit * WORDS_PER_HIT >= F.col(f"`{overlap}`.n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those of which 5 % of the words or more lie in
    windows of the benchmark."""
    found, overlap = benchmark_overlap(documents, benchmark)
    return found.where(~_is_contaminated(overlap)).drop(overlap)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words inside benchmark windows,
    the items they come from, and whether it counts as contaminated."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found, overlap = benchmark_overlap(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.col(f"`{overlap}`.items")
    return found.select(
        "doc_id",
        F.col(f"`{overlap}`.n_words").alias("n_words"),
        _hit_words(overlap).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        _is_contaminated(overlap).alias("contaminated"),
    )
