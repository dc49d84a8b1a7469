"""Ranked lexical search with the roles reversed: the queries are indexed.

A few queries are ranked over very many documents, so the inverted index holds
the queries' terms, not the documents'.  It is sent to the workers, and every
document's term counts are streamed through it once.  Each task keeps a bounded
heap of the best documents of every query; the tasks' heaps are then merged.
Documents are neither indexed nor shuffled.

Queries are taken in blocks of bounded size.  All arithmetic on scores is in
integers, so the ranking doesn't depend on the order of additions.

Null and empty texts have no terms and match nothing.  Repeated rows of
documents are ranked each on their own; a document without an id counts for the
statistics but can't be listed.  Distinct texts under one query id are one query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import plain_words

TOP = 20
# Bytes of query text whose terms are sent to the workers at a time.
BLOCK_BYTES = 4 << 20
# Heaps of one query are merged in so many groups first.
MERGE_GROUPS = 256
# Rows of ``_count_terms`` that hold no term's count.
DOCUMENTS, TERMS = -1, -2


@dataclass
class QueryIndex:
    """The inverted index of a block of queries: for each term, the queries that
    hold it and how often."""

    names: list[str | None]
    terms: dict[bytes, int]
    first: np.ndarray  # a term's postings start here; one more for the end
    queries: np.ndarray
    repeats: np.ndarray

    @classmethod
    def build(cls, texts: dict[str | None, set[str]]) -> QueryIndex:
        terms: dict[bytes, int] = {}
        postings = []
        for query, found in enumerate(texts.values()):
            counts = Counter(word for text in found for word in plain_words(text.encode()))
            postings += [(terms.setdefault(t, len(terms)), query, n) for t, n in counts.items()]
        term, query, repeats = np.array(sorted(postings), np.int64).reshape(-1, 3).T
        first = np.searchsorted(term, np.arange(len(terms) + 1))
        return cls(list(texts), terms, first, query, repeats)

    def known(self, counts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the indexed terms among a document's, and their counts."""
        found = [(self.terms[t], n) for t, n in counts.items() if t in self.terms]
        return tuple(np.array(found, np.int64).reshape(-1, 2).T)

    def score(self, term: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Each query's sum of its terms' points."""
        starts, sizes = self.first[term], self.first[term + 1] - self.first[term]
        place = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = np.zeros(len(self.names), np.int64)
        np.add.at(total, self.queries[place], np.repeat(points, sizes) * self.repeats[place])
        return total


class Heaps:
    """The best documents of each query so far, at most ``size`` each; of equal
    scores the smaller ids."""

    def __init__(self, queries: int, size: int):
        self.size = size
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(queries)]
        self.least = np.ones(queries, np.int64)  # a lower score can't enter

    def add(self, doc_id: int, scores: np.ndarray) -> None:
        for query in np.flatnonzero(scores >= self.least).tolist():
            heap, entry = self.heaps[query], (int(scores[query]), -doc_id)
            if len(heap) < self.size:
                heappush(heap, entry)
            else:
                heappushpop(heap, entry)
            if len(heap) == self.size:
                self.least[query] = heap[0][0]

    def rows(self) -> pa.RecordBatch:
        found = [(query, -doc, score) for query, heap in enumerate(self.heaps) for score, doc in heap]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, dict[bytes, int]]]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            yield doc_id.as_py(), Counter(plain_words(text.as_py()))


def _count_terms(documents: DataFrame, index: QueryIndex) -> dict[int, int]:
    """For each indexed term the documents that hold it; besides, the number of
    documents with terms and of all their terms."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(shared.value.terms), np.int64)
        texts = terms = 0
        for _, counts in _term_counts(batches):
            holders[shared.value.known(counts)[0]] += 1
            texts += bool(counts)
            terms += counts.total()
        term = np.append(np.flatnonzero(holders), [DOCUMENTS, TERMS])
        counted = np.append(holders[holders > 0], [texts, terms])
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counted)], ["term", "found"])

    counted = documents.mapInArrow(count, "term long, found long").groupBy("term").agg(F.sum("found"))
    return dict(map(tuple, counted.collect()))  # one row for each term of the block


def _best(rows: DataFrame, groups: list[str], top: int) -> DataFrame:
    best = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def _search_block(documents: DataFrame, index: QueryIndex, top: int) -> DataFrame:
    """(query, rank, doc_id, score) for the queries of one block."""
    counted = _count_terms(documents, index)
    texts, terms = counted.get(DOCUMENTS, 0), counted.get(TERMS, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * texts + 2) / (2 * counted.get(t, 0) + 1))) for t in range(len(index.terms))],
        np.int64,
    )
    shared = documents.sparkSession.sparkContext.broadcast((index, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        heaps = Heaps(len(index.names), top)
        for doc_id, counts in _term_counts(batches):
            if doc_id is None or not counts:
                continue
            # Longer documents than the average need more occurrences.
            length = 100 - 25 + 25 * counts.total() * texts // terms
            term, found = index.known(counts)
            heaps.add(doc_id, index.score(term, weights[term] * (10**9 * found // (1000 * found + 12 * length))))
        yield heaps.rows()

    heaps = documents.mapInArrow(search, "query long, doc_id long, score long")
    heaps = heaps.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
    return _best(_best(heaps, ["query", "group"], top), ["query"], top)


def search(documents: DataFrame, queries: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents (doc_id, text) of every query (item_id, text) with a
    score above 0: item_id, rank from 1, doc_id, score.  Equal scores are ranked by
    ascending doc_id; a query without any match has no row."""
    spark = documents.sparkSession
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    name_type = queries.schema["item_id"].dataType
    queries = queries.select(F.col("item_id").cast("string").alias("name"), "text").where("text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    for number in range(blocks):
        texts: dict[str | None, set[str]] = {}
        for name, text in queries.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == number).collect():
            texts.setdefault(name, set()).add(text)
        if texts:
            index = QueryIndex.build(texts)
            names = spark.createDataFrame(list(enumerate(index.names)), "query long, item_id string")
            best = _search_block(documents, index, top).join(F.broadcast(names), "query")
            found = found.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return found.withColumn("item_id", F.col("item_id").cast(name_type))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return search(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
