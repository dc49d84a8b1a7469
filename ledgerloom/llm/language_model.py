"""Language-model scores from a log-frequency Bloom filter.

The filter holds the counts of word pairs on a logarithmic scale: a pair of
level j was put in once for each level up to j, so probing level after level
until one is missing gives its level, never too low.  A word's probability
after another mixes the pair's count with the word's own probability, which
comes from its exact count; an unseen word counts 0.

The model has parts that grow in number with the corpus, and every pair is kept.
Texts are read in blocks.  A block sends each part its distinct words and pairs
once, with how often its training texts hold them; the part adds up the counts,
builds its filter and answers every block from it in the same step.  So no worker
needs the whole model and nothing is sent twice.

Null texts read as empty ones.  Rows and ids may repeat; a row with a null id is
training text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import hash_words, words_of
from ledgerloom.session import materialise, new_work_folder

# Training text for each part of the model, and the fewest parts.
PART_BYTES = 12 << 20
LEAST_PARTS = 16
# Bits of a filter for each entry, and how many of them an entry sets.
ENTRY_BITS = 32
PROBES = 3
# Added to the count of every word, one unseen word included.
SMOOTHING = 0.1
# Weight of a word's own probability, in counts of the word before it.
PRIOR = 2.0
# Text scored at a time.
BLOCK_BYTES = 8 << 20
# Stands for the end of a text.
END = np.uint64(0x5BD1E9955BD1E995)
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def tokens_of(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words, A to Z lower-cased, and of its end."""
    return np.append(hash_words(words_of(text, fold_case=True)), END)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _SECOND
    return x ^ (x >> np.uint64(29))


def pairs_of(previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One hash for each token with the one before it."""
    return _mixed(previous * _FIRST + tokens)


def _places(pairs: np.ndarray, level: int, bits: int) -> list[np.ndarray]:
    """The filter bits of pairs at a level.  All levels of a pair lie in one
    line of 512 bits, so a pair costs one access to memory."""
    line = (_mixed(pairs) % np.uint64(bits // 512)) << np.uint64(9)
    mixed = _mixed(pairs + np.uint64(level * int(_FIRST) % (1 << 64)))
    return [line + ((mixed >> np.uint64(9 * probe)) & np.uint64(511)) for probe in range(PROBES)]


def build_filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bytes of a filter with distinct pairs at the levels of their counts."""
    entries = int(np.floor(np.log2(counts)).sum()) + len(counts)
    found, level = np.zeros((entries * ENTRY_BITS // 512 + 1) * 512, bool), 1
    while len(pairs):
        for place in _places(pairs, level, len(found)):
            found[place] = True
        keep = counts >= 2.0**level
        pairs, counts, level = pairs[keep], counts[keep], level + 1
    return np.packbits(found, bitorder="little")


def read_levels(pairs: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The level of each pair in a filter; 0 for a pair not found."""
    levels, left, level = np.zeros(len(pairs), np.uint8), np.arange(len(pairs)), 0
    while len(left) and len(bits) and level < 64:
        level += 1
        present = np.ones(len(left), bool)
        for place in _places(pairs[left], level, bits.size * 8):
            present &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        left = left[present]
        levels[left] = level
    return levels


def _counts_of(levels: np.ndarray) -> np.ndarray:
    """The lower edge of each level."""
    return np.where(levels > 0, 2.0 ** (levels.astype(np.float64) - 1), 0)


def _cut(hashes: np.ndarray, parts: int) -> list[np.ndarray]:
    """The positions of ``hashes`` that fall to each part."""
    part = (hashes >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, parts, dtype=np.uint64)))


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    names, which = np.unique(hashes, return_inverse=True)
    return names, np.bincount(which, counts, len(names)).astype(np.int64)


def text_blocks(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text, learned) packed in blocks, written once."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for doc_id, text, learned in zip(*batch.columns, strict=True):
                rows.append((doc_id.as_py(), text.as_py() or b"", learned.as_py()))
                held += len(rows[-1][1])
                if held >= BLOCK_BYTES:
                    yield block(rows, batch.schema.field(0).type)
                    rows, held = [], 0
        if rows:
            yield block(rows, batch.schema.field(0).type)

    def block(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, texts, learned = zip(*rows, strict=True)
        columns = {
            "ids": pa.array([list(ids)], pa.list_(kind)),
            "sizes": pa.array([np.array([len(t) for t in texts], np.int64).tobytes()]),
            "learned": pa.array([np.array(learned, bool).tobytes()]),
            "text": pa.array([pa.compress(b"".join(texts), codec="zstd", asbytes=True)]),
            "bytes": pa.array([sum(map(len, texts))]),
        }
        return pa.RecordBatch.from_pydict(columns)

    rows = documents.select("doc_id", F.col("text").cast("binary"), "learned")
    packed = rows.mapInArrow(pack, f"ids array<{kind}>, sizes binary, learned binary, text binary, bytes long")
    packed = packed.withColumn("block", F.monotonically_increasing_id())
    return materialise(packed, new_work_folder(documents.sparkSession, "language-model"))


def _read_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's tokens, the pairs they end, where its texts start, and which
    tokens are learned from."""
    sizes = np.frombuffer(row["sizes"], np.int64)
    text, ends = pa.decompress(row["text"], int(sizes.sum()), codec="zstd", asbytes=True), np.cumsum(sizes)
    each = [tokens_of(text[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
    tokens, lengths = np.concatenate(each), [len(t) for t in each]
    # Every text ends with END, which so stands before the next one's first word.
    pairs = pairs_of(np.append(END, tokens[:-1]), tokens)
    return tokens, pairs, np.cumsum([0, *lengths[:-1]]), np.repeat(np.frombuffer(row["learned"], bool), lengths)


def _fill_and_answer(asked: pa.Table) -> pa.Table:
    """One part: the counts of its words and the levels of its pairs, for each
    block that asks."""
    words, pairs = _joined(asked["words"], np.uint64), _joined(asked["pairs"], np.uint64)
    names, exact = _summed(words, _joined(asked["word_counts"], np.uint32))
    known, counts = _summed(pairs, _joined(asked["pair_counts"], np.uint32))
    bits = build_filter(known[counts > 0], counts[counts > 0])
    columns = [asked["part"], asked["block"]]
    for column, values in (("words", exact[np.searchsorted(names, words)]), ("pairs", read_levels(pairs, bits))):
        ends = np.cumsum([len(blob) // 8 for blob in asked[column].to_pylist()], dtype=np.int64)
        columns.append(pa.array([x.tobytes() for x in np.split(values, ends)[: len(ends)]], pa.binary()))
    # Each part's totals stand in its first row.
    first = np.arange(len(asked)) == 0
    columns += [pa.array(first * int(exact.sum())), pa.array(first * int((exact > 0).sum()))]
    return pa.table(columns, ["part", "block", "counts", "levels", "tokens", "distinct"])


def score_texts(documents: DataFrame, learned: Column) -> tuple[DataFrame, int]:
    """(doc_id, n_tokens, n_known, base_score, score) for every row, under a model
    of the rows that are ``learned``, and the number of their tokens."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    blocks = text_blocks(documents.select("doc_id", "text", learned.alias("learned")))
    parts = max(LEAST_PARTS, (blocks.agg(F.sum("bytes")).first()[0] or 0) // PART_BYTES + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, pairs, _, learned = _read_block(row)
                columns = [np.arange(parts), np.full(parts, row["block"])]
                for hashes in (tokens, pairs):
                    names, counts = _summed(hashes, learned)
                    cuts = _cut(names, parts)
                    columns += [[x[at].tobytes() for at in cuts] for x in (names, counts.astype(np.uint32))]
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, columns)), ["part", "block", "words", "word_counts", "pairs", "pair_counts"]
                )

    asked = blocks.select("block", "sizes", "learned", "text").mapInArrow(
        ask, "part long, block long, words binary, word_counts binary, pairs binary, pair_counts binary"
    )
    answers = asked.groupBy("part").applyInArrow(
        _fill_and_answer, "part long, block long, counts binary, levels binary, tokens long, distinct long"
    )
    answers = materialise(answers, new_work_folder(documents.sparkSession, "language-model"))
    tokens, distinct = (n or 0 for n in answers.agg(F.sum("tokens"), F.sum("distinct")).first())
    total = tokens + SMOOTHING * (distinct + 1)

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, pairs, starts, _ = _read_block(blocks.drop_columns(["ids"]).to_pylist()[0])
        told = []
        for hashes, column, kind in ((tokens, "counts", np.int64), (pairs, "levels", np.uint8)):
            names, which = np.unique(hashes, return_inverse=True)
            cuts, values = _cut(names, parts), np.zeros(len(names), kind)
            for part, blob in zip(answers["part"].to_pylist(), answers[column].to_pylist(), strict=True):
                values[cuts[part]] = np.frombuffer(blob, kind)
            told.append(values[which])
        count, seen = told[0], _counts_of(told[1])
        own = (count + SMOOTHING) / total
        before = np.append(0, count[:-1])
        before[starts] = count[-1]  # of END
        after = (seen + PRIOR * own) / (np.maximum(before, seen) + PRIOR)
        columns = {
            "doc_id": blocks["ids"].combine_chunks().flatten(),
            "n_tokens": np.diff(np.append(starts, len(tokens))),
            "n_known": np.add.reduceat(count > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(own), starts),
            "score": np.add.reduceat(np.log10(after), starts),
        }
        return pa.table(columns)

    answers = answers.select("part", "block", "counts", "levels")
    scored = blocks.drop("bytes").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored, tokens


def held_out(doc_id: Column) -> Column:
    """A fixed tenth of ids, kept from the model to judge it by."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored, tokens = score_texts(documents, ~held_out(F.col("doc_id")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
