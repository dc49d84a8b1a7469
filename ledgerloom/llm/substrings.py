"""Removing passages that an earlier document already has, with FM-indexes.

A passage is a window of 13 words; of all documents that hold it, the one with
the smallest id keeps it.  The corpus is indexed in shards.  Each shard is a
compressed FM-index: the Burrows-Wheeler transform of its text in a wavelet
matrix with bit-packed ranks.  Backward search finds where each window
occurs, and the smallest id over the interval found decides.

So that not every document must be searched in every shard, a window goes to
the shard that its smallest 5-word hash names, together with its neighbours
that share this anchor.  Equal windows have equal anchors, so they meet.  A
census of the anchors comes first, and only stretches whose anchor occurs in
more than one document are sent at all.  Where a common phrase is the anchor of
more words than a shard should take, its windows go out one by one, each to the
shard that the hash of all its words names.

Texts travel in blocks of several megabytes, and a block sends each distinct
stretch once, however many of its documents repeat it.

Null texts have no words.  Repeated rows of one id count as one document.  Rows
without an id hold no passage and keep all of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import gram_hashes, hash_words, words_of
from ledgerloom.session import materialise, new_work_folder

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# Text that travels as one block, and words of the corpus for each shard.
BLOCK_BYTES = 8 << 20
SHARD_WORDS = 4_000_000
# Words that may go to one shard for the sake of one anchor.
ANCHORED_WORDS = SHARD_WORDS // 8
# Patterns searched at a time.
SEARCHED = 1 << 13


def _packed(data: bytes) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True) if data else b""


def _unpacked(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, codec="zstd", asbytes=True) if size else b""


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


@dataclass
class Block:
    """Documents as ids, numbers of words, and all words in one text."""

    ids: np.ndarray
    named: np.ndarray  # whether a document has an id
    sizes: np.ndarray
    text: bytes

    @classmethod
    def read(cls, row: dict) -> Block:
        named = np.frombuffer(row["named"], bool)
        return cls(_numbers(row["ids"]), named, _numbers(row["sizes"]), _unpacked(row["text"], row["text_bytes"]))

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def stretches(self) -> Stretches:
        rows = np.where(self.named, np.arange(len(self.ids)), -1)
        return Stretches.of(hash_words(self.words), np.repeat(self.ids, self.sizes), np.repeat(rows, self.sizes))


@dataclass
class Stretches:
    """Runs of windows with one anchor, and the distinct ones among them."""

    start: np.ndarray  # first window of each run
    windows: np.ndarray  # number of windows
    entry: np.ndarray  # number of the distinct run it equals
    sample: np.ndarray  # a run for each distinct run
    anchor: np.ndarray  # anchor hash of each distinct run
    first: np.ndarray  # smallest id of each distinct run
    last: np.ndarray  # largest id of each distinct run
    whole: np.ndarray  # hash of every window of the block
    inside: np.ndarray  # whether it lies in one document

    @classmethod
    def of(cls, hashes: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> Stretches:
        grams = gram_hashes(hashes, ANCHOR_WORDS)
        place, lowest, done, width = np.arange(len(grams)), grams, 1, WINDOW_WORDS - ANCHOR_WORDS + 1
        while done < width:  # the leftmost smallest gram of each window
            step = min(done, width - done)
            later = lowest[step:] < lowest[:-step]
            place = np.where(later, place[step:], place[:-step])
            lowest = np.where(later, lowest[step:], lowest[:-step])
            done += step
        whole = gram_hashes(hashes, WINDOW_WORDS)
        place, lowest = place[: len(whole)], lowest[: len(whole)]
        inside = (rows[: len(whole)] == rows[WINDOW_WORDS - 1 :][: len(whole)]) & (rows[: len(whole)] >= 0)
        place = np.where(inside, place, -1)
        start = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
        windows = np.diff(np.append(start, len(place)))
        kept = place[start] >= 0
        start, windows = start[kept], windows[kept]
        # The first and the last window of a run hold all of its words.
        key = whole[start] * np.uint64(31) + whole[start + windows - 1] + windows.astype(np.uint64)
        order = np.lexsort((ids[start], key))
        new = np.append(True, key[order][1:] != key[order][:-1])[: len(order)]
        entry = np.empty(len(order), np.int64)
        entry[order] = np.cumsum(new) - 1
        firsts = np.flatnonzero(new)
        lasts = np.append(firsts[1:], len(order))[: len(firsts)] - 1
        sample = order[firsts]
        return cls(start, windows, entry, sample, lowest[start[sample]], ids[start[sample]], ids[start[order[lasts]]], whole, inside)


def corpus_blocks(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents packed in blocks, written once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, texts, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                words = words_of(text.as_py())
                ids.append(doc_id.as_py())
                sizes.append(len(words))
                texts.append(b" ".join(words))
                held += len(texts[-1])
                if held >= BLOCK_BYTES:
                    yield row(ids, sizes, texts)
                    ids, sizes, texts, held = [], [], [], 0
        if ids:
            yield row(ids, sizes, texts)

    def row(ids: list[int | None], sizes: list[int], texts: list[bytes]) -> pa.RecordBatch:
        text = b"\n".join(texts)
        numbers, named = [i or 0 for i in ids], [i is not None for i in ids]
        blobs = [np.array(numbers, np.int64).tobytes(), np.array(named, bool).tobytes()]
        blobs += [np.array(sizes, np.int64).tobytes(), _packed(text)]
        return pa.RecordBatch.from_pylist(
            [dict(zip(("ids", "named", "sizes", "text"), blobs, strict=True), text_bytes=len(text), words=sum(sizes))]
        )

    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))
    packed = rows.mapInArrow(pack, "ids binary, named binary, sizes binary, text binary, text_bytes long, words long")
    packed = packed.withColumn("block", F.monotonically_increasing_id())
    return materialise(packed, new_work_folder(documents.sparkSession, "substrings"))


def _cut(values: np.ndarray, shards: int) -> list[np.ndarray]:
    """The positions of ``values`` that fall to each shard."""
    shard = (values >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    return np.split(order, np.searchsorted(shard[order], np.arange(1, shards, dtype=np.uint64)))


def shared_anchors(blocks: DataFrame, shards: int) -> DataFrame:
    """(block, anchors, crowded): the anchors of a block that another block has
    too, and those with more than ANCHORED_WORDS words in all blocks."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                runs = Block.read(row).stretches
                anchors, which = np.unique(runs.anchor, return_inverse=True)
                words = np.bincount(which, runs.windows[runs.sample] + WINDOW_WORDS - 1, len(anchors)).astype(np.uint32)
                cuts = _cut(anchors, shards)
                blobs = [pa.array([x[at].tobytes() for at in cuts], pa.binary()) for x in (anchors, words)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(shards)), pa.array([row["block"]] * shards), *blobs], ["shard", "block", "anchors", "words"]
                )

    def compare(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(blob, np.uint64) for blob in table["anchors"].to_pylist()]
        words = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint32)
        found, which, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        told = found[counts > 1], found[np.bincount(which, words, len(found)) > ANCHORED_WORDS]
        blobs = [[np.intersect1d(x, some, assume_unique=True).tobytes() for x in sent] for some in told]
        return pa.table([table["block"], *(pa.array(b, pa.binary()) for b in blobs)], ["block", "anchors", "crowded"])

    sent = blocks.mapInArrow(send, "shard long, block long, anchors binary, words binary")
    return sent.groupBy("shard").applyInArrow(compare, "block long, anchors binary, crowded binary")


# The bits of a machine word below each bit.
_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class FmIndex:
    """An FM-index over word numbers from 1; each 0 ends a text."""

    def __init__(self, symbols: np.ndarray, longest: int):
        n, ends = len(symbols), symbols == 0
        # Ends are told apart by their place, so that suffixes have one order.
        rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum())
        reach = 1
        while True:
            follower = np.zeros(n, np.int64)
            follower[: n - reach] = rank[reach:] + 1
            key = rank * (follower.max() + 1) + follower
            self.suffixes = np.argsort(key, kind="stable")
            ordered = key[self.suffixes]
            if reach > longest:
                break
            rank = np.empty(n, np.int64)
            rank[self.suffixes] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
            reach *= 2
        transform = symbols[self.suffixes - 1]
        self.before = np.cumsum(np.append(0, np.bincount(symbols)), dtype=np.int32)  # smaller symbols
        self.levels = int(symbols.max()).bit_length()
        self.planes, self.ranks, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bits = (transform >> level & 1).astype(bool)
            plane = np.zeros(n // 64 + 1, np.uint64)
            plane.view(np.uint8)[: -(-n // 8)] = np.packbits(bits, bitorder="little")
            self.planes.append(plane)
            self.ranks.append(np.append(0, np.cumsum(np.bitwise_count(plane))).astype(np.int32))
            self.zeros.append(n - int(bits.sum()))
            transform = np.concatenate([transform[~bits], transform[bits]])
        self.origin = self._follow(np.arange(len(self.before) - 1, dtype=np.int32), np.zeros(len(self.before) - 1, np.int32))

    def _follow(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where places of the transform lead in the wavelet matrix."""
        for level, (plane, ranks, zeros) in enumerate(zip(self.planes, self.ranks, self.zeros, strict=True)):
            word = places >> 6
            below = plane[word] & _BELOW[places & 63]
            ones = ranks[word] + np.bitwise_count(below)
            one = symbols >> (self.levels - 1 - level) & 1 == 1
            places = np.where(one, zeros + ones, places - ones)
        return places

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that begin with each row of ``patterns``,
        found backwards from the last word."""
        bounds = np.empty((2, len(patterns)), np.int32)
        for at in range(0, len(patterns), SEARCHED):  # few enough to stay in a core's cache
            columns = np.ascontiguousarray(patterns[at : at + SEARCHED].T)
            places = np.concatenate([self.before[columns[-1]], self.before[columns[-1] + 1]])
            for symbol in columns[-2::-1]:
                start = self.before[symbol] - self.origin[symbol]
                places = np.tile(start, 2) + self._follow(np.tile(symbol, 2), places)
            bounds[:, at : at + SEARCHED] = places.reshape(2, -1)
        return bounds[0], bounds[1]


def first_holders(texts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, window, smallest id over all texts with that window) for every
    window of the ``texts``, each held by the document ``ids`` names."""
    sizes = np.array([t.count(b" ") + 1 for t in texts])
    _, numbers = np.unique(hash_words(b" ".join(texts).split()), return_inverse=True)
    symbols = np.zeros(len(numbers) + len(texts), np.int64)
    text_of = np.repeat(np.arange(len(texts)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    inner = np.ones(len(symbols), bool)
    inner[ends] = False
    symbols[inner] = numbers + 1
    index = FmIndex(symbols, int(sizes.max()) + 1)
    at = np.arange(len(symbols))
    starts = at[ends[text_of] - at >= WINDOW_WORDS]
    low, high = index.search(symbols.astype(np.int32)[starts[:, None] + np.arange(WINDOW_WORDS)])
    # The intervals of different windows don't overlap.
    lows, which = np.unique(low, return_inverse=True)
    highs = np.zeros(len(lows), np.int64)
    highs[which] = high
    holders = np.append(ids[text_of[index.suffixes]], np.iinfo(np.int64).max)
    smallest = np.minimum.reduceat(holders, np.column_stack([lows, highs]).ravel())[::2]
    owner = text_of[starts]
    return owner, starts - (ends[owner] - sizes[owner]), smallest[which]


def sent_stretches(blocks: DataFrame, anchors: DataFrame, shards: int) -> DataFrame:
    """(shard, block, text, text_bytes, facts): the texts that each block sends to
    each shard; the facts are their places, smallest and largest ids."""

    def single_windows(runs: Stretches, entries: np.ndarray) -> list[np.ndarray]:
        """Hash, place, smallest and largest id of the distinct windows of runs."""
        count = runs.windows[runs.sample[entries]]
        of = np.repeat(entries, count)
        place = runs.start[runs.sample[of]] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        names, at, which = np.unique(runs.whole[place], return_index=True, return_inverse=True)
        first, last = runs.first[of][at], runs.last[of][at]
        np.minimum.at(first, which, runs.first[of])
        np.maximum.at(last, which, runs.last[of])
        return [names, place[at], first, last]

    def send(keys: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        rows = []
        for row in table.to_pylist():
            block = Block.read(row)
            runs = block.stretches
            elsewhere, crowded = (np.frombuffer(b"".join(known[c].to_pylist()), np.uint64) for c in ("anchors", "crowded"))
            names, which = np.unique(runs.anchor, return_inverse=True)
            low, high = np.full(len(names), np.iinfo(np.int64).max), np.full(len(names), np.iinfo(np.int64).min)
            np.minimum.at(low, which, runs.first)
            np.maximum.at(high, which, runs.last)
            shared = ((low < high) | np.isin(names, elsewhere))[which]
            split = np.isin(names, crowded)[which]
            whole = np.flatnonzero(shared & ~split)
            single = single_windows(runs, np.flatnonzero(shared & split))
            key = np.concatenate([runs.anchor[whole], single[0]])
            start = np.concatenate([runs.start[runs.sample[whole]], single[1]])
            windows = np.concatenate([runs.windows[runs.sample[whole]], np.ones(len(single[0]), np.int64)])
            facts = np.stack([start, np.append(runs.first[whole], single[2]), np.append(runs.last[whole], single[3])])
            end = start + windows + WINDOW_WORDS - 1
            texts = [b" ".join(block.words[a:b]) for a, b in zip(start.tolist(), end.tolist(), strict=True)]
            for shard, at in enumerate(_cut(key, shards)):
                if len(at):
                    text = b"\n".join([texts[i] for i in at])
                    rows.append({
                        "shard": shard, "block": row["block"], "text": _packed(text), "text_bytes": len(text),
                        "facts": facts[:, at].tobytes(),
                    })
        return pa.Table.from_pylist(rows, schema=schema)

    schema = pa.schema(
        [("shard", pa.int64()), ("block", pa.int64()), ("text", pa.binary()), ("text_bytes", pa.int64()), ("facts", pa.binary())]
    )
    return blocks.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(
        send, "shard long, block long, text binary, text_bytes long, facts binary"
    )


def repeated_windows(sent: DataFrame) -> DataFrame:
    """(block, places, holders): for windows that were sent, the smallest id that
    holds them, where it isn't the only one."""

    def search(table: pa.Table) -> pa.Table:
        sent = table.to_pylist()
        texts = [t for row in sent for t in _unpacked(row["text"], row["text_bytes"]).split(b"\n")]
        facts = [_numbers(row["facts"]).reshape(3, -1) for row in sent]
        start, first, last = np.concatenate(facts, axis=1)
        source = np.repeat(np.arange(len(sent)), [f.shape[1] for f in facts])
        numbers = {t: i for i, t in enumerate(dict.fromkeys(texts))}
        text_of = np.fromiter(map(numbers.__getitem__, texts), np.int64, len(texts))
        holders = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(holders, text_of, first)
        owner, window, smallest = first_holders(list(numbers), holders)
        # Give the windows of each distinct text back to all that sent it.
        begin = np.searchsorted(owner, text_of, "left")
        count = np.searchsorted(owner, text_of, "right") - begin
        sender = np.repeat(np.arange(len(texts)), count)
        at = np.arange(len(sender)) - np.repeat(np.cumsum(count) - count, count) + begin[sender]
        told = smallest[at] < last[sender]
        sender, at = sender[told], at[told]
        cuts = np.searchsorted(source[sender], np.arange(1, len(sent)))
        columns = [np.split(x, cuts) for x in (start[sender] + window[at], smallest[at])]
        blobs = [pa.array([x.tobytes() for x in column], pa.binary()) for column in columns]
        return pa.table([pa.array([r["block"] for r in sent]), *blobs], ["block", "places", "holders"])

    return sent.groupBy("shard").applyInArrow(search, "block long, places binary, holders binary")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row: the words that are in
    no window which a document with a smaller id has, joined by spaces."""
    spark = documents.sparkSession
    blocks = corpus_blocks(documents)
    words = blocks.agg(F.sum("words")).first()[0] or 0
    shards = words // SHARD_WORDS + 1
    found = repeated_windows(sent_stretches(blocks, shared_anchors(blocks, shards), shards))

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        out = []
        for row in table.to_pylist():
            block = Block.read(row)
            runs = block.stretches
            places, holders = (_numbers(b"".join(known[c].to_pylist())) for c in ("places", "holders"))
            ids = np.repeat(block.ids, block.sizes)
            changes = np.zeros(len(ids) + 1, np.int64)
            if len(places):  # told for one of the equal windows of the block
                names, which = np.unique(runs.whole[places], return_inverse=True)
                smallest = np.full(len(names), np.iinfo(np.int64).max)
                np.minimum.at(smallest, which, holders)
                at = np.minimum(np.searchsorted(names, runs.whole), len(names) - 1)
                repeated = runs.inside & (names[at] == runs.whole) & (smallest[at] < ids[: len(at)])
                window = np.flatnonzero(repeated)
                changes[window] += 1
                changes[window + WINDOW_WORDS] -= 1
            kept = np.cumsum(changes)[:-1] == 0
            end = 0
            for doc_id, named, size in zip(block.ids.tolist(), block.named, block.sizes.tolist(), strict=True):
                start, end = end, end + size
                keep = np.flatnonzero(kept[start:end]) + start
                text = b" ".join([block.words[i] for i in keep.tolist()])
                out.append({"doc_id": doc_id if named else None, "n_words": size, "n_removed": size - len(keep), "text": text})
        return pa.Table.from_pylist(out, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.binary())])
    cleaned = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, text binary"
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how many words were removed, and a digest of those
    that are left."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
