"""Byte-level BPE encoding and decoding with a sentencepiece model.

The model is written directly from a rank file: each vocabulary entry becomes
a piece whose bytes are mapped to one character each, scored by its negative
rank, with identity normalisation.  Sentencepiece then merges in rank order,
which is what byte-level BPE does.  Texts are cut by the split pattern first
and each pre-token is encoded on its own; decoding maps pieces back to bytes.

Null texts have no tokens, as empty ones; an id outside the vocabulary is an
error when decoding.  Only the text column is read, so other columns may have
any name.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgerloom.llm.words import slices

# The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that \s stands for in the split pattern.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Latin letters, which \\p{L} holds too.
_LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
# Cuts a text at places where the split pattern cuts it too: after a Latin word
# that an ASCII character or nothing follows, before a run of other characters
# with its leading space, and around white space.
_CHUNKS = re.compile(
    rf" ?[{_LATIN}]++(?=[\0-\x7f]|\Z)| ?[^{_SPACE}]++|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# Chunks whose ids a worker remembers, and characters it encodes at a time.
REMEMBERED = 300_000
SLICE_CHARACTERS = 1_000_000
# Byte b is written as the character U+0100 + b, which no normaliser touches.
_FIRST_CHARACTER = 0x100
# Separates texts while their bytes are mapped; UTF-8 never has this byte.
_BETWEEN = 0xFF


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The vocabulary of a rank file (base64 token, rank) in rank order; ranks
    must run from 0 without gaps."""
    lines = (bytes(r[0], "ascii").split() for r in spark.read.text(path).collect() if r[0].strip())
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def _as_characters(data: bytes) -> str:
    """One character for each byte."""
    return (np.frombuffer(data, np.uint8) + np.uint32(_FIRST_CHARACTER)).astype("<u4").tobytes().decode("utf-32-le")


def serialise_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=_as_characters(token), score=-float(rank))
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    return model.SerializeToString()


class _Encoder:
    """Encodes texts, remembering the ids of chunks it has seen."""

    def __init__(self, model: bytes, pattern: str):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}  # ids as 32-bit integers

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        cut = [_CHUNKS.findall(text or "") for text in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        self._learn(list(set().union(*cut).difference(self._known)))
        ids_of = self._known.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, chunks)), np.int32) for chunks in cut]

    def _learn(self, chunks: list[str]) -> None:
        # A word of letters alone, with its space, is one match of the pattern.
        words = [chunk for chunk in chunks if chunk.lstrip(" ").isalpha()]
        others = [chunk for chunk in chunks if not chunk.lstrip(" ").isalpha()]
        parts = list(map(self._split, others))
        chunks, pre_tokens = words + others, list(chain(words, *parts))
        joined = _as_characters(bytes([_BETWEEN]).join(map(str.encode, pre_tokens)))
        mapped = joined.split(chr(_FIRST_CHARACTER + _BETWEEN)) if chunks else []
        ids = self._processor.encode(mapped, num_threads=1)
        data = np.fromiter(chain.from_iterable(ids), np.int32).tobytes()
        # Where each pre-token's ids end in ``data``, then each chunk's.
        ends = np.cumsum([0, *map(len, ids)]) * 4
        ends = ends[np.cumsum([0, *[1] * len(words), *map(len, parts)])].tolist()
        self._known.update(zip(chunks, map(data.__getitem__, map(slice, ends, ends[1:])), strict=True))


@lru_cache(maxsize=2)
def _encoder(model: bytes, pattern: str) -> _Encoder:
    return _Encoder(model, pattern)


class _Decoder:
    """The bytes of all pieces in one array, and where each piece begins."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size() - 1)]
        self._starts = np.cumsum([0, *map(len, pieces)])
        characters = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        self._bytes = (characters - _FIRST_CHARACTER).astype(np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        ids = ids.astype(np.uint32)  # a negative id is outside the vocabulary too
        starts = self._starts[ids]
        sizes = self._starts[ids + 1] - starts
        ends = np.cumsum(sizes)
        return self._bytes[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()


@lru_cache(maxsize=2)
def _decoder(model: bytes) -> _Decoder:
    return _Decoder(model)


class ByteBpe:
    """Column functions of one vocabulary.  The serialised model is as large
    as the rank file (about a megabyte) and travels with the functions."""

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        model = spark.sparkContext.broadcast(serialise_model(read_ranks(spark, ranks_path)))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder = _encoder(model.value, pattern)
            ids = [x for held in slices(texts, SLICE_CHARACTERS) for x in encoder.encode(held)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            decoder = _decoder(model.value)
            rows = (np.empty(0, np.int32) if x.values is None else x.values.to_numpy() for x in ids)
            return pa.array(map(decoder.decode, rows), pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """The token ids of a text column."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that a column of token ids stands for."""
        return self._decode(ids)


def ranks_file(folder: str | None = None) -> str:
    """The 50k rank file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(folder or os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.tiktoken"


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the number of
    tokens with digests of the ids and of the decoded bytes."""
    bpe = ByteBpe(spark, ranks_file())
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = documents.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
