"""Words, word hashes and k-gram hashes of one document, as numpy arrays.

These helpers run inside Spark tasks, one document at a time, so memory is
bounded by the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None, fold_case: bool = False) -> list[bytes]:
    """Runs of bytes other than space, tab, LF, VT, FF and CR; a null text has
    none.  ``fold_case`` lower-cases A to Z only."""
    if text is None:
        return []
    return (text.lower() if fold_case else text).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit XXH64 per word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, by start; empty
    when there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    rolled = hashes[:n].copy()
    for i in range(1, length):
        rolled *= _MULTIPLIER
        rolled += hashes[i : i + n]
    rolled ^= rolled >> np.uint64(32)
    rolled *= _MULTIPLIER
    rolled ^= rolled >> np.uint64(29)
    return rolled


def sliding(fold: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``fold`` (minimum or maximum) over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = fold(values[:-step], values[step:])
        done += step
    return values


def slices(values: pa.Array, size: int) -> Iterator[list]:
    """The texts of an Arrow array in order, about ``size`` characters at a time."""
    held, length = [], 0
    for value in values:
        held.append(value.as_py())
        length += len(held[-1] or "")
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


# A to Z become lower case; letters, digits and bytes beyond ASCII stay, the rest
# separates words.
_LETTERS_AND_DIGITS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A to Z
    lower-cased; a null text has none."""
    return text.translate(_LETTERS_AND_DIGITS).split() if text else []
