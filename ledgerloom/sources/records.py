"""Records of books: numbering by position and scanning for arrivals.

A book's content is given as rows ``(path, byte_offset, line)``, one per
LF-terminated line, in no particular order or partitioning.  A record's index
is its rank by ``byte_offset`` within its path; the header is record 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import latin1
from ledgerloom.operators.ranking import blocked_rank
from ledgerloom.session import broadcast_if_small, keep_keys

# Records are ranked inside blocks of this many file bytes, and blocks are
# placed by a running count.  A window partition therefore never holds more
# than one block of one file, however large the file.
DEFAULT_BLOCK_BYTES = 1 << 26

# A table of lines, or a function that reads those of given paths.
Lines = DataFrame | Callable[[DataFrame], DataFrame]


def lines_of(lines: Lines, paths: DataFrame) -> DataFrame:
    """The lines of the files in ``paths`` (path); other files are not read."""
    return lines(paths) if callable(lines) else keep_keys(lines, paths, "path")


def number_records(
    lines: DataFrame,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
    path: str = "path",
    offset: str = "byte_offset",
) -> DataFrame:
    """Add ``record_index``: the number of rows of the same path with a
    smaller offset.  Exact under any partitioning and split size.

    One window over the whole file would put a large file into one task.
    Lines are instead ranked within blocks of ``block_bytes`` file bytes and
    shifted by the line count of the file's earlier blocks (see
    ``blocked_rank``), so no task holds more than one block of one file.
    """
    ranked = blocked_rank(lines, [path], offset, block_bytes, rank_name="_pos")
    return ranked.withColumn("record_index", F.col("_pos") - 1).drop("_pos")


def decoded_records(numbered: DataFrame) -> DataFrame:
    """Decode numbered lines as ISO-8859-1 text with their byte lengths."""
    return numbered.select(
        "path",
        "record_index",
        latin1(F.col("line")).alias("line"),
        F.octet_length("line").cast("int").alias("length"),
    )


def placed_records(lines: Lines, books: DataFrame) -> DataFrame:
    """Decoded records of ``books`` whose details all have one length.

    Such a record's index follows from its offset, so lines are neither
    shuffled nor sorted.  ``books`` has the profile's path, header_length and
    min_detail_length, as every accepted book does.
    """
    books = books.select("path", "header_length", "min_detail_length").distinct()
    before = F.col("byte_offset") - F.col("header_length") - 1
    index = F.when(F.col("byte_offset") == 0, 0).otherwise(
        F.floor(before / (F.col("min_detail_length") + 1)) + 1
    )
    placed = lines_of(lines, books).join(broadcast_if_small(books), "path")
    return decoded_records(placed.withColumn("record_index", index.cast("long")))


def listed_pairs(pairs: DataFrame, book_files: DataFrame) -> DataFrame:
    """Arrival pairs whose path is in the folder listing (exact match)."""
    return pairs.join(book_files.select("path").distinct(), "path", "left_semi")


def records_of_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Give each pair every record of its path; pairs sharing a path each get
    all of its records.

    ``pairs`` is the small side.  It is broadcast after a size check, so the
    join keeps the records' partitioning and no file is gathered into one
    task by a shuffle on its path.  A pair set too large to broadcast falls
    back to a shuffle join whose skewed partitions adaptive execution splits.
    """
    small = broadcast_if_small(pairs.select("arrival_id", "attempt", "path"))
    return records.join(small, "path")


def scan_records(pairs: DataFrame, book_files: DataFrame, book_lines: DataFrame,
                 block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Numbered ISO-8859-1 records of every listed pair's file.

    Columns: arrival_id, attempt, record_index, line (decoded), length (bytes).
    Nothing is trimmed, dropped or merged; blank lines are records and an
    empty file gives no rows.
    """
    listed = listed_pairs(pairs, book_files)
    lines = book_lines.join(listed.select("path").distinct(), "path", "left_semi")
    records = decoded_records(number_records(lines, block_bytes))
    return records_of_pairs(listed, records).select(
        "arrival_id", "attempt", "record_index", "line", "length"
    )
