"""Everything that is wrong with a refused book, and where it stands.

A verdict names the first failing check only.  The sender of a refused book
wants all faults at once, each with its record and byte offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import is_amount_text
from ledgerloom.functions.text import latin1
from ledgerloom.layouts import DETAIL_LENGTHS, V1_LENGTH
from ledgerloom.operators import checks
from ledgerloom.operators.parse import amount_raw
from ledgerloom.session import broadcast_if_small
from ledgerloom.sources.records import DEFAULT_BLOCK_BYTES, Lines, lines_of, number_records, records_of_pairs

COLUMNS = ("arrival_id", "attempt", "record_index", "byte_offset", "reason")


def _found(*faults: tuple[Column, Column]) -> Column:
    """One row for each (flag, reason) whose flag is set."""
    return F.explode(F.array_compact(F.array(*[F.when(flag, reason) for flag, reason in faults])))


def file_faults(refused: DataFrame) -> DataFrame:
    """Faults of whole files, which stand at no record."""
    reason = _found(
        (checks.missing_file(), F.lit(checks.REASON_MISSING)),
        (checks.empty_file(), F.lit(checks.REASON_EMPTY)),
        (checks.size_differs(), F.lit(checks.REASON_FRAMING)),
        (checks.token_too_long(), F.lit(checks.REASON_TOKEN_TOO_LONG)),
    )
    nowhere = F.lit(None).cast("long")
    return refused.select(
        "arrival_id", "attempt", nowhere.alias("record_index"), nowhere.alias("byte_offset"), reason.alias("reason")
    )


def header_faults(refused: DataFrame, v1_enabled: bool = False) -> DataFrame:
    """Faults of record 0."""
    reason = _found(
        (checks.short_header(), F.lit(checks.REASON_SHORT_HEADER)),
        (checks.bad_version(), F.lit(checks.REASON_BAD_VERSION)),
        (checks.v1_header(v1_enabled), F.lit(checks.REASON_V1_DISABLED)),
        (checks.bad_count(), F.lit(checks.REASON_BAD_COUNT)),
        (checks.count_differs(), checks.count_reason()),
        (checks.filename_differs(), checks.filename_reason()),
    )
    first = F.lit(0).cast("long")
    return refused.select(
        "arrival_id", "attempt", first.alias("record_index"), first.alias("byte_offset"), reason.alias("reason")
    )


def detail_faults(
    refused: DataFrame, book_lines: Lines, v1_enabled: bool = False, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """Faults of single details: every one of unknown length, with a bad amount or
    of another length than the file's first known one, and the first V1 detail.

    Only files whose profile shows such a fault are read.  Lines are cut down to
    their length and one flag before they are shuffled to be numbered.
    """
    mixed = F.col("min_detail_length") != F.col("max_detail_length")
    faulty = refused.where(checks.unknown_length() | mixed | checks.v1_details(v1_enabled) | checks.bad_amount())
    length, known = F.col("length"), F.col("length").isin(*DETAIL_LENGTHS)
    lines = lines_of(book_lines, faulty).select(
        "path", "byte_offset", F.octet_length("line").alias("length"), latin1(F.col("line")).alias("line")
    )
    lines = lines.withColumn("_bad_amount", known & ~is_amount_text(amount_raw())).drop("line")
    detail = F.col("byte_offset") > 0
    firsts = lines.where(detail & known).groupBy("path").agg(
        F.min_by("length", "byte_offset").alias("_first_length"),
        F.min(F.when(length == V1_LENGTH, F.col("byte_offset"))).alias("_first_v1"),
    )
    # One short row a file, so that a large file stays spread over its tasks.
    placed = number_records(lines, block_bytes).where(detail).join(broadcast_if_small(firsts), "path", "left")
    reason = _found(
        (~known, F.format_string(checks.UNKNOWN_LENGTH, length)),
        (F.col("_bad_amount"), F.lit(checks.REASON_BAD_AMOUNT)),
        (known & (length != F.col("_first_length")), F.lit(checks.REASON_FRAMING)),
        ((F.col("byte_offset") == F.col("_first_v1")) & F.lit(not v1_enabled), F.lit(checks.REASON_V1_DETAILS)),
    )
    found = placed.select("path", "record_index", "byte_offset", reason.alias("reason"))
    return records_of_pairs(faulty, found).select(*COLUMNS)


def book_faults(
    judged: DataFrame, book_lines: Lines, v1_enabled: bool = False, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """Every fault of every pair that was not accepted.

    ``judged``, a written table, has the pairs' facts and verdicts.  The reason of
    a pair's verdict is always among its faults.
    """
    refused = judged.where(F.col("verdict") != checks.ACCEPTED)
    top = file_faults(refused).unionByName(header_faults(refused, v1_enabled))
    return top.unionByName(detail_faults(refused, book_lines, v1_enabled, block_bytes))
