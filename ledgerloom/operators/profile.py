"""Per-file facts that the structural checks need, in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.names import client_token
from ledgerloom.functions.numbers import is_amount_text
from ledgerloom.functions.text import cut, latin1
from ledgerloom.layouts import DETAIL_LENGTHS, HEADER_LENGTH, V1_LENGTH, detail_field

PROFILE_COLUMNS = (
    "path",
    "record_count",
    "header_length",
    "detail_count",
    "first_detail_length",
    "min_detail_length",
    "max_detail_length",
    "line_bytes",
    "size_bytes",
)


def file_facts(lines: DataFrame) -> DataFrame:
    """Aggregate lines (path, byte_offset, line) into one row per path.

    A header is the line at offset 0, so no record needs a number here.  The
    aggregation keeps numbers only: it hashes instead of sorting, and a few
    values per file and task cross the network.  Header texts, one per file,
    are read by a filter that reaches the scan.
    """
    offset = F.col("byte_offset")
    length = F.octet_length("line")
    detail = offset > 0
    known = length.isin(*DETAIL_LENGTHS)
    amount = cut(latin1(F.col("line")), detail_field("amount"))
    numbers = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.max(F.when(offset == 0, length)).alias("header_length"),
        F.min_by(length, F.when(detail, offset)).alias("first_detail_length"),
        F.min(F.when(detail, length)).alias("min_detail_length"),
        F.max(F.when(detail, length)).alias("max_detail_length"),
        F.sum((length + 1).cast("long")).alias("line_bytes"),
        F.min_by(length, F.when(detail & ~known, offset)).alias("first_unknown_length"),
        F.max(detail & (length == V1_LENGTH)).alias("has_v1_detail"),
        F.count_if(detail & known & ~is_amount_text(amount)).alias("bad_amounts"),
    )
    headers = lines.where(offset == 0).groupBy("path").agg(
        F.max(F.substring(latin1(F.col("line")), 1, HEADER_LENGTH)).alias("header_text")
    )
    return numbers.join(headers, "path", "left")


def profile_files(book_files: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per listed file, empty files included; unlisted paths ignored."""
    listed = book_files.select("path", "size_bytes")
    return (
        listed.join(facts, "path", "left")
        .withColumn("record_count", F.coalesce("record_count", F.lit(0)).cast("long"))
        .withColumn("detail_count", F.greatest(F.col("record_count") - 1, F.lit(0)).cast("long"))
        .withColumn("line_bytes", F.coalesce("line_bytes", F.lit(0)).cast("long"))
        .withColumn("has_v1_detail", F.coalesce("has_v1_detail", F.lit(False)))
        .withColumn("bad_amounts", F.coalesce("bad_amounts", F.lit(0)).cast("long"))
    )


def pair_facts(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """Each arrival pair with its file's profile and its parsed name.

    Pairs whose path is not listed keep NULL profile columns and
    ``listed = false``.
    """
    return (
        pairs.join(profile.withColumn("listed", F.lit(True)), "path", "left")
        .withColumn("listed", F.coalesce("listed", F.lit(False)))
        .withColumn("client_token", client_token(F.col("original_name")))
        .withColumn("has_full_header", F.coalesce(F.col("header_length") >= HEADER_LENGTH, F.lit(False)))
    )
