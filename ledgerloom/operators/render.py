"""Rendering stored payments as fixed-width records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.layouts import DETAIL_V1_FIELDS, DETAIL_V3_FIELDS

# Fields whose text is stored under another name.
STORED_AS = {"end_to_end": "e2e_raw", "amount": "amount_raw"}


def fitted(text: Column, width: int) -> Column:
    """Text padded with spaces or cut to ``width``; NULL is blank."""
    return F.rpad(F.coalesce(text, F.lit("")), width, " ")


def latin1_bytes(text: Column) -> Column:
    """ISO-8859-1 bytes; characters that it lacks become '?'."""
    return F.encode(F.regexp_replace(text, r"[^\x00-\xFF]", "?"), "ISO-8859-1")


def header_line() -> Column:
    return F.concat(
        F.lit("0002"),
        fitted(F.col("msg_id_raw"), 22),
        F.lit(" " * 13),
        fitted(F.col("created_ts"), 12),
        F.lit(" "),
        F.lpad(F.col("tx_count").cast("string"), 14, "0"),
        fitted(F.col("initg_pty"), 35),
        fitted(F.col("business_date"), 8),
    )


def detail_line() -> Column:
    """A detail with the fields of its book's ``_layout`` (1, 2 or 3)."""
    value = {f.name: fitted(F.col(STORED_AS.get(f.name, f.name)), f.width) for f in DETAIL_V3_FIELDS}
    return F.concat(
        *[value[f.name] for f in DETAIL_V1_FIELDS],
        F.when(F.col("_layout") >= 2, value["acc_type_seq"]).otherwise(F.lit("")),
        F.when(F.col("_layout") == 3, value["mandate_ref"]).otherwise(F.lit("")),
    )


def render_books(headers: DataFrame, entries: DataFrame) -> DataFrame:
    """(arrival_id, record_index, line) of every book that is stored whole.

    ``headers`` has one row per arrival and ``entries`` one per (arrival_id,
    sequence).  A book is whole if sequences 1 to its header's count are all
    there; later ones remain from a longer earlier delivery and are left out.
    All details take the shortest layout that holds what any of them has.
    """
    declared = headers.where("tx_count >= 0").select("arrival_id", "tx_count")
    written = entries.join(declared, "arrival_id").where("sequence between 1 and tx_count")
    layout = F.when(F.count("mandate_ref") > 0, 3).when(F.count("acc_type_seq") > 0, 2).otherwise(1)
    found = written.groupBy("arrival_id").agg(F.count("*").alias("_n"), layout.alias("_layout"))
    books = declared.join(found, "arrival_id", "left").where(F.coalesce("_n", F.lit(0)) == F.col("tx_count"))
    tops = headers.join(books.select("arrival_id"), "arrival_id", "left_semi").select(
        "arrival_id", F.lit(0).cast("long").alias("record_index"), latin1_bytes(header_line()).alias("line")
    )
    details = written.join(books.select("arrival_id", "_layout"), "arrival_id").select(
        "arrival_id", F.col("sequence").cast("long").alias("record_index"), latin1_bytes(detail_line()).alias("line")
    )
    return tops.unionByName(details)
