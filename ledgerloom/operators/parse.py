"""Cutting typed header and entry rows out of decoded records.

Each function is one projection over a DataFrame of records, so Spark fuses
it with the scan and the filters into a single code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.hashing import content_hash
from ledgerloom.functions.names import client_token
from ledgerloom.functions.numbers import parse_int32, scale_amount
from ledgerloom.functions.text import cut, java_strip, trailing_spaces_removed
from ledgerloom.layouts import (
    DETAIL_LENGTHS,
    HEADER_LENGTH,
    MESSAGE_ID,
    V2_LENGTH,
    V3_LENGTH,
    detail_field,
    header_field,
)

def _line() -> Column:
    return F.col("line")


def _length() -> Column:
    return F.col("length")


def _index() -> Column:
    return F.col("record_index")


# Detail text fields that are stored stripped ('' when blank, never NULL).
STRIPPED_DETAIL_FIELDS = (
    "creditor_account",
    "contract_ref",
    "branch_code",
    "debtor_name",
    "debtor_account",
)


def detail_records(records: DataFrame) -> DataFrame:
    """Records from index 1 onward whose length matches a detail layout."""
    return records.where((_index() >= 1) & _length().isin(*DETAIL_LENGTHS))


def stripped(name: str, line: Column | None = None) -> Column:
    return java_strip(cut(_line() if line is None else line, detail_field(name)))


def e2e_raw(line: Column | None = None) -> Column:
    return cut(_line() if line is None else line, detail_field("end_to_end"))


def amount_raw(line: Column | None = None) -> Column:
    return cut(_line() if line is None else line, detail_field("amount"))


def acc_type_seq(line: Column | None = None, length: Column | None = None) -> Column:
    """Account and sequence type from V2 on, unstripped; NULL for V1."""
    line = _line() if line is None else line
    length = _length() if length is None else length
    return F.when(length >= V2_LENGTH, cut(line, detail_field("acc_type_seq")))


def mandate_ref(line: Column | None = None, length: Column | None = None) -> Column:
    """Stripped mandate of a V3 detail; NULL when blank or not V3."""
    line = _line() if line is None else line
    length = _length() if length is None else length
    return F.when(
        length == V3_LENGTH, F.nullif(java_strip(cut(line, detail_field("mandate_ref"))), F.lit(""))
    )


def detail_hash(line: Column | None = None) -> Column:
    line = _line() if line is None else line
    return content_hash(
        stripped("creditor_account", line),
        stripped("debtor_account", line),
        stripped("branch_code", line),
        amount_raw(line),
        cut(line, detail_field("currency")),
        stripped("contract_ref", line),
    )


def entry_columns(amount_scale: int = 2) -> list[Column]:
    """The 15 typed entry columns of a detail record, sequence first."""
    raw = e2e_raw()
    return [
        _index().cast("int").alias("sequence"),
        cut(_line(), detail_field("record_type")).alias("record_type"),
        raw.alias("e2e_raw"),
        trailing_spaces_removed(raw).alias("e2e"),
        stripped("creditor_account").alias("creditor_account"),
        stripped("contract_ref").alias("contract_ref"),
        cut(_line(), detail_field("currency")).alias("currency"),
        amount_raw().alias("amount_raw"),
        scale_amount(amount_raw(), amount_scale).alias("amount"),
        stripped("branch_code").alias("branch_code"),
        stripped("debtor_name").alias("debtor_name"),
        stripped("debtor_account").alias("debtor_account"),
        acc_type_seq().alias("acc_type_seq"),
        mandate_ref().alias("mandate_ref"),
        detail_hash().alias("content_hash"),
    ]


def parse_entries(pair_records: DataFrame, amount_scale: int = 2) -> DataFrame:
    """Typed, fingerprinted entries of every detail record of every pair.

    ``pair_records`` has arrival_id, attempt, record_index, line, length.
    Details of unknown length are not entries; repeated payments are kept.
    """
    return detail_records(pair_records).select(
        "attempt", "arrival_id", *entry_columns(amount_scale)
    )


def strip_fields(details: DataFrame) -> DataFrame:
    return detail_records(details).select(
        "path", "record_index", *[stripped(n).alias(n) for n in STRIPPED_DETAIL_FIELDS]
    )


def canonical_refs(details: DataFrame) -> DataFrame:
    raw = e2e_raw()
    return detail_records(details).select(
        "path", "record_index", raw.alias("e2e_raw"), trailing_spaces_removed(raw).alias("e2e")
    )


def scale_amounts(details: DataFrame, amount_scale: int = 2) -> DataFrame:
    return detail_records(details).select(
        "path",
        "record_index",
        amount_raw().alias("amount_raw"),
        scale_amount(amount_raw(), amount_scale).alias("amount"),
    )


def hash_content(details: DataFrame) -> DataFrame:
    return detail_records(details).select(
        "path", "record_index", detail_hash().alias("content_hash")
    )


def align_versions(details: DataFrame) -> DataFrame:
    return detail_records(details).select(
        "path",
        "record_index",
        acc_type_seq().alias("acc_type_seq"),
        mandate_ref().alias("mandate_ref"),
    )


def header_text_columns(header: Column) -> dict[str, Column]:
    """Raw header values of the first 109 characters, before typing."""
    return {
        "version_text": java_strip(cut(header, header_field("layout_version"))),
        "count_text": java_strip(cut(header, header_field("tx_count"))),
        "destination": java_strip(cut(header, header_field("destination_id"))),
    }


def parse_counts(headers: DataFrame) -> DataFrame:
    """Declared count and layout version of every header of 109+ bytes.

    ``headers`` has path, line and length of record 0.
    """
    t = header_text_columns(_line())
    return headers.where(_length() >= HEADER_LENGTH).select(
        "path",
        parse_int32(t["count_text"]).alias("tx_count"),
        parse_int32(t["version_text"]).alias("layout_version"),
    )


def header_columns(header: Column, original_name: Column) -> list[Column]:
    """The typed header columns from the first 109 characters and the name."""
    t = header_text_columns(header)
    msg_raw = cut(header, MESSAGE_ID)
    return [
        msg_raw.alias("msg_id_raw"),
        trailing_spaces_removed(msg_raw).alias("msg_id"),
        cut(header, header_field("created_ts")).alias("created_ts"),
        parse_int32(t["count_text"]).alias("tx_count"),
        t["destination"].alias("initg_pty"),
        cut(header, header_field("business_date")).alias("business_date"),
        client_token(original_name).alias("client_token"),
        parse_int32(t["version_text"]).alias("layout_version"),
    ]


def parse_headers(pair_facts: DataFrame) -> DataFrame:
    """Typed header rows of every pair whose record 0 has 109+ characters.

    ``pair_facts`` is the per-pair profile (see ``profile.pair_facts``).
    """
    return pair_facts.where(F.col("header_length") >= HEADER_LENGTH).select(
        "arrival_id",
        "attempt",
        *header_columns(F.col("header_text"), F.col("original_name")),
    )


def parse_filenames(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "arrival_id",
        "attempt",
        "original_name",
        client_token(F.col("original_name")).alias("client_token"),
    )
