"""Declared schemas of every table the library reads or writes.

Reads always pass one of these, so a missing column or a type change is an
error instead of a silently inferred NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


ARRIVALS = _s(
    ("arrival_id", StringType(), True),
    ("attempt", IntegerType(), True),
    ("path", StringType(), True),
    ("original_name", StringType(), True),
    ("received_at", TimestampType(), True),
    ("registered_at", TimestampType(), True),
)

BOOK_FILES = _s(
    ("path", StringType(), True),
    ("size_bytes", LongType(), True),
    ("modified_at", TimestampType(), True),
)

BOOK_LINES = _s(
    ("path", StringType(), True),
    ("byte_offset", LongType(), True),
    ("line", BinaryType(), True),
)

RECORD_LAYOUTS = _s(
    ("layout", StringType(), True),
    ("field", StringType(), True),
    ("start_pos", IntegerType(), True),
    ("width", IntegerType(), True),
)

BOOKKEEPING = (
    ("version", LongType(), True),
    ("created_at", TimestampType(), True),
    ("updated_at", TimestampType(), True),
)

HEADER_CONTENT_COLUMNS = (
    "msg_id_raw",
    "msg_id",
    "created_ts",
    "tx_count",
    "initg_pty",
    "business_date",
    "client_token",
    "layout_version",
)

TX_HEADER = _s(
    ("id", StringType(), True),
    ("arrival_id", StringType(), True),
    ("msg_id_raw", StringType(), True),
    ("msg_id", StringType(), True),
    ("created_ts", StringType(), True),
    ("tx_count", IntegerType(), True),
    ("initg_pty", StringType(), True),
    ("business_date", StringType(), True),
    ("client_token", StringType(), True),
    ("layout_version", IntegerType(), True),
    *BOOKKEEPING,
)

ENTRY_CONTENT_COLUMNS = (
    "record_type",
    "e2e_raw",
    "e2e",
    "creditor_account",
    "contract_ref",
    "currency",
    "amount_raw",
    "amount",
    "branch_code",
    "debtor_name",
    "debtor_account",
    "acc_type_seq",
    "mandate_ref",
    "content_hash",
)

TX_ENTRY = _s(
    ("id", StringType(), True),
    ("arrival_id", StringType(), True),
    ("sequence", IntegerType(), True),
    ("record_type", StringType(), True),
    ("e2e_raw", StringType(), True),
    ("e2e", StringType(), True),
    ("creditor_account", StringType(), True),
    ("contract_ref", StringType(), True),
    ("currency", StringType(), True),
    ("amount_raw", StringType(), True),
    ("amount", DecimalType(18, 2), True),
    ("branch_code", StringType(), True),
    ("debtor_name", StringType(), True),
    ("debtor_account", StringType(), True),
    ("acc_type_seq", StringType(), True),
    ("mandate_ref", StringType(), True),
    ("content_hash", StringType(), True),
    *BOOKKEEPING,
)

RUN_OUTCOMES = _s(
    ("arrival_id", StringType(), True),
    ("attempt", IntegerType(), True),
    ("verdict", StringType(), True),
    ("reason", StringType(), True),
    ("run_id", LongType(), True),
    ("decided_at", TimestampType(), True),
)

VERDICTS = _s(
    ("arrival_id", StringType(), True),
    ("attempt", IntegerType(), True),
    ("verdict", StringType(), True),
    ("reason", StringType(), True),
)

# Columns of parsed entries, in the order the entry parser emits them.
PARSED_ENTRY_COLUMNS = ("attempt", "arrival_id", "sequence") + ENTRY_CONTENT_COLUMNS
PARSED_HEADER_COLUMNS = ("arrival_id", "attempt") + HEADER_CONTENT_COLUMNS

TABLE_SCHEMAS = {
    "arrivals": ARRIVALS,
    "book_files": BOOK_FILES,
    "book_lines": BOOK_LINES,
    "record_layouts": RECORD_LAYOUTS,
    "spine_headers": TX_HEADER,
    "spine_entries": TX_ENTRY,
    "run_outcomes": RUN_OUTCOMES,
}
