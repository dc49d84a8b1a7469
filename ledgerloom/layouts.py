"""Record layouts of a book.

Offsets are 0-based and half-open; ``start`` is the first byte of a field and
``width`` its length.  A header needs at least ``HEADER_LENGTH`` bytes; detail
records are told apart by their exact length.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    width: int

    @property
    def end(self) -> int:
        return self.start + self.width


# Header record (record 0), in file order.
HEADER_FIELDS = (
    Field("record_type", 0, 4),
    Field("sender_id", 4, 4),
    Field("file_type", 8, 2),
    Field("created_ts", 10, 14),
    Field("layout_version", 24, 2),
    Field("filler_1", 26, 13),
    Field("created_short", 39, 13),
    Field("tx_count", 52, 14),
    Field("destination_id", 66, 35),
    Field("business_date", 101, 8),
)

# Detail fields shared by every version (V1 is exactly these, 161 bytes).
DETAIL_V1_FIELDS = (
    Field("record_type", 0, 2),
    Field("end_to_end", 2, 35),
    Field("creditor_account", 37, 23),
    Field("contract_ref", 60, 14),
    Field("currency", 74, 3),
    Field("amount", 77, 15),
    Field("branch_code", 92, 11),
    Field("debtor_name", 103, 35),
    Field("debtor_account", 138, 23),
)
# V2 appends the account type and sequence type (169 bytes).
DETAIL_V2_FIELDS = DETAIL_V1_FIELDS + (Field("acc_type_seq", 161, 8),)
# V3 appends the mandate reference (204 bytes).
DETAIL_V3_FIELDS = DETAIL_V2_FIELDS + (Field("mandate_ref", 169, 35),)

# The message id spans sender, file type, creation time and version.
MESSAGE_ID = Field("msg_id", 4, 22)

HEADER_LENGTH = 109
V1_LENGTH = 161
V2_LENGTH = 169
V3_LENGTH = 204
DETAIL_LENGTHS = (V1_LENGTH, V2_LENGTH, V3_LENGTH)


def header_field(name: str) -> Field:
    return next(f for f in HEADER_FIELDS if f.name == name)


def detail_field(name: str) -> Field:
    return next(f for f in DETAIL_V3_FIELDS if f.name == name)
