"""Mending the stored entry table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.hashing import content_hash
from ledgerloom.functions.numbers import is_amount_text, scale_amount
from ledgerloom.schemas import TX_ENTRY

HASHED_FIELDS = ("creditor_account", "debtor_account", "branch_code", "amount_raw", "currency", "contract_ref")


def repair_entries(entries: DataFrame, amount_scale: int = 2) -> DataFrame:
    """One row per (arrival_id, sequence), with amounts that follow from their raw
    digits and a fingerprint on every row.

    Of several rows under one key the one updated last stays, then the one with
    the largest id.  An amount without fifteen raw digits, a stored fingerprint
    and all other columns keep their values.  Repairing again changes nothing.
    """
    names = TX_ENTRY.fieldNames()
    first = ["updated_at", "id"]
    rest = [c for c in names if c not in ("arrival_id", "sequence", *first)]
    one = entries.groupBy("arrival_id", "sequence").agg(F.max(F.struct(*first, *rest)).alias("_row"))
    one = one.select("arrival_id", "sequence", "_row.*")
    amount = F.when(is_amount_text(F.col("amount_raw")), scale_amount(F.col("amount_raw"), amount_scale))
    fingerprint = content_hash(*[F.coalesce(c, F.lit("")) for c in HASHED_FIELDS])
    return one.withColumns({
        "amount": F.coalesce(amount, "amount"),
        "content_hash": F.coalesce("content_hash", fingerprint),
    }).select(*names)
