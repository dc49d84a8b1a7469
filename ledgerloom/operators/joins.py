"""Joins between books, verdicts and stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.checks import ACCEPTED
from ledgerloom.schemas import ENTRY_CONTENT_COLUMNS
from ledgerloom.session import broadcast_if_small


def keep_accepted(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of accepted pairs only; a rejected or failed pair keeps nothing.

    The accepted pairs are the small side: broadcast after a size check,
    so the rows keep their partitioning.
    """
    accepted = verdicts.where(F.col("verdict") == ACCEPTED).select("arrival_id", "attempt")
    return rows.join(broadcast_if_small(accepted), ["arrival_id", "attempt"], "left_semi")


def diff_fields(new_entries: DataFrame, stored_entries: DataFrame) -> DataFrame:
    """Field-by-field comparison of a re-delivered book with its stored rows.

    One row per (arrival_id, sequence) on both sides and per content field,
    with both values as text and a NULL-safe equality.  The join is on the
    full key, so a large book spreads over many tasks.
    """
    stored = stored_entries.select("id", "arrival_id", "sequence", *ENTRY_CONTENT_COLUMNS).dropDuplicates(["id"]).drop("id")
    new = new_entries.select("arrival_id", "sequence", *ENTRY_CONTENT_COLUMNS)
    s = stored.select("arrival_id", "sequence", *[F.col(c).alias(f"s_{c}") for c in ENTRY_CONTENT_COLUMNS])
    n = new.select("arrival_id", "sequence", *[F.col(c).alias(f"n_{c}") for c in ENTRY_CONTENT_COLUMNS])
    j = s.join(n, ["arrival_id", "sequence"])
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("field"),
                    _text(f"s_{c}", c).alias("stored_value"),
                    _text(f"n_{c}", c).alias("new_value"),
                    F.col(f"s_{c}").eqNullSafe(F.col(f"n_{c}")).alias("same"),
                )
                for c in ENTRY_CONTENT_COLUMNS
            ]
        )
    )
    return j.select("arrival_id", "sequence", cells.alias("_c")).select(
        "arrival_id", "sequence", "_c.field", "_c.stored_value", "_c.new_value", "_c.same"
    )


def _text(column: str, field: str):
    if field == "amount":
        # Two decimals, no grouping separators; NULL stays NULL.
        return F.col(column).cast("decimal(38,2)").cast("string")
    return F.col(column).cast("string")
