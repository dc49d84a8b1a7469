"""Keyed merges of new rows into stored rows, with bookkeeping stamps.

Parquet has no MERGE, so an upsert puts the touched part of the stored table and
the new rows together by key, in one shuffle: for a key in the new rows every
content column comes from them (even a NULL), and an existing row keeps its
id, version and both timestamps.  New keys get version 0, the run time and
an id derived from the key, so a retried task or a repeated run writes the
same id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.hashing import row_sums, stable_uuid
from ledgerloom.schemas import (
    ENTRY_CONTENT_COLUMNS,
    HEADER_CONTENT_COLUMNS,
    TX_ENTRY,
    TX_HEADER,
)

# Entries of an arrival that are written by one task.
ROWS_PER_FILE_BLOCK = 250_000


def file_block() -> Column:
    """The part of a large arrival that an entry is written with."""
    return F.floor(F.col("sequence") / ROWS_PER_FILE_BLOCK)


def merge(
    stored: DataFrame,
    new: DataFrame,
    keys: list[str],
    content: tuple[str, ...],
    columns: list[str],
    now: datetime,
    id_namespace: str,
    block: Column | None = None,
) -> DataFrame:
    """New rows put over the stored ones with their keys; see the module.

    Of stored copies with one key, that with the smallest id counts.  With
    ``block``, an expression over the keys, rows are dealt by the first key and
    their block, and come out sorted by the keys."""
    kept = F.struct("id", "version", "created_at", "updated_at").alias("_kept")
    old = stored.select(*keys, *content, kept, F.lit(False).alias("_new"))
    nothing = F.lit(None).cast(old.schema["_kept"].dataType).alias("_kept")
    rows = old.unionByName(new.select(*keys, *content, nothing, F.lit(True).alias("_new")))
    if block is not None:
        rows = rows.withColumn("_block", block).repartition(keys[0], "_block")
        keyed = Window.partitionBy(keys[0], "_block", *keys[1:])
    else:
        keyed = Window.partitionBy(*keys)
    keyed = keyed.orderBy("_new", F.col("_kept.id").asc_nulls_last())
    whole = keyed.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.select(
        *keys, *content, "_new",
        F.row_number().over(keyed).alias("_n"),
        F.first("_kept").over(whole).alias("_kept"),
        F.last("_new").over(whole).alias("_renewed"),
    ).where("_new or (_n = 1 and not _renewed)")
    stamp, is_new = F.lit(now).cast("timestamp"), F.col("_kept").isNull()
    fresh = {
        "id": stable_uuid(id_namespace, *[F.col(k) for k in keys]),
        "version": F.lit(0).cast("long"),
        "created_at": stamp,
        "updated_at": stamp,
    }
    return rows.select(*[
        F.when(is_new, fresh[c]).otherwise(F.col(f"_kept.{c}")).alias(c) if c in fresh else F.col(c) for c in columns
    ])


def unchanged_arrivals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Arrivals (arrival_id) whose stored entries are those of ``new``, column by
    column: a merge would give the stored rows again."""
    columns = ["arrival_id", "sequence", *ENTRY_CONTENT_COLUMNS]
    types = {f.name: f.dataType for f in TX_ENTRY.fields}
    mine, theirs = (
        row_sums(rows.select(*[F.col(c).cast(types[c]).alias(c) for c in columns]), "arrival_id") for rows in (stored, new)
    )
    return mine.join(theirs, ["arrival_id", "_sums"]).select("arrival_id")


def stamp_new(new: DataFrame, keys: list[str], columns: list[str], now: datetime,
              id_namespace: str) -> DataFrame:
    """Bookkeeping for rows whose keys are not stored yet: no join needed."""
    stamp = F.lit(now).cast("timestamp")
    extra = {
        "id": stable_uuid(id_namespace, *[F.col(k) for k in keys]),
        "version": F.lit(0).cast("long"),
        "created_at": stamp,
        "updated_at": stamp,
    }
    return new.select(*[extra[c].alias(c) if c in extra else F.col(c) for c in columns])


def new_entries_stamped(new: DataFrame, now: datetime) -> DataFrame:
    """Entries of arrivals without stored entries, ready to store."""
    cols = [f.name for f in TX_ENTRY.fields]
    rows = stamp_new(new, ["arrival_id", "sequence"], cols, now, "tx_entry")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in TX_ENTRY.fields])


def new_headers_stamped(new: DataFrame, now: datetime) -> DataFrame:
    """Headers of arrivals without a stored header, ready to store."""
    cols = [f.name for f in TX_HEADER.fields]
    rows = stamp_new(new, ["arrival_id"], cols, now, "tx_header")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in TX_HEADER.fields])


def merge_entries(stored: DataFrame, new: DataFrame, now: datetime) -> DataFrame:
    """Upsert of entries on (arrival_id, sequence), laid out for writing; nothing
    is deleted."""
    cols = [f.name for f in TX_ENTRY.fields]
    keys = ["arrival_id", "sequence"]
    merged = merge(stored, new, keys, ENTRY_CONTENT_COLUMNS, cols, now, "tx_entry", file_block())
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in TX_ENTRY.fields])


def merge_headers(stored: DataFrame, new: DataFrame, now: datetime) -> DataFrame:
    """Upsert of headers on arrival_id."""
    cols = [f.name for f in TX_HEADER.fields]
    merged = merge(stored, new, ["arrival_id"], HEADER_CONTENT_COLUMNS, cols, now, "tx_header")
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in TX_HEADER.fields])


def stamp_rows(merged: DataFrame) -> DataFrame:
    """Bookkeeping columns of a merged entry table."""
    return merged.select("arrival_id", "sequence", "id", "version", "created_at", "updated_at")
