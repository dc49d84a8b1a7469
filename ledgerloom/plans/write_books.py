"""Giving stored payments out again as book files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.render import render_books
from ledgerloom.operators.repair import repair_entries
from ledgerloom.operators.statements import latest_headers
from ledgerloom.session import materialise
from ledgerloom.sinks.book_files import named_root, write_files


def file_of(root: str, arrival_id):
    """Where an arrival's book is written; any id gives a name that listings show."""
    return F.concat(F.lit(f"{root}/book-"), F.url_encode(arrival_id), F.lit(".dat"))


def arrival_of(path):
    """The arrival whose book ``file_of`` put at ``path``."""
    return F.url_decode(F.regexp_extract(path, r"/book-([^/]*)\.dat$", 1))


def write_books(headers: DataFrame, entries: DataFrame, work: str, amount_scale: int = 2) -> str:
    """Write a book file for every stored arrival that is whole, and return their
    folder: ``files`` under ``work``.

    The stored rows are repaired first, so a key stored twice gives one record.
    """
    work = work.rstrip("/")
    rows = materialise(render_books(latest_headers(headers), repair_entries(entries, amount_scale)), f"{work}/records")
    root = named_root(headers.sparkSession, f"{work}/files")
    lines = rows.select(file_of(root, F.col("arrival_id")).alias("path"), F.col("record_index").alias("byte_offset"), "line")
    write_files(root, lines.where("byte_offset = 0").select("path", F.lit("\n").alias("ending")), lines)
    return root
