"""Reading stored headers and entries of a set of arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import TX_ENTRY, TX_HEADER
from ledgerloom.session import keep_keys
from ledgerloom.sources.tables import read_declared


def read_spine_entries(spark: SparkSession, path: str, arrival_ids: DataFrame) -> DataFrame:
    """Stored entry rows of the given arrivals, exact copies kept.  A missing
    column or a changed type fails the read instead of giving NULLs."""
    return keep_keys(read_declared(spark, path, TX_ENTRY), arrival_ids, "arrival_id")


def read_spine_headers(spark: SparkSession, path: str, arrival_ids: DataFrame) -> DataFrame:
    """Stored header rows of the given arrivals, read in the same way."""
    return keep_keys(read_declared(spark, path, TX_HEADER), arrival_ids, "arrival_id")
