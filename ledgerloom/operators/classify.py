"""Layout of each record, and cutting records into raw field values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.layouts import V1_LENGTH, V2_LENGTH, V3_LENGTH
from ledgerloom.session import broadcast_if_small


def layout_of(index, length):
    """'HEADER' for record 0 whatever its length; details by exact length."""
    return (
        F.when(index == 0, F.lit("HEADER"))
        .when(length == V1_LENGTH, F.lit("V1"))
        .when(length == V2_LENGTH, F.lit("V2"))
        .when(length == V3_LENGTH, F.lit("V3"))
        .otherwise(F.lit("UNKNOWN"))
    )


def classify_records(records: DataFrame) -> DataFrame:
    """``records`` has path, record_index and length; adds ``layout``."""
    return records.select(
        "path", "record_index", layout_of(F.col("record_index"), F.col("length")).alias("layout")
    )


def cut_fields(records: DataFrame, record_layouts: DataFrame) -> DataFrame:
    """One row per record and field of its layout, with the raw value.

    The layout table is tiny and fixed, so it is broadcast (after a size
    check) and the records are never shuffled.  Values are cut short at the
    end of the line and are '' when the line ends before the field.
    """
    layouts = broadcast_if_small(
        record_layouts.select("layout", "field", "start_pos", "width").distinct(), 100_000
    )
    classified = records.select(
        "path",
        "record_index",
        "line",
        layout_of(F.col("record_index"), F.col("length")).alias("layout"),
    )
    joined = classified.join(layouts, "layout")
    # Header characters after the header layout's end belong to no field.
    value = F.substring(F.col("line"), F.col("start_pos") + 1, F.col("width"))
    return joined.select(
        "path",
        "record_index",
        "layout",
        "field",
        F.when(F.col("start_pos") < F.length("line"), value).otherwise(F.lit("")).alias("value"),
    )

