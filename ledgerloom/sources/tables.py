"""Loading the named input tables of a folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; declared schemas are used when known."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    return spark.read.parquet(path) if schema is None else read_declared(spark, path, schema)


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table that must have the declared columns with their types.  A
    missing column or another type is an error; it would read as NULL."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wrong = [f.name for f in schema.fields if stored.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path}: columns missing or of another type: {wrong}")
    return spark.read.schema(schema).parquet(path)


@dataclass
class BookTables:
    """The inputs of an ingest: registry, folder listing, content and state."""

    arrivals: DataFrame
    book_files: DataFrame
    book_lines: DataFrame
    run_outcomes: DataFrame
    spine_headers: DataFrame
    spine_entries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "BookTables":
        return cls(
            arrivals=read_table(spark, folder, "arrivals"),
            book_files=read_table(spark, folder, "book_files"),
            book_lines=read_table(spark, folder, "book_lines"),
            run_outcomes=read_table(spark, folder, "run_outcomes"),
            spine_headers=read_table(spark, folder, "spine_headers"),
            spine_entries=read_table(spark, folder, "spine_entries"),
        )
