"""Embedding near-duplicates by an epsilon grid order join.

For unit vectors, a cosine of at least t means a distance of at most
sqrt(2 - 2t), the grid's cell width.  Vectors are projected on their leading
principal directions, which never lengthens a distance, and sorted by grid
cell.  The sorted sequence is cut into intervals, and two intervals are joined
only if their boxes in the projected space lie within the cell width.

Intervals are dealt over parts, and each two parts meet in one task, so a vector
is sent once for each part, not once for each interval near it.

Equal vectors are joined once and counted.  Vectors that are null, empty, zero
or hold null or non-finite components link with nothing, and neither do
vectors of different length.  Rows with a null id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.session import materialise, new_work_folder

MIN_COSINE = 0.95
DIRECTIONS = 6
# Vectors that the principal directions are fitted on, at most; they decide
# how well distant intervals are told apart, never which pairs are found.
FITTED_ROWS = 20_000
INTERVAL_ROWS = 2048
# Parts that the intervals are dealt over, unless one would hold more than
# PART_ROWS vectors: a task keeps one part in memory.
PARTS = 8
PART_ROWS = 1 << 18
# Single-precision cosines this near the limit are computed again in double.
MARGIN = 1e-4


def principal_directions(vectors: DataFrame, length: int) -> np.ndarray:
    """(length, DIRECTIONS) leading directions of a bounded sample."""
    sample = vectors.where(F.size("vector") == length).orderBy(F.xxhash64("vector")).limit(FITTED_ROWS)
    unit = _unit(_matrix(sample.select("vector").toArrow()["vector"]))
    spread = np.cov(unit, rowvar=False).reshape(length, length) if len(unit) > 1 else np.eye(length)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :DIRECTIONS]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.flatten() if isinstance(vectors, pa.Array) else vectors.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(rows: np.ndarray) -> bytes:
    with np.errstate(over="ignore", under="ignore"):
        single = rows.astype(np.float32)
    return (single if (single == rows).all() else rows).tobytes()


def grid_intervals(vectors: DataFrame, length: int, min_cosine: float) -> DataFrame:
    """Intervals of the vectors of one length in epsilon grid order, one row
    each: box corners, ids, numbers of copies, and vectors as bytes, in single
    precision if that loses nothing."""
    width = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9
    directions = principal_directions(vectors, length)

    @F.arrow_udf("array<int>")
    def cell(rows: pa.Array) -> pa.Array:
        cells = np.floor(_unit(_matrix(rows)) @ directions / width).astype(np.int32)
        return pa.array(list(cells), pa.list_(pa.int32()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows >= INTERVAL_ROWS:
                yield interval(held.slice(0, INTERVAL_ROWS))
                held = held.slice(INTERVAL_ROWS)
        if held is not None and held.num_rows:
            yield interval(held)

    def interval(table: pa.Table) -> pa.RecordBatch:
        rows = _matrix(table["vector"])
        placed = _unit(rows) @ directions
        ids, copies = (table[c].to_numpy().astype(np.int64).tobytes() for c in ("id", "copies"))
        columns = [[placed.min(axis=0)], [placed.max(axis=0)], [ids], [copies], [_packed(rows)]]
        kinds = [pa.list_(pa.float64())] * 2 + [pa.binary()] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["low", "high", "ids", "copies", "vectors"]
        )

    ordered = vectors.where(F.size("vector") == length).withColumn("cell", cell("vector"))
    parts = ordered.count() // (8 * INTERVAL_ROWS) + 1
    ordered = ordered.repartitionByRange(parts, "cell", "id").sortWithinPartitions("cell", "id")
    cuts = ordered.drop("cell").mapInArrow(
        cut, "low array<double>, high array<double>, ids binary, copies binary, vectors binary"
    )
    cuts = cuts.withColumn("interval", F.monotonically_increasing_id())
    return materialise(cuts, new_work_folder(vectors.sparkSession, "embeddings"))


class _Interval:
    """An interval as a task keeps it."""

    def __init__(self, row: dict, length: int):
        self.low, self.high = np.array(row["low"]), np.array(row["high"])
        self.ids, self.copies = (np.frombuffer(row[c], np.int64) for c in ("ids", "copies"))
        kind = np.float32 if len(row["vectors"]) == 4 * length * len(self.ids) else np.float64
        self.vectors = np.frombuffer(row["vectors"], kind).reshape(len(self.ids), -1)
        self.unit = _unit(self.vectors).astype(np.float32)

    def near(self, other: _Interval, width: float) -> bool:
        """Whether the boxes lie within ``width``."""
        gaps = np.maximum(np.maximum(self.low - other.high, other.low - self.high), 0)
        return bool(gaps @ gaps <= width**2)


def _joined(left: _Interval, right: _Interval, min_cosine: float) -> list[np.ndarray] | None:
    """(id, number of links, an id of the same component) for the vectors of
    two intervals that have links between them; None if there are none."""
    same = left is right
    cosines = left.unit @ right.unit.T
    if cosines.max() < min_cosine - MARGIN:
        return None
    linked = cosines >= min_cosine + MARGIN
    i, j = np.nonzero((cosines >= min_cosine - MARGIN) & ~linked)
    for at in range(0, len(i), INTERVAL_ROWS):
        some = slice(at, at + INTERVAL_ROWS)
        a, b = _unit(left.vectors[i[some]]), _unit(right.vectors[j[some]])
        linked[i[some], j[some]] = np.einsum("ij,ij->i", a, b) >= min_cosine
    if same:
        np.fill_diagonal(linked, False)
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(rows):
        return None
    linked = linked[np.ix_(rows, columns)]
    of_rows, of_columns = left.ids[rows], right.ids[columns]
    most, before = np.iinfo(np.int64).max, None
    while before is None or (before != of_rows).any():
        before = of_rows
        of_columns = np.minimum(of_columns, np.where(linked, of_rows[:, None], most).min(axis=0, initial=most))
        of_rows = np.minimum(of_rows, np.where(linked, of_columns, most).min(axis=1, initial=most))
    found = [left.ids[rows], linked @ right.copies[columns], of_rows]
    if same:
        return found
    back = [right.ids[columns], left.copies[rows] @ linked, of_columns]
    return [np.concatenate(x) for x in zip(found, back, strict=True)]


def dealt_intervals(intervals: DataFrame) -> DataFrame:
    """Each interval once for every two parts of which it is in one; ``first``
    and ``second`` are the parts that meet, ``part`` is its own."""
    number = intervals.count()
    parts = max(1, min(number, max(PARTS, -(-number * INTERVAL_ROWS // PART_ROWS))))
    dealt = intervals.withColumn("part", F.pmod(F.xxhash64("interval"), F.lit(parts)).cast("int"))
    dealt = dealt.withColumn("_with", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        F.least("part", "_with").alias("first"), F.greatest("part", "_with").alias("second"), "part", *intervals.columns
    )
    # More partitions than meetings, so that few of them fall together.
    dealt = dealt.repartition(2 * parts * (parts + 1), "first", "second")
    return dealt.sortWithinPartitions("first", "second", "part")


def join_intervals(intervals: DataFrame, length: int, min_cosine: float) -> DataFrame:
    """(id, links, other) of the linked vectors of each pair of near intervals.

    Where two parts meet, the intervals of the first are kept and joined with
    those of the second as they pass by."""
    width = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, kept = None, []
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                if meeting != (row["first"], row["second"]):
                    meeting, kept = (row["first"], row["second"]), []
                interval = _Interval(row, length)
                if row["part"] == row["first"]:
                    kept.append(interval)
                if row["part"] == row["second"]:
                    for other in kept:
                        found = _joined(other, interval, min_cosine) if other.near(interval, width) else None
                        if found is not None:
                            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["id", "links", "other"])

    return dealt_intervals(intervals).mapInArrow(join, "id long, links long, other long")


def near_duplicates(
    rows: DataFrame, min_cosine: float = MIN_COSINE, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(id, links, component) for every row: the number of other rows linked
    directly, and the smallest id reachable by links."""
    spark = rows.sparkSession
    vectors = rows.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    usable = (
        (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    vectors = vectors.withColumn("vector", F.when(usable, F.col("vector")))
    classes = vectors.where("vector is not null").groupBy("vector")
    classes = classes.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = materialise(classes, new_work_folder(spark, "embeddings"))
    found = spark.createDataFrame([], "id long, links long, other long")
    for (length,) in classes.select(F.size("vector")).distinct().collect():
        found = found.union(join_intervals(grid_intervals(classes, length, min_cosine), length, min_cosine))
    found = materialise(found, new_work_folder(spark, "embeddings"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = (
        classes.join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    return vectors.join(classes, "vector", "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near-duplicates and their group."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet")).select(
        F.col("id").alias("vec_id"),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
