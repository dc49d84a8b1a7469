"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Largest number of rows a side may have to be broadcast to every executor.
# Sides are measured before the decision; larger ones use a shuffle join and
# rely on adaptive execution to split skewed partitions.
BROADCAST_ROW_LIMIT = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the context).  When neither is set, a local session (as in tests) gets a
    fresh temporary folder; any other session must name a shared folder,
    since executors on other machines could not read a local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="ledgerloom-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for one run, under the shared checkpoint folder."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/ledgerloom/{purpose}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and ``path`` in its own form."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = file_system(spark, path)
    return files.exists(place)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, hidden ones left out; none
    if it doesn't exist."""
    files, place = file_system(spark, folder)
    names = [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []
    return [n for n in names if not n.startswith(".")]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """A table without rows.

    Spark knows that it is empty and drops the joins and unions it takes part in.
    A table made from an empty list is scanned by Python workers instead.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]).limit(0)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``limit`` rows.

    Counting runs ``df``, so pass a materialised (written or cached) frame.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


# Longest list of key values that is brought together in one place.
SHORT_LIST_LIMIT = 10_000
# Up to this many key values become a list in a filter.  Each takes about a
# millisecond to plan, so longer lists would take longer than the join they spare.
PUSHED_VALUE_LIMIT = 1_000


def short_list(keys: DataFrame, column: str, limit: int = SHORT_LIST_LIMIT) -> list | None:
    """The distinct values of a column, or None if there are more than ``limit``."""
    few = keys.select(column).distinct().limit(limit + 1).collect()
    return [r[0] for r in few if r[0] is not None] if len(few) <= limit else None


def keep_keys(big: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``big`` whose ``column`` is among the values of ``keys``; see
    ``keeper``."""
    return keeper(keys, column)(big)


def keeper(keys: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """A filter for tables: rows whose ``column`` is among the values of ``keys``,
    which are read once however many tables are filtered.

    A short list of values becomes an IN filter that reaches the scan, so a table
    clustered by the column is read only where they lie.  Of more values the range
    reaches it, and a semi join keeps the rows: a broadcast one if they are few enough.
    """
    values = short_list(keys, column, PUSHED_VALUE_LIMIT)
    if values is not None:
        listed = F.col(column).isin(values)
        return lambda big: big.where(listed)
    low, high = keys.agg(F.min(column), F.max(column)).first()
    few = broadcast_if_small(keys.select(column).distinct())
    return lambda big: big.where(F.col(column).between(low, high)).join(few, column, "left_semi").select(*big.columns)


def materialise(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet and read it back.

    This cuts the lineage: later jobs read the written table instead of
    recomputing it, and an executor lost afterwards costs no recomputation.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

