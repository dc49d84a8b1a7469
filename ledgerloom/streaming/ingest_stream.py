"""Ingest arrivals as the registry grows, resuming from a checkpoint.

The registry is read as an append-only file stream (no watermark: late and
out-of-order registrations are all processed).  Each micro-batch runs the
ordinary ingest over its new rows against the tables earlier batches left.  It
lists the delivery folder anew, so it sees books that landed after the start.  A
registered book whose file is missing waits, and runs with the first batch after
the file has landed.

Exactly-once comes from three things.  The stream's checkpoint records which
registry files each batch consumed.  A batch's verdicts are recorded under
its batch id before the batch writes anything else, and a replayed batch
keeps the verdicts already recorded.  The writes themselves are upserts and
an outcome append that skips recorded pairs, so replaying them changes
nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.operators.checks import REASON_MISSING
from ledgerloom.plans.ingest import IngestSettings, ingest
from ledgerloom.schemas import ARRIVALS, VERDICTS
from ledgerloom.session import empty_table, path_exists
from ledgerloom.sinks.store import SpineStore
from ledgerloom.sources.records import Lines


def start_ingest_stream(
    spark: SparkSession,
    registry: str,
    store: SpineStore,
    books: Callable[[], tuple[DataFrame, Lines]],
    work: str,
    settings: IngestSettings | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the registry files at ``registry`` (a folder or
    a glob).

    ``books`` gives the delivery folder's listing and lines and is called by every
    batch.  ``work`` holds the checkpoint, the per-batch verdicts and the arrivals
    that wait for their file; it must stay the same across restarts.  Without
    ``available_now`` the stream runs until it is stopped."""
    work = work.rstrip("/")
    reader = spark.readStream.schema(ARRIVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(registry)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        results = f"{work}/verdicts/batch_id={batch_id}"
        book_files, book_lines = books()
        # Earlier batches only, so that a batch run again finds the same rows.
        waiting = _batches(spark, f"{work}/waiting", ARRIVALS).where(F.col("batch_id") < batch_id).drop("batch_id")
        last = _last_verdicts(_batches(spark, f"{work}/verdicts", VERDICTS).where(F.col("batch_id") < batch_id))
        waiting = waiting.join(last.where(F.col("reason") == REASON_MISSING), ["arrival_id", "attempt"], "left_semi")
        landed = waiting.join(book_files.select("path").distinct(), "path", "left_semi")

        def record(verdicts: DataFrame) -> None:
            if not path_exists(spark, f"{results}/_SUCCESS"):
                verdicts.write.mode("overwrite").parquet(results)

        run = ingest(
            spark, store, batch.unionByName(landed), book_files, book_lines,
            f"{work}/batches/{batch_id}-{uuid.uuid4().hex}", settings, on_decided=record,
        )
        missing = run.facts.where(F.col("reason") == REASON_MISSING).withColumn("received_at", F.lit(None))
        missing = missing.select(*[F.col(f.name).cast(f.dataType) for f in ARRIVALS.fields])
        missing.write.mode("overwrite").parquet(f"{work}/waiting/batch_id={batch_id}")

    writer = (
        arrivals.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Rows that batches left in ``folder``, with their ``batch_id``."""
    schema = StructType([*schema.fields, StructField("batch_id", LongType())])
    if not path_exists(spark, folder):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(folder)


def _last_verdicts(verdicts: DataFrame) -> DataFrame:
    """Each pair's verdict and reason in the last batch that ran it."""
    last = F.max_by(F.struct("verdict", "reason"), "batch_id").alias("_last")
    return verdicts.groupBy("arrival_id", "attempt").agg(last).select("arrival_id", "attempt", "_last.*")


def stream_verdicts(spark: SparkSession, work: str) -> DataFrame:
    """One row per pair that any batch ran so far, with its last verdict."""
    return _last_verdicts(_batches(spark, f"{work.rstrip('/')}/verdicts", VERDICTS))
