"""The arrival registry against recorded outcomes and the folder listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.names import default_attempt, normal_arrival_id
from ledgerloom.operators.checks import ACCEPTED, FATAL
from ledgerloom.session import keep_keys

COMPLETED_VERDICTS = (ACCEPTED, FATAL)


def normal_outcomes(run_outcomes: DataFrame) -> DataFrame:
    """Recorded outcomes with lower-case ids and attempts defaulted to 1;
    exact repeated rows count once."""
    return run_outcomes.select(
        normal_arrival_id(F.col("arrival_id")).alias("arrival_id"),
        default_attempt(F.col("attempt")).alias("attempt"),
        "verdict",
        "reason",
        "run_id",
        "decided_at",
    ).distinct()


def completed_pairs(run_outcomes: DataFrame) -> DataFrame:
    """Pairs that a run completed, accepted or rejected.  Technical failures
    are never recorded, so they stay pending."""
    return (
        run_outcomes.where(F.col("verdict").isin(*COMPLETED_VERDICTS))
        .select(
            normal_arrival_id(F.col("arrival_id")).alias("arrival_id"),
            default_attempt(F.col("attempt")).alias("attempt"),
        )
        .distinct()
    )


def skip_completed(arrivals: DataFrame, run_outcomes: DataFrame) -> DataFrame:
    """Normalised arrivals whose (arrival_id, attempt) no run completed."""
    return arrivals.join(completed_pairs(run_outcomes), ["arrival_id", "attempt"], "left_anti")


def latest_attempts(pending: DataFrame) -> DataFrame:
    """Of several pending attempts of one arrival only the highest runs."""
    top = pending.groupBy("arrival_id").agg(F.max("attempt").alias("attempt"))
    return pending.join(top, ["arrival_id", "attempt"], "left_semi")


def pending_pairs(arrivals: DataFrame, run_outcomes: DataFrame) -> DataFrame:
    """The pairs that a run has to ingest: for each arrival its highest attempt,
    if that is above every completed one.  An attempt below a completed one would
    put an older delivery over a newer one, so it never runs."""
    done = completed_pairs(run_outcomes).groupBy("arrival_id").agg(F.max("attempt").alias("_done"))
    newer = arrivals.join(done, "arrival_id", "left").where("_done is null or attempt > _done")
    return latest_attempts(newer.drop("_done"))


def finished_files(arrivals: DataFrame, invalid: DataFrame, run_outcomes: DataFrame) -> DataFrame:
    """Paths that no run will read again: every arrival that names them is completed
    or lies below a completed attempt, and no registry row with an invalid id does."""
    done = completed_pairs(run_outcomes).groupBy("arrival_id").agg(F.max("attempt").alias("_done"))
    waiting = arrivals.join(done, "arrival_id", "left").where("_done is null or attempt > _done").select("path")
    return arrivals.select("path").distinct().join(waiting.union(invalid.select("path")), "path", "left_anti")


def latest_outcomes(run_outcomes: DataFrame) -> DataFrame:
    """Per arrival: attempts recorded and the verdict of the latest one.

    Within the latest attempt the latest decision wins, then the largest
    run id; one aggregation with a max over an ordering struct.
    """
    o = normal_outcomes(run_outcomes)
    best = F.max(F.struct("attempt", "decided_at", "run_id", "verdict", "reason"))
    return o.groupBy("arrival_id").agg(
        F.count_distinct("attempt").alias("attempts"), best.alias("_b")
    ).select(
        "arrival_id",
        "attempts",
        F.col("_b.attempt").alias("latest_attempt"),
        F.col("_b.verdict").alias("verdict"),
        F.col("_b.reason").alias("reason"),
    )


def utc_day(ts):
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def verdicts_by_day(run_outcomes: DataFrame) -> DataFrame:
    o = normal_outcomes(run_outcomes)
    return o.groupBy(utc_day(F.col("decided_at")).alias("day"), "verdict").agg(
        F.count_distinct("arrival_id", "attempt").alias("outcomes")
    )


def orphan_files(book_files: DataFrame, book_lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Listed files that no arrival row names, with sizes and record counts."""
    orphans = book_files.join(arrivals.select("path").distinct(), "path", "left_anti")
    lines = keep_keys(book_lines.select("path"), orphans, "path")
    records = lines.groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    return orphans.join(records, "path", "left").select(
        "path",
        "size_bytes",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "modified_at",
    )


def shared_path_arrivals(arrivals: DataFrame, book_files: DataFrame) -> DataFrame:
    """Paths that at least two distinct arrival identities point to."""
    shared = (
        arrivals.groupBy("path")
        .agg(F.count_distinct("arrival_id").alias("arrivals"))
        .where(F.col("arrivals") >= 2)
    )
    listed = book_files.select("path").distinct().withColumn("in_listing", F.lit(True))
    return shared.join(listed, "path", "left").select(
        "path", "arrivals", F.coalesce("in_listing", F.lit(False)).alias("in_listing")
    )


def repeated_messages(parsed_headers: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Message ids seen under at least two arrivals, in books or stored."""
    both = parsed_headers.select("msg_id", "arrival_id").unionByName(
        stored_headers.select("msg_id", "arrival_id")
    )
    return (
        both.groupBy("msg_id")
        .agg(
            F.count_distinct("arrival_id").alias("arrivals"),
            F.min("arrival_id").alias("first_arrival_id"),
        )
        .where(F.col("arrivals") >= 2)
    )

