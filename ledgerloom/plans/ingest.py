"""The ingest run: from registered arrivals to verdicts and stored rows.

    arrivals -> normalise -> latest attempt, if above every completed one
             -> per-file profile
             -> verdicts (all checks, before any write)
             -> accepted only: place records, parse headers and entries
             -> upsert entries, then headers, then append outcomes

The outcome is written last and marks a pair as completed.  A run stopped at
any point is repaired by running again: pairs without an outcome are
pending, and the upserts give the same rows when applied twice.

Deciding and writing are steps of their own.  Another run may have recorded
outcomes in between, so the write step takes only the pairs that are still
pending by then: a second run that decided on the same state writes nothing, and
an older attempt never goes over a newer one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.checks import ACCEPTED, FATAL, judge
from ledgerloom.operators.parse import parse_entries, parse_headers
from ledgerloom.operators.profile import file_facts, pair_facts, profile_files
from ledgerloom.operators.registry import pending_pairs
from ledgerloom.schemas import PARSED_ENTRY_COLUMNS, PARSED_HEADER_COLUMNS
from ledgerloom.session import broadcast_if_small, keep_keys, materialise
from ledgerloom.sinks.store import SpineStore
from ledgerloom.sources.arrivals import read_arrivals
from ledgerloom.sources.records import (
    DEFAULT_BLOCK_BYTES,
    Lines,
    decoded_records,
    lines_of,
    number_records,
    placed_records,
    records_of_pairs,
)


@dataclass
class IngestSettings:
    amount_scale: int = 2
    v1_enabled: bool = False
    block_bytes: int = DEFAULT_BLOCK_BYTES


@dataclass
class IngestRun:
    """What one run decided and wrote.

    ``verdicts`` and ``facts`` are written tables; ``new_entries`` and
    ``new_headers`` are projections of written tables, so they stay the
    same however often they are read.
    """

    verdicts: DataFrame
    facts: DataFrame
    new_entries: DataFrame
    new_headers: DataFrame
    now: datetime


def profile_pairs(
    pairs: DataFrame, book_files: DataFrame, book_lines: Lines, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """The numbered records of the pairs' files, and each pair's profile.

    The profile doesn't need the numbers, so records are only numbered where
    they are used.  Only the lines of the pairs' files are read: a short path
    list is pushed into the scan (see ``keep_keys``).
    """
    paths = pairs.select("path").distinct()
    lines = lines_of(book_lines, paths)
    listing = keep_keys(book_files, paths, "path")
    profile = profile_files(listing, file_facts(lines))
    return decoded_records(number_records(lines, block_bytes)), pair_facts(pairs, profile)


@dataclass
class Decision:
    """What a run found before it writes.

    ``judged``, a table written under the run's work folder, has every pending
    pair's facts and verdict; ``records`` are those of accepted books.
    """

    judged: DataFrame
    records: DataFrame
    settings: IngestSettings

    @property
    def verdicts(self) -> DataFrame:
        return self.judged.select("arrival_id", "attempt", "verdict", "reason")


def decide(
    spark: SparkSession,
    store: SpineStore,
    arrivals: DataFrame,
    book_files: DataFrame,
    book_lines: Lines,
    work: str,
    settings: IngestSettings | None = None,
) -> Decision:
    """Every check of every pending pair, before anything is written."""
    settings, work = settings or IngestSettings(), work.rstrip("/")
    normal = read_arrivals(arrivals)
    store.quarantine(normal.quarantine)
    pending = materialise(pending_pairs(normal.valid, store.outcomes()), f"{work}/pending")
    if callable(book_lines):  # so that each file is opened once, not by every step
        book_lines = materialise(lines_of(book_lines, pending.select("path").distinct()), f"{work}/lines")
    _, facts = profile_pairs(pending, book_files, book_lines, settings.block_bytes)
    judged = materialise(judge(facts, settings.v1_enabled), f"{work}/judged")
    accepted = judged.where(F.col("verdict") == ACCEPTED)
    return Decision(judged, placed_records(book_lines, accepted), settings)


def parsed_rows(decision: Decision, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entries, headers) of accepted pairs."""
    entries = parse_entries(records_of_pairs(accepted, decision.records), decision.settings.amount_scale)
    return entries.select(*PARSED_ENTRY_COLUMNS), parse_headers(accepted).select(*PARSED_HEADER_COLUMNS)


def write(spark: SparkSession, store: SpineStore, decision: Decision, work: str, now: datetime | None = None) -> IngestRun:
    """Store what ``decision`` accepted and record its verdicts, for the pairs that
    no other run completed since: entries, then headers, then the outcomes that
    mark completion."""
    now, recorded = now or datetime.now(timezone.utc), store.outcomes()
    still = materialise(pending_pairs(decision.judged, recorded), f"{work.rstrip('/')}/written")
    accepted = still.where(F.col("verdict") == ACCEPTED)
    entries, headers = parsed_rows(decision, accepted)
    store.upsert_entries(entries.drop("attempt"), now, accepted.select("arrival_id"))
    store.upsert_headers(headers.drop("attempt"), now)
    store.append_outcomes(outcome_rows(still, recorded, now))
    return IngestRun(decision.verdicts, decision.judged, entries, headers, now)


def ingest(
    spark: SparkSession,
    store: SpineStore,
    arrivals: DataFrame,
    book_files: DataFrame,
    book_lines: Lines,
    work: str,
    settings: IngestSettings | None = None,
    now: datetime | None = None,
    on_decided: Callable[[DataFrame], None] | None = None,
) -> IngestRun:
    """Ingest every pending arrival into ``store``; see the module.

    ``on_decided``, if given, receives the run's verdicts after every check
    and before the first write, e.g. to record them durably.
    """
    decision = decide(spark, store, arrivals, book_files, book_lines, work, settings)
    if on_decided is not None:
        on_decided(decision.verdicts)
    return write(spark, store, decision, work, now)


def outcome_rows(verdicts: DataFrame, recorded: DataFrame, now: datetime) -> DataFrame:
    """Rows to append: accepted and fatal pairs not yet recorded.

    Technical failures are never recorded, so they stay pending; an existing
    outcome is never overwritten.
    """
    run_id = int(now.timestamp() * 1_000_000)
    done = verdicts.where(F.col("verdict").isin(ACCEPTED, FATAL))
    known = recorded.select(
        F.lower("arrival_id").alias("arrival_id"),
        F.coalesce("attempt", F.lit(1)).cast("int").alias("attempt"),
    ).distinct()
    return done.join(known, ["arrival_id", "attempt"], "left_anti").select(
        "arrival_id",
        "attempt",
        "verdict",
        "reason",
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(now).cast("timestamp").alias("decided_at"),
    )
