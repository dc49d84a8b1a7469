"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and the folder holding ``arrivals``,
``book_files``, ``book_lines``, ``record_layouts``, ``run_outcomes``,
``spine_headers`` and ``spine_entries`` as Parquet, and returns a DataFrame.
Jobs that write (ingest, upserts, outcomes, export, stream) read the stored
tables in place and write to a new folder under the session's checkpoint
folder, never to the inputs; they return the stored tables as they then are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import (
    audits,
    changes,
    checks,
    classify,
    faults,
    joins,
    parse,
    registry,
    repair,
    resent,
    statements,
)
from ledgerloom.operators.profile import PROFILE_COLUMNS, file_facts, profile_files as _profile_files
from ledgerloom.plans import reports
from ledgerloom.plans.ingest import IngestSettings, decide, ingest, profile_pairs, write
from ledgerloom.plans.write_books import arrival_of, write_books as _write_books
from ledgerloom.schemas import PARSED_ENTRY_COLUMNS
from ledgerloom.session import materialise, new_work_folder
from ledgerloom.sinks import jdbc
from ledgerloom.sinks.archive import BookArchive, restored_path
from ledgerloom.sinks.store import SpineStore
from ledgerloom.sources import spine
from ledgerloom.sources.arrivals import read_arrivals as _read_arrivals
from ledgerloom.sources.files import count_book_lines, list_book_files, read_book_lines
from ledgerloom.sources.records import (
    DEFAULT_BLOCK_BYTES,
    decoded_records,
    listed_pairs,
    number_records as _number_records,
    placed_records,
    records_of_pairs,
    scan_records as _scan_records,
)
from ledgerloom.sources.tables import BookTables, read_table
from ledgerloom.streaming.ingest_stream import start_ingest_stream, stream_verdicts

AMOUNT_SCALE = 2


def _normal(spark: SparkSession, folder: str) -> DataFrame:
    return _read_arrivals(read_table(spark, folder, "arrivals")).valid


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """Every book_lines row numbered and decoded."""
    lines = read_table(spark, folder, "book_lines")
    return decoded_records(_number_records(lines))


def _listed_facts(spark: SparkSession, folder: str, all_pairs: bool = False):
    """(records, pair facts) for normalised pairs; listed pairs only unless
    ``all_pairs``."""
    t = BookTables.read(spark, folder)
    pairs = _normal(spark, folder)
    if not all_pairs:
        pairs = listed_pairs(pairs, t.book_files)
    return profile_pairs(pairs, t.book_files, t.book_lines, DEFAULT_BLOCK_BYTES)


# -- sources -----------------------------------------------------------------
def _arrivals(spark: SparkSession, folder: str) -> tuple[DataFrame, SpineStore]:
    """The registry, and a store whose quarantine has its rows with invalid ids."""
    normal = _read_arrivals(read_table(spark, folder, "arrivals"))
    store = SpineStore(spark, new_work_folder(spark, "arrivals"))
    store.quarantine(normal.quarantine)
    return normal.valid, store


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The valid rows, normalised; the others go to a stored quarantine."""
    return _arrivals(spark, folder)[0]


def quarantine_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The stored quarantine after the registry was read twice."""
    _, store = _arrivals(spark, folder)
    store.quarantine(_read_arrivals(read_table(spark, folder, "arrivals")).quarantine)
    return store.quarantined()


def number_records(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "book_lines").select("path", "byte_offset")
    return _number_records(lines).select("path", "byte_offset", "record_index")


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    t = BookTables.read(spark, folder)
    return _scan_records(_normal(spark, folder), t.book_files, t.book_lines)


def read_spine_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored headers of every registered arrival."""
    return spine.read_spine_headers(spark, f"{folder.rstrip('/')}/spine_headers.parquet", _normal(spark, folder))


def read_spine(spark: SparkSession, folder: str) -> DataFrame:
    ids = read_table(spark, folder, "spine_headers").select("arrival_id").distinct()
    return spine.read_spine_entries(spark, f"{folder.rstrip('/')}/spine_entries.parquet", ids)


# -- projections -------------------------------------------------------------
def classify_records(spark: SparkSession, folder: str) -> DataFrame:
    return classify.classify_records(_records(spark, folder))


def cut_fields(spark: SparkSession, folder: str) -> DataFrame:
    return classify.cut_fields(_records(spark, folder), read_table(spark, folder, "record_layouts"))


def strip_fields(spark: SparkSession, folder: str) -> DataFrame:
    return parse.strip_fields(_records(spark, folder))


def canonical_refs(spark: SparkSession, folder: str) -> DataFrame:
    return parse.canonical_refs(_records(spark, folder))


def scale_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return parse.scale_amounts(_records(spark, folder), AMOUNT_SCALE)


def hash_content(spark: SparkSession, folder: str) -> DataFrame:
    return parse.hash_content(_records(spark, folder))


def align_versions(spark: SparkSession, folder: str) -> DataFrame:
    return parse.align_versions(_records(spark, folder))


def parse_counts(spark: SparkSession, folder: str) -> DataFrame:
    headers = read_table(spark, folder, "book_lines").where(F.col("byte_offset") == 0)
    return parse.parse_counts(decoded_records(headers.withColumn("record_index", F.lit(0))))


def parse_filenames(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_filenames(_normal(spark, folder))


def parse_headers(spark: SparkSession, folder: str) -> DataFrame:
    _, facts = _listed_facts(spark, folder)
    return parse.parse_headers(facts)


def parse_entries(spark: SparkSession, folder: str) -> DataFrame:
    t = BookTables.read(spark, folder)
    pairs = listed_pairs(_normal(spark, folder), t.book_files)
    records, _ = profile_pairs(pairs, t.book_files, t.book_lines, DEFAULT_BLOCK_BYTES)
    return parse.parse_entries(records_of_pairs(pairs, records), AMOUNT_SCALE)


# -- profile and checks ------------------------------------------------------
def profile_files(spark: SparkSession, folder: str) -> DataFrame:
    book_files = read_table(spark, folder, "book_files")
    return _profile_files(book_files, file_facts(read_table(spark, folder, "book_lines"))).select(
        *PROFILE_COLUMNS
    )


def check_missing_files(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _normal(spark, folder)
    listing = read_table(spark, folder, "book_files").select("path").distinct()
    return pairs.join(listing, "path", "left_anti").select(
        "arrival_id", "attempt", "path", F.lit(checks.REASON_MISSING).alias("reason")
    )


def _listed_check(spark: SparkSession, folder: str, check) -> DataFrame:
    """Run one structural check over the listed pairs of ``folder``."""
    _, facts = _listed_facts(spark, folder)
    return check(facts)


def check_empty(spark: SparkSession, folder: str) -> DataFrame:
    return _listed_check(spark, folder, checks.check_empty)


def check_header_length(spark: SparkSession, folder: str) -> DataFrame:
    return _listed_check(spark, folder, checks.check_header_length)


def check_record_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return _listed_check(spark, folder, checks.check_record_lengths)


def check_version(spark: SparkSession, folder: str) -> DataFrame:
    return _listed_check(spark, folder, checks.check_version)


def check_declared_count(spark: SparkSession, folder: str) -> DataFrame:
    return _listed_check(spark, folder, checks.check_declared_count)


def check_filename(spark: SparkSession, folder: str) -> DataFrame:
    return _listed_check(spark, folder, checks.check_filename)


def check_framing(spark: SparkSession, folder: str) -> DataFrame:
    return _listed_check(spark, folder, checks.check_framing)


def check_detail_version(spark: SparkSession, folder: str) -> DataFrame:
    return _listed_check(spark, folder, checks.check_detail_version)


def check_numerics(spark: SparkSession, folder: str) -> DataFrame:
    return _listed_check(spark, folder, checks.check_numerics)


def decide_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    _, facts = _listed_facts(spark, folder, all_pairs=True)
    return checks.decide_verdicts(facts)


def book_faults(spark: SparkSession, folder: str) -> DataFrame:
    """All faults of the pending books that are not accepted, for their senders."""
    t = BookTables.read(spark, folder)
    work = new_work_folder(spark, "faults")
    pending = materialise(registry.pending_pairs(_normal(spark, folder), t.run_outcomes), f"{work}/pending")
    _, facts = profile_pairs(pending, t.book_files, t.book_lines, DEFAULT_BLOCK_BYTES)
    return faults.book_faults(materialise(checks.judge(facts), f"{work}/judged"), t.book_lines)


def keep_accepted(spark: SparkSession, folder: str) -> DataFrame:
    t = BookTables.read(spark, folder)
    pairs = _normal(spark, folder)
    _, facts = profile_pairs(pairs, t.book_files, t.book_lines, DEFAULT_BLOCK_BYTES)
    judged = materialise(checks.judge(facts), new_work_folder(spark, "verdicts"))
    accepted = judged.where(F.col("verdict") == checks.ACCEPTED)
    scanned = records_of_pairs(listed_pairs(pairs, t.book_files), placed_records(t.book_lines, accepted))
    return joins.keep_accepted(scanned, judged).select(
        "arrival_id", "attempt", "record_index", "line", "length"
    )


# -- registry and outcomes ---------------------------------------------------
def skip_completed(spark: SparkSession, folder: str) -> DataFrame:
    return registry.skip_completed(_normal(spark, folder), read_table(spark, folder, "run_outcomes"))


def latest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return registry.latest_outcomes(read_table(spark, folder, "run_outcomes"))


def verdicts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return registry.verdicts_by_day(read_table(spark, folder, "run_outcomes"))


def orphan_files(spark: SparkSession, folder: str) -> DataFrame:
    t = BookTables.read(spark, folder)
    return registry.orphan_files(t.book_files, t.book_lines, t.arrivals)


def shared_path_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return registry.shared_path_arrivals(_normal(spark, folder), read_table(spark, folder, "book_files"))


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    _, facts = _listed_facts(spark, folder)
    return registry.repeated_messages(
        parse.parse_headers(facts), read_table(spark, folder, "spine_headers")
    )


# -- audits of the stored tables ---------------------------------------------
def _spine(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "spine_headers"), read_table(spark, folder, "spine_entries")


def count_entries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.count_entries(*_spine(spark, folder))


def audit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_sequences(*_spine(spark, folder))


def mandate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return audits.mandate_coverage(read_table(spark, folder, "spine_entries"))


def audit_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_amounts(read_table(spark, folder, "spine_entries"), AMOUNT_SCALE)


def scan_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.scan_duplicates(read_table(spark, folder, "spine_entries"))


def duplicate_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_exposure(read_table(spark, folder, "spine_entries"))


def cross_arrival_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return audits.cross_arrival_repeats(read_table(spark, folder, "spine_entries"))


def client_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.client_day_totals(*_spine(spark, folder))


def stale_trailing_entries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.stale_trailing_entries(*_spine(spark, folder))


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    return statements.account_statements(*_spine(spark, folder), new_work_folder(spark, "statements"))


def check_constraints_headers(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_constraints_headers(read_table(spark, folder, "spine_headers"))


def check_constraints_entries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_constraints_entries(read_table(spark, folder, "spine_entries"))


def list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of the arrival with the most stored rows, in file order."""
    entries = read_table(spark, folder, "spine_entries")
    busiest = audits.busiest_arrival(entries).first()
    if busiest is None:
        return audits.list_entries(entries, "").limit(0)
    return audits.list_entries(entries, busiest["arrival_id"])


def diff_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered books (attempt above 1) against their stored rows."""
    t = BookTables.read(spark, folder)
    pairs = registry.latest_attempts(
        listed_pairs(_normal(spark, folder), t.book_files).where(F.col("attempt") > 1)
    )
    records, _ = profile_pairs(pairs, t.book_files, t.book_lines, DEFAULT_BLOCK_BYTES)
    new = parse.parse_entries(records_of_pairs(pairs, records), AMOUNT_SCALE)
    return joins.diff_fields(new, t.spine_entries)


def diff_ingests(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted entries computed scattered over many partitions with
    numbering blocks of 1 KiB (a few lines each), against few partitions with
    blocks of the usual size."""
    t = BookTables.read(spark, folder)
    pairs = _normal(spark, folder)

    def accepted_entries(lines: DataFrame, block_bytes: int) -> DataFrame:
        records, facts = profile_pairs(pairs, t.book_files, lines, block_bytes)
        entries = parse.parse_entries(records_of_pairs(pairs, records), AMOUNT_SCALE)
        verdicts = checks.decide_verdicts(facts)
        return joins.keep_accepted(entries, verdicts).select(*PARSED_ENTRY_COLUMNS)

    scattered = accepted_entries(t.book_lines.repartition(64), 1024)
    gathered = accepted_entries(t.book_lines.coalesce(7), DEFAULT_BLOCK_BYTES)
    return changes.diff_ingests(scattered, gathered).select("side", *PARSED_ENTRY_COLUMNS)


# -- the ingest and what it leaves -------------------------------------------
def _store(spark: SparkSession, t: BookTables, work: str) -> SpineStore:
    """A new store over the stored tables of ``t``."""
    return SpineStore(spark, f"{work}/store", t.spine_headers, t.spine_entries, t.run_outcomes)


def _run(spark: SparkSession, folder: str, settings: IngestSettings | None = None):
    t = BookTables.read(spark, folder)
    work = new_work_folder(spark, "ingest")
    store = _store(spark, t, work)
    run = ingest(spark, store, t.arrivals, t.book_files, t.book_lines, f"{work}/run", settings)
    return t, store, run


def ingest_books(spark: SparkSession, folder: str) -> DataFrame:
    _, _, run = _run(spark, folder)
    return run.verdicts


def ingest_books_v1(spark: SparkSession, folder: str) -> DataFrame:
    _, _, run = _run(spark, folder, IngestSettings(v1_enabled=True))
    return run.verdicts


def accepted_totals(spark: SparkSession, folder: str) -> DataFrame:
    _, _, run = _run(spark, folder)
    return reports.accepted_totals(run)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    _, _, run = _run(spark, folder)
    return reports.ingest_summary(run)


def reingest_attempts(spark: SparkSession, folder: str) -> DataFrame:
    t, store, run = _run(spark, folder)
    return reports.reingest_attempts(run, t.spine_headers, t.spine_entries, store)


def entry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The payments that an ingest run added or changed."""
    t = BookTables.read(spark, folder)
    work = new_work_folder(spark, "changes")
    store = _store(spark, t, work)
    before = store.version()
    ingest(spark, store, t.arrivals, t.book_files, t.book_lines, f"{work}/run")
    return changes.entry_changes(*store.entries_since(before))


def repair_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored entry table after it was repaired and rewritten."""
    store = _store(spark, BookTables.read(spark, folder), new_work_folder(spark, "repair"))
    store.rewrite_entries(lambda entries: repair.repair_entries(entries, AMOUNT_SCALE))
    return store.entries()


def archive_books(spark: SparkSession, folder: str) -> DataFrame:
    """The listed files after an ingest: whether each is archived, and its lines and
    size as restored from the archive.  Finished files are archived twice, which adds
    nothing."""
    t, store, _ = _run(spark, folder)
    work = new_work_folder(spark, "archive")
    normal = _read_arrivals(t.arrivals)
    finished = registry.finished_files(normal.valid, normal.quarantine, store.outcomes())
    archive = BookArchive(spark, f"{work}/archive")
    for _ in range(2):
        archive.add(finished, t.book_files, t.book_lines)
    root = archive.restore(f"{work}/restored")
    sizes = list_book_files(spark, root).select(F.col("path").alias("_at"), F.col("size_bytes").alias("restored_bytes"))
    records = count_book_lines(spark, root).toDF("_at", "_n")
    archived = archive.files().select("path", restored_path(root, F.col("path")).alias("_at"))
    restored = archived.join(sizes, "_at", "left").join(records, "_at", "left")
    files = t.book_files.select("path").distinct().join(restored, "path", "left")
    there = F.col("_at").isNotNull()
    return files.select(
        "path", there.alias("archived"), F.when(there, F.coalesce("_n", F.lit(0))).alias("records"), "restored_bytes"
    )


def write_books(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all stored books, read back from the files they were written to."""
    root = _write_books(*_spine(spark, folder), new_work_folder(spark, "written"), AMOUNT_SCALE)
    records = decoded_records(_number_records(read_book_lines(spark, root)))
    return records.select(arrival_of(F.col("path")).alias("arrival_id"), "record_index", "line")


def ingest_twice_same_batch(spark: SparkSession, folder: str) -> DataFrame:
    """What is stored for each pair when two runs decide on the same tables before
    either writes."""
    t = BookTables.read(spark, folder)
    work = new_work_folder(spark, "twice")
    store = _store(spark, t, work)
    runs = [f"{work}/{run}" for run in ("first", "second")]
    decisions = [decide(spark, store, t.arrivals, t.book_files, t.book_lines, run) for run in runs]
    for decision, run in zip(decisions, runs, strict=True):
        write(spark, store, decision, run)
    return reports.stored_rows(decisions[1].verdicts, store)


def resent_books(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals whose payments are also stored under another arrival, after an ingest."""
    _, store, _ = _run(spark, folder)
    return resent.resent_books(store.entries(), new_work_folder(spark, "resent"))


def upsert_entries(spark: SparkSession, folder: str) -> DataFrame:
    _, store, _ = _run(spark, folder)
    return store.entries()


def upsert_headers(spark: SparkSession, folder: str) -> DataFrame:
    _, store, _ = _run(spark, folder)
    return store.headers()


def stamp_rows(spark: SparkSession, folder: str) -> DataFrame:
    _, store, _ = _run(spark, folder)
    return store.entries().select("arrival_id", "sequence", "id", "version", "created_at", "updated_at")


def write_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    _, store, _ = _run(spark, folder)
    return store.outcomes().select("arrival_id", "attempt", "verdict", "reason").distinct()


def export_spine_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored entries twice into an embedded in-memory database
    and read the target table back."""
    entries = read_table(spark, folder, "spine_entries")
    url = jdbc.embedded_memory_url(new_work_folder(spark, "export").rsplit("/", 1)[-1])
    jdbc.export_entries(spark, entries, url)
    jdbc.export_entries(spark, entries, url)
    return jdbc.read_table(spark, url, jdbc.ENTRY_TABLE)



def ingest_books_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The registry read as a stream, ingested batch by batch."""
    t = BookTables.read(spark, folder)
    work = new_work_folder(spark, "stream")
    store = _store(spark, t, work)
    registry = f"{folder.rstrip('/')}/arrival[s].parquet"
    query = start_ingest_stream(
        spark, registry, store, lambda: (t.book_files, t.book_lines), f"{work}/stream"
    )
    query.awaitTermination()
    return stream_verdicts(spark, f"{work}/stream")
