"""The stored spine: header, entry and outcome tables as Parquet.

Layout under ``root``::

    entries/run=<n>/...          entry rows written by one upsert
    entries_listed/...           which run holds an arrival's entries
    entries_runs/<n>             taken run numbers, empty files
    entries_whole/run=<n>/...    the whole table, rewritten in one go
    entries_covered/run=<n>/...  the runs whose rows that table includes
    headers.../...               the same for headers
    entries_same/...             arrivals that an upsert found stored, and unchanged
    outcomes/...                 append-only verdict log
    quarantine/...               registry rows whose id is not a UUID

An upsert writes all rows of the arrivals it touches into a folder of its own
and, as its last step, lists those arrivals.  Readers take an arrival's rows
from the highest run listed, so rows of an upsert that was stopped are never
seen, and nothing stored is overwritten, moved or deleted.  Run numbers are
counted, not taken from a clock, so they have the order in which runs began
whatever machine they ran on.

Rewriting a table makes one folder of all its rows current; it counts from the
moment its list of covered runs is complete.  Runs listed afterwards go over it.
Tables that existed before the store are read in place, below everything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.operators.merge import file_block, merge_entries, merge_headers, new_entries_stamped, unchanged_arrivals
from ledgerloom.schemas import ARRIVALS, RUN_OUTCOMES, TX_ENTRY, TX_HEADER
from ledgerloom.session import broadcast_if_small, empty_table, file_system, keeper, materialise, names_in, path_exists

LISTING = "arrival_id string, run long"


class Version(NamedTuple):
    """A state of the entry table: the rewritten table that it rests on (0 if
    none) and the runs listed by then."""

    whole: int
    runs: frozenset[int]


class SpineStore:
    """A store at ``root`` over the tables that existed before it, if any."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        headers: DataFrame | None = None,
        entries: DataFrame | None = None,
        outcomes: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._before = {
            "headers": self._shaped(headers, TX_HEADER),
            "entries": self._shaped(entries, TX_ENTRY),
            "outcomes": self._shaped(outcomes, RUN_OUTCOMES),
        }

    def _shaped(self, table: DataFrame | None, schema: StructType) -> DataFrame:
        if table is None:
            return empty_table(self.spark, schema)
        return table.select(*schema.fieldNames())

    # -- reading -----------------------------------------------------------
    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        """A folder of the store; empty while nothing has been written there."""
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def _latest_whole(self, name: str) -> int:
        """The number of the current rewritten table, 0 if there is none."""
        covered = f"{self.root}/{name}_covered"
        done = [r for r in names_in(self.spark, covered) if path_exists(self.spark, f"{covered}/{r}/_SUCCESS")]
        return max(map(_number, done), default=0)

    def _base(self, name: str, schema: StructType, whole: int) -> tuple[DataFrame, DataFrame]:
        """(rows below all runs, listed runs that go over them)."""
        listed = self._read(f"{name}_listed", LISTING)
        if not whole:
            return self._before[name], listed
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}_whole/run={whole}")
        covered = self.spark.read.schema("run long").parquet(f"{self.root}/{name}_covered/run={whole}")
        return rows, listed.join(F.broadcast(covered), "run", "left_anti")  # one short row a run

    def _rows(
        self,
        name: str,
        schema: StructType,
        of: DataFrame | None = None,
        version: Version | None = None,
        copies: bool = False,
    ) -> DataFrame:
        """Current rows of all arrivals, or of those in ``of`` (arrival_id), or
        as they were in an earlier ``version``.  Rows that an earlier table holds
        twice count once unless ``copies``."""
        whole = version.whole if version else self._latest_whole(name)
        before, listed = self._base(name, schema, whole)
        if version is not None:
            listed = listed.where(F.col("run").isin(*version.runs))
        written = self._read(name, StructType([*schema.fields, StructField("run", LongType())]))
        if of is not None:
            before, listed, written = map(keeper(of, "arrival_id"), (before, listed, written))
        # Short rows, one for each arrival; without the broadcast, long listings would
        # send every stored row through a shuffle.
        latest = broadcast_if_small(listed.groupBy("arrival_id").agg(F.max("run").alias("run")))
        before = before.join(latest, "arrival_id", "left_anti")
        if not (copies or whole):
            before = before.dropDuplicates(["arrival_id", "id"])
        current = written.join(latest, ["arrival_id", "run"], "left_semi")
        return before.unionByName(current.drop("run")).select(*schema.fieldNames())

    def entries(self, of: DataFrame | None = None, version: Version | None = None) -> DataFrame:
        return self._rows("entries", TX_ENTRY, of, version)

    def headers(self, of: DataFrame | None = None) -> DataFrame:
        return self._rows("headers", TX_HEADER, of)

    def outcomes(self) -> DataFrame:
        return self._before["outcomes"].unionByName(self._read("outcomes", RUN_OUTCOMES))

    def quarantined(self) -> DataFrame:
        """Registry rows set aside so far, unchanged, each once."""
        return self._read("quarantine", ARRIVALS).distinct()

    def version(self) -> Version:
        """The entry table as it is now, for ``entries`` and ``entries_since``."""
        listed = self._read("entries_listed", LISTING).select("run").distinct()
        runs = frozenset(r["run"] for r in listed.collect())  # one number a run
        return Version(self._latest_whole("entries"), runs)

    def entries_since(self, version: Version) -> tuple[DataFrame, DataFrame]:
        """(earlier, current) entries of the arrivals written since ``version``,
        copies included; of all arrivals if the table was rewritten since."""
        now, of = self.version(), None
        if now.whole == version.whole:
            listed = self._read("entries_listed", LISTING)
            of = listed.where(F.col("run").isin(*now.runs - version.runs)).select("arrival_id")
        return tuple(self._rows("entries", TX_ENTRY, of, v, copies=True) for v in (version, now))

    # -- writing -------------------------------------------------------------
    def _new_run(self, name: str) -> int:
        """A run number above all taken ones, taken for good by this call: of two
        runs that begin at once, only one can create a number's file."""
        taken = f"{self.root}/{name}_runs"
        run = max(map(_number, names_in(self.spark, taken)), default=0) + 1
        while True:
            files, place = file_system(self.spark, f"{taken}/{run}")
            if files.createNewFile(place):
                return run
            run += 1

    def _write(self, name: str, rows: DataFrame) -> int:
        """Write the rows of one run; they are not seen until they are listed."""
        run = self._new_run(name)
        rows.write.mode("errorifexists").parquet(f"{self.root}/{name}/run={run}")
        return run

    def _list(self, name: str, run: int) -> None:
        """Make the rows of a run the current ones of their arrivals."""
        written = self.spark.read.parquet(f"{self.root}/{name}/run={run}")
        listed = written.select("arrival_id").distinct().withColumn("run", F.lit(run))
        listed.write.mode("append").parquet(f"{self.root}/{name}_listed")

    def write_entries(self, new: DataFrame, now: datetime, touched: DataFrame | None = None) -> int | None:
        """The first step of ``upsert_entries``; returns the run to list, None if
        nothing changes."""
        if touched is None:
            touched = new.select("arrival_id").distinct()
        if touched.isEmpty():
            return None
        stored = self._rows("entries", TX_ENTRY, touched, copies=True)
        compared = f"{self.root}/entries_same/{uuid.uuid4().hex}"
        # One short row for each arrival that is delivered again.
        known = materialise(stored.select("arrival_id").distinct(), f"{compared}/stored")
        if known.isEmpty():  # so that ``new`` is computed once
            return self._write("entries", _laid_out(new_entries_stamped(new, now)))
        again = new.join(broadcast_if_small(known), "arrival_id", "left_semi")
        same = materialise(unchanged_arrivals(stored, again), f"{compared}/same")
        same = broadcast_if_small(same)
        if touched.join(same, "arrival_id", "left_anti").isEmpty():
            return None
        stored, new = (rows.join(same, "arrival_id", "left_anti") for rows in (stored, new))
        return self._write("entries", merge_entries(stored, new, now))

    def upsert_entries(self, new: DataFrame, now: datetime, touched: DataFrame | None = None) -> None:
        """Merge ``new`` entries on (arrival_id, sequence) and store them.

        ``new`` must be deterministic (computed from written tables).  Arrivals that
        are stored with just these rows, as after a stopped run, are not written again.  ``touched``, a small
        written table of the arrival ids in ``new``, spares recomputing ``new``
        to find them.
        """
        run = self.write_entries(new, now, touched)
        if run is not None:
            self._list("entries", run)

    def rewrite_entries(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the whole entry table by ``change`` of it.

        ``change`` gets every stored row, copies included.  Readers see the old
        table or the new one, never a mix.  Earlier runs are not read again, so
        this also gathers the files of many small runs.
        """
        version = self.version()
        rows = change(self._rows("entries", TX_ENTRY, version=version, copies=True))
        run = self._new_run("entries")
        _laid_out(rows).write.mode("errorifexists").parquet(f"{self.root}/entries_whole/run={run}")
        covered = self.spark.createDataFrame([(r,) for r in sorted(version.runs)], "run long")
        covered.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/entries_covered/run={run}")

    def write_headers(self, new: DataFrame, now: datetime) -> int:
        """The first step of ``upsert_headers``; returns the run to list."""
        merged = merge_headers(self.headers(new.select("arrival_id")), new, now)
        return self._write("headers", merged.sort("arrival_id"))

    def upsert_headers(self, new: DataFrame, now: datetime) -> None:
        """Merge ``new`` headers on arrival_id and store them."""
        self._list("headers", self.write_headers(new, now))

    def quarantine(self, rows: DataFrame) -> None:
        """Set registry rows aside; rows that are there already are not added."""
        new = rows.select(*ARRIVALS.fieldNames()).subtract(self.quarantined())
        if not new.isEmpty():
            new.write.mode("append").parquet(f"{self.root}/quarantine")

    def append_outcomes(self, rows: DataFrame) -> None:
        rows.select(*RUN_OUTCOMES.fieldNames()).write.mode("append").parquet(f"{self.root}/outcomes")


def _number(name: str) -> int:
    """The run number at the end of a file or folder name."""
    return int(name.rpartition("=")[2])


def _laid_out(entries: DataFrame) -> DataFrame:
    """Entries dealt over files by arrival, large arrivals over several."""
    return entries.repartition("arrival_id", file_block()).sortWithinPartitions("arrival_id", "sequence")
