"""States of the store over several runs: order, concurrency, versions, repair.

All books and stored rows here are made up for the tests.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerloom.operators.checks import ACCEPTED, TECHNICAL
from ledgerloom.operators.reconcile import reconcile_stores
from ledgerloom.operators.repair import repair_entries
from ledgerloom.plans.ingest import decide, ingest, write
from ledgerloom.schemas import ARRIVALS, RUN_OUTCOMES, TX_ENTRY, TX_HEADER
from ledgerloom.session import keep_keys
from ledgerloom.sinks.store import SpineStore
from tests.books import tables, uid
from tests.test_ingest import  NOW1, NOW2, empty_store, good, snapshot

TWO = {"/in/old.dat": good(4), "/in/new.dat": good(2)}
OLDER, NEWER = (uid(1), 1, "/in/old.dat", None), (uid(1), 2, "/in/new.dat", None)


def test_an_older_attempt_never_goes_over_a_newer_one(spark, scratch):
    store = empty_store(spark, f"{scratch}/store")
    after = []
    for number, registered in enumerate([[NEWER], [OLDER, NEWER], [OLDER, NEWER]]):
        run = ingest(spark, store, *tables(spark, TWO, registered), f"{scratch}/{number}", now=NOW1)
        after.append((run.verdicts.count(), snapshot(store)))
    assert [n for n, _ in after] == [1, 0, 0]
    assert after[0][1] == after[1][1] == after[2][1]
    assert [r["tx_count"] for r in store.headers().collect()] == [2]


def test_two_attempts_at_once_run_the_newer_only(spark, scratch):
    store = empty_store(spark, f"{scratch}/store")
    for number in range(2):
        run = ingest(spark, store, *tables(spark, TWO, [OLDER, NEWER]), f"{scratch}/{number}", now=NOW1)
        assert run.verdicts.count() == 1 - number
        assert store.entries().count() == 2


def test_runs_are_ordered_without_a_clock(spark, scratch, monkeypatch):
    """The second run's machine is a day behind, by its own clock and the caller's."""
    store = empty_store(spark, f"{scratch}/store")
    ingest(spark, store, *tables(spark, TWO, [OLDER]), f"{scratch}/1", now=NOW1)
    monkeypatch.setattr("time.time_ns", lambda: 1)
    monkeypatch.setattr("time.time", lambda: 1.0)
    longer = {"/in/new.dat": good(6)}
    ingest(spark, store, *tables(spark, longer, [NEWER]), f"{scratch}/2", now=NOW1 - timedelta(days=1))
    assert store.entries().count() == 6
    assert [r["tx_count"] for r in store.headers().collect()] == [6]


def test_a_run_decided_earlier_does_not_undo_a_newer_attempt(spark, scratch):
    store = empty_store(spark, f"{scratch}/store")
    late = decide(spark, store, *tables(spark, TWO, [OLDER]), f"{scratch}/old")
    ingest(spark, store, *tables(spark, TWO, [NEWER]), f"{scratch}/new", now=NOW1)
    before = snapshot(store)
    write(spark, store, late, f"{scratch}/old", NOW2)
    assert snapshot(store) == before


def test_quarantine_keeps_rows_unchanged_and_once(spark, scratch):
    store = empty_store(spark, f"{scratch}/store")
    odd = [("{ABC}", None, "/in/x ", None), ("{ABC}", None, "/in/x ", None), (None, 2, "/in/y", "N"), ("{ABC}", 1, "/in/x ", None)]
    rows = spark.createDataFrame([(*r, NOW1, NOW2) for r in odd], ARRIVALS)
    for _ in range(2):
        store.quarantine(rows)
    found = sorted(map(str, store.quarantined().collect()))
    assert found == sorted(map(str, rows.distinct().collect())) and len(found) == 3


STAMP = datetime(2026, 8, 1, 12, 0)


def entry(arrival: str, sequence: int, amount: str = "000000000000150", **other) -> tuple:
    row = dict(
        id=f"{arrival}-{sequence}", arrival_id=arrival, sequence=sequence, record_type="01", e2e_raw="E ", e2e="E",
        creditor_account="CR", contract_ref="CT", currency="ZAR", amount_raw=amount, amount=Decimal("1.50"),
        branch_code="BR", debtor_name="N", debtor_account="DR", acc_type_seq=None, mandate_ref=None,
        content_hash="h", version=0, created_at=STAMP, updated_at=STAMP,
    )
    return tuple((row | other).values())


def test_repair_and_rewrite(spark, scratch):
    rows = [
        entry("a", 1), entry("a", 1),
        entry("a", 2, e2e="old", id="z"), entry("a", 2, e2e="new", id="b", updated_at=STAMP + timedelta(seconds=1)),
        entry("a", 3, amount="000000000000999"), entry("a", 4, amount="12", content_hash=None, contract_ref=None),
    ]
    before = spark.createDataFrame(rows, TX_ENTRY)
    store = SpineStore(spark, f"{scratch}/store", None, before, None)
    ingest(spark, store, *tables(spark, {"/in/1": good(2)}, [(uid(1), 1, "/in/1", None)]), f"{scratch}/1", now=NOW1)
    old = store.entries()
    for _ in range(2):
        store.rewrite_entries(repair_entries)
        found = {(r["arrival_id"], r["sequence"]): r for r in store.entries().collect()}
        assert store.entries().count() == len(found) == 6
        assert found["a", 2]["e2e"] == "new"
        assert (found["a", 3]["amount"], found["a", 4]["amount"]) == (Decimal("9.99"), Decimal("1.50"))
        assert found["a", 4]["content_hash"] == hashlib.sha256(b"CR|DR|BR|12|ZAR|").hexdigest()
    assert old.where("arrival_id = 'a'").count() == 5  # a reader of the old table still sees it
    # Later runs go over the rewritten table.
    ingest(spark, store, *tables(spark, {"/in/2": good(5)}, [(uid(1), 2, "/in/2", None)]), f"{scratch}/2", now=NOW2)
    assert store.entries().where(F.col("arrival_id") == uid(1)).count() == 5
    assert store.entries().count() == 9


def test_a_rewrite_that_stops_changes_nothing_and_one_under_way_loses_no_run(spark, scratch):
    store = empty_store(spark, f"{scratch}/store")
    ingest(spark, store, *tables(spark, {"/in/1": good(3)}, [(uid(1), 1, "/in/1", None)]), f"{scratch}/1", now=NOW1)

    def meanwhile(entries):
        ingest(spark, store, *tables(spark, {"/in/2": good(2)}, [(uid(2), 1, "/in/2", None)]), f"{scratch}/2", now=NOW1)
        return repair_entries(entries)

    store.rewrite_entries(meanwhile)
    assert {r[0]: r[1] for r in store.entries().groupBy("arrival_id").count().collect()} == {uid(1): 3, uid(2): 2}
    before = snapshot(store)
    repair_entries(store.entries()).limit(1).write.parquet(f"{scratch}/store/entries_whole/run=99")
    assert snapshot(store) == before


def test_reconciled_arrivals(spark):
    def header(arrival, count):
        return (f"h{arrival}{count}", arrival, "M", "M", "", count, "C", "20260801", None, 2, 0, STAMP, STAMP)

    arrivals = spark.createDataFrame([(a, 1, "/p", None, STAMP) for a in "abcde"],
                                     "arrival_id string, attempt int, path string, original_name string, registered_at timestamp")
    outcomes = spark.createDataFrame([(a, 1, v, None, 1, STAMP) for a, v in [
        ("A", ACCEPTED), ("a", ACCEPTED), ("b", ACCEPTED), ("f", ACCEPTED), ("g", "BUSINESS_FILE_FATAL")]], RUN_OUTCOMES)
    headers = spark.createDataFrame([header("a", 2), header("a", 1), header("c", 1), header("F", 4)], TX_HEADER)
    entries = spark.createDataFrame([
        entry("a", 1), entry("a", 2), entry("a", 2), entry("a", 3), entry("c", 1), entry("d", 1),
        entry("f", 1), entry("f", 4), entry("f", 5)], TX_ENTRY)
    found = {r["arrival_id"]: tuple(r)[1:] for r in reconcile_stores(arrivals, outcomes, headers, entries).collect()}
    assert found == {
        "a": (True, True, 2, 3, 0, None),
        "b": (True, True, None, 0, 0, "accepted without header"),
        "c": (True, False, 1, 1, 0, "header without acceptance"),
        "d": (True, False, None, 1, 0, "entries without header"),
        "e": (True, False, None, 0, 0, None),
        "f": (False, True, 4, 3, 2, "entries missing"),
        "g": (False, False, None, 0, 0, None),
    }


def test_stored_rows_are_not_shuffled_for_a_long_listing(spark, scratch, capsys):
    store = empty_store(spark, f"{scratch}/store")
    ingest(spark, store, *tables(spark, TWO, [OLDER]), f"{scratch}/1", now=NOW1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the listing were above it
    try:
        store.entries().explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_many_keys_are_joined_not_listed(spark, capsys):
    rows = spark.range(5000).selectExpr("id % 7 as other", "cast(id as string) as key")
    kept = keep_keys(rows, spark.range(1500).selectExpr("cast(id * 2 as string) as key"), "key")
    assert kept.columns == rows.columns
    assert {int(r["key"]) for r in kept.collect()} == set(range(0, 3000, 2)) and kept.count() == 1500
    kept.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_tables_that_were_never_written_cost_nothing(spark, scratch):
    store = SpineStore(spark, f"{scratch}/store", outcomes=spark.range(3).selectExpr(
        "cast(id as string) arrival_id", "1 attempt", "'' verdict", "'' reason", "id run_id", "now() decided_at"))
    for rows, steps in ((store.headers(), ("Scan ExistingRDD", "Join")), (store.outcomes(), ("Scan ExistingRDD", "Union"))):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert not [step for step in steps if step in plan]
    assert (store.entries().count(), store.headers().count(), store.outcomes().count()) == (0, 0, 3)
    assert store.entries().dtypes == [(f.name, f.dataType.simpleString()) for f in TX_ENTRY.fields]
