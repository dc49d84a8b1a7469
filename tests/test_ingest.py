from datetime import datetime, timezone

from pyspark.sql import functions as F

from ledgerloom.operators.checks import ACCEPTED, FATAL, TECHNICAL
from ledgerloom.plans.ingest import IngestSettings, ingest
from ledgerloom.schemas import RUN_OUTCOMES, TX_ENTRY, TX_HEADER
from ledgerloom.sinks.store import SpineStore
from tests.books import book, detail, header, tables, uid

NOW1 = datetime(2026, 9, 1, 8, 0, tzinfo=timezone.utc)
NOW2 = datetime(2026, 9, 2, 8, 0, tzinfo=timezone.utc)


def empty_store(spark, root):
    return SpineStore(
        spark, root, spark.createDataFrame([], TX_HEADER), spark.createDataFrame([], TX_ENTRY),
        spark.createDataFrame([], RUN_OUTCOMES))


def good(n, client="CLNTA01", version=2):
    return book([header(count=n, client=client, version=f"{version:02d}")]
                + [detail(i, version=version) for i in range(1, n + 1)])


FILES = {
    "/in/ok.dat": good(4),
    "/in/fatal.dat": book([header(count=9)] + [detail(i) for i in (1, 2)]),
    "/in/tech.dat": book([header(count=2)] + [detail(1), detail(2, amount="00000000000001X")]),
    "/in/v1.dat": good(2, version=1),
}
ARRIVALS = [
    (uid(1), 1, "/in/ok.dat", "CLNTA01_M1.txt"),
    (uid(2), None, "/in/fatal.dat", None),
    (uid(3), 1, "/in/tech.dat", None),
    (uid(4), 1, "/in/v1.dat", None),
    ("NOT-A-UUID", 1, "/in/ok.dat", None),
]


def snapshot(store):
    e = sorted(tuple(r) for r in store.entries().collect())
    h = sorted(tuple(r) for r in store.headers().collect())
    o = sorted(tuple(r)[:4] for r in store.outcomes().collect())
    return e, h, o


def test_ingest_rerun_and_new_attempt(spark, scratch):
    arrivals, files, lines = tables(spark, FILES, ARRIVALS)
    store = empty_store(spark, f"{scratch}/store")
    run = ingest(spark, store, arrivals, files, lines, f"{scratch}/r1", now=NOW1)
    got = {r["arrival_id"]: r["verdict"] for r in run.verdicts.collect()}
    assert got == {uid(1): ACCEPTED, uid(2): FATAL, uid(3): TECHNICAL, uid(4): FATAL}
    assert [r["arrival_id"] for r in store.quarantined().collect()] == ["NOT-A-UUID"]
    entries = store.entries()
    assert entries.count() == 4
    assert entries.select("arrival_id").distinct().collect()[0][0] == uid(1)
    assert {r["version"] for r in entries.collect()} == {0}
    assert store.headers().count() == 1
    recorded = {(r["arrival_id"], r["verdict"]) for r in store.outcomes().collect()}
    assert recorded == {(uid(1), ACCEPTED), (uid(2), FATAL), (uid(4), FATAL)}
    before = snapshot(store)

    # A rerun only retries the technical failure and changes nothing.
    again = ingest(spark, store, arrivals, files, lines, f"{scratch}/r2", now=NOW2)
    assert [(r["arrival_id"], r["verdict"]) for r in again.verdicts.collect()] == [(uid(3), TECHNICAL)]
    assert snapshot(store) == before

    # A shorter second attempt: same keys overwritten, trailing entries kept.
    files2 = dict(FILES, **{"/in/ok2.dat": good(2)})
    arrivals2, bf2, bl2 = tables(spark, files2, ARRIVALS + [(uid(1), 2, "/in/ok2.dat", None)])
    old = {r["sequence"]: r for r in store.entries().collect()}
    third = ingest(spark, store, arrivals2, bf2, bl2, f"{scratch}/r3", now=NOW2)
    assert (uid(1), 2, ACCEPTED) in {(r[0], r[1], r[2]) for r in third.verdicts.collect()}
    new = {r["sequence"]: r for r in store.entries().collect()}
    assert sorted(new) == [1, 2, 3, 4]
    for s in (1, 2, 3, 4):
        assert new[s]["id"] == old[s]["id"]
        assert new[s]["created_at"] == old[s]["created_at"]
        assert new[s]["updated_at"] == old[s]["updated_at"]
    assert new[3]["e2e"] == old[3]["e2e"]
    h = store.headers().collect()
    assert len(h) == 1 and h[0]["tx_count"] == 2 and h[0]["client_token"] is None


def test_stop_after_entries_then_restart_equals_one_run(spark, scratch):
    arrivals, files, lines = tables(spark, FILES, ARRIVALS)
    whole = empty_store(spark, f"{scratch}/whole")
    ingest(spark, whole, arrivals, files, lines, f"{scratch}/w", now=NOW1)

    stopped = empty_store(spark, f"{scratch}/stopped")
    partial = ingest(spark, stopped, arrivals, files, lines, f"{scratch}/p", now=NOW1)
    # Undo the later writes by rebuilding a store that only has the entries,
    # as a run stopped right after its entry upsert would leave it.
    resumed = SpineStore(
        spark, f"{scratch}/resumed", spark.createDataFrame([], TX_HEADER), stopped.entries(),
        spark.createDataFrame([], RUN_OUTCOMES))
    ingest(spark, resumed, arrivals, files, lines, f"{scratch}/p2", now=NOW2)
    assert snapshot(resumed)[0] == snapshot(whole)[0]
    assert [r[:3] for r in snapshot(resumed)[1]] == [r[:3] for r in snapshot(whole)[1]]
    assert snapshot(resumed)[2] == snapshot(whole)[2]
    assert partial.verdicts.count() == 4


def test_v1_enabled_stores_v1_entries_without_version_fields(spark, scratch):
    arrivals, files, lines = tables(spark, FILES, ARRIVALS)
    store = empty_store(spark, f"{scratch}/store")
    run = ingest(spark, store, arrivals, files, lines, f"{scratch}/r", IngestSettings(v1_enabled=True), NOW1)
    got = {r["arrival_id"]: r["verdict"] for r in run.verdicts.collect()}
    assert got[uid(4)] == ACCEPTED
    v1 = store.entries().where(F.col("arrival_id") == uid(4)).collect()
    assert len(v1) == 2 and all(r["acc_type_seq"] is None and r["mandate_ref"] is None for r in v1)


def test_results_do_not_depend_on_blocks_or_partitions(spark, scratch):
    arrivals, files, lines = tables(spark, FILES, ARRIVALS)
    a = empty_store(spark, f"{scratch}/a")
    b = empty_store(spark, f"{scratch}/b")
    ingest(spark, a, arrivals, files, lines, f"{scratch}/ra", IngestSettings(block_bytes=64), NOW1)
    ingest(spark, b, arrivals, files, lines.coalesce(1), f"{scratch}/rb", IngestSettings(), NOW1)
    assert snapshot(a) == snapshot(b)


def test_stored_arrivals_with_unusual_ids_are_merged(spark, scratch):
    # Made-up stored rows whose arrival id needs escaping in folder names.
    odd_id = "LEGACY/1:%A"
    stored = spark.createDataFrame(
        [(f"id-{s}", odd_id, s, "01", "E", "E", "C", "", "ZAR", "000000000000100", None, "", "", "", None,
          None, "h", 0, NOW1.replace(tzinfo=None), NOW1.replace(tzinfo=None)) for s in (1, 2)], TX_ENTRY)
    store = SpineStore(spark, f"{scratch}/store", spark.createDataFrame([], TX_HEADER), stored,
                              spark.createDataFrame([], RUN_OUTCOMES))
    new = spark.createDataFrame(
        [(odd_id, 1, "02", "N", "N", "C", "", "ZAR", "000000000000200", None, "", "", "", None, None, "g")],
        "arrival_id string, sequence int, record_type string, e2e_raw string, e2e string, creditor_account string, "
        "contract_ref string, currency string, amount_raw string, amount decimal(18,2), branch_code string, "
        "debtor_name string, debtor_account string, acc_type_seq string, mandate_ref string, content_hash string")
    store.upsert_entries(new, NOW2)
    rows = {r["sequence"]: r for r in store.entries().collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["record_type"] == "02" and rows[1]["id"] == "id-1"
    assert rows[2]["record_type"] == "01"


def test_upsert_jobs_keep_one_row_per_key(spark, data_dir):
    """The merged tables hold every stored key plus every accepted new key,
    once each, with an id on every row."""
    from ledgerloom import jobs

    folder = str(data_dir / "odd")
    stored = spark.read.parquet(f"{folder}/spine_entries.parquet").select("arrival_id", "sequence")
    accepted = jobs.ingest_books(spark, folder).where(F.col("verdict") == ACCEPTED)
    new = jobs.parse_entries(spark, folder).join(accepted, ["arrival_id", "attempt"], "left_semi")
    expected = stored.union(new.select("arrival_id", "sequence")).distinct().count()
    merged = jobs.upsert_entries(spark, folder)
    assert merged.count() == expected
    assert merged.select("arrival_id", "sequence").distinct().count() == expected
    assert merged.select("id").distinct().count() == expected
    assert merged.where(F.col("id").isNull()).count() == 0
    headers = jobs.upsert_headers(spark, folder)
    header_keys = spark.read.parquet(f"{folder}/spine_headers.parquet").select("arrival_id").union(
        accepted.select("arrival_id")).distinct().count()
    assert headers.count() == header_keys == headers.select("arrival_id").distinct().count()


def entry_rows(arrival: str, count: int) -> list[tuple]:
    """Made-up entries without their bookkeeping columns."""
    return [(arrival, s, "01", "E", "E", "C", "", "ZAR", "000000000000100", None, "", "", "", None, None, "h")
            for s in range(1, count + 1)]


def test_rows_of_a_stopped_upsert_are_not_seen_and_none_are_lost(spark, scratch):
    schema = ("arrival_id string, sequence int, record_type string, e2e_raw string, e2e string, "
              "creditor_account string, contract_ref string, currency string, amount_raw string, "
              "amount decimal(18,2), branch_code string, debtor_name string, debtor_account string, "
              "acc_type_seq string, mandate_ref string, content_hash string")
    store = empty_store(spark, f"{scratch}/store")
    store.upsert_entries(spark.createDataFrame(entry_rows("a", 5) + entry_rows("b", 1), schema), NOW1)
    before = sorted(store.entries().collect())
    store.write_entries(spark.createDataFrame(entry_rows("a", 9) + entry_rows("c", 1), schema), NOW2)
    assert sorted(store.entries().collect()) == before
    # A shorter delivery keeps the trailing rows and touches no other arrival.
    store.upsert_entries(spark.createDataFrame(entry_rows("a", 2), schema), NOW2)
    assert sorted(store.entries().collect()) == before
    listed = spark.read.parquet(f"{scratch}/store/entries_listed").orderBy("run").collect()
    assert [r["arrival_id"] for r in listed][-1] == "a" and len(listed) == 3


def test_rows_that_are_stored_already_are_not_written_again(spark, scratch):
    schema = ("arrival_id string, sequence int, record_type string, e2e_raw string, e2e string, "
              "creditor_account string, contract_ref string, currency string, amount_raw string, "
              "amount decimal(18,2), branch_code string, debtor_name string, debtor_account string, "
              "acc_type_seq string, mandate_ref string, content_hash string")
    store = empty_store(spark, f"{scratch}/store")
    store.upsert_entries(spark.createDataFrame(entry_rows("a", 5) + entry_rows("b", 1), schema), NOW1)
    before = sorted(store.entries().collect())
    store.upsert_entries(spark.createDataFrame(entry_rows("a", 5), schema), NOW2)
    assert sorted(store.entries().collect()) == before
    assert store.version().runs == {1}
    store.upsert_entries(spark.createDataFrame(entry_rows("a", 5) + entry_rows("b", 2), schema), NOW2)
    assert spark.read.parquet(f"{scratch}/store/entries/run=2").select("arrival_id").distinct().count() == 1
    assert [r["sequence"] for r in store.entries().where("arrival_id = 'b'").orderBy("sequence").collect()] == [1, 2]


def test_book_files_are_read_once(spark, scratch):
    arrivals, files, lines = tables(spark, FILES, ARRIVALS)
    asked = []

    def read(paths):
        asked.append(paths)
        return lines.join(paths, "path", "left_semi")

    a, b = empty_store(spark, f"{scratch}/a"), empty_store(spark, f"{scratch}/b")
    ingest(spark, a, arrivals, files, read, f"{scratch}/ra", None, NOW1)
    ingest(spark, b, arrivals, files, lines, f"{scratch}/rb", None, NOW1)
    assert len(asked) == 1
    assert snapshot(a) == snapshot(b)
