"""Audits and reports on a few rows made up here, against results worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

from ledgerloom.operators import audits, classify, joins, parse, registry
from ledgerloom.schemas import ARRIVALS, BOOK_FILES, BOOK_LINES, RECORD_LAYOUTS, RUN_OUTCOMES, TX_ENTRY, TX_HEADER
from ledgerloom.sources.arrivals import read_arrivals
from tests.books import detail, header, stored, uid

NOON = datetime(2026, 8, 1, 12)


def result(df):
    """All rows, repeats included, in an order of their own."""
    return sorted((tuple(r) for r in df.collect()), key=str)


def payment(arrival, sequence, **columns):
    return {"id": f"{arrival}{sequence}", "arrival_id": arrival, "sequence": sequence} | columns


def headers_and_entries(spark):
    """Arrival a: one row written twice, one payment repeated, one row beyond the
    declared count.  Arrival b: header only.  Arrival c: a repeat of a's payment."""
    headers = stored(
        spark, TX_HEADER,
        {"id": "h1", "arrival_id": "a", "tx_count": 2, "initg_pty": "CLNT", "business_date": "20260801"},
        {"id": "h2", "arrival_id": "b", "tx_count": 0, "initg_pty": "CLNT", "business_date": "20260801"},
        {"id": "h3", "arrival_id": "c", "tx_count": 1, "initg_pty": "CLNT", "business_date": "20260802"},
    )
    first = payment("a", 1, e2e="E1", content_hash="x", amount_raw="000000000000150", amount=Decimal("1.50"), mandate_ref="M")
    entries = stored(
        spark, TX_ENTRY, first, first,
        payment("a", 2, e2e="E2", content_hash="x", amount_raw="000000000000150", amount=Decimal("1.50")),
        payment("a", 3, e2e="E3", content_hash="y", amount_raw="000000000000700", amount=Decimal("0.70")),
        payment("c", 1, e2e="E4", content_hash="x", amount_raw="00000000000015X", amount=Decimal("1.50")),
    )
    return headers, entries


def test_counts_of_stored_entries(spark):
    headers, entries = headers_and_entries(spark)
    assert result(audits.count_entries(headers, entries)) == [("a", 3), ("b", 0), ("c", 1)]
    assert result(audits.audit_sequences(headers, entries)) == [
        ("a", 2, 4, 3, 3, False), ("b", 0, 0, 0, None, True), ("c", 1, 1, 1, 1, True)]
    assert result(audits.mandate_coverage(entries)) == [("a", 1, 2), ("c", 0, 1)]
    assert result(audits.audit_amounts(entries)) == [("a", 3, 1), ("c", 1, 1)]
    assert result(audits.stale_trailing_entries(headers, entries)) == [("a", 3, 2, "E3", Decimal("0.70"))]


def test_repeated_payments_and_totals(spark):
    headers, entries = headers_and_entries(spark)
    assert result(audits.duplicate_exposure(entries)) == [("a", 3, 1, Decimal("1.50")), ("c", 1, 0, Decimal("0.00"))]
    assert result(audits.cross_arrival_repeats(entries)) == [("x", 2, 3, "a")]
    assert result(audits.client_day_totals(headers, entries)) == [
        ("CLNT", "20260801", 2, 3, Decimal("3.70")), ("CLNT", "20260802", 1, 1, Decimal("1.50"))]


def test_entries_are_listed_in_file_order(spark):
    entries = stored(spark, TX_ENTRY, *[payment("a", n, e2e=f"E{n}", content_hash="x") for n in (10, 2, 1)], payment("b", 1))
    assert [tuple(r) for r in audits.list_entries(entries, "a").collect()] == [(1, "E1", "x"), (2, "E2", "x"), (10, "E10", "x")]
    assert audits.busiest_arrival(entries).first()["arrival_id"] == "a"


def test_broken_constraints_are_counted(spark):
    headers = stored(spark, TX_HEADER, {"arrival_id": "a", "client_token": "C" * 17}, {"arrival_id": "a"}, {"arrival_id": "b"})
    found = dict(result(audits.check_constraints_headers(headers)))
    assert (found["not_null:arrival_id"], found["not_null:tx_count"]) == (0, 3)
    assert (found["max_width:client_token"], found["max_width:msg_id"], found["unique:arrival_id"]) == (1, 0, 2)
    wide = {"debtor_name": "N" * 36, "currency": "ZAR"}
    entries = stored(spark, TX_ENTRY, payment("a", 1, **wide), payment("a", 1), payment("a", 2))
    found = dict(result(audits.check_constraints_entries(entries)))
    assert (found["not_null:sequence"], found["not_null:currency"]) == (0, 2)
    assert (found["max_width:debtor_name"], found["max_width:currency"], found["unique:arrival_id,sequence"]) == (1, 0, 2)


def test_fields_of_a_new_delivery_are_compared(spark):
    old = stored(spark, TX_ENTRY, payment("a", 1, amount=Decimal("1.50"), branch_code="B"), payment("a", 2))
    new = stored(spark, TX_ENTRY, payment("a", 1, amount=Decimal("1.51"), branch_code="B"), payment("a", 3))
    cells = {r["field"]: tuple(r)[3:] for r in joins.diff_fields(new, old).collect()}
    assert len(cells) == 14
    assert cells["amount"] == ("1.50", "1.51", False)
    assert cells["branch_code"] == ("B", "B", True)
    assert cells["mandate_ref"] == (None, None, True)


def test_records_are_classified_and_cut(spark):
    lines = [header(), detail(1, version=1), detail(2), detail(3, version=3), detail(4)[:100]]
    texts = [(n, line.decode("latin-1"), len(line)) for n, line in enumerate(lines)]
    records = spark.createDataFrame([("/in/a", *t) for t in texts], "path string, record_index long, line string, length int")
    assert [r[2] for r in result(classify.classify_records(records))] == ["HEADER", "V1", "V2", "V3", "UNKNOWN"]
    layouts = spark.createDataFrame([
        ("HEADER", "business_date", 101, 8), ("V1", "currency", 74, 3), ("V3", "mandate_ref", 169, 35)], RECORD_LAYOUTS)
    assert result(classify.cut_fields(records, layouts)) == [
        ("/in/a", 0, "HEADER", "business_date", "20260711"), ("/in/a", 1, "V1", "currency", "ZAR"),
        ("/in/a", 3, "V3", "mandate_ref", "MND3".ljust(35))]
    assert result(parse.canonical_refs(records)) == [("/in/a", n, f"E2E-{n}".ljust(35), f"E2E-{n}") for n in (1, 2, 3)]


def outcome(arrival, attempt, verdict, hour, reason=None):
    return {"arrival_id": arrival, "attempt": attempt, "verdict": verdict, "reason": reason, "run_id": hour,
            "decided_at": datetime(2026, 8, 1 + hour // 24, hour % 24)}


def test_outcomes_of_arrivals_and_days(spark):
    first = outcome("A", None, "BUSINESS_FILE_FATAL", 1, "empty file")
    outcomes = stored(
        spark, RUN_OUTCOMES, first, first, outcome("a", 2, "BUSINESS_ACCEPTED", 30), outcome("b", 1, "BUSINESS_ACCEPTED", 2))
    assert result(registry.latest_outcomes(outcomes)) == [
        ("a", 2, 2, "BUSINESS_ACCEPTED", None), ("b", 1, 1, "BUSINESS_ACCEPTED", None)]
    assert {tuple(r) for r in registry.verdicts_by_day(outcomes).collect()} == {
        (date(2026, 8, 1), "BUSINESS_FILE_FATAL", 1), (date(2026, 8, 1), "BUSINESS_ACCEPTED", 1),
        (date(2026, 8, 2), "BUSINESS_ACCEPTED", 1)}


def test_files_and_the_arrivals_that_name_them(spark):
    files = spark.createDataFrame([("/in/a", 7, NOON), ("/in/b", 3, NOON), ("/in/c", 0, NOON)], BOOK_FILES)
    lines = spark.createDataFrame([("/in/a", 0, b"one"), ("/in/b", 0, b"1"), ("/in/b", 2, b"")], BOOK_LINES)
    registered = [(uid(1), 1, "/in/a"), (uid(2), 1, "/in/a"), (uid(2), 2, "/in/gone"), (uid(3), 1, "/in/gone")]
    arrivals = spark.createDataFrame([(*r, None, NOON, NOON) for r in registered], ARRIVALS)
    assert [r[:3] for r in result(registry.orphan_files(files, lines, arrivals))] == [("/in/b", 3, 2), ("/in/c", 0, 0)]
    assert result(registry.shared_path_arrivals(read_arrivals(arrivals).valid, files)) == [
        ("/in/a", 2, True), ("/in/gone", 2, False)]


def test_message_ids_under_several_arrivals(spark):
    new = stored(spark, TX_HEADER, {"arrival_id": "b", "msg_id": "M1"}, {"arrival_id": "c", "msg_id": "M2"})
    old = stored(spark, TX_HEADER, {"arrival_id": "a", "msg_id": "M1"}, {"arrival_id": "c", "msg_id": "M2"})
    assert result(registry.repeated_messages(new, old)) == [("M1", 2, "a")]
