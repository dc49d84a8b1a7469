"""All faults of a refused book, and running totals of accounts."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from ledgerloom.operators.checks import judge
from ledgerloom.operators.faults import book_faults
from ledgerloom.operators.statements import account_statements
from ledgerloom.plans.ingest import profile_pairs
from ledgerloom.schemas import TX_ENTRY, TX_HEADER
from ledgerloom.sources.arrivals import read_arrivals
from tests.books import book, detail, header, stored, tables, uid

WHEN = datetime(2026, 8, 1, 12)


def faults_of(spark, files, arrivals, block_bytes=1 << 26):
    registry, listing, lines = tables(spark, files, arrivals)
    _, facts = profile_pairs(read_arrivals(registry).valid, listing, lines, block_bytes)
    found = book_faults(judge(facts), lines, block_bytes=block_bytes)
    return {tuple(r) for r in found.collect()}, found.count()


def test_every_fault_is_listed_where_it_stands(spark):
    # A made-up book with a wrong count, a bad amount, a cut line and two V1 details.
    lines = [
        header(count=9), detail(1), detail(2, amount="0000000001234X5"), detail(3)[:100],
        detail(4, version=1), detail(5, version=1),
    ]
    good = book([header(count=1), detail(1)])
    files = {"/in/bad.dat": book(lines), "/in/good.dat": good, "/in/none.dat": b""}
    arrivals = [
        (uid(1), 1, "/in/bad.dat", "OTHER01_M1.txt"), (uid(2), 1, "/in/good.dat", "CLNTA01_M1.txt"),
        (uid(3), 2, "/in/none.dat", None), (uid(4), 1, "/in/gone.dat", "C" * 17 + "_M1.txt"),
    ]
    at = [0, 110, 280, 450, 551, 713]
    expected = {
        (uid(1), 1, 0, 0, "header tx_count=9 but file has 5"),
        (uid(1), 1, 0, 0, "R-31 mismatch: filename client OTHER01 != header destination CLNTA01"),
        (uid(1), 1, 2, at[2], "bad amount"),
        (uid(1), 1, 3, at[3], "detail LRECL 100 matches no layout"),
        (uid(1), 1, 4, at[4], "mixed record lengths"),
        (uid(1), 1, 4, at[4], "V1 details disabled"),
        (uid(1), 1, 5, at[5], "mixed record lengths"),
        (uid(3), 2, None, None, "empty file"),
        (uid(4), 1, None, None, "file not found"),
        (uid(4), 1, None, None, "client token too long"),
    }
    assert faults_of(spark, files, arrivals) == (expected, len(expected))
    assert faults_of(spark, files, arrivals, block_bytes=150) == (expected, len(expected))


def entry(arrival, sequence, account, amount, currency="ZAR"):
    """A stored payment made up for the test."""
    return {
        "id": f"{arrival}-{sequence}", "arrival_id": arrival, "sequence": sequence, "creditor_account": account,
        "currency": currency, "amount": None if amount is None else Decimal(amount),
    }


def dated(id_, arrival, date, updated=WHEN):
    return {"id": id_, "arrival_id": arrival, "business_date": date, "updated_at": updated}


def test_statements_run_in_date_order(spark, scratch):
    headers = stored(
        spark, TX_HEADER,
        dated("h1", "a", "20260702"), dated("h2", "b", "20260701"),
        dated("h3", "b", "20260709", datetime(2026, 7, 1)),  # older, so its date doesn't count
    )
    entries = stored(
        spark, TX_ENTRY,
        entry("a", 1, "X", "1.10"), entry("a", 1, "X", "1.10"), entry("a", 2, "X", "2.20"), entry("b", 7, "X", "0.05"),
        entry("b", 1, "X", "9.00", "zar"), entry("b", 2, None, None), entry("lost", 1, "X", "100.00"),
    )
    got = {tuple(r) for r in account_statements(headers, entries, scratch, parts=3).collect()}
    assert got == {
        ("X", "ZAR", 1, "20260701", "b", 7, Decimal("0.05"), Decimal("0.05")),
        ("X", "ZAR", 2, "20260702", "a", 1, Decimal("1.10"), Decimal("1.15")),
        ("X", "ZAR", 3, "20260702", "a", 2, Decimal("2.20"), Decimal("3.35")),
        ("X", "zar", 1, "20260701", "b", 1, Decimal("9.00"), Decimal("9.00")),
        (None, "ZAR", 1, "20260701", "b", 2, None, None),
    }


def test_an_account_spread_over_many_ranges_adds_up(spark, scratch):
    headers = stored(spark, TX_HEADER, dated("h", "a", "20260701"))
    rows = [entry("a", n, "HOT" if n % 10 else f"C{n}", f"{n}.01") for n in range(1, 2001)]
    got = account_statements(headers, stored(spark, TX_ENTRY, *rows), scratch, parts=16)
    lines = defaultdict(list)
    for r in got.collect():
        lines[r["creditor_account"]].append((r["line_no"], r["sequence"], r["running_total"]))
    total, expected = Decimal(0), []
    for line, n in enumerate((n for n in range(1, 2001) if n % 10), 1):
        total += Decimal(f"{n}.01")
        expected.append((line, n, total))
    assert sorted(lines["HOT"]) == expected
    assert len(lines) == 201
    assert spark.read.parquet(f"{scratch}/ranges").select("_part").distinct().count() > 8


def test_no_stored_rows_give_no_statement(spark, scratch):
    empty = stored(spark, TX_HEADER), stored(spark, TX_ENTRY)
    assert account_statements(*empty, scratch).count() == 0
