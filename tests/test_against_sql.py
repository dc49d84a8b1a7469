"""Every job that has a DuckDB statement of its result must agree with it.

The statements derive results straight from the tables, sharing no code
with the jobs.
"""

import datetime
import decimal
from pathlib import Path

import duckdb
import pytest

from ledgerloom import jobs

SQL = Path(jobs.__file__).resolve().parent / "sql"
TABLES = ["arrivals", "book_files", "book_lines", "run_outcomes", "spine_headers",
          "spine_entries", "record_layouts"]
ORDERED = {"list_entries"}


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows(raw):
    return [tuple(norm(x) for x in r) for r in raw]


def key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    """The smallest scale, and a copy with nulls, repeated rows and keys."""
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL.glob("*.sql")))
def test_job_matches_sql(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    got, cols = rows(df.collect()), df.columns
    rel = duck.sql((SQL / f"{name}.sql").read_text())
    expected = rows(rel.fetchall())
    assert cols == rel.columns
    if name not in ORDERED:
        got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert got == expected


STORED_TABLE_AUDITS = [
    "audit_amounts", "audit_sequences", "check_constraints_entries", "check_constraints_headers",
    "client_day_totals", "count_entries", "cross_arrival_repeats", "duplicate_exposure",
    "latest_outcomes", "list_entries", "mandate_coverage", "read_spine", "scan_duplicates",
    "stale_trailing_entries", "verdicts_by_day",
]


@pytest.fixture(scope="module")
def large(data_dir):
    folder = str(data_dir / "sf0.1")
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con
