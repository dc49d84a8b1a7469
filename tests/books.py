"""Building small books in memory for tests.

Every book here is made up for the tests: client codes, accounts, names and
amounts are invented.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.schemas import ARRIVALS, BOOK_FILES, BOOK_LINES


def field(value: str | bytes, width: int, fill: bytes = b" ", right: bool = False) -> bytes:
    raw = value.encode("latin-1") if isinstance(value, str) else value
    if len(raw) > width:
        raise ValueError(f"{raw!r} is wider than {width}")
    pad = fill * (width - len(raw))
    return pad + raw if right else raw + pad


def header(version: str = "02", count: int | str = 3, client: str = "CLNTA01",
           msg: str = "TEST", pad_to: int = 109) -> bytes:
    count_text = count if isinstance(count, str) else str(count)
    h = (
        field("0002", 4) + field(msg, 4) + field("RF", 2) + field("20260711120000", 14)
        + field(version, 2) + field("", 13) + field("202607111200", 13)
        + field(count_text, 14, b"0", right=True) + field(client, 35) + field("20260711", 8)
    )
    assert len(h) == 109
    return h + b" " * max(0, pad_to - 109)


def detail(seq: int, version: int = 2, amount: str | None = None, e2e: str | None = None,
           creditor: str = "CR1", debtor: str = "DR1", branch: str = "250001",
           contract: str = "CT1", name: bytes | str = "A DEBTOR", currency: str = "ZAR",
           acc: str = "DDA RCUR", mandate: str | None = None) -> bytes:
    amount = amount if amount is not None else f"{seq * 1234:015d}"
    d = (
        field("01", 2) + field(e2e or f"E2E-{seq}", 35) + field(creditor, 23) + field(contract, 14)
        + field(currency, 3) + field(amount, 15) + field(branch, 11) + field(name, 35)
        + field(debtor, 23)
    )
    if version >= 2:
        d += field(acc, 8)
    if version >= 3:
        d += field(mandate if mandate is not None else f"MND{seq}", 35)
    return d


def book(lines: list[bytes], final_lf: bool = True) -> bytes:
    body = b"\n".join(lines)
    return body + (b"\n" if final_lf and lines else b"")


def lines_of(path: str, content: bytes) -> list[tuple[str, int, bytes]]:
    """book_lines rows of one file: split at LF, with byte offsets."""
    rows, offset = [], 0
    if not content:
        return rows
    parts = content.split(b"\n")
    if content.endswith(b"\n"):
        parts = parts[:-1]
    for part in parts:
        rows.append((path, offset, part))
        offset += len(part) + 1
    return rows


T0 = datetime(2026, 8, 1, 12, 0, tzinfo=timezone.utc)


def tables(spark: SparkSession, files: dict[str, bytes],
           arrivals: list[tuple]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(arrivals, book_files, book_lines) frames for some files.

    ``arrivals`` rows are (arrival_id, attempt, path, original_name).
    """
    lines = [r for p, c in files.items() for r in lines_of(p, c)]
    listing = [(p, len(c), T0) for p, c in files.items()]
    arr = [(a, n, p, o, T0, T0) for a, n, p, o in arrivals]
    return (
        spark.createDataFrame(arr, ARRIVALS),
        spark.createDataFrame(listing, BOOK_FILES),
        spark.createDataFrame(lines, BOOK_LINES),
    )


def uid(n: int) -> str:
    return f"00000000-0000-0000-0000-{n:012d}"


def stored(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """A stored table made up for a test; columns that a row leaves out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
