"""Each bad book is one change to a valid book of three V2 details."""

from pyspark.sql import functions as F

from ledgerloom.operators import checks
from ledgerloom.plans.ingest import profile_pairs
from ledgerloom.sources.arrivals import read_arrivals
from tests.books import book, detail, header, tables, uid

NAME = "CLNTA01_MSG1.txt"


def valid_lines(n=3, version=2, pad_to=109, **kw):
    return [header(version=f"{version:02d}", count=n, pad_to=pad_to, **kw)] + [
        detail(i, version=version) for i in range(1, n + 1)
    ]


def verdict_of(spark, content, name=NAME, v1_enabled=False, block_bytes=1 << 26):
    arrivals, files, lines = tables(spark, {"/in/a.dat": content}, [(uid(1), 1, "/in/a.dat", name)])
    pairs = read_arrivals(arrivals).valid
    _, facts = profile_pairs(pairs, files, lines, block_bytes)
    row = checks.decide_verdicts(facts, v1_enabled).first()
    return row["verdict"], row["reason"]


ACC = (checks.ACCEPTED, None)


def test_valid_book_and_harmless_variants(spark):
    assert verdict_of(spark, book(valid_lines())) == ACC
    assert verdict_of(spark, book(valid_lines(pad_to=169))) == ACC
    assert verdict_of(spark, book(valid_lines(), final_lf=False)) == ACC
    assert verdict_of(spark, book(valid_lines(), final_lf=False), block_bytes=7) == ACC
    assert verdict_of(spark, book(valid_lines()), name=None) == ACC
    assert verdict_of(spark, book(valid_lines()), name="not a name.txt") == ACC
    assert verdict_of(spark, book([header(count=0)])) == ACC
    assert verdict_of(spark, book([header(count="+0000000000003")] + valid_lines()[1:])) == ACC
    assert verdict_of(spark, book(valid_lines(version=3))) == ACC


def test_business_rejections(spark):
    assert verdict_of(spark, b"") == (checks.FATAL, "empty file")
    short = valid_lines()
    short[0] = short[0][:80]
    assert verdict_of(spark, book(short)) == (checks.FATAL, checks.REASON_SHORT_HEADER)
    cut = valid_lines()
    cut[-1] = cut[-1][:100]
    assert verdict_of(spark, book(cut)) == (checks.FATAL, "detail LRECL 100 matches no layout")
    assert verdict_of(spark, book(valid_lines()) + b"\n") == (
        checks.FATAL, "detail LRECL 0 matches no layout")
    crlf = book(valid_lines()).replace(b"\n", b"\r\n")
    assert verdict_of(spark, crlf) == (checks.FATAL, "detail LRECL 170 matches no layout")
    lines = valid_lines()
    lines[0] = header(count=4)
    assert verdict_of(spark, book(lines)) == (checks.FATAL, "header tx_count=4 but file has 3")
    lines[0] = header(count="-0000000000004")
    assert verdict_of(spark, book(lines)) == (checks.FATAL, "header tx_count=-4 but file has 3")
    assert verdict_of(spark, book(valid_lines()), name="OTHER01_M1.txt") == (
        checks.FATAL, "R-31 mismatch: filename client OTHER01 != header destination CLNTA01")
    assert verdict_of(spark, book(valid_lines()), name="clnta01_M1.txt")[0] == checks.FATAL
    both = valid_lines()
    both[0] = header(count=9)
    assert verdict_of(spark, book(both), name="OTHER01_M1.txt") == (
        checks.FATAL, "header tx_count=9 but file has 3")
    assert verdict_of(spark, book(valid_lines(version=1))) == (checks.FATAL, checks.REASON_V1_DISABLED)


def test_technical_failures(spark):
    mixed = valid_lines()
    mixed[2] = detail(2, version=3)
    assert verdict_of(spark, book(mixed)) == (checks.TECHNICAL, "mixed record lengths")
    bom = b"\xef\xbb\xbf" + book(valid_lines())
    assert verdict_of(spark, bom)[0] != checks.ACCEPTED
    v1 = [header(count=3)] + [detail(i, version=1) for i in (1, 2, 3)]
    assert verdict_of(spark, book(v1)) == (checks.TECHNICAL, "V1 details disabled")
    lines = valid_lines()
    lines[0] = header(version="0A")
    assert verdict_of(spark, book(lines)) == (checks.TECHNICAL, "bad version")
    lines[0] = header(count="00000000003X")
    assert verdict_of(spark, book(lines)) == (checks.TECHNICAL, "bad count")
    lines[0] = header(count="99999999999999")
    assert verdict_of(spark, book(lines)) == (checks.TECHNICAL, "bad count")
    lines = valid_lines()
    lines[2] = detail(2, amount="0000000001234X5")
    assert verdict_of(spark, book(lines)) == (checks.TECHNICAL, "bad amount")
    long_name = "C" * 17 + "_M1.txt"
    lines = valid_lines(client="C" * 17)
    assert verdict_of(spark, book(lines), name=long_name) == (checks.TECHNICAL, "client token too long")


def test_v1_enabled(spark):
    assert verdict_of(spark, book(valid_lines(version=1)), v1_enabled=True) == ACC
    v1 = [header(count=3)] + [detail(i, version=1) for i in (1, 2, 3)]
    assert verdict_of(spark, book(v1), v1_enabled=True) == ACC


def test_each_check_flags_on_its_own(spark):
    lines = valid_lines()
    lines[0] = header(count=4, version="01")
    arrivals, files, blines = tables(
        spark, {"/in/a.dat": book(lines)}, [(uid(1), 1, "/in/a.dat", "OTHER_M.txt")])
    _, facts = profile_pairs(read_arrivals(arrivals).valid, files, blines, 1 << 26)
    assert checks.check_version(facts).count() == 1
    assert checks.check_declared_count(facts).count() == 1
    assert checks.check_filename(facts).count() == 1
    assert checks.check_framing(facts).count() == 0


def test_missing_file_is_technical_and_pairs_judged_apart(spark):
    content = book(valid_lines())
    arrivals, files, lines = tables(spark, {"/in/a.dat": content}, [
        (uid(1), 1, "/in/a.dat", NAME), (uid(2), 1, "/in/a.dat", "OTHER01_M.txt"),
        (uid(3), None, "/in/gone.dat", NAME)])
    _, facts = profile_pairs(read_arrivals(arrivals).valid, files, lines, 1 << 26)
    got = {r["arrival_id"]: (r["verdict"], r["reason"]) for r in checks.decide_verdicts(facts).collect()}
    assert got[uid(1)] == ACC
    assert got[uid(2)][0] == checks.FATAL
    assert got[uid(3)] == (checks.TECHNICAL, "file not found")
    assert facts.where(F.col("arrival_id") == uid(3)).first()["attempt"] == 1
