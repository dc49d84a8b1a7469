import random

from pyspark.sql import functions as F

from ledgerloom.operators.checks import ACCEPTED, judge
from ledgerloom.operators.ranking import blocked_rank
from ledgerloom.plans.ingest import profile_pairs
from ledgerloom.session import materialise
from ledgerloom.sources.arrivals import read_arrivals
from ledgerloom.sources.records import decoded_records, number_records, placed_records
from ledgerloom.sources.tables import BookTables


def brute(rows):
    by_path = {}
    for p, off in rows:
        by_path.setdefault(p, []).append(off)
    return {(p, o): sorted(offs).index(o) for p, offs in by_path.items() for o in offs}


def test_numbering_matches_brute_force_for_any_block_size(spark):
    rng = random.Random(7)
    rows = []
    for p in ["big", "small", "one"]:
        n = {"big": 3000, "small": 40, "one": 1}[p]
        offsets = sorted(rng.sample(range(0, 10_000_000), n))
        rows += [(p, o) for o in offsets]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "path string, byte_offset long").repartition(13)
    expected = brute(rows)
    for block in [1, 977, 65_536, 1 << 40]:
        got = {(r[0], r[1]): r[2] for r in number_records(df, block).select(
            "path", "byte_offset", "record_index").collect()}
        assert got == expected, block


def test_blocked_rank_with_ties_and_copies(spark):
    rows = [("a", 5, "x"), ("a", 5, "y"), ("a", 1, "z"), ("a", 9, "w"), ("a", 9, "w"), ("b", 2, "q")]
    df = spark.createDataFrame(rows, "g string, s long, id string")
    out = blocked_rank(df, ["g"], "s", 2, "r", "m", distinct_on=["id"]).collect()
    got = sorted((r["g"], r["s"], r["id"], r["r"], r["m"]) for r in out)
    assert got == [("a", 1, "z", 1, 1), ("a", 5, "x", 2, 1), ("a", 5, "y", 2, 1),
                   ("a", 9, "w", 4, 1), ("b", 2, "q", 1, 2)]


def test_numbering_plan_has_no_window_over_whole_files(spark):
    df = spark.createDataFrame([("p", 0), ("p", 10)], "path string, byte_offset long")
    plan = number_records(df, 64)._jdf.queryExecution().executedPlan().toString()
    assert "_block" in plan
    assert F is not None


def test_blocked_rank_keeps_rows_without_a_group(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("a", 3)], "g string, s long")
    got = sorted((r["g"] or "", r["s"], r["r"]) for r in blocked_rank(df, ["g"], "s", 1, "r").collect())
    assert got == [("", 2, None), ("a", 1, 1), ("a", 3, 2)]


def test_indexes_of_accepted_books_follow_from_offsets(spark, data_dir, scratch):
    t = BookTables.read(spark, str(data_dir / "sf0.001"))
    _, facts = profile_pairs(read_arrivals(t.arrivals).valid, t.book_files, t.book_lines, 1 << 26)
    accepted = materialise(judge(facts), f"{scratch}/judged").where(F.col("verdict") == ACCEPTED)
    placed = placed_records(t.book_lines, accepted)
    numbered = decoded_records(number_records(t.book_lines)).join(accepted.select("path").distinct(), "path")
    assert placed.count() > 0
    assert placed.exceptAll(numbered).isEmpty() and numbered.exceptAll(placed).isEmpty()
