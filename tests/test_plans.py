"""The physical plans keep the properties the jobs rely on at scale."""

from ledgerloom.operators.profile import file_facts
from ledgerloom.plans.ingest import profile_pairs
from ledgerloom.sources.arrivals import read_arrivals
from ledgerloom.sources.records import DEFAULT_BLOCK_BYTES
from ledgerloom.sources.spine import read_spine_entries
from ledgerloom.sources.tables import BookTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pending_paths_reach_the_line_scan(spark, data_dir):
    t = BookTables.read(spark, str(data_dir / "sf0.001"))
    pairs = read_arrivals(t.arrivals).valid.limit(3)
    records, _ = profile_pairs(pairs, t.book_files, t.book_lines, DEFAULT_BLOCK_BYTES)
    plan = plan_of(records)
    assert "PushedFilters: [IsNotNull(path), In(path" in plan or "In(path, [" in plan


def test_checks_neither_sort_nor_shuffle_lines(spark, data_dir):
    t = BookTables.read(spark, str(data_dir / "sf0.001"))
    numbers = plan_of(file_facts(t.book_lines).drop("header_text"))
    assert "Window" not in numbers and "SortAggregate" not in numbers
    shuffled = [line for line in numbers.splitlines() if "Exchange" in line]
    assert shuffled and not any("line#" in line for line in shuffled)


def test_stored_entries_are_read_by_pushed_ids(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    ids = spark.read.parquet(f"{folder}/spine_headers.parquet").select("arrival_id").limit(2)
    df = read_spine_entries(spark, f"{folder}/spine_entries.parquet", ids)
    assert "In(arrival_id, [" in plan_of(df)
