from ledgerloom.plans.ingest import ingest
from ledgerloom.streaming.ingest_stream import start_ingest_stream, stream_verdicts
from tests.books import tables
from tests.test_ingest import ARRIVALS, FILES, NOW1, empty_store, snapshot


def test_stream_resumes_and_equals_one_run(spark, scratch):
    arrivals, files, lines = tables(spark, FILES, ARRIVALS)
    whole = empty_store(spark, f"{scratch}/whole")
    one_run = ingest(spark, whole, arrivals, files, lines, f"{scratch}/w", now=NOW1)

    registry = f"{scratch}/registry"
    rows = arrivals.collect()
    parts = [rows[:2], rows[2:4], rows[4:]]
    for i, part in enumerate(parts[:2]):
        spark.createDataFrame(part, arrivals.schema).coalesce(1).write.parquet(f"{registry}/r{i}")
    store = empty_store(spark, f"{scratch}/store")
    glob = f"{registry}/*/*.parquet"
    q = start_ingest_stream(spark, glob, store, lambda: (files, lines), f"{scratch}/s", max_files_per_trigger=1)
    q.awaitTermination()
    assert stream_verdicts(spark, f"{scratch}/s").count() == 4

    # Stopped; a new registry file lands; the restart resumes from the checkpoint.
    spark.createDataFrame(parts[2], arrivals.schema).coalesce(1).write.parquet(f"{registry}/r2")
    q = start_ingest_stream(spark, glob, store, lambda: (files, lines), f"{scratch}/s", max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(tuple(r) for r in stream_verdicts(spark, f"{scratch}/s").collect())
    assert got == sorted(tuple(r) for r in one_run.verdicts.collect())
    a, b = snapshot(store), snapshot(whole)
    assert [r[1:18] for r in a[0]] == [r[1:18] for r in b[0]]
    assert a[2] == b[2]
