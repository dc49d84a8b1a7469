from ledgerloom.operators.registry import finished_files
from ledgerloom.schemas import ARRIVALS, RUN_OUTCOMES
from ledgerloom.sources.arrivals import read_arrivals
from tests.books import T0, stored, uid


def test_only_files_that_no_run_will_read_are_finished(spark):
    rows = [(uid(1), 1, "/done"), (uid(1), 2, "/newer"), (uid(2), 1, "/below"), (uid(2), 2, "/top"),
            (uid(3), 1, "/shared"), (uid(1), 1, "/done"), ("no-uuid", 1, "/named"), (uid(4), 1, "/named"), (uid(5), 1, "/shared")]
    arrivals = read_arrivals(spark.createDataFrame([(*r, None, T0, T0) for r in rows], ARRIVALS))
    outcomes = stored(spark, RUN_OUTCOMES, *[
        {"arrival_id": uid(n), "attempt": a, "verdict": "BUSINESS_ACCEPTED"} for n, a in [(1, 1), (2, 2), (3, 1), (4, 1)]])
    finished = finished_files(arrivals.valid, arrivals.quarantine, outcomes)
    assert {r["path"] for r in finished.collect()} == {"/done", "/below", "/top"}
