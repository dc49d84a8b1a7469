"""Books sent again, against a comparison of every two arrivals."""

import random

import pytest

from ledgerloom import jobs
from ledgerloom.operators.resent import resent_books
from ledgerloom.schemas import TX_ENTRY
from tests.books import stored


def compared(held):
    """The expected rows for {arrival: set of fingerprints}."""
    found = set()
    for arrival, own in held.items():
        others = {o: len(own & theirs) for o, theirs in held.items() if o != arrival and own & theirs}
        if others:
            closest = min(others, key=lambda o: (-others[o], o))
            elsewhere = set().union(*(held[o] for o in others))
            found.add((arrival, len(own), len(own & elsewhere), closest, others[closest]))
    return found


def payments(spark, held):
    """Stored payments made up for the test, each written twice."""
    rows = [{"arrival_id": a, "sequence": n, "content_hash": h} for a, own in held.items() for n, h in enumerate(sorted(own))]
    return stored(spark, TX_ENTRY, *rows, *rows, {"arrival_id": "unhashed"}, {"arrival_id": "a000"})


@pytest.mark.parametrize("common", [1, 4, 1000])
def test_closest_arrivals_are_exact(spark, scratch, common):
    draw = random.Random(7)
    held = {}
    for n in range(60):
        fees = {f"fee{k}" for k in range(4) if draw.random() < 0.6}
        held[f"a{n:03}"] = fees | {f"p{draw.randrange(90)}" for _ in range(draw.randrange(6))}
    held["b1"] = held["b2"] = {f"q{k}" for k in range(50)}  # a whole book sent twice
    held["b0"] = {f"q{k}" for k in range(20)} | {"fee0"}  # and a part of it
    held["alone"] = {"only here"}
    found = [tuple(r) for r in resent_books(payments(spark, held), scratch, common).collect()]
    assert len(found) == len(set(found))
    assert set(found) == compared(held)


def test_no_payments_give_no_rows(spark, scratch):
    assert resent_books(stored(spark, TX_ENTRY), scratch).count() == 0


def test_books_of_a_run_are_compared_with_stored_ones(spark, data_dir):
    folder = str(data_dir / "odd")
    held = {}
    for r in jobs.upsert_entries(spark, folder).where("content_hash is not null").collect():
        held.setdefault(r["arrival_id"], set()).add(r["content_hash"])
    assert {tuple(r) for r in jobs.resent_books(spark, folder).collect()} == compared(held)
