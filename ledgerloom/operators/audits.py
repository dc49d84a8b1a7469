"""Audits and reports over the stored header and entry tables.

The entry table's ``id`` identifies a stored row: rows written twice are
exact copies sharing their id.  "Distinct rows" are therefore taken by id,
which shuffles only the columns an audit needs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import is_amount_text
from ledgerloom.operators.ranking import blocked_rank
from ledgerloom.session import broadcast_if_small

# Sequences per block when ranking repeats inside one arrival and hash.
SEQUENCE_BLOCK = 1 << 16
TOTAL_TYPE = "decimal(38,2)"


def distinct_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """One row per stored entry row; copies written twice count once."""
    cols = ["id", *[c for c in columns if c != "id"]] if columns else entries.columns
    return entries.select(*cols).dropDuplicates(["id"])


def count_entries(headers: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries per stored header; 0 for a header-only file."""
    counts = (
        entries.groupBy("arrival_id").agg(F.count_distinct("id").alias("entries"))
    )
    return (
        headers.select("arrival_id").distinct()
        .join(counts, "arrival_id", "left")
        .select("arrival_id", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"))
    )


def audit_sequences(headers: DataFrame, entries: DataFrame) -> DataFrame:
    """Rows as stored, distinct sequences and declared count must agree."""
    declared = headers.groupBy("arrival_id").agg(F.max("tx_count").alias("tx_count"))
    stored = entries.groupBy("arrival_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("sequence").alias("distinct_sequences"),
        F.max("sequence").alias("max_sequence"),
    )
    j = declared.join(stored, "arrival_id", "left")
    rows = F.coalesce("stored_rows", F.lit(0)).cast("long")
    seqs = F.coalesce("distinct_sequences", F.lit(0)).cast("long")
    return j.select(
        "arrival_id",
        "tx_count",
        rows.alias("stored_rows"),
        seqs.alias("distinct_sequences"),
        F.col("max_sequence").cast("int").alias("max_sequence"),
        F.coalesce((rows == seqs) & (seqs == F.col("tx_count")), F.lit(False)).alias("consistent"),
    )


def mandate_coverage(entries: DataFrame) -> DataFrame:
    d = distinct_entries(entries, "arrival_id", "mandate_ref")
    return d.groupBy("arrival_id").agg(
        F.count("mandate_ref").alias("with_mandate"),
        F.count_if(F.col("mandate_ref").isNull()).alias("without_mandate"),
    )


def audit_amounts(entries: DataFrame, amount_scale: int = 2) -> DataFrame:
    """Rows whose decimal amount is not their raw digits scaled exactly."""
    d = distinct_entries(entries, "arrival_id", "amount_raw", "amount")
    raw = F.col("amount_raw")
    exact = raw.cast("decimal(15,0)") * F.lit(Decimal(1).scaleb(-amount_scale))
    ok = is_amount_text(raw) & F.col("amount").isNotNull()
    mismatch = ~ok | (F.when(ok, F.col("amount") != exact).otherwise(F.lit(True)))
    return d.groupBy("arrival_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(mismatch).alias("mismatched")
    )


def duplicate_ranks(entries: DataFrame, *carry: str) -> DataFrame:
    """Distinct rows with a hash, ranked by sequence inside (arrival, hash).

    Uses ``blocked_rank`` so that one payment repeated a great many times in
    one file does not gather into a single task.
    """
    rows = entries.select("id", "arrival_id", "sequence", "content_hash", *carry).where(
        F.col("content_hash").isNotNull()
    )
    return blocked_rank(
        rows,
        ["arrival_id", "content_hash"],
        "sequence",
        SEQUENCE_BLOCK,
        rank_name="dup_rank",
        group_min_name="first_sequence",
        distinct_on=["id"],
    )


def scan_duplicates(entries: DataFrame) -> DataFrame:
    """Flag repeats of an earlier payment in the same arrival; drop nothing."""
    return duplicate_ranks(entries).select(
        "arrival_id",
        "sequence",
        "content_hash",
        F.col("dup_rank").cast("int").alias("dup_rank"),
        F.col("first_sequence").cast("int").alias("first_sequence"),
    )


def duplicate_exposure(entries: DataFrame) -> DataFrame:
    """Per arrival: rows considered, repeats and the money the repeats carry."""
    ranked = duplicate_ranks(entries, "amount")
    repeat = F.col("dup_rank") > 1
    return ranked.groupBy("arrival_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(repeat).alias("repeats"),
        F.coalesce(
            F.sum(F.when(repeat, F.col("amount"))).cast(TOTAL_TYPE),
            F.lit(Decimal("0.00")).cast(TOTAL_TYPE),
        ).alias("repeat_amount"),
    )


def cross_arrival_repeats(entries: DataFrame) -> DataFrame:
    """Fingerprints stored under more than one arrival."""
    d = distinct_entries(entries, "arrival_id", "content_hash").where(
        F.col("content_hash").isNotNull()
    )
    return (
        d.groupBy("content_hash")
        .agg(
            F.count_distinct("arrival_id").alias("arrivals"),
            F.count(F.lit(1)).alias("rows"),
            F.min("arrival_id").alias("first_arrival_id"),
        )
        .where(F.col("arrivals") >= 2)
    )


def _entry_totals(entries: DataFrame) -> DataFrame:
    """Entry rows and amount per arrival, aggregated before any join."""
    d = distinct_entries(entries, "arrival_id", "amount")
    return d.groupBy("arrival_id").agg(
        F.count(F.lit(1)).alias("_entries"), F.sum("amount").cast(TOTAL_TYPE).alias("_amount")
    )


def client_day_totals(headers: DataFrame, entries: DataFrame) -> DataFrame:
    """Stored files, payments and money per client and business date."""
    h = headers.select("arrival_id", "initg_pty", "business_date").distinct()
    j = h.join(_entry_totals(entries), "arrival_id", "left")
    zero = F.lit(Decimal("0.00")).cast(TOTAL_TYPE)
    return j.groupBy("initg_pty", "business_date").agg(
        F.count_distinct("arrival_id").alias("files"),
        F.coalesce(F.sum("_entries"), F.lit(0)).cast("long").alias("entries"),
        F.coalesce(F.sum("_amount"), zero).cast(TOTAL_TYPE).alias("amount_total"),
    )


def stale_trailing_entries(headers: DataFrame, entries: DataFrame) -> DataFrame:
    """Stored entries beyond their header's declared count."""
    declared = headers.groupBy("arrival_id").agg(F.max("tx_count").alias("tx_count"))
    d = distinct_entries(entries, "arrival_id", "sequence", "e2e", "amount")
    # One row per header: broadcast after a size check, so an arrival holding
    # a large share of the entries is not gathered into one task.
    return d.join(broadcast_if_small(declared), "arrival_id").where(F.col("sequence") > F.col("tx_count")).select(
        "arrival_id", "sequence", "tx_count", "e2e", "amount"
    )


def busiest_arrival(entries: DataFrame) -> DataFrame:
    """The arrival with the most distinct rows, ties to the smallest id."""
    return (
        entries.groupBy("arrival_id")
        .agg(F.count_distinct("id").alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("arrival_id").asc())
        .limit(1)
        .select("arrival_id")
    )


def list_entries(entries: DataFrame, arrival_id: str) -> DataFrame:
    """One arrival's payments in file order."""
    d = distinct_entries(
        entries.where(F.col("arrival_id") == F.lit(arrival_id)), "sequence", "e2e", "content_hash"
    )
    return d.select("sequence", "e2e", "content_hash").orderBy(
        F.col("sequence").asc_nulls_last(),
        F.col("e2e").asc_nulls_last(),
        F.col("content_hash").asc_nulls_last(),
    )


def _rules_frame(df: DataFrame, rules: list[tuple[str, object]]) -> DataFrame:
    agg = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("long").alias("violations"))
                for i, (name, _) in enumerate(rules)
            ]
        )
    )
    return agg.select(stack.alias("_r")).select("_r.rule", "_r.violations")


def check_constraints(
    table: DataFrame, not_null: list[str], max_width: list[tuple[str, int]], key: list[str]
) -> DataFrame:
    """One row per declared rule with its number of violating rows.

    All column rules are counted in one pass; key uniqueness needs one
    aggregation by the key.
    """
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in not_null]
    rules += [
        (f"max_width:{c}", F.coalesce(F.length(c) > w, F.lit(False))) for c, w in max_width
    ]
    per_column = _rules_frame(table, rules)
    dup = (
        table.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit("unique:" + ",".join(key)).alias("rule"), "violations")
    )
    return per_column.unionByName(dup)


HEADER_NOT_NULL = [
    "arrival_id", "msg_id_raw", "msg_id", "created_ts", "tx_count", "initg_pty",
    "business_date", "layout_version", "id", "version", "created_at", "updated_at",
]
HEADER_MAX_WIDTH = [
    ("msg_id_raw", 35), ("msg_id", 35), ("created_ts", 14), ("initg_pty", 35),
    ("business_date", 8), ("client_token", 16),
]
ENTRY_NOT_NULL = [
    "arrival_id", "sequence", "record_type", "e2e_raw", "e2e", "creditor_account", "currency",
    "amount_raw", "amount", "id", "version", "created_at", "updated_at",
]
ENTRY_MAX_WIDTH = [
    ("record_type", 2), ("e2e_raw", 35), ("e2e", 35), ("creditor_account", 23),
    ("contract_ref", 14), ("currency", 3), ("amount_raw", 15), ("branch_code", 11),
    ("debtor_name", 35), ("debtor_account", 23), ("acc_type_seq", 8), ("mandate_ref", 35),
    ("content_hash", 64),
]


def check_constraints_headers(headers: DataFrame) -> DataFrame:
    return check_constraints(headers, HEADER_NOT_NULL, HEADER_MAX_WIDTH, ["arrival_id"])


def check_constraints_entries(entries: DataFrame) -> DataFrame:
    return check_constraints(entries, ENTRY_NOT_NULL, ENTRY_MAX_WIDTH, ["arrival_id", "sequence"])
