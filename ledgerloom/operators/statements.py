"""Account statements: running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import broadcast_if_small, materialise

STATEMENT = ("creditor_account", "currency")
ORDER = ("business_date", "arrival_id", "sequence", "id", "amount")
TOTAL_TYPE = "decimal(38,2)"


def latest_headers(headers: DataFrame) -> DataFrame:
    """One header per arrival: the one updated last, then the one with the largest id."""
    rest = [c for c in headers.columns if c not in ("arrival_id", "updated_at", "id")]
    latest = headers.groupBy("arrival_id").agg(F.max(F.struct("updated_at", "id", *rest)).alias("_h"))
    return latest.select("arrival_id", "_h.*")


def account_statements(headers: DataFrame, entries: DataFrame, work: str, parts: int | None = None) -> DataFrame:
    """Every stored payment under its account and currency, numbered in date order,
    with the running total.

    Rows equal in all columns count once; payments without a stored header are
    left out; an unknown amount adds nothing to the total.

    A window over a whole statement would put an account with most of all payments
    into one task.  All rows are therefore sorted into ``parts`` ranges of about
    equal size (by default as many as the session's shuffles have) and written to
    ``work``.  Lines are numbered and summed inside their range, then moved on by
    what the statement has in earlier ranges.
    """
    dates = latest_headers(headers).select("arrival_id", "business_date")
    rows = entries.distinct().join(broadcast_if_small(dates), "arrival_id").select(*STATEMENT, *ORDER)
    ranges = rows.repartitionByRange(*([parts] if parts else []), *STATEMENT, *ORDER)
    placed = materialise(ranges.withColumn("_part", F.spark_partition_id()), f"{work.rstrip('/')}/ranges")

    sums = placed.groupBy("_part", *STATEMENT).agg(F.count("*").alias("_n"), F.sum("amount").alias("_sum"))
    before = Window.partitionBy(*STATEMENT).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select(
        F.col("_part").alias("_at"),
        *[F.col(c).alias(f"_{c}") for c in STATEMENT],
        F.sum("_n").over(before).alias("_lines"),
        F.sum("_sum").over(before).alias("_total"),
    ).where("_lines is not null")
    # Ranges follow each other, so only a range's first statement can have begun
    # earlier: ``earlier`` has at most one row a range.
    same = F.col("_part") == F.col("_at")
    for c in STATEMENT:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = Window.partitionBy("_part", *STATEMENT).orderBy(*ORDER)
    so_far = F.sum("amount").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lines = placed.withColumns({"_line": F.row_number().over(inside), "_so_far": so_far.cast(TOTAL_TYPE)})
    return lines.join(F.broadcast(earlier), same, "left").select(
        *STATEMENT,
        (F.col("_line") + F.coalesce("_lines", F.lit(0))).cast("long").alias("line_no"),
        "business_date",
        "arrival_id",
        "sequence",
        "amount",
        F.coalesce(F.col("_so_far") + F.col("_total"), "_so_far", "_total").cast(TOTAL_TYPE).alias("running_total"),
    )
