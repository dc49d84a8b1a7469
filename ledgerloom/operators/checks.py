"""Structural checks of a book and the one verdict each arrival gets.

Every check reads the per-pair facts (one row per arrival pair, see
``profile.pair_facts``) and returns the flagged pairs as
``(arrival_id, attempt, reason)``.  Reasons are fixed texts that reach the
sender unchanged.  The verdict takes the first failing check in a fixed
order, so all checks run before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import is_integer_text, parse_int32
from ledgerloom.operators.parse import header_text_columns

ACCEPTED = "BUSINESS_ACCEPTED"
FATAL = "BUSINESS_FILE_FATAL"
TECHNICAL = "TECHNICAL_FAILURE"

# Reason texts, as the sender receives them.
REASON_MISSING = "file not found"
REASON_EMPTY = "empty file"
REASON_SHORT_HEADER = "header shorter than attested content length 109"
REASON_V1_DISABLED = "V1 layout fails closed in production (A-2)"
UNKNOWN_LENGTH = "detail LRECL %d matches no layout"
REASON_FRAMING = "mixed record lengths"
REASON_V1_DETAILS = "V1 details disabled"
REASON_BAD_VERSION = "bad version"
REASON_BAD_COUNT = "bad count"
REASON_BAD_AMOUNT = "bad amount"
REASON_TOKEN_TOO_LONG = "client token too long"
CLIENT_TOKEN_MAX = 16

def _full() -> Column:
    return F.col("has_full_header")


def _t(name: str) -> Column:
    return header_text_columns(F.col("header_text"))[name]


def missing_file() -> Column:
    return ~F.col("listed")


def empty_file() -> Column:
    return F.col("listed") & (F.col("record_count") == 0)


def short_header() -> Column:
    return F.coalesce(F.col("header_length") < 109, F.lit(False))


def unknown_length() -> Column:
    return F.col("first_unknown_length").isNotNull()


def unknown_length_reason() -> Column:
    return F.format_string(UNKNOWN_LENGTH, F.col("first_unknown_length"))


def bad_version() -> Column:
    return _full() & ~is_integer_text(_t("version_text"))


def v1_header(v1_enabled: bool) -> Column:
    version = parse_int32(_t("version_text"))
    return _full() & F.coalesce(version == 1, F.lit(False)) & F.lit(not v1_enabled)


def bad_count() -> Column:
    return _full() & parse_int32(_t("count_text")).isNull()


def count_differs() -> Column:
    declared = parse_int32(_t("count_text"))
    return _full() & F.coalesce(declared != F.col("detail_count"), F.lit(False))


def count_reason() -> Column:
    return F.format_string(
        "header tx_count=%d but file has %d",
        parse_int32(_t("count_text")),
        F.col("detail_count"),
    )


def filename_differs() -> Column:
    token = F.col("client_token")
    return _full() & F.coalesce(token != _t("destination"), F.lit(False))


def filename_reason() -> Column:
    return F.concat(
        F.lit("R-31 mismatch: filename client "),
        F.col("client_token"),
        F.lit(" != header destination "),
        _t("destination"),
    )


def size_differs() -> Column:
    """The lines don't add up to the file, whether or not its last LF is missing."""
    return F.col("listed") & ~(F.col("size_bytes") - F.col("line_bytes")).isin(0, -1)


def framing_broken() -> Column:
    mixed = F.coalesce(F.col("min_detail_length") != F.col("max_detail_length"), F.lit(False))
    return (F.col("listed") & mixed) | size_differs()


def v1_details(v1_enabled: bool) -> Column:
    return F.col("has_v1_detail") & F.lit(not v1_enabled)


def bad_amount() -> Column:
    return F.col("bad_amounts") > 0


def token_too_long() -> Column:
    return F.coalesce(F.length("client_token") > CLIENT_TOKEN_MAX, F.lit(False))


def _flagged(facts: DataFrame, flag: Column, reason: Column) -> DataFrame:
    return facts.where(F.col("listed") & flag).select(
        "arrival_id", "attempt", reason.alias("reason")
    )


def check_missing_files(facts: DataFrame) -> DataFrame:
    return facts.where(missing_file()).select(
        "arrival_id", "attempt", "path", F.lit(REASON_MISSING).alias("reason")
    )


def check_empty(facts: DataFrame) -> DataFrame:
    return _flagged(facts, empty_file(), F.lit(REASON_EMPTY))


def check_header_length(facts: DataFrame) -> DataFrame:
    return _flagged(facts, short_header(), F.lit(REASON_SHORT_HEADER))


def check_record_lengths(facts: DataFrame) -> DataFrame:
    return _flagged(facts, unknown_length(), unknown_length_reason())


def check_version(facts: DataFrame, v1_enabled: bool = False) -> DataFrame:
    return _flagged(facts, v1_header(v1_enabled), F.lit(REASON_V1_DISABLED))


def check_declared_count(facts: DataFrame) -> DataFrame:
    return _flagged(facts, count_differs(), count_reason())


def check_filename(facts: DataFrame) -> DataFrame:
    return _flagged(facts, filename_differs(), filename_reason())


def check_framing(facts: DataFrame) -> DataFrame:
    return _flagged(facts, framing_broken(), F.lit(REASON_FRAMING))


def check_detail_version(facts: DataFrame, v1_enabled: bool = False) -> DataFrame:
    return _flagged(facts, v1_details(v1_enabled), F.lit(REASON_V1_DETAILS))


def check_numerics(facts: DataFrame) -> DataFrame:
    """Up to three rows per pair: bad version, bad count, bad amount."""
    reasons = F.array_compact(
        F.array(
            F.when(bad_version(), F.lit(REASON_BAD_VERSION)),
            F.when(bad_count(), F.lit(REASON_BAD_COUNT)),
            F.when(bad_amount(), F.lit(REASON_BAD_AMOUNT)),
        )
    )
    return facts.where(F.col("listed")).select(
        "arrival_id", "attempt", F.explode(reasons).alias("reason")
    )


def verdict_rules(v1_enabled: bool = False) -> list[tuple[Column, str, Column]]:
    """The checks in the order they are judged: (flag, verdict, reason)."""
    return [
        (missing_file(), TECHNICAL, F.lit(REASON_MISSING)),
        (empty_file(), FATAL, F.lit(REASON_EMPTY)),
        (short_header(), FATAL, F.lit(REASON_SHORT_HEADER)),
        (unknown_length(), FATAL, unknown_length_reason()),
        (bad_version(), TECHNICAL, F.lit(REASON_BAD_VERSION)),
        (v1_header(v1_enabled), FATAL, F.lit(REASON_V1_DISABLED)),
        (bad_count(), TECHNICAL, F.lit(REASON_BAD_COUNT)),
        (count_differs(), FATAL, count_reason()),
        (filename_differs(), FATAL, filename_reason()),
        (framing_broken(), TECHNICAL, F.lit(REASON_FRAMING)),
        (v1_details(v1_enabled), TECHNICAL, F.lit(REASON_V1_DETAILS)),
        (bad_amount(), TECHNICAL, F.lit(REASON_BAD_AMOUNT)),
        (token_too_long(), TECHNICAL, F.lit(REASON_TOKEN_TOO_LONG)),
    ]


def judge(facts: DataFrame, v1_enabled: bool = False) -> DataFrame:
    """``facts`` with each pair's verdict and reason: the first failing check
    decides.

    A single projection: the rules become one CASE expression, evaluated
    per pair without any join or shuffle.
    """
    decision = None
    for flag, verdict, reason in verdict_rules(v1_enabled):
        outcome = F.struct(F.lit(verdict).alias("verdict"), reason.cast("string").alias("reason"))
        decision = F.when(flag, outcome) if decision is None else decision.when(flag, outcome)
    decision = decision.otherwise(
        F.struct(F.lit(ACCEPTED).alias("verdict"), F.lit(None).cast("string").alias("reason"))
    )
    return facts.withColumn("_d", decision).select("*", "_d.verdict", "_d.reason").drop("_d")


def decide_verdicts(facts: DataFrame, v1_enabled: bool = False) -> DataFrame:
    """Exactly one verdict per pair."""
    return judge(facts, v1_enabled).select("arrival_id", "attempt", "verdict", "reason")
