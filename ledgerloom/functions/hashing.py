"""Payment fingerprints and deterministic row ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(
    creditor_account: Column,
    debtor_account: Column,
    branch_code: Column,
    amount_raw: Column,
    currency: Column,
    contract_ref: Column,
) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of six fields joined by '|'.

    The end-to-end reference, debtor name and version-specific fields are
    left out, so a payment resubmitted under a fresh reference hashes alike.
    Blank fields must be '' (not NULL) to keep their place between bars.
    """
    joined = F.concat_ws(
        "|", creditor_account, debtor_account, branch_code, amount_raw, currency, contract_ref
    )
    return F.sha2(joined, 256)


def stable_uuid(namespace: str, *key: Column) -> Column:
    """A lower-case 8-4-4-4-12 id derived from a key, identical on every rerun.

    Task retries and repeated runs give the same id for the same key, unlike
    a random UUID.
    """
    h = F.sha2(F.concat_ws("\u0000", F.lit(namespace), *[k.cast("string") for k in key]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def row_sums(rows: DataFrame, group: str) -> DataFrame:
    """(group, _sums): the number of each group's rows and two sums of their hashes,
    which need no order.  Groups with equal rows have equal sums."""
    hashes = [F.xxhash64(F.lit(seed), F.struct(*rows.columns)).cast("decimal(38,0)") for seed in (1, 2)]
    return rows.groupBy(group).agg(F.struct(F.count("*"), *map(F.sum, hashes)).alias("_sums"))
