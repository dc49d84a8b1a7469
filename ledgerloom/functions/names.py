"""Delivered file names and arrival identities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# <client>_<message id>.txt, ASCII letters and digits, case-sensitive.
FILENAME_PATTERN = r"\A([A-Za-z0-9]+)_[A-Za-z0-9]+\.txt\z"
# Lower-case 8-4-4-4-12 hexadecimal UUID text.
UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def client_token(original_name: Column) -> Column:
    """Client code of a well-formed delivered name, else NULL."""
    return F.when(
        original_name.rlike(FILENAME_PATTERN),
        F.regexp_extract(original_name, FILENAME_PATTERN, 1),
    )


def normal_arrival_id(arrival_id: Column) -> Column:
    return F.lower(arrival_id)


def is_uuid(text: Column) -> Column:
    return F.coalesce(text.rlike(UUID_PATTERN), F.lit(False))


def default_attempt(attempt: Column) -> Column:
    """A missing attempt number means the first attempt."""
    return F.coalesce(attempt, F.lit(1)).cast("int")
