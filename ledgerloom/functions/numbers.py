"""Numbers held as text: signed 32-bit counts and implied-point amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then ASCII digits.  \A and \z anchor the whole value;
# '$' would also match before a trailing line terminator.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# An amount is exactly fifteen ASCII digits with an implied decimal point.
AMOUNT_PATTERN = r"\A[0-9]{15}\z"
AMOUNT_TYPE = "decimal(18,2)"


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def parse_int32(text: Column) -> Column:
    """Text to int when it is an optional sign and digits within 32 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def is_amount_text(text: Column) -> Column:
    return F.coalesce(text.rlike(AMOUNT_PATTERN), F.lit(False))


def scale_amount(text: Column, amount_scale: int = 2) -> Column:
    """Fifteen digits times 10^-scale as decimal(18,2), rounding half up.

    The multiplication is exact decimal arithmetic; only a scale above two
    rounds, in the final cast.  Anything but fifteen digits gives NULL.
    """
    if amount_scale < 0:
        raise ValueError("amount_scale must not be negative")
    factor = F.lit(Decimal(1).scaleb(-amount_scale))
    return F.when(
        text.rlike(AMOUNT_PATTERN),
        (text.cast("decimal(15,0)") * factor).cast(AMOUNT_TYPE),
    )
