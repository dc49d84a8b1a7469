"""Decoding, slicing and stripping of record text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.layouts import Field

# Characters that Java's String.strip() removes within ISO-8859-1:
# U+0009 to U+000D and U+001C to U+0020.  U+0085 and U+00A0 are kept.
STRIP_CHARACTERS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "


def latin1(raw: Column) -> Column:
    """Decode bytes as ISO-8859-1, so byte n becomes the character U+00nn."""
    return F.decode(raw, "ISO-8859-1")


def java_strip(text: Column) -> Column:
    """Remove leading and trailing whitespace the way Java's ``strip()`` does."""
    return F.btrim(text, F.lit(STRIP_CHARACTERS))


def trailing_spaces_removed(text: Column) -> Column:
    """Canonical form of a reference: trailing U+0020 spaces removed only."""
    return F.rtrim(text)


def cut(text: Column, field: Field) -> Column:
    """The 0-based half-open slice of a field; '' past the end of the line."""
    return F.substring(text, field.start + 1, field.width)
