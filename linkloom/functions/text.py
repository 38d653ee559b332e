"""Column expressions for text file fields and anchor text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
# Field and line delimiters that must be escaped in TSV values.
SEPARATORS = "\t\n\r"


def to_int64(token: Column) -> Column:
    """Parse optionally signed ASCII digits as a long, returning null on invalid input or overflow."""
    return F.when(token.rlike(r"^[+-]?[0-9]+\z"), token.try_cast("long"))


def escape_separators(text: Column, separators: str = SEPARATORS) -> Column:
    """Percent-encode ``separators`` (tabs and line breaks by default) in ``text``."""
    for separator in separators:
        text = F.replace(text, F.lit(separator), F.lit(f"%{ord(separator):02X}"))
    return text


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_link_text(text: Column) -> Column:
    """Collapse and trim ASCII whitespace, then lowercase ASCII letters."""
    return lower_ascii(F.trim(F.regexp_replace(text, r"\s+", " ")))
