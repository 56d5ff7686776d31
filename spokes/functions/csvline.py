"""Split one CSV line into fields with Spark's regex engine (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for a comma outside double quotes while a line is taken apart.
SEPARATOR = "\x00,\x00"


def strip_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    """Remove a leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(line, r"^\uFEFF", "")


def unquote(field: Column) -> Column:
    """A field enclosed in double quotes loses them; two double quotes inside read as one."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when((F.length(field) >= 2) & field.rlike(r'(?s)^".*"\z'), inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """array<string> of the line's fields, split at commas outside double quotes.

    The line is cut at its double quotes: every second piece lies between two quotes, and
    only commas in the others separate fields.  Each step passes over the line once.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit(SEPARATOR))).otherwise(piece))
    return F.transform(F.split(F.array_join(pieces, '"'), SEPARATOR, -1), unquote)
