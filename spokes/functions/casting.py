"""Strict casts: a value that would be rounded, misread or overflow becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and digits (range checked by the cast itself).
INTEGER_PATTERN = r"^-?[0-9]+\z"
# An optional minus sign, one to eight digits, optionally a point and one or two digits:
# exactly the values decimal(10,2) holds without rounding.
MONEY_PATTERN = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?\z"


def strict_bigint(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_money(text: Column) -> Column:
    return F.when(text.rlike(MONEY_PATTERN), text.cast("decimal(10,2)"))


def cast_failure(name: str, text: Column, typed: Column) -> Column:
    """``name`` when a non-NULL text did not survive its cast, else NULL."""
    return F.when(text.isNotNull() & typed.isNull(), F.lit(name))
