"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """Trim leading and trailing spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def first_upper_rest_lower(c: Column) -> Column:
    """'rOAD' -> 'Road': first character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def normalized_status(c: Column) -> Column:
    """Order status after trimming and ignoring case: 'Approved', 'Cancelled' or NULL."""
    s = F.lower(F.trim(c))
    return (F.when(s == "approved", F.lit("Approved"))
            .when(s == "cancelled", F.lit("Cancelled")))
