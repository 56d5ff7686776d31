"""Document fingerprints: the k smallest hashes of a text's word shingles.

A fingerprint is an array column, computed and compared with built-in column functions.
Fingerprints of parts merge into that of the whole, and two of them estimate how much their
texts share and how much of one lies in the other; one alone estimates how many different
shingles its text has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hashes in a fingerprint: estimates of a share are off by 1 / sqrt(SIZE) at most, mostly by half of that.
SIZE = 128
BLANK = r"[\x20\x09-\x0D]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def fingerprint(text: Column, shingle: int = 5, size: int = SIZE) -> Column:
    """The ``size`` smallest hashes of the text's shingles of ``shingle`` words, ascending.

    A text with fewer words is one shingle; NULL and a text without words give no hashes.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), BLANK), lambda w: w != "")

    def shingles(word: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(word) - shingle),
                           lambda i: F.xxhash64(*[word[i + j] for j in range(shingle)]))
        return F.when(F.size(word) >= shingle, each).when(F.size(word) > 0, F.array(F.xxhash64(word))).otherwise(
            F.array().cast("array<bigint>"))

    return _smallest(_with(F.transform(words, lambda w: F.xxhash64(w)), shingles), size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of the shingles of both."""
    return _smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both texts; 1 if neither has any."""
    common = _with(merged(a, b, size), lambda m: F.when(F.size(m) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(m, a), b)) / F.size(m)))
    return common.cast("double")


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles; exact below ``size``."""
    reach = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    both = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """The hashes as 16 hex digits each."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
