"""Join a table to a lookup table on named keys, keeping one set of key columns.

How the join runs is left to adaptive execution: it broadcasts a side whose measured
size is below ``spark.sql.autoBroadcastJoinThreshold`` and splits skewed partitions of
a shuffled join, so a hot key does not land in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def lookup_join(fact: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left",
                null_safe: bool = False) -> DataFrame:
    """Join ``fact`` to ``lookup`` on ``keys``, adding the lookup's other columns.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.  ``null_safe`` makes NULL
    keys equal to each other.
    """
    prefix = "__r_"
    right = lookup.withColumnsRenamed({k: prefix + k for k in keys})
    conditions = [fact[k].eqNullSafe(right[prefix + k]) if null_safe else fact[k] == right[prefix + k]
                  for k in keys]
    joined = fact.join(right, reduce(lambda a, b: a & b, conditions), how)
    return joined.drop(*[prefix + k for k in keys])
