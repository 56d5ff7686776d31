"""As-of lookup: for each row, the latest entry of its key on or before its date.

The entry is worked out once per distinct (key, date) of the rows, by carrying the last
entry forward over the dates of a key.  The rows then find it by an equality join on key
and date, so a key that holds a large part of all rows is spread over its dates, and no
row is compared with more than one entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.joins import lookup_join


def join_as_of(rows: DataFrame, entries: DataFrame, key: str, date: str, entry_date: str) -> DataFrame:
    """Add to each of ``rows`` the columns of the entry in force on ``date``.

    ``entries`` has ``key``, ``entry_date`` and further columns, one row per key and date.
    They are NULL for a row without an entry on or before its date, or with a NULL key or date.
    """
    names = [c for c in entries.columns if c != key]
    asked = rows.select(key, F.col(date).alias("__on")).distinct().withColumn("__entry", F.lit(None).cast(
        entries.select(F.struct(*names).alias("e")).schema["e"].dataType))
    offered = entries.select(key, F.col(entry_date).alias("__on"), F.struct(*names).alias("__entry"))
    # One row per key and date on either side; an entry comes before the question of its own date.
    so_far = Window.partitionBy(key).orderBy("__on", F.col("__entry").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    answers = (asked.unionByName(offered)
               .withColumn("__found", F.last("__entry", ignorenulls=True).over(so_far))
               .where(F.col("__entry").isNull() & F.col("__found").isNotNull())
               .select(key, F.col("__on").alias(date), "__found.*"))
    return lookup_join(rows, answers, [key, date])
