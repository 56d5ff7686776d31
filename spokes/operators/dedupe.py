"""Keep one row per key by an explicit order.

``first_per_key`` uses ``row_number() == 1`` over a window partitioned by the key;
Catalyst turns that filter into a partial ``WindowGroupLimit`` before the shuffle, so
each map task already drops all but its best row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(df: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """The row with the greatest ``time_col`` per key (ties are identical copies)."""
    return first_per_key(df, keys, [F.col(time_col).desc()])


def distinct_records(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct value of ``keys``, where rows equal on the keys are copies."""
    return df.dropDuplicates(keys)
