"""Ranking without funnelling a whole table or a whole group into one task.

* ``top_rows`` is ``orderBy(...).limit(k)``, planned as ``TakeOrderedAndProject``: each
  task keeps its own k best rows, so only k rows per task move.
* ``top_per_group`` filters ``dense_rank``/``rank`` <= n over a window partitioned by the
  group.  Catalyst inserts a partial ``WindowGroupLimit`` before the shuffle, so a hot
  group sends only its candidate rows, not all of its rows.
* ``global_position`` numbers every row of a total order (1..n) with a range-partitioned
  sort: each task numbers its own rows and adds the row count of the tasks before it.
  No unpartitioned window is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.lineage import materialize


def top_rows(df: DataFrame, order_by: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in the total order ``order_by``, numbered 1..k."""
    best = df.orderBy(*order_by).limit(k)
    # The window runs over at most k rows.
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(df: DataFrame, groups: list[str], order_by: list[Column], n: int,
                  rank_col: str = "rank", dense: bool = True) -> DataFrame:
    fn = F.dense_rank() if dense else F.rank()
    w = Window.partitionBy(*groups).orderBy(*order_by)
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= n)


def global_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order_by``.

    The order must be total (break ties with a unique column) for a repeatable result.
    The sorted, numbered rows are checkpointed so that the per-task counts and the
    numbering come from one and the same execution.
    """
    numbered = materialize(df.orderBy(*order_by)
                           .withColumn("__pid", F.spark_partition_id())
                           .withColumn("__mid", F.monotonically_increasing_id()))
    per_task = numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"),
                                             F.min("__mid").alias("__first"))
    # One row per task of the sort: the window below runs over that many rows only.
    offsets = per_task.withColumn(
        "__before", F.coalesce(F.sum("__n").over(
            Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = numbered.join(offsets.select("__pid", "__first", "__before"), "__pid")
    return (out.withColumn(name, (F.col("__before") + F.col("__mid") - F.col("__first") + 1))
            .drop("__pid", "__mid", "__first", "__before"))
