"""Run parameterised SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
              params: dict | None = None) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql`` with bound ``params``.

    Parameters are named markers (``:name``) bound as values, never pasted into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=params or {})
