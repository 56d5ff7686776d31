"""Writers that are safe to rerun.

* ``replace_table`` overwrites a whole table folder.
* ``replace_partitions`` rewrites only the partitions present in the new rows
  (dynamic partition overwrite), leaving all other partitions untouched.
* ``replace_date`` rewrites exactly one date's folder of a report, even with no rows,
  so that a rerun never leaves stale rows behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType


def balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    The rebalance hint lets AQE size the write tasks from runtime statistics: small
    partitions are coalesced (few files per folder) and a hot partition value is split
    over several tasks instead of landing in one.
    """
    return df.hint("rebalance", *partition_by)


def exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    if partition_by:
        balanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (balanced(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def replace_date(df: DataFrame, path: str, column: str, day: dt.date) -> None:
    """Write ``df`` (without ``column``) as the folder ``{path}/{column}={day}``."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={day.isoformat()}")


def written_dates(spark: SparkSession, path: str, column: str) -> list[dt.date]:
    """The dates whose folders ``replace_date`` has finished."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(dt.date.fromisoformat(f.getPath().getParent().getName().partition("=")[2]) for f in found)


def clear_dates(spark: SparkSession, path: str, column: str, days: list[dt.date], schema: StructType) -> None:
    """Leave no rows in the folders of ``days``; folders that do not exist stay so."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path
    for day in days:
        folder = fs_path(f"{path}/{column}={day.isoformat()}")
        if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
            replace_date(spark.createDataFrame([], schema).withColumn(column, F.lit(day)), path, column, day)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned folder with an explicit schema (partition columns last)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_date(spark: SparkSession, path: str, column: str, day: dt.date,
              data_schema: StructType) -> DataFrame:
    """Read one date folder back, adding the date column; empty folders read as no rows."""
    df = spark.read.schema(data_schema).parquet(f"{path}/{column}={day.isoformat()}")
    return df.select(F.lit(day).cast("date").alias(column), *data_schema.fieldNames())


def with_date_partition(schema: StructType, column: str) -> StructType:
    return StructType(list(schema.fields) + [StructField(column, DateType())])
