"""Tables that survive a stop at any moment: each change is written beside the old version.

A version is a folder ``version=N`` that counts once Spark has put its ``_SUCCESS`` file there,
the last step of a write.  Readers take the highest such N, so a stop leaves the version before
it in place, and the next run writes over what was left unfinished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def finished(spark: SparkSession, table: str) -> dict[int, str]:
    """Folder of each finished version of ``table``, by number; empty if there is none."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [status.getPath().getParent().toString() for status in found]
    return {int(folder.rpartition("=")[2]): folder for folder in folders}


def read(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of ``table``, or None if nothing has been published."""
    versions = finished(spark, table)
    return spark.read.parquet(versions[max(versions)]) if versions else None


def publish(df: DataFrame, table: str) -> DataFrame:
    """Write ``df``, which may read the current version, as the next one and return a read of it."""
    folder = f"{table}/version={max(finished(df.sparkSession, table), default=0) + 1}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
