"""Stream sources and idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_table_stream(spark: SparkSession, folder: str, table: str | None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder``; with ``table``, only those of ``{table}.parquet``.

    A table is one file or a folder of files.  Spark streams from folders only, so a single
    file is picked out of the folder that holds it.
    """
    pattern = "*.parquet"
    if table:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet")
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
            folder = path.toString()
        else:
            pattern = f"{table}.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay of the batch replaces it."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All micro-batch folders of ``path`` as one table (without the batch column)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()
