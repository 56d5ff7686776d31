"""Cut long or repeated lineage by writing a step's rows to the shared checkpoint folder."""

from __future__ import annotations

import atexit
import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from spokes.session import checkpoint_root


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    def remove() -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    def quietly() -> None:
        with contextlib.suppress(Exception):  # the session may be gone by then
            remove()

    atexit.register(quietly)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table of its own and return a read of it.

    Later jobs read the written copy, so a lost executor does not make the steps before it
    run again, and Spark plans later joins by the table's real size (a checkpoint keeps the
    estimate of the plan it came from, which multiplies with every join of an iteration).
    The table is removed when the process ends.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/spokes-steps/{uuid.uuid4().hex}"
    _remove_at_exit(spark, folder)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
