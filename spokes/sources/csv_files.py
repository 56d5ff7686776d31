"""Read catalog CSV files directly (when files, rather than delivered lines, are the input).

Every column is read as text, so decimals are never silently misread on the way in;
typing is left to the strict casts.  A header that differs from the expected columns
fails the read, and a line with the wrong number of fields is kept whole in
``_corrupt_record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from spokes.sources.tables import PRODUCT_COLUMNS


def scan_csv(spark: SparkSession, paths: list[str] | str,
             columns: list[str] = PRODUCT_COLUMNS, multi_line: bool = False) -> DataFrame:
    """Rows of CSV files as text; ``multi_line`` is for files whose quoted texts hold line breaks."""
    schema = StructType([StructField(c, StringType()) for c in columns]
                        + [StructField("_corrupt_record", StringType())])
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", False)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
            .csv(paths))


def write_csv(df: DataFrame, folder: str, rows_per_file: int) -> None:
    """Replace ``folder`` by CSV files that ``scan_csv`` reads back unchanged; NULL becomes an empty field."""
    (df.write.mode("overwrite").option("header", True).option("maxRecordsPerFile", rows_per_file)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))


def load_table(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> DataFrame:
    """Store ``df`` as catalog table ``name`` backed by Parquet files at ``path``."""
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
