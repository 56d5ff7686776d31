"""The catalog as CSV files: write them for other systems, and load such files into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spokes.functions.casting import strict_bigint, strict_money
from spokes.functions.rules import violations
from spokes.functions.text import blank_to_null
from spokes.plans.catalog import catalog_rules
from spokes.session import output_dir
from spokes.sources import tables, versions
from spokes.sources.csv_files import scan_csv, write_csv

#: A file whose texts may hold line breaks is read by one task, so files stay small.
ROWS_PER_FILE = 500_000


def typed_catalog(texts: DataFrame) -> DataFrame:
    """Catalog rows typed strictly, with the rules that each one breaks; no row is dropped."""
    casts = {"product_id": strict_bigint, "list_price": strict_money, "standard_cost": strict_money}
    typed = texts.select(*[casts.get(c, lambda text: text)(blank_to_null(F.col(c))).alias(c) for c in tables.PRODUCT_COLUMNS])
    return typed.withColumn("violations", violations(catalog_rules(typed)))


def load_catalog_csv(spark: SparkSession, paths: list[str] | str, table: str) -> DataFrame:
    """Replace ``table`` by the rows of CSV files and read it back.

    A file with another header, or a line with too many or too few fields, fails the load and
    leaves the table as it was.
    """
    texts = scan_csv(spark, paths, multi_line=True)
    broken = F.col("_corrupt_record")
    whole = texts.where(F.when(broken.isNotNull(), F.raise_error(F.concat(F.lit("malformed catalog line: "), broken)).cast("boolean"))
                        .otherwise(True))
    return versions.publish(typed_catalog(whole), table)


def load_products_csv(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every catalog row to CSV files and load the files into the typed, validated catalog table."""
    root = out_dir or output_dir(spark, sf_dir, "catalog_csv")
    products = tables.products(spark, sf_dir)
    texts = [f.name for f in products.schema if isinstance(f.dataType, StringType)]
    write_csv(products.fillna("", texts), f"{root}/files", ROWS_PER_FILE)
    return load_catalog_csv(spark, f"{root}/files", f"{root}/table")
