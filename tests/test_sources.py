"""CSV scanning, catalog tables and parameterised SQL."""

import os

import pytest
from pyspark.sql import functions as F

from spokes.functions.casting import strict_money
from spokes.plans.queries import run_query
from spokes.sources.csv_files import load_table, scan_csv

HEADER = '"product_id","brand","product_line","product_class","product_size","list_price","standard_cost"'


def write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_scan_keeps_text_and_bad_lines(spark, scratch):
    # Made-up catalog lines: a quoted decimal comma and a line with eight fields.
    path = write(scratch, "a.csv", [HEADER, '1,Acme,Road,low,small,"12,50",60.5',
                                    "2,Acme,Road,low,small,100.0,60.5,extra",
                                    '0,"","","","",9.99,'])
    rows = {r.product_id: r for r in scan_csv(spark, path).collect()}
    assert rows["1"].list_price == "12,50" and rows["1"]._corrupt_record is None
    assert rows["2"]._corrupt_record == "2,Acme,Road,low,small,100.0,60.5,extra"
    typed = scan_csv(spark, path).select(strict_money(F.col("list_price")).alias("p")).collect()
    assert typed[0].p is None


def test_scan_fails_on_swapped_header(spark, scratch):
    swapped = HEADER.replace('"list_price","standard_cost"', '"standard_cost","list_price"')
    path = write(scratch, "b.csv", [swapped, "1,Acme,Road,low,small,100.0,60.5"])
    with pytest.raises(Exception):
        scan_csv(spark, path).collect()


def test_table_and_bound_parameters(spark, scratch):
    df = spark.createDataFrame([("O'Neil; x", 1), ("Acme", 2)], "brand string, n int")
    table = load_table(df, "brands_for_test", os.path.join(scratch, "t"))
    assert table.count() == 2
    out = run_query(spark, "SELECT n FROM b WHERE brand = :brand", {"b": table}, {"brand": "O'Neil; x"})
    assert [r.n for r in out.collect()] == [1]
