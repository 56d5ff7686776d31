"""The catalog written as CSV files and loaded again."""

import os
from collections import Counter
from decimal import Decimal

import pytest

from spokes.plans.csv_catalog import load_catalog_csv, load_products_csv
from spokes.sources import tables

SCHEMA = ("product_id long, brand string, product_line string, product_class string, product_size string, "
          "list_price decimal(10,2), standard_cost decimal(10,2)")


def trimmed(row):
    return tuple((v.strip(" ") or None) if isinstance(v, str) else v for v in row)


def test_awkward_texts_return_unchanged_and_a_rerun_replaces(spark, scratch):
    # Made-up brands with everything that CSV files give a meaning to.
    brands = ['a,b', 'say "hi"', '"', '""', "back\\slash", '\\"', "two\nlines", "two\r\nlines", "a\rb", "\ttab\t", "#note", " Élan ", "  ", "", None,
              "x" * 100_000, "ends\\", "\n", "null", "'", "a\n\nb"]
    rows = [(i, b, "Road", "low", None, Decimal("99999999.99"), None) for i, b in enumerate(brands)] + [(None,) * 7] * 2
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/products.parquet")
    for _ in range(2):
        got = load_products_csv(spark, scratch, out_dir=f"{scratch}/out").collect()
        assert Counter(tuple(r)[:7] for r in got) == Counter(map(trimmed, rows))
    assert {r.violations for r in got if r.product_id is None} == {"required,known_id,allowed,cost_below_price"}


def test_table_equals_its_source(spark, odd, scratch):
    source = tables.products(spark, odd)
    want = source.collect()
    got = load_products_csv(spark, odd, out_dir=scratch)
    assert got.columns == [*tables.PRODUCT_COLUMNS, "violations"]
    assert Counter(tuple(r)[:7] for r in got.collect()) == Counter(map(trimmed, want))


@pytest.mark.parametrize("header, line", [
    ("product_id,brand,product_line,product_class,product_size,standard_cost,list_price", "1,a,Road,low,small,2,1"),
    (",".join(tables.PRODUCT_COLUMNS), "1,a,Road,low,small,2,1,9")])
def test_other_headers_and_malformed_lines_are_refused(spark, scratch, header, line):
    # Made-up files: two columns swapped, and a field too many.
    path = os.path.join(scratch, "a.csv")
    with open(path, "w") as f:
        f.write(f"{header}\n{line}\n")
    with pytest.raises(Exception):
        load_catalog_csv(spark, path, f"{scratch}/table")
    assert not os.path.exists(f"{scratch}/table/version=1/_SUCCESS")
