"""Catalog line parsing, strict typing and loading, checked against Python's csv module."""

import csv
import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from spokes.plans import feeds

HEADER = feeds.HEADER
T0 = dt.datetime(2025, 3, 1, 8, 0)


def brute_force_parse(rows):
    """(feed_file, received_at, line_no) -> (status, fields) using the csv module."""
    def split(text):
        return next(csv.reader([text])) if text else [""]

    headers = {}
    for f, r, n, line in rows:
        if n == 1:
            text = line[:-1] if line.endswith("\r") else line
            text = text[1:] if text.startswith("\ufeff") else text
            headers[(f, r)] = headers.get((f, r), True) and split(text) == HEADER
    out = {}
    for f, r, n, line in rows:
        if n > 1:
            text = line[:-1] if line.endswith("\r") else line
            fields = split(text)
            status = ("bad_header" if not headers.get((f, r), False)
                      else "field_count" if len(fields) != 7 else "ok")
            out[(f, r, n)] = (status, tuple(fields) if status == "ok" else None,
                              None if status == "ok" else text)
    return out


def lines_frame(spark, rows):
    return spark.createDataFrame(
        [(i, f, n, line, r) for i, (f, r, n, line) in enumerate(rows)],
        "line_id long, feed_file string, line_no int, line string, received_at timestamp")


def parsed_dict(df):
    return {(r.feed_file, r.received_at, r.line_no):
            (r.status, tuple(r[c] for c in HEADER) if r.status == "ok" else None, r.raw_line)
            for r in df.collect()}


# Invented catalog lines covering the awkward cases of real deliveries.
GOOD_HEADER = '"product_id","brand","product_line","product_class","product_size","list_price","standard_cost"'
ODD_ROWS = [
    ("catalog_2025-03-01_a.csv", T0, 1, "\ufeff" + GOOD_HEADER + "\r"),
    ("catalog_2025-03-01_a.csv", T0, 2, '12,"Ubrine & Sons, Ltd.",Road,low,small,"12,50",9.00'),
    ("catalog_2025-03-01_a.csv", T0, 3, '13, Acme ,Road,low,small, 80.50 ,\r'),
    ("catalog_2025-03-01_a.csv", T0, 4, '14,"Say ""hi""",Road,low,small,abc,1.005'),
    ("catalog_2025-03-01_a.csv", T0, 5, "15,Acme,Road"),
    ("catalog_2025-03-01_a.csv", T0, 6, "16,Acme,Road,low,small,1,2,3"),
    ("catalog_2025-03-01_a.csv", T0, 7, '0,"","","","",123456789.00,'),
    ("catalog_2025-03-01_a.csv", T0, 8, "99999999999999999999,Acme,Road,low,small,80,0"),
    ("catalog_2025-03-02_b.csv", T0, 1, "product_id,brand,product_line,product_class,product_size,"
                                         "standard_cost,list_price"),
    ("catalog_2025-03-02_b.csv", T0, 2, "1,Acme,Road,low,small,10.00,9.00"),
    ("catalog_2025-03-03_c.csv", T0, 2, "1,Acme,Road,low,small,10.00,9.00"),
]


def test_parse_matches_csv_module_on_invented_lines(spark):
    got = parsed_dict(feeds.parsed_frame(lines_frame(spark, ODD_ROWS)))
    assert got == brute_force_parse(ODD_ROWS)


def test_parse_matches_csv_module_on_generated_feed(spark, tiny):
    rows = duckdb.sql(f"SELECT feed_file, received_at::TIMESTAMP, line_no, line "
                      f"FROM '{tiny}/feed_lines.parquet'").fetchall()
    got = parsed_dict(feeds.parse_catalog_lines(spark, tiny))
    assert got == brute_force_parse(rows)


def test_strict_casts_null_and_name_unsafe_values(spark):
    typed = {r.line_no: r for r in feeds.typed_frame(
        feeds.parsed_frame(lines_frame(spark, ODD_ROWS))).collect()}
    assert typed[2].list_price is None and typed[2].cast_errors == "list_price"
    assert typed[2].brand == "Ubrine & Sons, Ltd."
    assert typed[3].list_price == Decimal("80.50") and typed[3].standard_cost is None
    assert typed[3].brand == "Acme" and typed[3].cast_errors == ""
    assert typed[4].cast_errors == "list_price,standard_cost" and typed[4].brand == 'Say "hi"'
    assert typed[7].list_price is None and typed[7].cast_errors == "list_price"
    assert typed[7].brand is None
    assert typed[8].product_id is None and typed[8].cast_errors == "product_id"


def test_load_flags_rules_and_keeps_every_row(spark):
    loaded = {r.line_no: r for r in feeds.loaded_frame(feeds.typed_frame(
        feeds.parsed_frame(lines_frame(spark, ODD_ROWS)))).collect()}
    assert set(loaded) == {2, 3, 4, 7, 8}
    assert loaded[7].violations == "required,known_id,allowed,cost_below_price"
    assert loaded[3].violations == "cost_below_price"
    assert loaded[8].violations == "required,known_id"


def test_load_writes_table_and_quarantine_and_rerun_does_not_double(spark, tiny, scratch):
    first = feeds.load_catalog_files(spark, tiny, out_dir=scratch).count()
    again = feeds.load_catalog_files(spark, tiny, out_dir=scratch)
    assert again.count() == first
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    statuses = feeds.parse_catalog_lines(spark, tiny).groupBy("status").count().collect()
    counts = {r["status"]: r["count"] for r in statuses}
    assert first == counts.get("ok", 0)
    assert quarantined == sum(v for k, v in counts.items() if k != "ok")


def test_delivery_report_counts_add_up(spark, tiny):
    report = feeds.feed_delivery_report(spark, tiny)
    bad = report.where(F.col("data_lines") != F.col("ok_lines") + F.col("bad_header_lines")
                       + F.col("field_count_lines")).count()
    assert bad == 0
    deliveries = duckdb.sql(f"SELECT count(DISTINCT (feed_file, received_at)) "
                            f"FROM '{tiny}/feed_lines.parquet'").fetchall()[0][0]
    assert report.count() == deliveries


def test_price_history_versions_chain(spark, tiny):
    history = feeds.catalog_price_history(spark, tiny, out_dir=None)
    rows = history.where("valid_to IS NOT NULL AND valid_to <= valid_from").count()
    assert rows == 0
    current = history.groupBy("product_id", "brand", "product_line", "product_class",
                              "product_size").agg(F.count_if("is_current").alias("c"))
    assert current.where("c <> 1").count() == 0


def test_awkward_lines_are_split_and_cast(spark):
    # Invented lines: a stray quote, many doubled quotes, a long quoted field, two carriage returns.
    from spokes.functions.casting import strict_money
    from spokes.functions.csvline import split_fields
    long = "a,b" * 40_000
    lines = ['1,a"b,c,d', '""' * 50_000 + ",x", f'1,"{long}",2', "", ",", '"a""b",c']
    got = [r.f for r in spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
           .orderBy("i").select(split_fields(F.col("t")).alias("f")).collect()]
    assert got == [["1", 'a"b,c,d'], ['"' * 49_999, "x"], ["1", long, "2"], [""], ["", ""], ['a"b', "c"]]
    money = spark.createDataFrame([("9.00\r",), ("9.00",), ("9.00\n",)], "t string").select(strict_money(F.col("t")).alias("m"))
    assert [str(r.m) for r in money.collect()] == ["None", "9.00", "None"]
