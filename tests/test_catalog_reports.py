"""Catalog reports against independent calculations in SQL and in plain Python."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import duckdb

from spokes.plans import catalog, feeds
from spokes.sources import tables
from tests.helpers import duck_rows, rows_of


def catalog_rows(spark, folder):
    """Loaded catalog file rows that typed cleanly and carry a real id and a price, as dicts."""
    loaded = feeds.load_feed(spark, folder).where("cast_errors = '' and list_price is not null and product_id <> 0")
    return [r.asDict() | {"date": dt.date.fromisoformat(r.feed_file.split("_")[1][:10])} for r in loaded.collect()]


def price_versions(rows):
    """{(product, valid_from): (price, cost, valid_to)} by walking through each product's dates."""
    seen = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r["received_at"], r["feed_file"], r["line_no"])):
        key = tuple(r[c] for c in feeds.PRODUCT_KEY)
        seen[key][r["date"]] = (r["list_price"], r["standard_cost"])
    found = {}
    for key, by_date in seen.items():
        last, start = None, None
        for day in sorted(by_date):
            if by_date[day] != last:
                if start:
                    found[key, start] = (*last, day)
                last, start = by_date[day], day
        found[key, start] = (*last, None)
    return found


def as_versions(history):
    return {(tuple(r[c] for c in feeds.PRODUCT_KEY), r.valid_from): (r.list_price, r.standard_cost, r.valid_to)
            for r in history.collect()}


def test_profile_counts_every_column(spark, odd):
    cols = duckdb.sql(f"SELECT * FROM '{odd}/products.parquet'").columns
    sql = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
        f"count(DISTINCT {c}) AS distinct_count, min({c})::VARCHAR AS min_value, max({c})::VARCHAR AS max_value "
        f"FROM products" for c in cols)
    names, expected = duck_rows(odd, sql)
    got = catalog.profile_products(spark, odd)
    assert got.columns == names and rows_of(got) == expected and len(expected) == 7


def test_quartiles_are_near_their_rank(spark, odd):
    prices = defaultdict(list)
    for r in catalog.dedupe_products(spark, odd).where("list_price is not null").collect():
        prices[r.product_line].append(r.list_price)
    got = {r.product_line: r for r in catalog.approx_price_quantiles_by_line(spark, odd).collect()}
    assert got.keys() == prices.keys()
    for line, values in prices.items():
        values.sort()
        assert got[line].products == len(values)
        for q, value in zip((0.25, 0.5, 0.75), got[line][2:]):
            lowest, highest, want = bisect_left(values, value) + 1, bisect_right(values, value), math.ceil(q * len(values))
            slack = max(1, 0.01 * len(values))
            assert value in values and lowest - slack <= want <= highest + slack


def test_price_history_and_changes(spark, odd, scratch):
    want = price_versions(catalog_rows(spark, odd))
    assert as_versions(feeds.catalog_price_history(spark, odd, out_dir=scratch)) == want
    lo, hi = dt.date(2025, 3, 1), dt.date(2025, 6, 30)
    changes = {(key, new[2]): (new[0], want[key, new[2]][0], new[1], want[key, new[2]][1])
               for (key, _), new in want.items() if new[2] and lo <= new[2] <= hi}
    got = feeds.catalog_price_changes(spark, odd, lo, hi).collect()
    assert {(tuple(r[:5]), r.changed_on): tuple(r[6:]) for r in got} == changes and len(got) == len(changes) > 0


def test_late_file_changes_its_buckets_only(spark, tiny, scratch):
    table = tables.feed_lines(spark, tiny)
    late = table.where("line_no > 1").orderBy("received_at").first()
    of_late = (table.feed_file == late.feed_file) & (table.received_at == late.received_at)
    table = table.where(~of_late | (table.line_no <= 20))  # a short file
    early, full, out = f"{scratch}/early", f"{scratch}/full", f"{scratch}/out"
    table.where(~of_late).write.parquet(f"{early}/feed_lines.parquet")
    table.write.parquet(f"{full}/feed_lines.parquet")
    feeds.catalog_price_history(spark, early, out, buckets=512)

    def files():
        read = spark.read.parquet(f"{out}/512_buckets")
        return {f.rpartition("bucket=")[2].split("/")[0]: f for f in read.inputFiles()}

    before = files()
    after_late = feeds.catalog_price_history(spark, full, out, buckets=512)
    assert as_versions(after_late) == price_versions(catalog_rows(spark, full))
    after = files()
    assert 0 < sum(after[b] != before.get(b) for b in after) < 20 < len(after)
    assert as_versions(feeds.catalog_price_history(spark, full, out, buckets=512)) == as_versions(after_late)
    assert files() == after


def test_price_index_per_brand(spark, odd):
    canonical = {r.alias.strip(" "): r.brand for r in tables.brand_aliases(spark, odd).collect()}
    prices = defaultdict(list)
    for r in catalog_rows(spark, odd):
        prices[canonical.get(r["brand"], r["brand"]), r["date"].replace(day=1)].append(float(r["list_price"]))
    got = {(r.brand, r.month): r for r in feeds.catalog_price_index_by_month(spark, odd).collect()}
    assert got.keys() == prices.keys()
    mean = {k: sum(v) / len(v) for k, v in prices.items()}
    for (brand, month), r in got.items():
        base = mean[brand, min(m for b, m in mean if b == brand)]
        assert r.lines == len(prices[brand, month])
        assert math.isclose(r.avg_price, mean[brand, month]) and math.isclose(r.price_index, mean[brand, month] / base)


def test_unmatched_brands(spark, odd):
    known = {r.alias.strip(" ") for r in tables.brand_aliases(spark, odd).collect()}
    want = Counter()
    for source, rows in (("products", tables.products(spark, odd)), ("feed_lines", feeds.cast_catalog_strict(spark, odd))):
        want.update((source, r.brand.strip(" ")) for r in rows.where("brand is not null").collect())
    want = {k: n for k, n in want.items() if k[1] and k[1] not in known}
    got = feeds.unmatched_brand_values(spark, odd).collect()
    assert {(r.source, r.brand_value): r.rows for r in got} == want and len(got) == len(want) > 0
