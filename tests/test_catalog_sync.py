"""Catalog lines by day and the catalog brought up to date, against plain calculations."""

from collections import Counter
from datetime import timezone

from spokes.plans import feeds
from spokes.plans.catalog import clean_descriptions, clean_products
from spokes.sources import tables


def test_lines_by_day(spark, odd):
    day = lambda r: r.received_at.astimezone(timezone.utc).date()
    parsed, loaded = feeds.parse_catalog_lines(spark, odd).collect(), feeds.load_feed(spark, odd).collect()
    ok = Counter(day(r) for r in parsed if r.status == "ok")
    bad = Counter(day(r) for r in parsed if r.status != "ok")
    failing = Counter(day(r) for r in loaded if r.violations)
    days = {day(r) for r in tables.feed_lines(spark, odd).collect()}
    got = feeds.catalog_lines_by_status_per_day(spark, odd).collect()
    assert sorted(map(tuple, got)) == sorted((d, ok[d], bad[d], failing[d]) for d in days)


def test_sync(spark, odd, scratch):
    key = lambda r: tuple(r[c] for c in feeds.PRODUCT_KEY)
    low = lambda cost: (cost is None, cost or 0)
    high = lambda price: (price is None, -(price or 0))
    old, new = {}, {}
    for r in sorted(clean_products(spark, odd).collect(), key=lambda r: (high(r.list_price), low(r.standard_cost))):
        if r.product_id:
            old.setdefault(key(r), (r.list_price, r.standard_cost))
    files = clean_descriptions(feeds.load_feed(spark, odd), tables.brand_aliases(spark, odd)).collect()
    files = [r for r in files if r.product_id and not r.cast_errors and r.list_price is not None]
    files.sort(key=lambda r: (high(r.list_price), low(r.standard_cost)))
    files.sort(key=lambda r: (r.feed_file.split("catalog_")[1][:10], r.received_at), reverse=True)
    for r in files:
        new.setdefault(key(r), (r.list_price, r.standard_cost))
    want = {}
    for k in old.keys() | new.keys():
        action = ("added" if k not in old else "kept" if k not in new else "unchanged" if old[k] == new[k] else "changed")
        want[k] = (action, *(new.get(k) or old[k]), *old.get(k, (None, None)))
    got = feeds.sync_catalog_with_files(spark, odd, out_dir=scratch).collect()
    assert len(got) == len(want)
    assert {key(r): (r.action, r.list_price, r.standard_cost, r.old_price, r.old_cost) for r in got} == want
