"""Operators checked against brute force and against their own laws."""

from decimal import Decimal

from pyspark.sql import functions as F

from spokes.operators.components import connected_components
from spokes.operators.joins import lookup_join
from spokes.operators.ranking import global_position
from spokes.plans import analytics, catalog, purchases


def union_find_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark, odd):
    real = catalog.load_clean(spark, odd).where("product_id IS NOT NULL AND product_id <> 0").collect()
    by_desc = {}
    for r in real:
        by_desc.setdefault(tuple(r[1:]), set()).add(r.product_id)
    nodes = {r.product_id for r in real}
    pairs = [(min(ids), i) for ids in by_desc.values() for i in ids]
    expected = union_find_components(pairs, nodes)
    got = {r.product_id: (r.component_id, r.component_size)
           for r in catalog.alias_id_components(spark, odd).collect()}
    assert got == expected


def test_components_of_a_long_chain_and_a_large_group(spark):
    # Invented graph: a chain of 100,000 shuffled ids, a star of 30,000 and a loop.
    n = 100_000
    chain = spark.range(n - 1).select((F.col("id") * 77_773 % n).alias("src"), ((F.col("id") + 1) * 77_773 % n).alias("dst"))
    star = spark.range(1, 30_000).select((F.col("id") + 200_000).alias("src"), F.lit(200_000).cast("long").alias("dst"))
    loop = spark.createDataFrame([(500_000, 500_000), (None, 3)], "src long, dst long")
    got = connected_components(chain.union(star).union(loop))
    counts = {r.component: (r.n, r.distinct) for r in got.groupBy("component").agg(
        F.count("*").alias("n"), F.count_distinct("node").alias("distinct")).collect()}
    assert counts == {0: (n, n), 200_000: (30_000, 30_000)}


def test_lookup_join_with_a_hot_key(spark):
    # Invented rows: key 1 is hot.
    fact = spark.createDataFrame([(i, 1 if i % 3 else i % 7) for i in range(3000)], "id long, k long")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(5)], "k long, v string")
    names = {k: f"v{k}" for k in range(5)}
    rows = [(r.id, r.k) for r in fact.collect()]
    got = lookup_join(fact, dim.hint("merge"), ["k"], how="left")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [(i, k, names.get(k)) for i, k in rows]
    missing = lookup_join(fact, dim.hint("merge"), ["k"], how="left_anti")
    assert missing.count() == sum(k not in names for _, k in rows)


def test_lookup_join_matches_null_keys_only_when_asked(spark):
    left = spark.createDataFrame([(1, None), (2, "a")], "id long, k string")
    right = spark.createDataFrame([(None, 5), ("a", 6)], "k string, v long")
    assert sorted(map(tuple, lookup_join(left, right, ["k"], null_safe=True).collect())) == [(1, None, 5), (2, "a", 6)]
    assert lookup_join(left, right, ["k"], how="inner").count() == 1


def test_global_position_is_a_permutation_in_order(spark):
    df = spark.range(0, 5000).withColumn("v", F.pmod(F.col("id") * 7919, F.lit(1000))).repartition(7)
    got = global_position(df, [F.col("v").desc(), F.col("id").asc()], "pos").collect()
    expected = sorted(((r.v, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.v, r.id) for r in sorted(got, key=lambda r: r.pos)] == expected
    assert sorted(r.pos for r in got) == list(range(1, 5001))


def test_dedupe_is_idempotent_and_ignores_partitioning(spark, odd):
    clean = catalog.load_clean(spark, odd)
    once = catalog.dedupe_frame(clean)
    twice = catalog.dedupe_frame(once)
    shuffled = catalog.dedupe_frame(clean.repartition(13, "brand").orderBy(F.rand(5)))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


def test_clean_is_idempotent(spark, odd):
    from spokes.sources import tables
    clean = catalog.load_clean(spark, odd)
    again = catalog.clean_frame(clean, tables.brand_aliases(spark, odd))
    assert sorted(clean.collect(), key=str) == sorted(again.collect(), key=str)


def test_rollup_levels_add_up(spark, odd):
    r = catalog.rollup_brand_line_class(spark, odd)
    totals = {row.level: (row.p, row.t) for row in r.groupBy("level").agg(
        F.sum("products").alias("p"), F.sum("total_price").alias("t")).collect()}
    assert len({v for v in totals.values()}) == 1


def test_minimum_slice_on_small_invented_catalog(spark):
    # Made-up catalog rows with reused ids, id 0 copies and a blank row.
    rows = [(1, "Acme", "Road", "low", "small", "100.0", "60.5"),
            (1, "Borealis", "Standard", "medium", "medium", "250.25", "100.0"),
            (2, "Acme", "Road", "low", "small", "100.0", "60.5"),
            (3, "Acme", "Touring", "high", "large", "900.1", "450.05"),
            (4, "Borealis", "Mountain", "low", "small", "80.0", "70.0"),
            (5, "Borealis", "Mountain", "low", "small", "80.0", "20.0"),
            (0, "Acme", "Touring", "high", "large", "900.1", "450.05"),
            (0, "Acme", "Road", "low", "small", "100.0", "60.5"),
            (0, "", "", "", "", "9.99", None)]
    products = spark.createDataFrame(rows, "product_id long, brand string, product_line string, "
                                     "product_class string, product_size string, "
                                     "list_price string, standard_cost string").select(
        "product_id", "brand", "product_line", "product_class", "product_size",
        F.col("list_price").cast("decimal(10,2)"), F.col("standard_cost").cast("decimal(10,2)"))
    aliases = spark.createDataFrame([("Acme", "Acme")], "alias string, brand string")
    out = {r.brand: r for r in catalog.brand_margin_frame(
        catalog.dedupe_frame(catalog.clean_frame(products, aliases))).collect()}
    assert (out["Acme"].products, out["Acme"].total_price, out["Acme"].total_cost,
            out["Acme"].total_margin) == (2, Decimal("1000.10"), Decimal("510.55"), Decimal("489.55"))
    assert (out["Borealis"].products, out["Borealis"].total_price, out["Borealis"].total_cost,
            out["Borealis"].total_margin) == (3, Decimal("410.25"), Decimal("190.00"), Decimal("220.25"))


def test_facts_never_multiply_rows(spark, odd):
    settled = purchases.load_settled(spark, odd)
    facts = purchases.load_facts(spark, odd)
    assert facts.count() == settled.where("order_status = 'Approved'").count()
    assert facts.select("purchase_id").distinct().count() == facts.count()


def test_sample_has_exact_sizes_and_repeats_with_seed(spark, odd):
    sample = analytics.sample_purchases_by_month(spark, odd, seed=3)
    sizes = {r.month: r["count"] for r in sample.groupBy("month").count().collect()}
    settled = purchases.load_settled(spark, odd).withColumn(
        "month", F.trunc(F.to_date("purchased_at"), "month"))
    for r in settled.groupBy("month").count().collect():
        n = r["count"]
        assert sizes[r.month] == max(1, int(Decimal(n) * Decimal("0.01") + Decimal("0.5")))
    again = analytics.sample_purchases_by_month(spark, odd, seed=3)
    assert sorted(sample.select("purchase_id").collect()) == sorted(again.select("purchase_id").collect())
    other = analytics.sample_purchases_by_month(spark, odd, seed=4)
    assert other.join(sample, "purchase_id").count() < sample.count()


def test_distinct_estimate_within_five_percent(spark, odd):
    est = analytics.approx_distinct_customers_by_brand(spark, odd)
    exact = purchases.load_facts(spark, odd).where("customer_id IS NOT NULL").groupBy("brand").agg(
        F.count_distinct("customer_id").alias("x"))
    joined = est.join(exact, est.brand.eqNullSafe(exact.brand))
    worst = joined.select(F.max(F.abs(F.col("customers_estimate") - F.col("x")) / F.col("x"))).first()[0]
    assert worst <= 0.05


def test_heavy_hitters_hold_every_frequent_product(spark, odd):
    hh = {r.product_id: r.estimated_share for r in analytics.approx_heavy_hitter_products(spark, odd).collect()}
    settled = purchases.load_settled(spark, odd).where("product_id IS NOT NULL")
    n = settled.count()
    for r in settled.groupBy("product_id").count().collect():
        share = r["count"] / n
        if share >= 0.01:
            assert abs(hh[r.product_id] - share) <= 0.1 * share
        if share < 0.009:
            assert r.product_id not in hh
