"""Reference SQL (DuckDB dialect) stating what the catalog jobs return.

The tests run these over the same Parquet tables, registered as views named after the
tables, and compare them with the Spark jobs.  They restate the definitions plainly;
they are not how the jobs run.
"""

CLEAN_PRODUCTS_SQL = """
WITH alias_map AS (
  SELECT trim(alias, ' ') AS alias_key, min(brand) AS canonical_brand
  FROM brand_aliases GROUP BY 1
), trimmed AS (
  SELECT product_id,
         nullif(trim(brand, ' '), '') AS brand,
         upper(substr(nullif(trim(product_line, ' '), ''), 1, 1))
           || lower(substr(nullif(trim(product_line, ' '), ''), 2)) AS product_line,
         lower(nullif(trim(product_class, ' '), '')) AS product_class,
         lower(nullif(trim(product_size, ' '), '')) AS product_size,
         list_price, standard_cost
  FROM products
)
SELECT t.product_id, coalesce(a.canonical_brand, t.brand) AS brand, t.product_line,
       t.product_class, t.product_size, t.list_price, t.standard_cost
FROM trimmed t LEFT JOIN alias_map a ON t.brand = a.alias_key
"""

DEDUPE_PRODUCTS_SQL = f"""
WITH clean AS ({CLEAN_PRODUCTS_SQL})
SELECT product_id, brand, product_line, product_class, product_size, list_price, standard_cost
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY list_price DESC NULLS LAST,
      brand ASC NULLS LAST, product_line ASC NULLS LAST, product_class ASC NULLS LAST,
      product_size ASC NULLS LAST, standard_cost ASC NULLS LAST) AS rn
  FROM clean WHERE product_id IS NOT NULL AND product_id <> 0
) WHERE rn = 1
"""

_WITH = f"WITH clean AS ({CLEAN_PRODUCTS_SQL}), dedup AS ({DEDUPE_PRODUCTS_SQL})"

PRODUCT_MARGINS_SQL = f"""{_WITH}
SELECT *, list_price - standard_cost AS margin,
       CASE WHEN list_price <> 0 THEN (list_price - standard_cost)::DOUBLE / list_price::DOUBLE END
         AS margin_ratio
FROM dedup
"""

VALIDATE_PRODUCTS_SQL = f"""{_WITH}
SELECT *, concat_ws(',',
  CASE WHEN NOT coalesce(product_id IS NOT NULL AND brand IS NOT NULL AND list_price IS NOT NULL, false)
       THEN 'required' END,
  CASE WHEN NOT coalesce(product_id <> 0, false) THEN 'known_id' END,
  CASE WHEN NOT coalesce(lower(product_line) IN ('standard','road','touring','mountain','gravel')
       AND lower(product_class) IN ('low','medium','high')
       AND lower(product_size) IN ('small','medium','large'), false) THEN 'allowed' END,
  CASE WHEN NOT coalesce(standard_cost < list_price, false) THEN 'cost_below_price' END
) AS violations
FROM clean
"""

DUPLICATE_PRODUCT_IDS_SQL = """
SELECT product_id, count(*) AS row_count FROM products GROUP BY product_id HAVING count(*) > 1
"""

RESOLVE_PLACEHOLDER_PRODUCTS_SQL = f"""{_WITH}
, cand AS (
  SELECT brand, product_line, product_class, product_size, list_price, standard_cost,
         count(DISTINCT product_id) AS n, min(product_id) AS only_id
  FROM clean WHERE product_id IS NOT NULL AND product_id <> 0
  GROUP BY ALL
)
SELECT z.brand, z.product_line, z.product_class, z.product_size, z.list_price, z.standard_cost,
       CASE WHEN coalesce(c.n, 0) = 1 THEN 'resolved' WHEN coalesce(c.n, 0) > 1 THEN 'ambiguous'
            ELSE 'unmatched' END AS status,
       coalesce(c.n, 0)::INTEGER AS candidates,
       CASE WHEN c.n = 1 THEN c.only_id END AS resolved_id
FROM clean z LEFT JOIN cand c
  ON z.brand IS NOT DISTINCT FROM c.brand AND z.product_line IS NOT DISTINCT FROM c.product_line
 AND z.product_class IS NOT DISTINCT FROM c.product_class
 AND z.product_size IS NOT DISTINCT FROM c.product_size
 AND z.list_price IS NOT DISTINCT FROM c.list_price
 AND z.standard_cost IS NOT DISTINCT FROM c.standard_cost
WHERE z.product_id = 0
"""

PRODUCT_ALIAS_GROUPS_SQL = f"""{_WITH}
SELECT brand, product_line, product_class, product_size, list_price, standard_cost,
       count(DISTINCT product_id) AS id_count, min(product_id) AS min_id
FROM clean WHERE product_id IS NOT NULL AND product_id <> 0
GROUP BY ALL HAVING count(DISTINCT product_id) >= 2
"""

COST_CONFLICTS_SQL = f"""{_WITH}
SELECT brand, product_line, product_class, product_size, list_price,
       count(DISTINCT standard_cost) AS cost_count, min(standard_cost) AS min_cost,
       max(standard_cost) AS max_cost
FROM clean GROUP BY ALL HAVING count(DISTINCT standard_cost) > 1
"""

FILTER_CATALOG_SQL = f"""{_WITH}
SELECT product_id, brand, product_line, list_price FROM clean
WHERE product_line IN ('Road', 'Touring') AND list_price BETWEEN 500.00 AND 1500.00
"""

SUMMARIZE_BY_BRAND_LINE_SQL = f"""{_WITH}
SELECT brand, product_line, count(*) AS products,
       sum(list_price) AS price_sum, sum(list_price)::DOUBLE / count(list_price) AS price_avg,
       min(list_price) AS price_min, max(list_price) AS price_max,
       sum(standard_cost) AS cost_sum, sum(standard_cost)::DOUBLE / count(standard_cost) AS cost_avg,
       min(standard_cost) AS cost_min, max(standard_cost) AS cost_max
FROM dedup GROUP BY ALL
"""

ROLLUP_BRAND_LINE_CLASS_SQL = f"""{_WITH}
SELECT (grouping(brand) + grouping(product_line) + grouping(product_class))::INTEGER AS level,
       brand, product_line, product_class, count(*) AS products,
       sum(list_price) AS total_price, sum(standard_cost) AS total_cost
FROM dedup GROUP BY ROLLUP (brand, product_line, product_class)
"""

CUBE_BRAND_SIZE_SQL = f"""{_WITH}
SELECT grouping(brand) = 1 AS brand_all, grouping(product_size) = 1 AS size_all,
       brand, product_size, count(*) AS products,
       sum(list_price)::DOUBLE / count(list_price) AS avg_price
FROM dedup GROUP BY CUBE (brand, product_size)
"""

PIVOT_LINE_BY_SIZE_SQL = f"""{_WITH}
SELECT product_line,
       count(*) FILTER (WHERE product_size = 'small') AS small,
       count(*) FILTER (WHERE product_size = 'medium') AS medium,
       count(*) FILTER (WHERE product_size = 'large') AS large,
       count(*) FILTER (WHERE product_size IS NULL
                        OR product_size NOT IN ('small', 'medium', 'large')) AS other_size
FROM dedup GROUP BY ALL
"""

PRICE_BAND_HISTOGRAM_SQL = f"""
WITH m AS ({PRODUCT_MARGINS_SQL})
SELECT (floor(list_price / 250) * 250)::DECIMAL(10,2) AS band_start, count(*) AS products,
       avg(margin_ratio) AS avg_margin_ratio
FROM m WHERE list_price IS NOT NULL GROUP BY ALL
"""

TOP_PRICED_PRODUCTS_SQL = f"""{_WITH}
SELECT row_number() OVER (ORDER BY list_price DESC NULLS LAST, product_id)::INTEGER AS position, *
FROM dedup ORDER BY list_price DESC NULLS LAST, product_id LIMIT 10
"""

TOP_PRICED_PER_LINE_SQL = f"""{_WITH}
SELECT product_line, price_rank, product_id, brand, list_price FROM (
  SELECT *, dense_rank() OVER (PARTITION BY product_line ORDER BY list_price DESC)::INTEGER
         AS price_rank
  FROM dedup WHERE list_price IS NOT NULL
) WHERE price_rank <= 3
"""

BRAND_MARGIN_SUMMARY_SQL = f"""{_WITH}
SELECT brand, count(*) AS products, sum(list_price)::DECIMAL(20,2) AS total_price,
       sum(standard_cost)::DECIMAL(20,2) AS total_cost,
       sum(CASE WHEN standard_cost IS NOT NULL THEN list_price - standard_cost END)::DECIMAL(20,2)
         AS total_margin
FROM dedup GROUP BY ALL
"""

PRICE_PERCENTILES_BY_BRAND_SQL = f"""{_WITH}
, ranked AS (
  SELECT brand, list_price, row_number() OVER (PARTITION BY brand ORDER BY list_price) AS i,
         count(*) OVER (PARTITION BY brand) AS n
  FROM dedup WHERE list_price IS NOT NULL
)
SELECT brand, any_value(n) AS products,
       min(list_price) FILTER (WHERE i = ceil(n / 2.0)) AS median_price,
       min(list_price) FILTER (WHERE i = (9 * n + 9) // 10) AS p90_price
FROM ranked GROUP BY brand
"""

MARGIN_OUTLIERS_BY_LINE_SQL = f"""
WITH m AS ({PRODUCT_MARGINS_SQL}),
s AS (SELECT product_line, avg(margin_ratio) AS line_mean, stddev_pop(margin_ratio) AS line_std
      FROM m WHERE margin_ratio IS NOT NULL GROUP BY ALL)
SELECT m.product_id, m.product_line, m.margin_ratio, s.line_mean, s.line_std
FROM m JOIN s ON m.product_line IS NOT DISTINCT FROM s.product_line
WHERE m.margin_ratio IS NOT NULL AND s.line_std > 0
  AND abs(m.margin_ratio - s.line_mean) > 3 * s.line_std
"""

#: The key is left out: it is any text that stands for the five values.
PRODUCT_MASTER_SQL = f"""WITH clean AS ({CLEAN_PRODUCTS_SQL})
SELECT brand, product_line, product_class, product_size, list_price, count(*) AS catalog_rows,
       count(*) FILTER (WHERE product_id = 0) AS placeholder_rows,
       count(DISTINCT product_id) FILTER (WHERE product_id <> 0) AS real_ids,
       min(product_id) FILTER (WHERE product_id <> 0) AS lowest_id,
       min(standard_cost) AS min_cost, max(standard_cost) AS max_cost
FROM clean GROUP BY ALL
"""
