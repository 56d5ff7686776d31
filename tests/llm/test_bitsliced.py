import math

import numpy as np
import pytest

from spokes.llm import bitsliced as b


def brute(rows, queries, k):
    out = []
    for q, v in queries:
        scored = sorted((-sum(int(x) * int(y) for x, y in zip(v, w)), i) for i, w in rows if i != q)
        out += [(int(q), n, int(i), -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("rows, dims, high", [(1, 3, 5), (7, 3, 5), (500, 2, 2), (3000, 16, 150), (900, 5, 100_000)])
def test_block_against_all_products(rows, dims, high):
    rng = np.random.default_rng(rows)
    values = rng.integers(-high, high, (rows, dims))
    values[rows // 2:] = values[:rows - rows // 2]  # ties
    ids = rng.permutation(rows * 3)[:rows]
    block = b.Block(ids, values)
    queries = [(ids[0], values[0]), (-1, np.zeros(dims, np.int64)), (-2, rng.integers(-high, high, dims))]
    got = [(int(q), n, int(i), int(s)) for q, v in queries for n, (i, s) in enumerate(zip(*block.best(v, q, 5)), 1)]
    assert sorted(got) == brute(list(zip(ids, values)), queries, 5)


def test_table_with_odd_vectors(spark, odd, monkeypatch):
    monkeypatch.setattr(b, "BLOCK_ROWS", 200)
    monkeypatch.setattr(b, "BLOCK_QUERIES", 4)
    table = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    rows = [(r.vec_id, [math.floor(256 * float(x)) for x in r.embedding]) for r in table
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    got = [tuple(r) for r in b.nearest_embeddings(spark, odd).collect()]
    assert sorted(got) == brute(rows, [r for r in rows if r[0] % 50 == 0], 5)


def test_odd_rows(spark):
    # Invented rows: missing ids and vectors, other lengths, a repeated row.
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, None), (None, [9, 9]), (4, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, b.top_products(df, df.where("vec_id = 1")).collect()))
    assert got == [(1, 1, 2, 3), (1, 2, 4, 0)]
    assert b.top_products(df.limit(0), df).count() == 0 and b.top_products(df, df.limit(0)).count() == 0


def test_queries_pass_by_blocks_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(b, "BLOCK_ROWS", 40)
    monkeypatch.setattr(b, "BLOCK_QUERIES", 2)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 40_000, 3).tolist()) for i in range(150)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = b.top_products(df, df.where("vec_id % 10 = 0"))
        assert sorted(map(tuple, found.collect())) == brute(rows, [r for r in rows if r[0] % 10 == 0], 5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "Join" not in found._jdf.queryExecution().toString()  # a join would copy a block for each part of the queries
