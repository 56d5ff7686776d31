import pyarrow as pa

from spokes.llm import arrow


def test_slices_hold_all_rows_and_bounded_bytes():
    texts = ["x" * 100, None, "", "é" * 50] * 250
    batch = pa.record_batch({"id": range(1000), "text": texts})
    slices = list(arrow.in_slices(batch, 5_000))
    assert pa.Table.from_batches(slices).to_pylist() == batch.to_pylist()
    assert len(slices) > 10 and max(s.nbytes for s in slices) < 6_000
    assert [s.num_rows for s in arrow.in_slices(batch, 1)] == [1] * 1000
    assert [s.num_rows for s in arrow.in_slices(batch, None)] == [1000]
    assert not list(arrow.in_slices(batch.slice(0, 0), 5_000)) and not list(arrow.in_slices(batch.slice(0, 0), None))


def test_long_batches_are_computed_in_slices(spark):
    docs = spark.range(0, 2_000, 1, 1).selectExpr("id", "repeat('a', 100) AS text")
    size = lambda c: {"id": c["id"], "size": [sum(map(len, c["text"]))] * len(c["id"])}
    got = arrow.map_columns(docs, size, "id long, size long", most=10_000).collect()
    assert [r.id for r in got] == list(range(2_000)) and max(r.size for r in got) <= 10_000
