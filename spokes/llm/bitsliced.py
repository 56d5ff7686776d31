"""Exact search for the vectors with the highest inner product, over a bit-sliced index.

Vector components are whole numbers.  The index keeps blocks of rows; within a block every
component is quantised and stored as bit slices, bitmaps with one bit per row.  For a query,
the slices are added up with bitmap arithmetic into the slices of all rows' scores at once.
The best rows are then picked from the most significant slice downward.  Quantising leaves
the scores uncertain by a known margin: rows within it of the last place are settled by their
exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.operators.lineage import materialize
from spokes.session import ship_package
from spokes.sources.tables import read_table

#: Rows in a block of the index, queries whose results a task sends on together, low bits that slices leave out.
BLOCK_ROWS, BLOCK_QUERIES, DROPPED_BITS = 1 << 15, 256, 2


def slices(values: np.ndarray, dropped: int = DROPPED_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bitmaps, component of each bitmap, its bit) for the columns of ``values``, counted from their minimum."""
    levels = (values - values.min(0)) >> dropped
    owners = [(d, b) for d, top in enumerate(levels.max(0)) for b in range(int(top).bit_length())]
    width = -(-len(values) // 64) * 64
    maps = np.zeros((len(owners), width), np.uint8)
    for i, (d, b) in enumerate(owners):
        maps[i, :len(values)] = levels[:, d] >> b & 1
    owner = np.array(owners, np.int64).reshape(-1, 2)
    return np.packbits(maps, axis=1).view(np.uint64), owner[:, 0], owner[:, 1]


def add_up(bitmaps: np.ndarray, weights: list[np.ndarray]) -> list[np.ndarray]:
    """Slices of the sum of ``bitmaps``, where ``weights[b]`` lists the bitmaps that count 2**b."""
    total, carried, bit = [], [], 0
    while bit < len(weights) or carried:
        terms = ([bitmaps[weights[bit]]] if bit < len(weights) else []) + carried
        left, carried = np.concatenate(terms), []
        while len(left) > 1:
            if len(left) == 2:
                carried.append(left[:1] & left[1:])
                left = left[:1] ^ left[1:]
                break
            n = len(left) // 3
            a, b, c = left[:n], left[n:2 * n], left[2 * n:3 * n]
            half = a ^ b
            carried.append(a & b | half & c)
            left = np.concatenate([half ^ c, left[3 * n:]])
        total.append(left[0] if len(left) else np.zeros(bitmaps.shape[1], np.uint64))
        bit += 1
    return total


def rows_near_the_top(score: list[np.ndarray], present: np.ndarray, k: int, margin: int) -> np.ndarray:
    """Bitmap of the rows whose score is at least the k-th highest less ``margin``."""
    sure, tied, last = np.zeros_like(present), present.copy(), 0
    for bit in reversed(range(len(score))):  # the k-th highest score, bit by bit
        ones = tied & score[bit]
        if int(np.bitwise_count(sure | ones).sum()) >= k:
            tied, last = ones, last | 1 << bit
        else:
            sure, tied = sure | ones, tied & ~score[bit]
    floor = max(0, last - margin)
    above, equal = np.zeros_like(present), present.copy()
    for bit in reversed(range(len(score))):
        if floor >> bit & 1:
            equal = equal & score[bit]
        else:
            above, equal = above | equal & score[bit], equal & ~score[bit]
    return above | equal


class Block:
    """Rows of the index with their slices."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, dropped: int = DROPPED_BITS):
        self.ids, self.values, self.dropped = ids, values, dropped
        self.maps, self.owner, self.bit = slices(values, dropped)
        self.maps = np.concatenate([self.maps, ~self.maps])  # a negative weight adds the complement
        filled = np.zeros(-(-len(ids) // 64) * 64, np.uint8)
        filled[:len(ids)] = 1
        self.present = np.packbits(filled).view(np.uint64)

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than ``own_id``; ties go to the smaller id."""
        rows = np.arange(len(self.ids))
        if len(rows) > k + 1:
            weight = query[self.owner]
            place = np.arange(len(weight)) + np.where(weight < 0, len(weight), 0)
            size = np.abs(weight) << self.bit
            adds = [place[size >> b & 1 == 1] for b in range(int(size.max(initial=0)).bit_length())]
            margin = -(-int(np.abs(query).sum()) * ((1 << self.dropped) - 1) >> self.dropped) + 1
            near = rows_near_the_top(add_up(self.maps, adds), self.present, k + 1, margin)
            rows = np.flatnonzero(np.unpackbits(near.view(np.uint8), count=len(rows)))
        rows = rows[self.ids[rows] != own_id]
        score = self.values[rows] @ query
        first = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows][first], score[first]


def whole_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) for each component; NULL for a vector with a missing or non-finite component."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def narrowest_type(low: int, high: int) -> str:
    """The smallest whole-number type that holds ``low`` to ``high``."""
    return next(kind for kind, bits in (("smallint", 15), ("int", 31), ("bigint", 63)) if -1 << bits <= low and high < 1 << bits)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): per query the ``k`` rows of ``vectors`` with the highest inner product.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; NULL vectors take no
    part, shorter vectors count as ended by zeros.  A row is not compared with a query of its own
    id.  Equal scores rank by the smaller id, and a query with fewer other rows gets all of them.
    Repeated rows are compared once.  Every query meets every block, as exact search must: a task
    holds one block, and the queries pass by it, so memory doesn't grow with either table.
    """
    ship_package(vectors.sparkSession)
    known = lambda t: t.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(F.col("vec_id").alias("id"), "vector")
    rows, asked = known(vectors).dropDuplicates(["id"]), known(queries).dropDuplicates(["id"])
    longest, low, high = rows.union(asked).agg(
        F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    longest, kind = longest or 1, narrowest_type(low or 0, high or 0)
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), longest)), 1, longest).cast(f"array<{kind}>")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    index = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id",
                        padded.alias("vector"))
    calls = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id",
                         padded.alias("vector"))
    # A task gets the rows of its block first, then the queries one after another.
    dealt = index.union(calls).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, block = None, [], None
        for batch in batches:
            of, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            values = batch.column(3).flatten().to_numpy().reshape(-1, longest)
            for this in np.unique(of):
                if this != number:
                    number, held, block = this, [], None
                own, asked_here = (of == this) & ~asks, np.flatnonzero((of == this) & asks)
                if own.any():
                    held.append((ids[own], values[own].astype(np.int64)))
                if len(asked_here) and held:
                    block, held = Block(*map(np.concatenate, zip(*held))), []
                for start in range(0, len(asked_here) if block else 0, BLOCK_QUERIES):
                    some = asked_here[start:start + BLOCK_QUERIES]
                    found = [block.best(values[i].astype(np.int64), ids[i], k) for i in some]
                    yield pa.record_batch({"query_id": np.repeat(ids[some], [len(f[0]) for f in found]),
                                           "vec_id": np.concatenate([f[0] for f in found]),
                                           "score": np.concatenate([f[1] for f in found])})

    best = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    rows = materialize(read_table(spark, sf_dir, "embeddings").select("vec_id", whole_components(F.col("embedding")).alias("vector")))
    return top_products(rows, rows.where(F.col("vec_id") % 50 == 0))
