"""Documents whose sets of word shingles are alike: a Jaccard similarity join, grouped into components.

Sets of size a and b can only be alike if they differ in few shingles.  The universe of
shingles is parted into segments by a hash, into so many that, of two sets alike, one
segment at least holds the same shingles in both (or the same but one).  So documents are
indexed by the content of their segments.  How many segments there are depends on the band
of sizes; a set is indexed with the segments of its own band and those of the next, as its
partners lie there.  A segment may stand for two when it is also indexed with each of its
shingles left out in turn.  The cheapest division is chosen per band: few keys a document,
and few segments so small that unlike documents share them.

Documents that share a key meet under the smallest of them, where all pairs are compared
exactly, by their intersections, in blocks of bounded size.  Equal sets take part once.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.arrow import map_columns
from spokes.operators.components import connected_components
from spokes.operators.joins import lookup_join
from spokes.operators.lineage import materialize
from spokes.session import ship_package
from spokes.sources.tables import read_table

#: Documents, and shingles in all, of one block of a group that is compared in blocks.
BLOCK_ROWS, BLOCK_SHINGLES = 1_000, 1_000_000
#: Distinct shingles that a comparison looks at together.
WIDTH = 4_096
#: Documents taken to share a segment of two shingles or fewer, in the choice of segments.
CROWD = 100
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``shingle`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    return np.unique(np.array([xxhash.xxh64_intdigest(b" ".join(run)) for run in runs], np.uint64))


def alike(common: np.ndarray | int, left: np.ndarray | int, right: np.ndarray | int, percent: int):
    """Whether sets of the given sizes and intersection have a Jaccard similarity of ``percent``."""
    return 100 * common >= percent * (left + right - common)


def most_differences(sizes: int, percent: int) -> int:
    """How many shingles two sets alike may not share, given the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


@lru_cache(maxsize=8)
def band_starts(percent: int) -> list[int]:
    """Smallest size of each band: a set's larger partners lie in its own band or the next."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


@lru_cache(maxsize=4096)
def segments(band: int, percent: int) -> tuple[int, int]:
    """(segments, how many of the first also get one-deletion keys) for a band; (0, 0) if only equal sets are alike.

    Two sets that differ in d shingles agree in a segment, or differ in one shingle in a segment
    with deletions, whenever segments plus segments with deletions exceed d.
    """
    largest = band_starts(percent)[band + 1] - 1
    needed = most_differences(2 * largest, percent) + 1
    if needed == 1:
        return 0, 0

    def cost(deleting: int) -> float:
        count = needed - deleting
        mean = largest / count
        small = math.exp(-mean) * (1 + mean + mean * mean / 2)
        return count + deleting * mean + CROWD * count * small

    best = min(range(min(needed // 2, 64) + 1), key=cost)
    return needed - best, best


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * MIX
    return values ^ values >> np.uint64(29)


def index_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets alike, but not equal, share at least one."""
    if not len(shingles):
        return shingles
    own = bisect_right(band_starts(percent), len(shingles)) - 1
    keys = []
    for band in (own, own + 1):
        count, deleting = segments(band, percent)
        if not count:
            continue
        values = _mixed(shingles + np.uint64(band))
        segment = (values >> np.uint64(20)) % np.uint64(count)
        content = np.zeros(count, np.uint64)
        np.add.at(content, segment, values)
        place = _mixed(np.arange(count, dtype=np.uint64) + np.uint64(band << 32))
        keys.append(_mixed(content + place))
        if deleting:
            left_out = segment < deleting
            at = segment[left_out]
            keys.append(_mixed(content[at] - values[left_out] + place[at]))
    return np.unique(np.concatenate(keys)) if keys else shingles[:0]


def spanning(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each of ``size`` nodes to the smallest it is connected with, for the given links."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            child = np.flatnonzero(label != np.arange(size))
            return child, label[child]
        label = new


def block_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Function that compares the sets of one block with those of another, or with each other."""
    def compare(table: pa.Table) -> pa.Table:
        node, block = table["node"].to_numpy(), table["block"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        size = np.array([len(s) for s in sets])
        left, right = np.flatnonzero(block == table["low"][0].as_py()), np.flatnonzero(block == table["high"][0].as_py())
        _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(len(sets)), size), n > 1
        owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, int(shared.sum()), WIDTH):
            a, b = np.searchsorted(column, (start, start + WIDTH))
            holds = np.zeros((len(sets), min(WIDTH, int(column[b - 1]) - start + 1)), np.float32)
            holds[owner[a:b], column[a:b] - start] = 1
            common += (holds[left] @ holds[right].T).astype(np.int64)
        i, j = np.nonzero(alike(common, size[left][:, None], size[right][None, :], percent))
        child, first = spanning(left[i], right[j], len(sets))
        return pa.table({"src": node[child], "dst": node[first]})

    return compare


def linked_sets(sets: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (src, dst) that connect all sets alike.

    ``sets`` has each distinct set once: ``node``, ``set_key``, ``size``, ``keys`` and the
    ``first_id`` of a document that holds it; ``docs`` has ``id`` and ``text``.
    """
    keyed = sets.select("node", "size", F.explode("keys").alias("key"))
    lists = keyed.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    met = materialize(keyed.join(lists.select("key", "head"), "key").select("head", "node", "size").distinct())

    # The shingles of the sets that met others, made again from one document of each.
    found = sets.join(met.select("node").distinct(), "node", "left_semi").select("node", "set_key", "first_id")
    holders = lookup_join(docs, found.select(F.col("first_id").alias("id")).distinct(), ["id"], "left_semi", null_safe=True)

    def shingles(columns: dict[str, list]) -> dict[str, list]:
        made = [shingle_set(text, shingle).tobytes() for text in columns["text"]]
        return {"set_key": [xxhash.xxh3_128_digest(m) for m in made], "shingles": made}

    contents = (map_columns(holders.select("text"), shingles, "set_key binary, shingles binary")
                .join(found.select("node", "set_key"), "set_key").groupBy("node").agg(F.first("shingles").alias("shingles")))

    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    sizes = met.groupBy("head").agg(blocks.alias("blocks"))
    dealt = lookup_join(met.select("head", "node"), sizes, ["head"], "inner").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.select("head", "node", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "head", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    ship_package(sets.sparkSession)
    return dealt.join(contents, "node").groupBy("head", "low", "high").applyInArrow(block_links(percent), "src long, dst long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                      percent: int = 90) -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when the intersection of their shingle sets is at least ``percent``
    of the union; ``component_id`` is the smallest id that can be reached over links.  ASCII
    letters are lower-cased and words are parted by ASCII white space.  A text with fewer words
    than a shingle is one shingle.  A text without words, or NULL, is linked with nothing and
    keeps its own id.  A row without an id is grouped like others; a component of such rows
    only has component_id NULL.  Repeated rows stay repeated, and no rows give no rows.
    Shingles stand as 64-bit hashes.
    """
    def describe(columns: dict[str, list]) -> dict[str, list]:
        sets = [shingle_set(text, shingle) for text in columns["text"]]
        return {"id": columns["id"], "size": [len(s) for s in sets],
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "keys": [index_keys(s, percent).view(np.int64) for s in sets]}

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    described = materialize(map_columns(texts, describe, f"id {kind}, size long, set_key binary, keys array<long>")
                            .withColumn("row", F.monotonically_increasing_id()))
    firsts = materialize(described.where("size > 0").groupBy("set_key").agg(F.min("row").alias("node"), F.min("id").alias("first_id")))
    sets = materialize(described.drop("set_key", "id").join(firsts, F.col("row") == F.col("node")).drop("row"))

    linked = connected_components(linked_sets(sets, texts, shingle, percent))
    placed = lookup_join(firsts, linked, ["node"]).withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "component").select("set_key", "component_id")
    return lookup_join(described.select("id", "size", "set_key"), named, ["set_key"]).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shingle count and its component of documents at least 90 % alike."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
