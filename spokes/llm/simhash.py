"""Near-duplicate documents by SimHash: a 64-bit fingerprint per text, and links between
fingerprints that differ in few bits.

A fingerprint bit is set when more than half of the text's word shingles set it in their
hash, so texts that share most shingles get fingerprints that differ in few bits.

Close fingerprints are found by a self-join of the binary trie that the fingerprints
form.  Two trie nodes are visited together; the bits in which their paths differ are
counted on the way down, and a pair of nodes is left as soon as the count exceeds the
budget.  The top of the trie is walked by Spark: a row is sent to every pair of subtrees
that the budget allows, and pairs that hold too many rows are walked further down before
they are given to a task.  The task walks the rest in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.arrow import map_columns
from spokes.operators.components import connected_components
from spokes.operators.lineage import materialize
from spokes.session import ship_package
from spokes.sources.tables import read_table

#: Trie levels that Spark walks at once.
STEP = 8
#: Rows that a task takes for one pair of subtrees (8 bytes each).
TASK_ROWS = 200_000
#: Node pairs that a task looks at together.
FRONT = 1 << 18


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of a text as a signed 64-bit integer; 0 for NULL and for no words.

    ASCII letters are lower-cased; words are separated by ASCII white space.  A text with
    fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 15):
        stop = min(count, start + (1 << 15))
        parts = zip(*(words[start + i:stop + i] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.fromiter((digest(b" ".join(p), 42) for p in parts), np.uint64, stop - start)
        set_bits += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > count).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """(id_col, fingerprint) for every row of ``docs``."""
    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
        lambda c: {"id": c["id"], "fingerprint": [simhash(t, shingle) for t in c["text"]]},
        f"`{id_col}` {kind}, fingerprint long")


def walk_trie(left: np.ndarray, right: np.ndarray, depth: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of values, one from each sorted array, that differ in ``budget`` bits or fewer.

    The values of an array agree in their first ``depth`` bits.  When both arrays are the
    same object, each pair is given once and no value is paired with itself.
    """
    itself = left is right
    used = int(left[0] >> np.uint64(64 - depth) ^ right[0] >> np.uint64(64 - depth)).bit_count() if depth else 0
    stack = [(depth, np.array([[0, len(left), 0, len(right), used]]))]
    found_left, found_right = [left[:0]], [right[:0]]
    while stack:
        bit, front = stack.pop()
        if len(front) > FRONT:
            half = len(front) // 2
            stack += [(bit, front[:half]), (bit, front[half:])]
            continue
        rows = (front[:, 1] - front[:, 0]) * (front[:, 3] - front[:, 2])
        few = (rows <= 8) | (bit == 64)
        if few.any():  # compare the values below small pairs of nodes directly
            near, n = front[few], rows[few]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            wide = np.repeat(near[:, 3] - near[:, 2], n)
            i, j = np.repeat(near[:, 0], n) + at // wide, np.repeat(near[:, 2], n) + at % wide
            close = np.bitwise_count(left[i] ^ right[j]) <= budget
            if itself:
                close &= i < j
            found_left.append(left[i[close]])
            found_right.append(right[j[close]])
            front = front[~few]
        if not len(front):
            continue
        shift = np.uint64(63 - bit)
        a0, a1, b0, b1, used = front.T
        ones = [np.concatenate(([0], np.cumsum(side >> shift & np.uint64(1), dtype=np.int64)))
                for side in ((left,) if itself else (left, right))]
        a, b = a1 - (ones[0][a1] - ones[0][a0]), b1 - (ones[-1][b1] - ones[-1][b0])
        same = (a0 == b0) & (a1 == b1) if itself else np.zeros(len(front), bool)
        below = np.concatenate([
            np.stack([a0, a, b0, b, used], 1), np.stack([a, a1, b, b1, used], 1),
            np.stack([a0, a, b, b1, used + 1], 1), np.stack([a, a1, b0, b, used + 1], 1)[~same]])
        stack.append((bit + 1, below[(below[:, 4] <= budget) & (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])]))
    return np.concatenate(found_left), np.concatenate(found_right)


def _spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same values connected: each value to the smallest of its component."""
    values, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        new = np.minimum(new[label], new)
        if (new == label).all():
            break
        label = new
    child = label != np.arange(len(values))
    return values[child], values[label[child]]


def _sent_down(rows: DataFrame, depth: int, budget: int) -> DataFrame:
    """Send each row (left, right, fingerprint) to the pairs of subtrees STEP levels below its pair."""
    own = F.shiftrightunsigned("fingerprint", 64 - depth - STEP)
    above = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    other: Column = F.when(above == F.col("left"), F.col("right")).otherwise(F.col("left"))
    masks = [F.lit(m).cast("long") for m in range(1 << STEP) if m.bit_count() <= budget]
    moved = rows.select("fingerprint", own.alias("own"), other.alias("other"), F.explode(F.array(*masks)).alias("mask"))
    partner = F.shiftleft("other", STEP).bitwiseOR(
        F.col("own").bitwiseAND(F.lit((1 << STEP) - 1)).bitwiseXOR(F.col("mask")))
    return (moved.withColumn("partner", partner)
            .where(F.bit_count(F.col("own").bitwiseXOR(F.col("partner"))) <= budget)
            .select(F.least("own", "partner").alias("left"), F.greatest("own", "partner").alias("right"), "fingerprint"))


def _walker(depth: int, budget: int):
    """Function that walks the rest of one pair of subtrees, given its rows."""
    def walk(table: pa.Table) -> pa.Table:
        values = np.sort(table["fingerprint"].to_numpy().astype(np.int64).view(np.uint64))
        ends = [table[side][0].as_py() % (1 << 64) for side in ("left", "right")]
        left = values[values >> np.uint64(64 - depth) == np.uint64(ends[0])]
        right = left if ends[0] == ends[1] else values[values >> np.uint64(64 - depth) == np.uint64(ends[1])]
        src, dst = left[:0], left[:0]
        if len(left) and len(right):
            pairs = walk_trie(left, right, depth, budget)
            if len(pairs[0]):
                src, dst = _spanning(*pairs)
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return walk


def close_fingerprints(distinct: DataFrame, budget: int = 2, task_rows: int = TASK_ROWS) -> DataFrame:
    """Links (src, dst) that connect all fingerprints differing in ``budget`` bits or fewer.

    ``distinct`` has each ``fingerprint`` once.  Of the pairs that a task finds, it returns
    as many as keep the same fingerprints connected.
    """
    ship_package(distinct.sparkSession)
    rows = distinct.select(F.lit(0).cast("long").alias("left"), F.lit(0).cast("long").alias("right"), "fingerprint")
    links, depth = None, 0
    while depth < 64:
        rows = _sent_down(rows, depth, budget)
        depth += STEP
        large = materialize(rows.groupBy("left", "right").count().where(F.col("count") > task_rows)
                            .select("left", "right"))
        last = large.isEmpty() or depth == 64
        ready = rows if last else rows.join(large, ["left", "right"], "left_anti")

        found = ready.groupBy("left", "right").applyInArrow(_walker(depth, budget), "src long, dst long")
        links = found if links is None else links.union(found)
        if last:
            break
        rows = rows.join(large, ["left", "right"], "left_semi")
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among the documents that can be reached through
    fingerprints differing in ``max_bits`` bits or fewer.  Equal texts always share it; NULL,
    empty and blank texts have fingerprint 0 and are linked like any other.  A row without an
    id is grouped like others; a component of such rows only has component_id NULL.  Repeated
    rows stay repeated, and no rows give no rows.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    linked = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    placed = (distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    firsts = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate component."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
