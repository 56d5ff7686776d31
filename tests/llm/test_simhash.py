import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spokes.llm import simhash


def brute_fingerprint(text, k=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r " else c for c in text).split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints, budget):
    """Brute force over all pairs: fingerprint -> set of fingerprints reachable."""
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= budget and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    return group


@pytest.mark.parametrize("text", [None, "", " \n\t ", "One", "one two", "A b C d e a b c", "Été À la carte x y", "w " * 40_000])
def test_fingerprint(text):
    assert simhash.simhash(text) % (1 << 64) == brute_fingerprint(text)


def test_walk_finds_every_close_pair():
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(20)]
    values = {s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in seeds for _ in range(30)} | {0, 2**64 - 1, 2**63}
    array = np.sort(np.array(list(values), np.uint64))
    a, b = simhash.walk_trie(array, array, 0, 2)
    want = {(x, y) for x in values for y in values if x < y and (x ^ y).bit_count() <= 2}
    assert len(a) == len(want) and set(zip(a.tolist(), b.tolist())) == want


@pytest.mark.parametrize("task_rows", [40, 10_000])
def test_links_connect_what_all_pairs_connect(spark, task_rows):
    rng = random.Random(7)
    near = rng.getrandbits(64)  # many values in one corner of the trie
    values = {near ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)}
    values |= {rng.getrandbits(64) for _ in range(60)} | {0, 1, 2**63, 2**64 - 1}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.close_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 2, task_rows).collect()
    group = {p: {p} for p in values}
    for r in links:
        a, b = r.src % (1 << 64), r.dst % (1 << 64)
        if group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    want = components(values, 2)
    assert {p: frozenset(g) for p, g in group.items()} == {p: frozenset(g) for p, g in want.items()}


def test_documents_with_odd_rows(spark):
    # Invented texts: copies, NULLs, blanks, a repeated row, a missing id, a clashing column.
    rng = random.Random(3)
    words = ["w%d" % i for i in range(50)]
    base = " ".join(rng.choices(words, k=900))
    rows = [(9, base, 1), (4, base.upper(), 2), (7, base + " end", 3), (1, None, 4), (2, "", 5), (3, "\n", 6),
            (5, " ".join(rng.choices(words, k=30)), 7), (5, "other", 8), (5, "other", 8), (None, base, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long")
    got = simhash.near_duplicates(docs).collect()
    group = components({brute_fingerprint(t) for _, t, _ in rows}, 2)
    want = []
    for i, t, _ in rows:
        p = brute_fingerprint(t)
        ids = [x for x, u, _ in rows if x is not None and brute_fingerprint(u) in group[p]]
        want.append((i, p, min(ids, default=None)))
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got), key=str) == sorted(want, key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_table_job(spark, tiny):
    got = simhash.near_duplicate_documents(spark, tiny)
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    assert got.count() == docs.count()
    assert got.where(F.length("fingerprint") != 16).isEmpty()
    copies = got.join(docs, "doc_id").groupBy("text").agg(F.count_distinct("component_id").alias("n"))
    assert copies.where("n > 1").isEmpty()
