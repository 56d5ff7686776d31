import random
from collections import Counter

import numpy as np
import pytest

from spokes.llm import setjoin


def plain_result(rows, percent=90, k=3):
    """All pairs of documents compared by the definition."""
    sets = []
    for _, text in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
        sets.append({tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (i, _), g in zip(rows, group):
        first[g] = min((x for x in (first.get(g), i) if x is not None), default=None)
    return Counter((i, len(s), first[g]) for (i, _), s, g in zip(rows, sets, group))


def drafts(rng, count):
    """Made-up texts: some bases of 1 to 300 words, and copies of them with up to a tenth of the words changed."""
    words = [f"w{i}" for i in range(4000)]
    bases = [rng.choices(words, k=rng.choice([1, 2, 3, 9, 14, 22, 31, 60, 150, 300])) for _ in range(count // 12)]
    for i in range(count):
        text = list(rng.choice(bases))
        for _ in range(rng.randrange(len(text) // 10 + 2)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
        yield i, " ".join(text)


def test_any_two_sets_alike_share_a_key():
    rng, compared, with_deletions = random.Random(8), 0, 0
    for percent in (80, 90):
        for _ in range(4000):
            size = rng.choice([5, 9, 10, 11, 12, 19, 20, 21, 30, 60, 200, 700])
            pool = np.array([rng.getrandbits(64) for _ in range(size * 2)], np.uint64)
            cut, more = rng.randrange(size // 6 + 2), rng.randrange(size // 6 + 2)
            a, b = np.sort(pool[:size]), np.sort(pool[min(cut, size - 1):size + more])
            common = len(np.intersect1d(a, b))
            if setjoin.alike(common, len(a), len(b), percent) and common < max(len(a), len(b)):
                compared += 1
                assert len(np.intersect1d(setjoin.index_keys(a, percent), setjoin.index_keys(b, percent)))
        with_deletions += sum(setjoin.segments(band, percent)[1] > 0 for band in range(40))
    assert compared > 1000 and with_deletions


@pytest.mark.parametrize("block", [7, 1000])
def test_components_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(setjoin, "BLOCK_ROWS", block)
    rows = list(drafts(random.Random(block), 700))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "One"), (2004, "one"), (5, "other words here"), (5, "other words here"),
             (None, rows[3][1]), (None, "alone without id"), (2005, "long text " * 30_000), (2006, "LONG text " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS id", "3 AS size").repartition(3)
    assert Counter(map(tuple, setjoin.similar_documents(docs).collect())) == plain_result(rows)


def test_table_job_matches_all_pairs(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()]
    got = setjoin.similar_document_groups(spark, tiny)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert Counter(map(tuple, got.collect())) == plain_result(rows)


def test_empty_table(spark):
    assert setjoin.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
