import random

import pytest
from pyspark.sql import functions as F

from spokes.llm import sketches as s


def shingles(text, k=5):
    words = (text or "").split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_estimates_against_sets(spark):
    # Invented texts of random words: pairs that share none, some or all of their shingles.
    rng = random.Random(1)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows = []
    for n in (0, 1, 4, 5, 60, 600, 3000):
        for share in (0, 0.3, 0.8, 1):
            a, keep = text(n), int(n * share)
            rows.append((" ".join(a), " \n".join(a[:keep] + text(n - keep))))
    rows += [(None, ""), (None, "one"), (" \t", None), ("a b c", "a  b c")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        "*", s.fingerprint(F.col("a")).alias("x"), s.fingerprint(F.col("b")).alias("y"))
    got = df.select("a", "b", s.resemblance(F.col("x"), F.col("y")).alias("r"), s.containment(F.col("x"), F.col("y")).alias("c"),
                    s.distinct_shingles(F.col("x")).alias("n"), s.as_text(F.col("x")).alias("t"),
                    (s.merged(F.col("x"), F.col("x")) == F.col("x")).alias("same")).collect()
    assert len(got) == len(rows)
    for r in got:
        a, b = shingles(r.a), shingles(r.b)
        assert r.r == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.16)
        assert r.c == pytest.approx(len(a & b) / len(a) if a else 1, abs=0.3)
        assert r.n == pytest.approx(len(a), rel=0.3) and r.same
        assert len(r.t) == 16 * min(len(a), s.SIZE)


def test_merging_parts_gives_the_whole(spark):
    df = spark.range(3000).select(F.xxhash64("id").alias("h"))
    one = df.agg(F.collect_list("h").alias("a"), F.collect_list(F.when(F.col("h") > 0, F.col("h"))).alias("p"),
                 F.collect_list(F.when(F.col("h") <= 0, F.col("h"))).alias("q"))
    small = lambda c: s._smallest(F.col(c), s.SIZE)
    assert one.select((s.merged(small("p"), small("q")) == small("a")).alias("x")).first().x
