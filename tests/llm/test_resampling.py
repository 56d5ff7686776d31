import hashlib
import math
import re
import zlib
from collections import Counter
from decimal import Decimal

import pytest

from spokes.llm import resampling


def plain_result(rows, target, longest=1, percent=10, min_words=20, buckets=10_000):
    """The definition, one document at a time."""
    def features(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    docs = [(i, *features(t)) for i, t in rows]
    s, t = Counter(b for d in docs for b in d[2]), Counter(b for x in target for b in features(x)[1])
    big_s, big_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets)))) for b in s}
    out = []
    for i, words, found in docs:
        weight = math.floor(Decimal(sum(gain[b] for b in found)) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words])
    eligible = sorted((r for r in out if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {id(r): n for n, r in enumerate(eligible[:percent * len(eligible) // 100], 1)}
    return sorted(((*r[:4], rank.get(id(r))) for r in out), key=str)


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_table_job_matches_the_definition(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{tiny}/benchmark.parquet").collect()]
    assert result(resampling.documents_like_benchmark(spark, tiny)) == plain_result(docs, target)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_odd_texts(spark, longest):
    # Made-up texts: NULL, empty, one word, other scripts, sentinels inside, copies, one very long.
    texts = [None, "", "One", "\x00", "a\x00b c\x00", "Été ÉTÉ 12x_y", "b c " * 30, "B\tc " * 30, "x" * 100_000, "w 1 " * 50_000,
             "日本 語, ß-ẞ " * 15, " \n"]
    rows = [(i * 7 % 5, t) for i, t in enumerate(texts)] + [(3, "b c " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS rank", "'x' AS score").repartition(2)
    target = spark.createDataFrame([("c b c",), (None,), ("日本",)], "text string")
    got = resampling.resample(docs, target, percent=50, longest=longest)
    want = plain_result(rows, ["c b c", None, "日本"], longest, 50)
    assert sorted(r[:4] for r in result(got)) == sorted(r[:4] for r in want)
    assert Counter(r[4] for r in result(got)) == Counter(r[4] for r in want)


def test_empty_tables(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == docs.count()


def test_prefers_documents_like_the_target(spark):
    rows = [(i, ("wheel brake saddle " if i % 2 else "judge court appeal ") * 20) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("brake the wheel, saddle up " * 10,)], "text string")
    drawn = resampling.resample(docs, target).where("rank is not null").collect()
    assert len(drawn) == 40 and sum(r.doc_id % 2 for r in drawn) > 30  # odds of 11 to 1
