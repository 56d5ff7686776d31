import random

import numpy as np
from pyspark.sql import functions as F

from spokes.llm import quality


def test_reliability_from_agreement_alone():
    # Invented labellers with known error rates; the last one guesses.
    rng, counts, truth = random.Random(4), {}, {}
    for _ in range(20_000):
        good = rng.random() < 0.8
        vote = "".join("1" if rng.random() < 0.3 else "02"[good if rng.random() < p else not good] for p in (0.97, 0.95, 0.9, 0.5))
        counts[vote] = counts.get(vote, 0) + 1
        truth.setdefault(vote, []).append(good)
    belief = quality.reliability(counts)
    off = [abs(belief[v] - np.mean(t)) for v, t in truth.items() if len(t) > 200]
    assert max(off) < 0.08 and quality.reliability({}) == {}


def test_accuracy_on_labelled_documents(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    got = quality.judged_documents(spark, small)
    assert got.count() == spark.read.parquet(f"{small}/documents.parquet").count()
    rows = got.join(labels, "doc_id").where("quality IS NOT NULL").collect()
    kept = [r.keep for r in rows if r.quality == 1]
    gone = [not r.keep for r in rows if r.quality == 0]
    assert np.mean(kept) >= 0.995 and np.mean(gone) >= 0.9


def test_odd_rows(spark):
    # Invented rows: no text, no id, repeated rows, a clashing column.
    rows = [(1, None, 1), (2, "", 2), (None, " \n", 3), (4, "x", 4), (4, "x", 4), (5, "a b " * 90_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    _, scorer = quality.train(docs)
    assert quality.judge(docs, scorer).count() == len(rows)
    belief, scorer = quality.train(docs.limit(0))
    assert belief == {} and quality.judge(docs.limit(0), scorer).count() == 0


def test_one_text_in_a_third_of_the_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{small}/labels.parquet")
    poor = docs.join(labels.where("quality = 0"), "doc_id").orderBy("doc_id").first().text
    # A number after the text makes it the first by hash, so that its copies come before all other rows.
    numbered = spark.range(200_000).select(F.concat_ws(" ", F.lit(poor), "id").alias("text"))
    copied = numbered.orderBy(F.xxhash64("text")).first().text
    copies = spark.range(max(quality.SAMPLE_DOCS, docs.count() // 2)).select((-1 - F.col("id")).alias("doc_id"), F.lit(copied).alias("text"))
    scorer = quality.train(docs.unionByName(copies))[1]
    rows = quality.judge(docs, scorer).join(labels, "doc_id").where("quality IS NOT NULL").collect()
    assert np.mean([r.keep for r in rows if r.quality == 1]) >= 0.99
    assert np.mean([not r.keep for r in rows if r.quality == 0]) >= 0.9
