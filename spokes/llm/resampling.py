"""Draw documents that resemble a target corpus, by importance resampling over hashed n-grams.

Runs of words are hashed into a fixed number of buckets.  How much more often a bucket
occurs in the target than in the documents is its gain; a document's weight is the mean
gain of its runs.  Weights plus repeatable Gumbel noise rank the documents, which draws
them without replacement with probabilities in proportion to exp(weight / 1000).

The texts of an Arrow batch are joined with a sentinel between them.  One regex pass finds
the words of all, their positions among the documents' offsets tell which document each
belongs to, runs that reach into the next document are masked, and ``bincount`` adds up
the rest.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spokes.operators.ranking import global_position
from spokes.session import ship_package
from spokes.sources.tables import read_table

#: Digits, lower-case ASCII letters and all characters beyond ASCII, as UTF-8 bytes.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SENTINEL = b"\x00"
BUCKETS = 10_000


def batch_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, bucket) of every run of 1 to ``longest`` words, and the words per document."""
    encoded = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    offsets = np.cumsum([len(text) + 1 for text in encoded])
    words, starts = [], []
    for found in WORD.finditer(SENTINEL.join(encoded).lower()):
        words.append(found[0])
        starts.append(found.start())
    document = np.searchsorted(offsets, np.array(starts, np.int64), side="right")
    documents, hashed = [], []
    for n in range(1, longest + 1):
        runs = words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n))))
        count = max(0, len(words) - n + 1)
        bucket = np.fromiter(map(crc32, runs), np.uint32, count) % np.uint32(buckets)
        inside = document[:count] == document[n - 1:]
        documents.append(document[:count][inside])
        hashed.append(bucket[inside])
    return np.concatenate(documents), np.concatenate(hashed), np.bincount(document, minlength=len(texts))


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket; this array is all that the driver gets."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch_features(batch.column(0), longest, buckets)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": found, "n": total[found]})

    counted = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():
        total[row.bucket] = row.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    all_source, all_target, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(seed: int, row_id: object) -> int:
    """1000 times a Gumbel draw that depends on the seed and the id alone, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{row_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             min_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_features, weight, score, rank) for every row of ``docs``; the drawn ones have a rank.

    Of the documents with ``min_words`` words or more, the given percentage with the highest
    scores is drawn, rank 1 first; ties go to the smaller id.  A text without words, or NULL,
    has weight 0 and is not drawn unless ``min_words`` is 0.  Repeated rows are rows of their
    own, and a row without an id draws like an id "None".  Without target texts, what is rare
    in ``docs`` counts most.  Other columns of ``docs`` play no part; no rows give no rows.
    """
    gain = gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    id_type = docs.schema[id_col].dataType

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            document, bucket, words = batch_features(batch.column(1), longest, buckets)
            features = np.bincount(document, minlength=len(ids))
            weight = np.bincount(document, gain[bucket], len(ids)).astype(np.int64) // np.maximum(features, 1)
            score = weight + np.fromiter((noise(seed, i) for i in ids.to_pylist()), np.int64, len(ids))
            yield pa.record_batch([ids.cast(to_arrow_type(id_type)), pa.array(features, pa.int64()), pa.array(weight),
                                   pa.array(score), pa.array(words >= min_words)],
                                  ["id", "n_features", "weight", "score", "long_enough"])

    weighed = docs.select(id_col, text_col).mapInArrow(
        weigh, f"id {id_type.simpleString()}, n_features long, weight long, score long, long_enough boolean")
    placed = global_position(weighed, [F.col("long_enough").desc(), F.col("score").desc(), F.col("id")], "rank")
    drawn = placed.where("long_enough").count() * percent // 100
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's weight and score; the tenth most like the benchmark texts has ranks."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
