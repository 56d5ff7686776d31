"""Quality of documents, learnt without labels from heuristics that overlap and err.

Several heuristic labellers vote on each text: good, bad, or no opinion.  Each fault is
seen by at least two of them, as agreement is all there is to go by.  How often they
agree tells how reliable each one is: expectation-maximisation over the counts of all vote
patterns estimates it, and with it the probability that a text with given votes is good.
These probabilities then train a linear scorer on hashed character trigrams and word
patterns, which also judges texts on which the labellers have no opinion.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.arrow import map_columns
from spokes.sources.tables import read_table

#: Documents, picked by a hash, that train the scorer, and the scorer's weights.
SAMPLE_DOCS, WEIGHTS = 3000, 1 << 11
GOOD, BAD, NONE = 2, 0, 1
MARKS = np.isin(np.arange(256), list(b"#$%&*<>@[\\]^_`{|}~+="))
LETTERS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
#: Bad, missing and good votes taken as seen beforehand, for good and for bad texts: they decide in very small tables.
EXPECTED = ((0.2, 1.8, 7.0), (1.0, 0.5, 0.5))
RUN = re.compile(r"([#$%&*=~^|])\1")
CAPITALS = np.array([65 <= b <= 90 for b in range(256)])


def signals(text: str | None) -> list[float]:
    """Shares in a text: marks, capitals, words equal to the one before, different words, words
    that begin with a mark, exclamation marks, runs of marks.  The constants keep one odd word from judging a short text."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words = (text or "").split()
    if not words:
        return []
    n = len(words)
    counts = np.bincount(raw, minlength=256)
    repeats = sum(map(operator.eq, words, words[1:])) / (n + 8)
    return [counts[MARKS].sum() / len(raw), counts[CAPITALS].sum() / (counts[LETTERS].sum() + 30), repeats,
            len(set(words)) / n ** 0.9, sum(not w[0].isalnum() for w in words) / (n + 15),
            counts[ord("!")] / (n + 8), len(RUN.findall(text)) / (n + 8)]


#: For each signal: a value up to which it speaks for the text, and one from which it speaks against it.
LIMITS = ((0.004, 0.03), (0.08, 0.3), (0.01, 0.1), None, (0.03, 0.2), (0.02, 0.3), (0.01, 0.1))
FEWEST_DIFFERENT = (0.5, 0.9)


def votes(found: list[float]) -> str:
    """One digit per labeller: 2 good, 1 no opinion, 0 bad.  Texts without words get no opinions."""
    if not found:
        return str(NONE) * len(LIMITS)
    marks = [GOOD if x <= limit[0] else BAD if x >= limit[1] else NONE for x, limit in zip(found, LIMITS) if limit]
    different = BAD if found[3] < FEWEST_DIFFERENT[0] else GOOD if found[3] > FEWEST_DIFFERENT[1] else NONE
    return "".join(map(str, [*marks, different]))


def reliability(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability that a text is good, by vote pattern, from how often each pattern occurs.

    A text without any vote is as likely to be good as the texts on average.
    Starts from the belief that a bad vote outweighs the good ones, as most labellers know one fault only.
    """
    silent = {p for p in patterns if set(p) == {str(NONE)}}
    if silent:
        belief = reliability({p: n for p, n in patterns.items() if p not in silent}, rounds)
        voted = sum(patterns[p] for p in belief)
        return belief | dict.fromkeys(silent, (sum(belief[p] * patterns[p] for p in belief) + 9) / (voted + 10))
    if not patterns:
        return {}
    votes_of = np.array([[int(v) for v in p] for p in patterns])
    count = np.array(list(patterns.values()), float)
    good = 1 / (1 + np.exp(-(2.0 - 5.0 * (votes_of == BAD).sum(1))))
    for _ in range(rounds):
        odds = np.zeros(len(count))
        for side, sign, before in ((good, 1, EXPECTED[0]), (1 - good, -1, EXPECTED[1])):
            weight = count * side
            odds += sign * np.log((weight.sum() + sum(before)) / (count.sum() + sum(map(sum, EXPECTED))))
            for column in votes_of.T:
                seen = np.bincount(column, weight, 3) + before
                odds += sign * np.log(seen / seen.sum())[column]
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return dict(zip(patterns, good.tolist()))


def features(text: str | None, found: list[float], size: int = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """(places, values) of a text's hashed features: shares of its character trigrams, and word patterns in steps."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        raw = np.concatenate([raw, np.zeros(3, np.uint32)])
    codes = (raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA77) ^ raw[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(7)
    share = np.sqrt(np.bincount(codes % (size - 128), minlength=size - 128) / len(codes))
    place = np.flatnonzero(share)
    steps = [size - 128 + 10 * i + min(9, int(x * 10)) for i, x in enumerate(found)]
    return np.concatenate([place, steps]).astype(np.int64), np.concatenate([share[place], np.full(len(steps), 0.5)])


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float
    threshold: float

    def score(self, text: str | None) -> float:
        place, value = features(text, signals(text), len(self.weights))
        return float(1 / (1 + np.exp(-(self.weights[place] @ value + self.bias))))


def fit(rows: np.ndarray, good: np.ndarray, rounds: int = 300, kept: float = 0.999) -> Scorer:
    """Logistic regression on probabilities.  The threshold is 0.5, or lower if the share ``kept`` of good texts needs it."""
    weights, bias, step = np.zeros(rows.shape[1]), 0.0, 4.0
    balance = np.where(good > 0.5, 0.5 / max(1, (good > 0.5).sum()), 0.5 / max(1, (good <= 0.5).sum()))
    for _ in range(rounds):
        off = (1 / (1 + np.exp(-(rows @ weights + bias))) - good) * balance
        weights -= step * (off @ rows + 1e-4 * weights)
        bias -= step * off.sum()
    scores = 1 / (1 + np.exp(-(rows @ weights + bias)))[good > 0.5]
    return Scorer(weights, bias, min(0.5, float(np.quantile(scores, 1 - kept))) if len(scores) else 0.0)


def train(docs: DataFrame, text_col: str = "text") -> tuple[dict[str, float], Scorer]:
    """Reliability of all vote patterns of ``docs``, and a scorer trained on SAMPLE_DOCS of them.

    A text counts once, however many copies there are: copies agree with each other and say nothing about the labellers.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    cast = map_columns(texts.withColumn("hash", F.xxhash64("text")), lambda c: {
        "votes": [votes(signals(t)) for t in c["text"]], "hash": c["hash"]}, "votes string, hash long").distinct()
    belief = reliability({r.votes: r["count"] for r in cast.groupBy("votes").count().orderBy("votes").collect()})  # 3 ** 7 at most
    first = texts.select(F.xxhash64("text").alias("hash")).distinct().orderBy("hash").limit(SAMPLE_DOCS)
    last = first.agg(F.max("hash")).first()[0]  # found by hashes alone, so that only the sample's texts are compared
    sample = texts.where(F.xxhash64("text") <= F.lit(last)).distinct().orderBy(F.xxhash64("text"), "text").limit(SAMPLE_DOCS).repartition(8)

    def described(c: dict[str, list]) -> dict[str, list]:
        found = [signals(t) for t in c["text"]]
        made = [features(t, f) for t, f in zip(c["text"], found)]
        return {"votes": [votes(f) for f in found], "places": [p.tolist() for p, _ in made], "values": [v.tolist() for _, v in made]}

    rows = sorted(map(tuple, map_columns(sample, described, "votes string, places array<int>, values array<float>").collect()))
    matrix = np.zeros((len(rows), WEIGHTS))
    for line, (_, place, value) in zip(matrix, rows):
        line[place] = value
    return belief, fit(matrix, np.array([belief[v] for v, _, _ in rows]))


def judge(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, votes, score, keep) for every row; NULL and blank texts get what the scorer gives no text."""
    def run(c: dict[str, list]) -> dict[str, list]:
        scores = [scorer.score(t) for t in c["text"]]
        return {"id": c["id"], "votes": [votes(signals(t)) for t in c["text"]], "score": scores,
                "keep": [s >= scorer.threshold for s in scores]}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run,
                       f"`{id_col}` {kind}, votes string, score double, keep boolean")


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents")
    return judge(docs, train(docs)[1])
