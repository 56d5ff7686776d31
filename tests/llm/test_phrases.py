import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokes.llm import phrases


def plain_result(rows, longest=5, least=100, most=2000):
    """The definition, with a count of every phrase."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for i in range(len(words)):
                f[lang].update(tuple(words[i:j]) for j in range(i + 1, min(i + longest, len(words)) + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if (q := p[i:j]) != p and a >= candidates[q]}
        scored = []
        for p, a in candidates.items():
            if p not in inner:
                score, _, l, r = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_table_job_matches_the_definition(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("lang", "text").collect()
    want = plain_result(docs)
    assert sorted(map(tuple, phrases.document_collocations(spark, small).collect())) == want and len(want) > 50


@pytest.mark.parametrize("budget", [3, 200_000])
def test_odd_texts_and_small_groups(spark, budget):
    # Made-up texts: few words in many orders, control characters, NULLs, repeats, empty pieces, one very long text.
    rng = random.Random(4)
    words = ["a", "A", "b", "c\x01", "é", "É", "日本", "-", "x" * 300]
    rows = [(rng.choice(["en", None, "und", ""]), "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ", ", "\r\n", "."])
                                                          for _ in range(rng.randrange(60)))) for _ in range(120)]
    rows += [("en", None), (None, ""), ("xx", " ., "), ("yy", "a a a a a a"), ("zz", "one two three four five six " * 20_000)] + rows[:9]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS phrase").repartition(3)
    got = phrases.collocations(docs, least=4, most=40, budget=budget)
    assert sorted(map(tuple, got.collect())) == plain_result(rows, least=4, most=40)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_suffixes_end_where_nothing_frequent_follows():
    everything = np.ones(2 * phrases.PLACES, bool)

    def found(text, possible):
        return dict(zip(*phrases.text_suffixes("en", text, possible, 2)))

    assert found(b"b a b, a b", everything) == {b"": 5, b"b a": 1, b"a b": 2, b"b": 2}
    assert found(b"b a b, a b", ~everything) == {b"": 5} and found(b"", everything) == {}


def test_suffixes_sent_do_not_grow_with_the_number_of_file_parts(spark):
    texts = spark.createDataFrame([("en", "one two three")] * 400, "lang string, text string").repartition(40)
    sent = phrases.frequent_suffixes(texts, longest=2, least=100).collect()
    assert len(sent) <= 4 * spark.sparkContext.defaultParallelism  # all words, and a suffix from each word
    assert sum(row.n for row in sent if row.suffix == "one two") == 400


def test_tables_grow_with_the_text_up_to_a_limit():
    small, large, most = (phrases.table_places(size, 5) for size in (10 ** 8, 5 * 10 ** 8, 10 ** 12))
    assert 4 * small < large < 6 * small and most == phrases.PLACES
    assert phrases.table_places(0, 5) == phrases.ROW and 100 * phrases.table_places(10 ** 12, 100) <= 5 * phrases.PLACES
