import re

import pytest

import corpus_pipeline as cp
from spokes.llm import simhash


def test_odd_rows(spark, odd):
    # Invented rows: repeated, with NULL in any column, blank and very long texts, clashing columns.
    rows = [(1, "some words to read", "en", "a", 18, 1, "x")] * 2 + [(None,) * 7, (2, None, "en", None, 0, 2, "y"), (2, "", None, "a", 0, 2, "y"),
            (3, "long text " * 90_000, "en", "b", 9, None, None), (4, "token = abcdef012", "en", "b", None, 4, "z")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row long, size string"
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for _, stage in cp.STAGES:
            last, docs = docs, cp.materialize(stage(spark, docs, odd))
        assert last.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "size"]
        assert docs.count() == last.count() and (docs.count() > 0) == bool(table)
