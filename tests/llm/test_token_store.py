import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from spokes.llm import token_store as ts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_give_the_ids_of_the_text():
    tokenizer = Tokenizer.from_file(FILE)
    encoder = ts.WordEncoder(open(FILE, encoding="utf-8").read())
    for text in [None, "", " ", "It's  Don'T stop\n\n", "a\tb\x1cc d e ̈x é İ ΣΣ ²x9 _a_",
                 "x<|endoftext|> y<|startoftext|>", "你好 \U0001f600!!", "word " * 5000]:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(encoder.encode(text, 2), encoder.kind).tolist() == want


def test_random_words_give_the_ids_of_the_text():
    tokenizer, rng = Tokenizer.from_file(FILE), random.Random(4)
    encoder = ts.WordEncoder(open(FILE, encoding="utf-8").read())
    signs = "abtsST'ÉéßÿÀ×÷ªµº09,.<|>_-\x1f\u0301ſKİ中" + "eantr" * 6
    for _ in range(3000):
        text = " ".join("".join(rng.choices(signs, k=rng.randint(0, 9))) for _ in range(4))
        want = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(encoder.encode(text, 2), encoder.kind).tolist() == want, text


def test_tokenizers_that_join_words_are_refused():
    with pytest.raises(ValueError):
        ts.WordEncoder(Tokenizer(models.BPE()).to_str())


def test_table_round_trip(spark, tiny, scratch):
    got = ts.stored_documents(spark, tiny, out_dir=scratch).collect()
    tokenizer, start = Tokenizer.from_file(FILE), 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    assert sorted(texts) == sorted(r.doc_id for r in got)
    for r in sorted(got):
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("rows", [[], [(3, "b c", 1), (3, "b c", 1), (None, None, 2), (1, "", 3), (2, "w " * 90_000, 4)]])
def test_odd_rows_and_single_documents(spark, scratch, rows, monkeypatch):
    # Invented rows: repeated, without id or text, a clashing column name.
    ts.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, start long"), scratch, FILE, 2)
    got = ts.read_tokens(spark, scratch).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    for block in spark.read.parquet(f"{scratch}/blocks").collect():
        mark, raw, width = spark.read.parquet(f"{scratch}/dictionary").first()
        for r in got:
            if r.doc_id in block.ids:
                one = ts.document_tokens(block.ids, block.offsets, bytes(block.frames), r.doc_id, bytes(raw), width)
                assert one.astype("<u4").tobytes() == bytes(r.token_ids)


def test_small_tables_get_a_dictionary(spark, tiny, scratch):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    ts.write_tokens(docs.selectExpr("doc_id", "left(text, 300) AS text"), scratch, FILE, 2)
    raw = bytes(spark.read.parquet(f"{scratch}/dictionary").first().dictionary)
    assert 256 <= len(raw) < ts.DICTIONARY_BYTES and ts.read_tokens(spark, scratch).count() == docs.count()
