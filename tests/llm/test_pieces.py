import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from spokes.llm import pieces, words

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder():
    return pieces.PieceEncoder(open(FILE, "rb").read())


def test_agenda_alone_gives_the_ids_of_the_library(encoder):
    library, rng = SentencePieceProcessor(model_file=FILE), random.Random(2)
    texts = [None, "", " ", "  a  b ", "a\nb\n", "<s> </s> <0x41> <unk>", "你好 \U0001f600 ▁x", "don't é",
             "ab" * 3000, "x " * 3000, "\x00 \r\n\t",
             "▁ ▁", "▁", " ▁a▁ b", "▁▁  ▁c ▁"]
    texts += ["".join(rng.choices("aeinrst hl\n.,_1éü", k=80)) for _ in range(300)]
    for text in texts:
        assert encoder.encode(text).tolist() == [1, *library.encode(text or ""), 2]
    for text in ["".join(rng.choices("ab ▁\n", k=12)) for _ in range(300)]:
        assert encoder.encode(text).tolist() == [1, *library.encode(text), 2]
    assert encoder.learn({"▁new", "▁wordsé", "▁▁two", "▁"}) == 0
    for text in texts[11:]:
        assert encoder.join(text[:60]) == encoder.join_short(text[:60])


def test_new_words_are_joined_side_by_side(monkeypatch):
    encoder, rng = pieces.PieceEncoder(open(FILE, "rb").read()), random.Random(3)
    plain = {"▁" * rng.randint(1, 3) + "".join(rng.choices("aeinrst\n.,_1", k=rng.randint(0, 60))) for _ in range(5_000)}
    with monkeypatch.context() as patch:
        patch.setattr(encoder, "join_short", lambda word: pytest.fail(f"{word} was joined alone"))
        assert encoder.learn(plain) == 0
    odd = {"▁é你\U0001f600a", "▁\U0001f600", "▁ü" * 9, "▁" + "ab" * 200, "▁" + "你" * 80, "▁\x00"}
    assert encoder.learn(odd) == 0
    for word in plain | odd:
        assert encoder.words[word] == encoder.encode_word(word)


def test_ids_of_the_library_stand(monkeypatch):
    encoder = pieces.PieceEncoder(open(FILE, "rb").read())
    right = encoder.encode_word("▁wrong")
    whole = encoder.join_side_by_side
    monkeypatch.setattr(encoder, "join_side_by_side", lambda words: [b"" if w == "▁wrong" else ids for w, ids in zip(words, whole(words))])
    assert encoder.learn({"▁wrong", "▁right", "▁a"}) == 1
    assert encoder.words["▁wrong"] == right


def test_word_store_is_bounded():
    store = words.Encoded(str.encode, most=5_000)
    for i in range(1_000):
        assert store[f"w{i}"] == f"w{i}".encode() and sum(len(w) * 2 + words.ENTRY for w in store) <= 5_000
    assert [t for part in words.in_parts(["x" * words.PART, None, "a" * words.PART, "b"]) for t in part][1::2] == [None, "b"]


def test_learned_words_are_not_encoded_again(monkeypatch):
    encoder = pieces.PieceEncoder(open(FILE, "rb").read())
    encoder.words.most = 100_000
    for part in range(5):  # each part fits the store, two do not
        text = " ".join(f"w{part}x{i}" for i in range(300))
        encoder.learn(set(pieces.words_of(text)))
        with monkeypatch.context() as patch:
            patch.setattr(encoder.words, "encode", lambda word: pytest.fail(f"{word} was lost"))
            encoder.encode(text)
        assert encoder.words.size <= encoder.words.most


def test_table(spark, odd):
    library = SentencePieceProcessor(model_file=FILE)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = pieces.encoded_documents(spark, odd).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = [1, *library.encode(texts[r.doc_id]), 2]
        assert (r.n_tokens, r.words_corrected) == (len(ids), 0)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_odd_rows(spark):
    # Invented rows: repeated, without id, a clashing column.
    docs = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (None, None, 2)], "doc_id long, text string, decoded long")
    assert sorted(map(str, (r.decoded for r in pieces.encode_texts(docs, FILE, decode=True).collect()))) == ["", "a", "a"]
    assert pieces.encode_texts(docs.limit(0), FILE).count() == 0
