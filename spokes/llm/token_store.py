"""Token ids on disk: every document compressed by itself with one shared dictionary.

A store is a folder of two Parquet tables.  ``blocks`` holds the documents in ascending id
order, some megabytes a row: the ids of the block's documents, the offsets of their frames,
and the frames, each a zstandard frame of the document's token ids as little-endian
integers.  One short document is read by taking its slice out of ``frames``; its neighbours
stay compressed.  ``dictionary`` holds the zstandard dictionary, trained on serialized ids
of a sample, and its hash, which every block repeats so that no block is read with another.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string
from tokenizers import Tokenizer

from spokes.llm.arrow import map_columns
from spokes.llm.words import Encoded
from spokes.session import output_dir, ship_package
from spokes.sources.tables import read_table

#: Documents whose ids train the dictionary, the bytes used of each, and the dictionary's size.
SAMPLE_DOCS, SAMPLE_BYTES, DICTIONARY_BYTES = 400, 16_384, 65_536
#: Bytes of frames after which a block ends.
BLOCK_BYTES = 4 << 20
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
LETTERS, RUNS = re.compile(f"[{LATIN}]+"), re.compile(f"[{LATIN}]+|[0-9]|[^{LATIN}0-9]+")


class WordEncoder:
    """Encodes texts as serialized ids, word by word.

    For tokenizers that never join characters across a space or a line feed: the ids of a text
    are then those of its words in a row, and a frequent word is encoded once.  If the tokenizer
    also parts letters, digits and marks, a new word is put together from its runs of these, and
    runs of Latin letters go straight to the merge model, which takes a third of the time.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = Encoded(self.encode_word, most=160 << 20)
        if self.parts("ab cd") != ["ab", "cd"]:
            raise ValueError("the tokenizer joins characters across spaces")
        # An apostrophe may belong to the letters after it, and the tokenizer's own marks stay whole.
        own = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self.whole = re.compile(f"'|[^\\x00-\\x7F{LATIN}]" + (f"|(?i:{own})" if own else ""))
        self.by_runs = self.parts("ab1c,2;d") == ["ab", "1", "c", ",", "2", ";", "d"]
        # Each letter as the merge model gets it.
        self.letters = {code: "".join(self.parts(chr(code))) for code in range(256) if LETTERS.fullmatch(chr(code))}

    def parts(self, text: str) -> list[str]:
        """The text as the tokenizer normalizes and splits it before merging."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def encode_word(self, word: str) -> bytes:
        if self.by_runs and not self.whole.search(word):
            if LETTERS.fullmatch(word):
                return np.array([t.id for t in self.model.tokenize(word.translate(self.letters))], self.kind).tobytes()
            runs = RUNS.findall(word)
            if len(runs) > 1:
                return b"".join([self.words[run] for run in runs])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.kind).tobytes()

    def encode(self, text: str | None, end_id: int) -> bytes:
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.words.__getitem__, words)) + np.array([end_id], self.kind).tobytes()


@functools.lru_cache(1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def train_dictionary(docs: DataFrame, id_col: str, text_col: str, tokenizer_json: str, end_id: int) -> bytes:
    """Dictionary from SAMPLE_DOCS documents picked by a hash of their id, of a tenth of their ids at most.

    Empty if they are too few or too short for the library to find anything that repeats.
    """
    sample = (docs.orderBy(F.xxhash64(F.col(id_col)), id_col).limit(SAMPLE_DOCS)
              .select(F.col(text_col).alias("text")).repartition(8))
    rows = map_columns(sample, lambda c: {"ids": [
        word_encoder(tokenizer_json).encode(t, end_id)[:SAMPLE_BYTES] for t in c["text"]]}, "ids binary").collect()
    samples = sorted(bytes(r.ids) for r in rows)
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 10), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(raw: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(raw)} if raw else {}


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every text of ``docs``, append ``end_id``, and write the store ``folder``.

    NULL is encoded like an empty text.  Rows without an id come first; repeated rows are all kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    raw = train_dictionary(docs, id_col, text_col, tokenizer_json, end_id)
    mark = xxhash.xxh64_hexdigest(raw)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"shard int, block int, dictionary_hash string, ids array<{kind}>, offsets array<long>, n_tokens array<long>, frames binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, press = word_encoder(tokenizer_json), zstandard.ZstdCompressor(level=3, **_dictionary(raw))
        shard, block = TaskContext.get().partitionId(), 0
        ids, frames, tokens = [], [], []

        def closed() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            row = [shard, block, mark, list(ids), offsets, list(tokens), b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, target.types)], schema=target)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                made = encoder.encode(text.as_py(), end_id)
                ids.append(doc_id.as_py())
                frames.append(press.compress(made))
                tokens.append(len(made) // encoder.kind.itemsize)
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield closed()
                    ids, frames, tokens, size, block = [], [], [], 0, block + 1
        if ids:
            yield closed()

    target = to_arrow_schema(_parse_datatype_string(schema))
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(pack, schema).write.mode("overwrite").parquet(f"{folder}/blocks")
    width = word_encoder(tokenizer_json).kind.itemsize
    (spark.createDataFrame([(mark, bytearray(raw), width)], "dictionary_hash string, dictionary binary, id_bytes int")
     .coalesce(1).write.mode("overwrite").parquet(f"{folder}/dictionary"))


def document_tokens(ids: list, offsets: list[int], frames: bytes, doc_id, raw: bytes, id_bytes: int) -> np.ndarray:
    """Token ids of one document of a block."""
    at = ids.index(doc_id)
    frame = frames[offsets[at]:offsets[at + 1]]
    return np.frombuffer(zstandard.ZstdDecompressor(**_dictionary(raw)).decompress(frame), f"<u{id_bytes}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) of a store; ``start`` counts the ids of all documents before.

    ``token_ids`` is binary: little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    blocks = spark.read.parquet(f"{folder}/blocks")
    mark, raw, id_bytes = spark.read.parquet(f"{folder}/dictionary").first()
    raw = bytes(raw)
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = blocks.select("shard", "block", total.alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))  # one row per task that wrote
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    starts = (sizes.withColumn("block_start", before(Window.partitionBy("shard").orderBy("block"))).join(shards, "shard")
              .select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("block_start")))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def unpack(c: dict[str, list]) -> dict[str, list]:
        out = {k: [] for k in ("shard", "block", "doc_id", "offset", "n_tokens", "token_ids")}
        expand = zstandard.ZstdDecompressor(**_dictionary(raw))
        for shard, block, found, ids, offsets, tokens, frames in zip(*c.values()):
            if found != mark:
                raise ValueError(f"block {shard}/{block} needs dictionary {found}, the store has {mark}")
            out["shard"] += [shard] * len(ids)
            out["block"] += [block] * len(ids)
            out["doc_id"] += ids
            out["offset"] += np.cumsum([0, *tokens])[:-1].tolist()
            out["n_tokens"] += tokens
            out["token_ids"] += [np.frombuffer(expand.decompress(frames[a:b]), f"<u{id_bytes}").astype("<u4").tobytes()
                                 for a, b in zip(offsets, offsets[1:])]
        return out

    docs = map_columns(blocks, unpack, f"shard int, block int, doc_id {kind}, offset long, n_tokens long, token_ids binary")
    return docs.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "token_ids")


def stored_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to a store and list what it holds, with a checksum of each document's ids."""
    folder = out_dir or output_dir(spark, sf_dir, "document_tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read_table(spark, sf_dir, "documents"), folder, tokenizer, end_id=2)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
