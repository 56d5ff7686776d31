"""From raw documents to token ids for training: drop poor texts, near-duplicates and secrets,
mix the sources by weight, and encode.

Each stage takes the documents that the stage before it kept and returns documents with the same
columns; the last one returns token ids.  NULL and blank texts are no reason to drop a document
until the sources are mixed, when a document without words has nothing to add.  Repeated rows
are near-duplicates of each other.  Tables may have further columns of any name: they stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import mixing, pieces, quality, secrets, simhash
from spokes.llm.arrow import text_column
from spokes.operators.lineage import materialize
from spokes.session import ship_package
from spokes.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a quality scorer accepts; it is trained on these documents."""
    ship_package(spark)
    scorer = quality.train(docs)[1]
    return docs.where(text_column(F.col("text"), lambda texts: [scorer.score(t) >= scorer.threshold for t in texts], "boolean"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))  # an id of its own for every row
    groups = simhash.near_duplicates(rows, id_col="__row", shingle=3, max_bits=2)
    return rows.join(groups.where("component_id = __row").select("__row"), "__row", "left_semi").drop("__row")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with passwords, keys and the like replaced by a mark."""
    network = secrets.train(materialize(secrets.scan(docs)))
    cleaned = docs.withColumn("text", text_column(F.col("text"), lambda texts: [secrets.redact(t, network) for t in texts], "string"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number of times."""
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    mixed = mixing.mix_sources(sized, mixing.alternating_weights(docs))
    times = F.round(F.try_divide("taken", "size")).cast("int")
    return mixed.where(times > 0).select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, token_ids, n_tokens): little-endian 32-bit ids with begin and end ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(docs, model).select(
        "doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
