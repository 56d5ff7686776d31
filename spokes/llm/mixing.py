"""Mix document sources to target weights by Sainte-Lague apportionment of equal word blocks.

Each source gets a share of the mix by its weight, up to a highest number of passes over
its documents; what a source cannot take goes to the others by weight.  Documents are dealt
into shards of bounded size, a small source into few of them, and what a shard holds of a
source is cut into blocks of equal word counts.  The Sainte-Lague method then gives the
shard's blocks to its sources one by one, each to the highest quotient of a source's target
by 1, 3, 5, ...  A quota is filled with whole passes over the source's documents in the shard
and then with its first blocks in an order drawn from a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.operators.joins import lookup_join
from spokes.operators.lineage import materialize
from spokes.sources.tables import read_table

#: Weights that the table job gives to the sources, by name and from the start again.
TURNS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.5, passes: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of sources with ``source_size`` and ``weight``.

    The targets sum to ``share`` times all sizes (or to ``passes`` times, if that is less), are
    in proportion to the weights, and stop at ``passes`` times the source's size.  One row per
    source: the windows run over that many rows.
    """
    most = F.col("source_size") * passes
    order = Window.orderBy(most / F.col("weight"), "source")
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    # In order of the level at which a source is full: the level if all before it are full.
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(full), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))))
    fits = F.struct((most / F.col("weight")).alias("full_at"), "level")
    open_at = F.min(F.when(F.col("level") * F.col("weight") <= most, fits)).over(every)["level"]
    return (sources.withColumn("level", level)
            .withColumn("target", F.least(most, F.coalesce(open_at * F.col("weight"), most)).cast("double"))
            .drop("level"))


def block_quotas(parts: DataFrame) -> DataFrame:
    """Add ``quota`` to a table of ``shard``, ``source`` and ``claim``, a target in blocks.

    A shard gives out the sum of its claims, rounded.  Blocks that a source gets in any case are
    counted at once, so that only about two quotients a source are sorted.  Ties go to the source
    first by code point.
    """
    shard = Window.partitionBy("shard")
    seats, rivals = F.floor(F.sum("claim").over(shard) + 0.5), F.count(F.lit(1)).over(shard)
    part = F.coalesce(F.try_divide("claim", F.sum("claim").over(shard)), F.lit(0.0))
    reach = lambda blocks: F.floor(F.greatest(F.lit(0.0), blocks) * part + 0.5)
    bounds = (parts.withColumn("seats", seats).withColumn("sure", F.greatest(F.lit(0), reach(seats - rivals / 2) - 1))
              .withColumn("most", reach(seats + rivals / 2) + 1).withColumn("left", F.col("seats") - F.sum("sure").over(shard)))
    rank = F.row_number().over(shard.orderBy(F.desc("quotient"), F.col("source").asc_nulls_last(), "block"))
    return (bounds.withColumn("block", F.explode(F.sequence(F.col("sure") + 1, "most")))
            .withColumn("quotient", F.col("claim") / (2 * F.col("block") - 1)).withColumn("rank", rank)
            .groupBy("shard", "source").agg((F.first("sure") + F.count_if(F.col("rank") <= F.col("left"))).alias("quota")))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, passes: float = 2.0, seed: int = 42,
                block_words: int = 50, shard_words: int = 1_000_000) -> DataFrame:
    """Add ``source_size``, ``target`` (both the source's) and ``taken`` to each document.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words) and any other columns; ``weights`` has
    ``source`` and a positive ``weight``.  ``taken`` is the number of words that the mix takes
    from the document, repeats counted: at most ``passes`` times its size, rounded up.  A NULL
    source is a source of its own; a source without a weight is not mixed and gives no rows.
    Documents without words take part with 0.  Rows without an id and repeated rows count as
    rows of their own.  The same seed gives the same mix.
    """
    volume = F.sum(F.greatest("size", F.lit(1)))  # bounds a shard's rows as well as its words
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), volume.alias("__volume"))
    targets = source_targets(
        lookup_join(totals, weights.select("source", F.col("weight").cast("double").alias("weight")),
                    ["source"], how="inner", null_safe=True), share, passes)
    shards = F.ceil(F.sum("__volume").over(Window.partitionBy(F.lit(0))) / shard_words)
    # A source goes to so many shards that it has a twentieth of a shard in each, from a shard of its own on.
    spread = F.least("__shards", F.greatest(F.lit(1), F.floor(F.col("__volume") * 20 / shard_words)))
    targets = materialize(targets.withColumn("__shards", shards).withColumn("__spread", spread))
    placed = lookup_join(docs, targets.select("source", "source_size", "target", "__shards", "__spread"),
                         ["source"], "inner", null_safe=True)
    draw = F.xxhash64(F.lit(seed), "doc_id")
    shard = F.pmod(F.xxhash64("source") + F.pmod(F.xxhash64("__draw"), "__spread"), "__shards")
    placed = placed.withColumn("__draw", draw).withColumn("__shard", shard).drop("__shards", "__spread")

    blocks = F.greatest(F.lit(1), F.round(F.sum("size") / block_words)).cast("long")
    ratio = F.first("target") / F.greatest(F.first("source_size"), F.lit(1))
    parts = materialize(placed.groupBy(F.col("__shard").alias("shard"), "source")
                        .agg(F.sum("size").alias("__words"), blocks.alias("__blocks"), (ratio * blocks).alias("claim")))
    quotas = lookup_join(parts.drop("claim"), block_quotas(parts.select("shard", "source", "claim")), ["shard", "source"],
                         "inner", null_safe=True).withColumnsRenamed({"shard": "__shard", "quota": "__quota"})
    order = Window.partitionBy("source", "__shard").orderBy("__draw", "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    quota = F.least("__quota", F.floor(passes * F.col("__blocks")))
    whole, cut = F.floor(quota / F.col("__blocks")), F.pmod(quota, F.col("__blocks")) * F.col("__words") / F.col("__blocks")
    extra = F.greatest(F.lit(0), F.least("size", F.floor(cut) - F.col("__before")))
    return (lookup_join(placed.withColumn("__before", before), quotas, ["source", "__shard"], "inner", null_safe=True)
            .withColumn("taken", (whole * F.col("size") + extra).cast("long"))
            .drop("__draw", "__shard", "__before", "__words", "__blocks", "__quota"))


def alternating_weights(docs: DataFrame, turns: tuple[int, ...] = TURNS) -> DataFrame:
    """(source, weight): the sources by code point, NULL last, get the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    weight = F.element_at(F.array(*map(F.lit, turns)), F.pmod(place - 1, F.lit(len(turns))) + 1)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of one and a half times all documents takes from each document."""
    docs = read_table(spark, sf_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return (mix_sources(sized, alternating_weights(sized))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))
