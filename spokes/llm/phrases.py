"""Phrases whose words stand together far more often than chance, per language.

Phrase counts come from suffix trees that are built in parts: a suffix is a position in a
text with the words that follow it, cut to the longest phrase.  Suffixes are parted by
their first words; a first word with too many suffixes for the memory budget is parted
further by its second word, and so on.  Each group of such prefixes builds its subtrees on
its own, and a phrase's count is the total of the leaves below its node.

Most suffixes hold no phrase that is frequent enough.  A first pass adds up how often runs
of each length occur, in tables in which some share a place.  A place below the least count
rules out all that fall on it, so suffixes end there.  The tables grow with the text, as
fuller ones rule out less.

Every task sends a table, and each frequent suffix that it meets.  So there are only as many
tasks as cores: with one per piece of a file, both would grow with the square of the text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.operators.joins import lookup_join
from spokes.operators.lineage import materialize
from spokes.session import ship_package
from spokes.sources.tables import read_table

#: Words, and the characters that end a piece of text.
TOKEN = re.compile(rb"[^\t .,;:!?\n-\r]+|[.,;:!?\n-\r]")
ENDS = frozenset(b".,;:!?\n\x0b\x0c\r")
#: Most places in the table of each length (for up to five lengths), places sent in one row, and bytes of text for a place.
PLACES, ROW, SHARE = 1 << 25, 1 << 18, 24
#: Suffixes that a task adds up before it sends them on.
MOST_SUFFIXES = 300_000
#: Bytes of text that are taken apart together.
PART = 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * MIX
    return values ^ values >> np.uint64(29)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """(language, texts joined by line ends), each of about PART bytes or one text."""
    texts: dict[str, list[bytes]] = {}
    size: Counter = Counter()
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
        if text:
            texts.setdefault(lang, []).append(text)
            size[lang] += len(text)
            if size[lang] > PART:
                yield lang, b"\n".join(texts.pop(lang))
                del size[lang]
    for lang, found in texts.items():
        yield lang, b"\n".join(found)


class Tokens:
    """The words of a text in order, hashed with their language; an end of a piece has ``word`` False."""

    def __init__(self, lang: str, text: bytes):
        self.texts = TOKEN.findall(text.lower())
        index = {token: i for i, token in enumerate(dict.fromkeys(self.texts))}
        order = np.fromiter(map(index.__getitem__, self.texts), np.int64, len(self.texts))
        seed = xxhash.xxh32_intdigest(lang.encode())
        hashes = np.fromiter((xxhash.xxh64_intdigest(token, seed) for token in index), np.uint64, len(index))
        self.word = np.fromiter((token[0] not in ENDS for token in index), bool, len(index))[order]
        self.hash = hashes[order]

    def runs(self, longest: int, places: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For 1 to ``longest`` words: hash and table place of the run from each token, and whether all are words of a piece."""
        path, whole = _mixed(self.hash), self.word
        for words in range(1, longest + 1):
            if words > 1:
                path, whole = _mixed(path[:-1] + self.hash[words - 1:]), whole[:-1] & self.word[words - 1:]
            yield path, (path % np.uint64(places)).astype(np.int32) + (words - 1) * places, whole


def table_places(size: int, longest: int) -> int:
    """Places in the table of each length for ``size`` bytes of text, in whole rows."""
    return ROW * max(1, min(size // SHARE, PLACES, 5 * PLACES // longest) // ROW)


def possible_places(texts: DataFrame, longest: int, least: int) -> tuple[int, dict[int, bytes]]:
    """The number of places in all tables, and for each place whether the runs that fall on it occur ``least`` times together.

    A task sends its tables of counts, which stop at ``least``, so it fits one byte a place (a
    greater ``least`` stops at 255 and rules out less).  The driver gets packed bits, by the
    first place of each row.
    """
    top = min(least, 255)
    places = table_places(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, longest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(longest * places, np.uint8)
        for batch in batches:
            for lang, text in _parts(batch):
                for _, place, whole in Tokens(lang, text).runs(longest, places):
                    found, n = np.unique(place[whole], return_counts=True)
                    total[found] = np.minimum(total[found] + n, top)
        for start in range(0, len(total), ROW):
            yield pa.record_batch({"start": [start], "counts": [total[start:start + ROW].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(*(column.to_pylist() for column in batch.columns)):
                so_far = totals.get(start, np.zeros(ROW, np.uint16))
                totals[start] = np.minimum(so_far + np.frombuffer(counts, np.uint8), top)
        for start, counts in totals.items():
            yield pa.record_batch({"start": [start], "possible": [zlib.compress(np.packbits(counts >= top).tobytes(), 1)]})

    tables = texts.mapInArrow(count, "start long, counts binary").repartition("start")
    rows = tables.mapInArrow(add, "start long, possible binary").collect()  # four megabytes per length at most
    return longest * places, {row.start: bytes(row.possible) for row in rows}


def text_suffixes(lang: str, text: bytes, possible: np.ndarray, longest: int) -> tuple[list[bytes], list[int]]:
    """The text's suffixes of 1 to ``longest`` words, each cut where nothing frequent can follow, and their counts.

    The suffix "" stands for every word, so its count is the number of words.
    """
    tokens, places = Tokens(lang, text), len(possible) // longest
    if not len(tokens.texts):
        return [], []
    length, path, going = np.zeros(len(tokens.texts), np.int64), np.zeros(len(tokens.texts), np.uint64), True
    for words, (run, place, whole) in enumerate(tokens.runs(longest, places), 1):
        going = whole & possible[place] & (going if words == 1 else going[:len(run)])
        length[:len(run)][going], path[:len(run)][going] = words, run[going]
    at = np.flatnonzero(length)
    _, first, n = np.unique(path[at], return_index=True, return_counts=True)
    suffixes = [b" ".join(tokens.texts[start:start + size]) for start, size in zip(at[first].tolist(), length[at[first]].tolist())]
    return [b"", *suffixes], [int(tokens.word.sum()), *n.tolist()]


def frequent_suffixes(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, suffix, n): the suffixes of all texts as each task adds them up, so one may come from several tasks."""
    ship_package(texts.sparkSession)
    texts = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    size, possible = possible_places(texts, longest, least)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = np.zeros(size, bool), Counter()
        for start, bits in possible.items():
            table[start:start + ROW] = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))

        def sent() -> pa.RecordBatch:
            lang, suffix = zip(*counts)
            return pa.record_batch([pa.array(lang, pa.string()), pa.array(suffix, pa.binary()).cast(pa.string()),
                                    pa.array(counts.values(), pa.int64())], ["lang", "suffix", "n"])

        for batch in batches:
            for lang, text in _parts(batch):
                for suffix, n in zip(*text_suffixes(lang, text, table, longest)):
                    counts[lang, suffix] += n
                if len(counts) > MOST_SUFFIXES:
                    yield sent()
                    counts.clear()
        if counts:
            yield sent()

    return texts.mapInArrow(suffixes, "lang string, suffix string, n long")


def parted_by_prefix(suffixes: DataFrame, longest: int, budget: int) -> DataFrame:
    """Add ``prefix``, the first words that place a suffix, and their number ``depth``.

    No prefix has more than ``budget`` suffixes, unless they all have ``longest`` words in common.
    """
    rows = suffixes.withColumn("depth", F.lit(1)).withColumn("prefix", F.substring_index("suffix", " ", 1))
    for depth in range(2, longest + 1):
        large = materialize(rows.groupBy("lang", "prefix").count().where(F.col("count") > budget)
                            .select("lang", "prefix", F.lit(True).alias("large")))
        if large.isEmpty():
            break
        rows = lookup_join(rows, large, ["lang", "prefix"]).select(
            "lang", "suffix", "n", F.when(F.col("large"), depth).otherwise(F.col("depth")).alias("depth"),
            F.when(F.col("large"), F.substring_index("suffix", " ", depth)).otherwise(F.col("prefix")).alias("prefix"))
    return rows


def subtree_counts(table: pa.Table, least: int) -> pa.Table:
    """Count of every node of the subtrees that the suffixes of a group form.

    A node above its prefix lies in several groups, which hold parts of its count, so it stays
    whatever the count.
    """
    counts: Counter = Counter()
    partial = {}
    for lang, suffix, n, depth in zip(*(table[c].to_pylist() for c in ("lang", "suffix", "n", "depth"))):
        end = -1
        for level in range(1, suffix.count(" ") + 2):
            end = suffix.find(" ", end + 1)
            node = lang, suffix if end < 0 else suffix[:end]
            counts[node] += n
            if level < depth:
                partial[node] = True
    kept = [(*node, n) for node, n in counts.items() if n >= least or node in partial]
    lang, phrase, n = zip(*kept) if kept else ((), (), ())
    return pa.table({"lang": pa.array(lang, pa.string()), "phrase": pa.array(phrase, pa.string()), "n": pa.array(n, pa.int64())})


def phrase_counts(docs: DataFrame, longest: int, least: int, budget: int = 200_000) -> DataFrame:
    """(lang, phrase, n) for phrases of up to ``longest`` words that occur ``least`` times or more.

    The phrase "" has the number of all words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    found = materialize(frequent_suffixes(texts, longest, least).groupBy("lang", "suffix").agg(F.sum("n").alias("n")))
    groups = found.count() // budget + 1
    parted = parted_by_prefix(found, longest, budget).withColumn("group", F.pmod(F.xxhash64("lang", "prefix"), F.lit(groups)))
    nodes = parted.groupBy("group").applyInArrow(lambda table: subtree_counts(table, least), "lang string, phrase string, n long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000, budget: int = 200_000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` phrases of each language with the highest scores.

    ``docs`` has ``lang`` and ``text``; a NULL language is "und", a NULL text has no words.
    ASCII letters are lower-cased, and no phrase reaches over .,;:!? or a line end.  A phrase
    of 2 to ``longest`` words with ``a`` occurrences is cut where its parts, with ``l`` and
    ``r`` occurrences, make it least surprising: score = floor(1000 * a * n / (l * r)), with
    ``n`` words in all.  A phrase that never occurs outside one longer phrase is left out.
    Repeated rows count again; no rows give no rows; other columns play no part.
    """
    counts = materialize(phrase_counts(docs, longest, least, budget))
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = lookup_join(cuts, counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part], "inner")
    cuts = lookup_join(cuts, counts.where("phrase = ''").select("lang", F.col("n").alias("all_words")), ["lang"], "inner")
    # Exact whole numbers of up to 38 digits.
    score = F.expr("(1000BD * cast(a AS decimal(17,0)) * cast(all_words AS decimal(17,0))) "
                   "div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r", "all_words")).alias("cut"))

    # A longer phrase that covers all occurrences also does so with one word more: look one word up.
    shorter = phrases.where(F.size("words") > 2).select("lang", F.col("a").alias("covered"), F.explode(F.array(
        F.array_join(F.slice("words", F.lit(1), F.size("words") - 1), " "),
        F.array_join(F.slice("words", F.lit(2), F.size("words")), " "))).alias("phrase"))
    covers = shorter.groupBy("lang", "phrase").agg(F.max("covered").alias("covered"))
    kept = lookup_join(scored, covers, ["lang", "phrase"]).where(F.coalesce(F.col("covered") < F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("cut.all_words").alias("n"), "cut.score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of up to five words that hold together best in each language's documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
