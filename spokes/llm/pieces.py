"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is encoded by joining adjacent symbols, best score first.  The pairs that the
vocabulary knows wait on an agenda ordered by score, then by place; a joined pair puts its
new neighbours on the agenda.  No piece of such a vocabulary has a space after another
character, so each word is encoded by itself, once per worker.  The new words of an Arrow
batch are joined side by side, each step joining the best pair of every word, and checked
against the sentencepiece library, whose ids stand if they differ.
"""

from __future__ import annotations

import bisect
import functools
import heapq
import operator
import os
import re
import struct
from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spokes.llm.arrow import map_columns
from spokes.llm.words import PART, Encoded, in_parts
from spokes.sources.tables import read_table

SPACE = "▁"  # stands for a space in pieces, and reads as one in texts
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Most characters of a short word, and the rank of a pair that makes no piece.
SHORT, NEVER = 64, float("inf")
#: Symbols as numbers: characters are their code points, longer pieces follow, and the last number stands for none.
LONGER, BITS = 0x110000, 21
NONE = (1 << BITS) - 1
#: Words that are joined side by side.
TOGETHER = 2_000


class Pairs:
    """The pairs of symbols that make a piece, as sorted numbers, with the piece's symbol and the order of its score.

    The last entry stands for all other pairs.  ``ids`` has a symbol's id, or -1 if it takes several.
    """

    def __init__(self, pieces: dict[str, int], rank: dict[str, float], of_bytes: list[int]):
        symbols = {p: ord(p) if len(p) == 1 else LONGER + i for i, p in enumerate(pieces)}
        order = {r: i for i, r in enumerate(sorted(set(rank.values())))}

        def symbol(part: str) -> int | None:
            return ord(part) if len(part) == 1 else symbols.get(part)

        found = sorted((left << BITS | right, symbols[p], order[rank[p]]) for p in pieces for i in range(1, len(p))
                       if (left := symbol(p[:i])) is not None and (right := symbol(p[i:])) is not None)
        self.keys, self.made, self.order = np.array([*found, (NONE << BITS | NONE, NONE, len(order))], np.int64).T.copy()
        self.never = len(order)
        self.ids = np.full(NONE + 1, -1, "<i4")
        self.ids[:128] = of_bytes[:128]
        self.ids[list(symbols.values())] = list(pieces.values())

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << BITS | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, at, len(self.keys) - 1)


class PieceEncoder:
    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.pieces = {library.id_to_piece(i): i for i in ids
                       if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        self.adjacent = {p[i:i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.rank = {p: -library.get_score(i) for p, i in self.pieces.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces) or not all(map(library.is_byte, self.bytes)) \
                or len(library.encode(" a  b ", out_type=str)) < 3 or library.decode(library.encode(" a  b ")) != " a  b ":
            raise ValueError("the vocabulary must keep spaces, end words at them and fall back to bytes")
        self.pairs = Pairs(self.pieces, self.rank, self.bytes)
        self.words = Encoded(self.encode_word)
        self.lead = len(library.encode("."))
        self.ends = [self.serialized([i]) for i in (library.bos_id(), library.eos_id())]

    def encode_word(self, word: str) -> bytes:
        """Ids of a word that begins with a space; a long one is cut where no piece has both neighbours."""
        if len(word) <= SHORT:
            return self.serialized(self.join_short(word))
        start, out = 0, []
        for i in range(1, len(word)):
            if word[i - 1:i + 1] not in self.adjacent:
                out += self.join(word[start:i])
                start = i
        return self.serialized(out + self.join(word[start:]))

    @staticmethod
    def serialized(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids_of(self, parts: Iterable[str]) -> list[int]:
        """Ids of joined symbols; the bytes of those that are no pieces."""
        ids: list[int] = []
        for part in parts:
            ids += [self.pieces[part]] if part in self.pieces else [self.bytes[b] for b in part.encode()]
        return ids

    def join_short(self, word: str) -> list[int]:
        """Ids of a few characters.  The agenda is a list by place, searched anew for the best pair: quickest while short."""
        parts, rank = list(word), self.rank.get
        agenda = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
            if i < len(agenda):
                agenda[i] = rank(parts[i] + parts[i + 1], NEVER)
        return self.ids_of(parts)

    def join_side_by_side(self, words: list[str]) -> list[bytes]:
        """Serialized ids of short words.  A word is a row of symbols that ends with none; a step joins each row's best pair."""
        pairs, size = self.pairs, np.fromiter(map(len, words), np.int64, len(words))
        rows = np.full((len(words), int(size.max()) + 1), NONE, np.int64)
        rows[np.arange(rows.shape[1]) < size[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        parts = rows.reshape(-1)
        after, before = np.arange(1, len(parts) + 1), np.arange(-1, len(parts) - 1)
        pair = np.append(pairs.find(parts[:-1], parts[1:]), len(pairs.keys) - 1)
        order = pairs.order[pair].astype(np.int32)
        agenda, starts = order.reshape(rows.shape), np.arange(len(words)) * rows.shape[1]
        while True:
            left = starts + agenda.argmin(1)
            going = order[left] < pairs.never
            if not going.any():
                break
            left = left[going]
            right, previous = after[left], before[left]
            following = after[right]
            parts[left], parts[right], order[right] = pairs.made[pair[left]], NONE, pairs.never
            after[left], before[following] = following, left
            changed = np.concatenate((previous, left))
            pair[changed] = found = pairs.find(parts[changed], parts[np.concatenate((left, following))])
            order[changed] = pairs.order[found]
        there = rows != NONE
        ids, ends = pairs.ids[rows[there]], np.cumsum(there.sum(1))
        data = ids.tobytes()
        made = [data[start:end] for start, end in pairwise([0, *(4 * ends).tolist()])]
        for i in set(np.searchsorted(ends, np.flatnonzero(ids < 0), "right").tolist()):
            made[i] = self.serialized(self.join_short(words[i]))  # holds characters that take several bytes
        return made

    def join(self, word: str) -> list[int]:
        """Ids of a run of any length, by an agenda sorted by score and place."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (rank := self.rank.get(piece := parts[left] + parts[right])) is not None:
                heapq.heappush(agenda, (rank, left, right, piece))

        for i in range(len(parts) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != piece:
                continue  # one of the two has been joined to another symbol since
            parts[left], parts[right] = piece, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        return self.ids_of(filter(None, parts))

    def learn(self, words: set[str]) -> int:
        """Encode new words and check them against the library; returns how many it has otherwise."""
        self.words.make_room(words)
        # One call encodes many words: ids that agree over all of them agree for each, as they spell the words.
        new, off = sorted((word for word in words if word not in self.words), key=len), 0
        long = bisect.bisect_right(new, SHORT, key=len)
        for start, end in pairwise([*range(0, long, TOGETHER), *range(long, len(new), TOGETHER), len(new)]):
            some = new[start:end]
            made = self.join_side_by_side(some) if start < long else [self.encode_word(word) for word in some]
            if b"".join(made) != self.serialized(self.library.encode("." + "".join(some))[self.lead:]):
                right = [self.serialized(ids[self.lead:]) for ids in self.library.encode(["." + w for w in some], num_threads=1)]
                off += sum(map(operator.ne, made, right))
                made = right
            for word, ids in zip(some, made):
                self.words.add(word, ids)
        return off

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text between the begin and end ids."""
        return self.encode_words(words_of(text))

    def encode_words(self, words: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)).join(self.ends), "<u4")


def words_of(text: str | None) -> list[str]:
    """The text's words, each with the spaces before it; the first one has one more."""
    return WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


@functools.lru_cache(1)
def piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """(id_col, token_ids, words_corrected) for every row of ``docs``, and ``decoded`` on request.

    ``token_ids`` is binary, little-endian unsigned 32-bit integers with begin and end ids.
    ``decoded`` is the text that the library makes of them.  ``words_corrected`` counts the
    words, over the rows encoded together, for which the library had other ids than the agenda.
    NULL is encoded like an empty text.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(c: dict[str, list]) -> dict[str, list]:
        encoder, ids, decoded, off = piece_encoder(model), [], [], 0
        for texts in in_parts(c["text"]):
            words = list(map(words_of, texts))
            off += encoder.learn(set(chain.from_iterable(words)))
            for some in words:
                made = encoder.encode_words(some)
                ids.append(made.tobytes())
                if decode:
                    decoded.append(encoder.library.decode(made.tolist()))
        return {"id": c["id"], "ids": ids, "off": [off] * len(ids)} | ({"decoded": decoded} if decode else {})

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run,
                       f"`{id_col}` {kind}, token_ids binary, words_corrected long" + ", decoded string" * decode, most=PART)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and decoded texts of all documents."""
    return digests(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model, decode=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "words_corrected")
