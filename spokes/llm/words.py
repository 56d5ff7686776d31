"""Encodings of words, kept between the texts that one Python worker encodes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

#: Characters of text whose words are encoded together, and the bytes that a word takes beyond its characters and ids.
PART, ENTRY = 1 << 20, 200


class Encoded(dict):
    """Serialized ids by word.  A missing word is encoded on first use; a store of ``most`` bytes starts anew."""

    def __init__(self, encode: Callable[[str], bytes], most: int = 64 << 20):
        super().__init__()
        self.encode, self.most, self.size = encode, most, 0

    def __missing__(self, word: str) -> bytes:
        made = self.encode(word)
        self.add(word, made)
        return made

    def make_room(self, words: Iterable[str]) -> None:
        """Start anew now if ``words`` may not fit, so that they are not lost while they are being added."""
        if self.size + sum(5 * len(word) + ENTRY for word in words if word not in self) > self.most:
            self.clear()
            self.size = 0

    def add(self, word: str, ids: bytes) -> None:
        self.size += len(word) + len(ids) + ENTRY
        if self.size > self.most:
            self.clear()
            self.size = len(word) + len(ids) + ENTRY
        self[word] = ids


def in_parts(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about PART characters or one text."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size > PART:
            yield part
            part, size = [], 0
    if part:
        yield part
