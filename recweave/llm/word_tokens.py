"""Token ids of whole texts for a lower-casing word tokenizer, one table entry per distinct word."""

from __future__ import annotations

import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# Most entries of a worker's tables; a full table is emptied.
TABLE_WORDS = 300_000
TABLE_PARTS = 900_000

# How this kind of tokenizer cuts a lower-cased text before it merges pairs.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
PLAIN = regex.compile(r"[!-;=-~¡-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Little-endian 32-bit ids of each word seen, as bytes.

    White space never reaches a token of this vocabulary, so a text's ids are those of its words
    in order. Words of one-byte characters are cut and merged here; any other word, and any that
    may hold a special token's name, goes through the whole tokenizer. A table is emptied when it
    is full, which costs time but changes no id.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= TABLE_PARTS:
                self.parts.clear()
            spelt = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[part] = _packed([t.id for t in self.tokenizer.model.tokenize(spelt)])
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= TABLE_WORDS:
            self.clear()
        core = word.rstrip(".,!?;:")
        if core.isalpha() and (core.isascii() or PLAIN.fullmatch(core)):
            ids = self._part(core.lower())
            if core != word:
                ids += self._part(word[len(core) :])
        elif not PLAIN.fullmatch(word):
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            ids = b"".join(map(self._part, PARTS.findall(word.lower())))
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """This worker's table, kept from task to task."""
    return WordIds(path)
