"""Pre-tokens: the pieces of a text within which byte-level BPE merges, and the pairs it merges."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import regex

# The split that the public byte-level vocabularies were trained with, for given classes of
# letters, numbers and white space.
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
NO_PAIR = np.int32(2**31 - 1)
PIECE_CHARS = 1 << 19


class Splitter:
    """Splits text into pre-tokens.

    Characters up to U+FFFF are matched by explicit ranges in ``re``, which is three times as fast
    as Unicode properties in ``regex``; texts with other characters take the properties.
    """

    def __init__(self):
        classes = {"letters": r"\p{L}", "numbers": r"\p{N}", "spaces": r"\s"}
        basic = "".join(chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)
        ranges = {name: "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"{known}+", basic))
                  for name, known in classes.items()}
        self.basic, self.full = re.compile(SPLIT.format(**ranges)), regex.compile(SPLIT.format(**classes))

    def __call__(self, text: str) -> list[str]:
        pattern = self.basic if len(text.encode("utf-16-le")) == 2 * len(text) else self.full
        return pattern.findall(text)


def pieces(text: str, most: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``most`` characters that pre-tokens never cross.

    A pre-token ends wherever white space follows another character, so cuts go there.
    """
    edge, start = regex.compile(r"\S(?=\s)"), 0
    while len(text) - start > most and (found := edge.search(text, start + most)):
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]


def word_groups(texts: list[list[str]], split: Splitter, most: int = 300_000) -> Iterator[tuple[list[str], np.ndarray]]:
    """Pre-tokens of texts in groups of about ``most``, with how many belong to each text.

    Each text comes as the list of its parts that are split separately.
    """
    words: list[str] = []
    sizes = np.zeros(len(texts), np.int64)
    for i, parts in enumerate(texts):
        for piece in (p for part in parts for p in pieces(part)):
            found = split(piece)
            words += found
            sizes[i] += len(found)
            if len(words) > most:
                yield words, sizes
                words, sizes = [], np.zeros(len(texts), np.int64)
    yield words, sizes


class PairTable:
    """Looks up the rank of merging two neighbouring token ids, and the id that results."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = rank[order].astype(np.int32)
        self.merged = np.zeros(int(rank.max()) + 1, np.int32)
        self.merged[rank] = merged

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR)


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code


class WordTable:
    """Ragged int32 values per distinct pre-token, computed once by ``encode`` while it is kept.

    ``encode`` takes words and returns the concatenated values and how many each word has. The
    table starts afresh once it holds ``most`` words, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 400_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.codes, self.values = _Codes(), np.zeros(0, np.int32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def lookup(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the values of each word start in ``self.values``, and how many there are."""
        if len(self.codes) > self.most:
            self._clear()
        codes = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        if self.codes.new:
            values, lengths = self.encode(self.codes.new)
            self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.values = np.concatenate([self.values, values])
            self.codes.new.clear()
        return self.starts[codes], self.lengths[codes]
