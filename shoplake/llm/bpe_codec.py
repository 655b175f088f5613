"""Byte-level BPE encoding and decoding with rank files, by segment trees over byte positions.

Each pre-token has a segment tree whose leaves hold the rank of the pair that starts at a byte,
so the root is the lowest rank and going down to the left first finds its leftmost place. A merge
takes the right symbol out of a linked list and updates three leaves and their ancestors. The
trees of many pre-tokens of similar length lie in one array and take their next merge together.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from shoplake.llm.batches import add_columns, ragged_take, run_sums
from shoplake.llm.pretokens import NO_PAIR, PairTable, Splitter, WordTable, word_groups

TREE_CELLS = 1 << 20


class RankVocabulary:
    """Tokens of a rank file: lines with a token in base64 and its rank, which is also its id."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
        halves = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(halves).T
        self.pairs = PairTable(left, right, merged, merged)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token


def _encode_alike(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int,
                  vocabulary: RankVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words of at most ``width`` bytes, a power of two, and how many each word has."""
    pairs, count = vocabulary.pairs, len(starts)
    place = np.arange(width)
    symbols = np.where(place < lengths[:, None], vocabulary.byte_ids[data[np.minimum(starts[:, None] + place, len(data) - 1)]], -1)
    alive = symbols >= 0
    after = np.tile(place + 1, (count, 1)).astype(np.int32)
    before = after - 2
    tree = np.full((count, 2 * width), NO_PAIR)
    word, at = np.nonzero(place + 1 < lengths[:, None])
    tree[word, width + at] = pairs.rank(symbols[word, at], symbols[word, at + 1])
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    live = np.flatnonzero(tree[:, 1] < NO_PAIR)
    while len(live):
        lowest, node = tree[live, 1], np.ones(len(live), np.int64)
        while node[0] < width:
            node *= 2
            node += tree[live, node] != lowest
        left = node - width
        right = after[live, left]
        following = after[live, right]
        symbols[live, left] = pairs.merged[lowest]
        alive[live, right] = False
        after[live, left] = following
        inside = following < lengths[live]
        before[live[inside], following[inside]] = left[inside]
        tree[live, width + right] = NO_PAIR
        tree[live, width + left] = NO_PAIR
        tree[live[inside], width + left[inside]] = pairs.rank(symbols[live[inside], left[inside]],
                                                              symbols[live[inside], following[inside]])
        previous = before[live, left]
        has = previous >= 0
        tree[live[has], width + previous[has]] = pairs.rank(symbols[live[has], previous[has]], symbols[live[has], left[has]])
        words = np.concatenate([live, live, live[has]])
        node = np.concatenate([left, right, previous[has]]) + width
        while node[0] > 1:
            node = node // 2
            tree[words, node] = np.minimum(tree[words, 2 * node], tree[words, 2 * node + 1])
        live = live[tree[live, 1] < NO_PAIR]
    return symbols[alive], alive.sum(axis=1)


def encode_words(words: list[bytes], vocabulary: RankVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated token ids of ``words``, and how many each word has."""
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    height = np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
    ids, owners, counts = [], [], np.zeros(len(words), np.int64)
    for h in np.unique(height[lengths > 0]):
        alike = np.flatnonzero((height == h) & (lengths > 0))
        step = max(1, TREE_CELLS >> int(h))
        for some in (alike[i:i + step] for i in range(0, len(alike), step)):
            found, counts[some] = _encode_alike(data, starts[some], lengths[some], 1 << int(h), vocabulary)
            ids.append(found)
            owners.append(some)
    if not ids:
        return np.zeros(0, np.int32), counts
    order = np.concatenate(owners)
    there = np.zeros(len(words), np.int64)
    there[order] = np.cumsum(counts[order]) - counts[order]
    return ragged_take(np.concatenate(ids), there, counts).astype(np.int32), counts


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in the column ``ids``.

    ``vocabulary`` is the path of a rank file, read where the session runs. Special strings are
    ordinary text. A null or empty text has no ids. An existing column ``ids`` is replaced;
    repeated rows and rows with null keys are encoded like others.
    """
    known, split = RankVocabulary(vocabulary), Splitter()
    table = WordTable(lambda words: encode_words([w.encode() for w in words], known))

    def convert(texts: list[str | None]) -> list[pa.Array]:
        parts, counts = [], np.zeros(len(texts), np.int64)
        for words, sizes in word_groups([[t or ""] for t in texts], split):
            starts, lengths = table.lookup(words)
            parts.append(ragged_take(table.values, starts, lengths))
            counts += run_sums(lengths, sizes)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))]

    return add_columns(docs, text, {ids: ArrayType(IntegerType())}, convert)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that the token ids in ``ids`` stand for in the column ``data``.

    Null ids decode to no bytes; an id that the vocabulary lacks fails the job.
    """
    token = RankVocabulary(vocabulary).tokens.__getitem__

    def convert(rows: list[list[int] | None]) -> list[pa.Array]:
        return [pa.array([b"".join(map(token, row or ())) for row in rows], pa.binary())]

    return add_columns(encoded, ids, {data: BinaryType()}, convert)
