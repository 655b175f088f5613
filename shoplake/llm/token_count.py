"""Token counts of whole texts under a byte-level BPE vocabulary, by rank-synchronous merging.

The distinct pre-tokens of a batch lie one after the other in a flat array of symbols. In each
round every sequence merges its own lowest-ranked pair, everywhere it occurs, and all sequences
do so at once; a sequence without a mergeable pair leaves with the symbols that survived.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplake.llm.batches import add_columns, run_sums
from shoplake.llm.pretokens import NO_PAIR, PairTable, Splitter, WordTable, word_groups


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file: printable
    Latin-1 characters stand for themselves, the other bytes for characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BpeVocabulary:
    """Merge ranks, byte symbols and special strings of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, merges = spec["model"]["vocab"], [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right = (np.array([ids[m[side]] for m in merges]) for side in (0, 1))
        self.pairs = PairTable(left, right, np.arange(len(merges)), np.array([ids[a + b] for a, b in merges]))
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in _byte_letters().items():
            self.byte_ids[byte] = ids[letter]
        self.special = [t["content"] for t in spec["added_tokens"]]


def surviving_symbols(words: list[bytes], vocabulary: BpeVocabulary) -> np.ndarray:
    """How many symbols each word keeps once no pair in it can be merged."""
    lengths = np.array([len(w) for w in words], np.int64)
    counts, who = lengths.copy(), np.flatnonzero(lengths > 1)
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(w for w in words if len(w) > 1), np.uint8)]
    lengths, pairs = lengths[who], vocabulary.pairs
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(lengths) - 1] = True
    rank = np.full(len(symbols), NO_PAIR)
    inner = np.flatnonzero(~last)
    rank[inner] = pairs.rank(symbols[inner], symbols[inner + 1])
    while len(who):
        lowest = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths)
        counts[who] = lengths
        live = lowest < NO_PAIR
        if not live.all():
            kept = np.repeat(live, lengths)
            symbols, rank, last = symbols[kept], rank[kept], last[kept]
            who, lengths, lowest = who[live], lengths[live], lowest[live]
            if not len(who):
                break
        at = np.flatnonzero(rank == np.repeat(lowest, lengths))
        # In a run such as "aaaa" the same pair starts at neighbouring places: take every other.
        fresh = np.ones(len(at), bool)
        fresh[1:] = np.diff(at) > 1
        order = np.arange(len(at))
        at = at[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]
        symbols[at] = pairs.merged[rank[at]]
        last[at] = last[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        lengths = lengths - run_sums(~kept, lengths)
        at = np.cumsum(kept)[at] - 1
        symbols, rank, last = symbols[kept], rank[kept], last[kept]
        rank[at] = NO_PAIR
        changed = np.concatenate([at, at[at > 0] - 1])
        changed = changed[~last[changed]]
        rank[changed] = pairs.rank(symbols[changed], symbols[changed + 1])
    return counts


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``vocabulary`` is the path of a ``tokenizers`` JSON file, read where the session runs. Special
    strings inside a text count as one token each. A null or empty text has 0 tokens. Columns of
    the three names are replaced; repeated rows and rows with null keys are counted like others.
    """
    known = BpeVocabulary(vocabulary)

    split, special = Splitter(), re.compile("|".join(map(re.escape, known.special)) or r"(?!)")
    table = WordTable(lambda words: (surviving_symbols([w.encode() for w in words], known).astype(np.int32),
                                     np.ones(len(words), np.int64)))

    def convert(texts: list[str | None]) -> list[pa.Array]:
        plain = [special.split(t or "") for t in texts]
        counts = np.array([len(parts) - 1 for parts in plain], np.int64)
        for words, sizes in word_groups(plain, split):
            starts, _ = table.lookup(words)
            counts += run_sums(table.values[starts], sizes)
        return [pa.array(counts)]

    counted = add_columns(docs, text, {"n_tokens": LongType()}, convert)
    return (counted.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
