"""Fill-in-the-middle training texts: a document is cut twice and its middle part moved to the end.

Cuts fall between tokens. The places where tokens start are kept as a compressed set of integers
that finds its k-th member fast, so both cuts of a document are two look-ups.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from shoplake.llm.batches import extended, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER_BITS = 16
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_INSIDE_CHARACTER = np.arange(256) >> 6 == 2


class BoundarySet:
    """A sorted set of integers in containers of 65,536 neighbouring values each.

    A container is held in the smallest of three forms: its values, one bit per value, or runs of
    consecutive values. Cumulative sizes lead from a rank to its container.
    """

    def __init__(self, values: np.ndarray):
        high, first = np.unique(values >> CONTAINER_BITS, return_index=True)
        self.base = high << CONTAINER_BITS
        self.before = np.append(first, len(values))
        low = values & ((1 << CONTAINER_BITS) - 1)
        self.containers = [self._pack(low[a:b]) for a, b in zip(self.before, self.before[1:])]

    @staticmethod
    def _pack(low: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
        """Form, content, and how many members come before each part of the content."""
        starts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        sizes = {"array": 2 * len(low), "bitmap": (1 << CONTAINER_BITS) // 8, "runs": 4 * len(starts)}
        form = min(sizes, key=sizes.get)
        if form == "array":
            return form, low.astype(np.uint16), starts[:0]
        if form == "runs":
            return form, low[starts].astype(np.uint16), starts.astype(np.uint16)
        bits = np.zeros(1 << CONTAINER_BITS, bool)
        bits[low] = True
        filled = bits.reshape(-1, 64).sum(axis=1)
        return form, np.packbits(bits), np.cumsum(filled) - filled

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members at 0-based ``ranks``."""
        found = np.zeros(len(ranks), np.int64)
        at = np.searchsorted(self.before, ranks, side="right") - 1
        for i in np.unique(at):
            own = np.flatnonzero(at == i)
            found[own] = self.base[i] + self._select(*self.containers[i], ranks[own] - self.before[i])
        return found

    @staticmethod
    def _select(form: str, content: np.ndarray, before: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        if form == "array":
            return content[ranks].astype(np.int64)
        part = np.searchsorted(before, ranks, side="right") - 1
        rest = ranks - before[part]
        if form == "runs":
            return content[part].astype(np.int64) + rest
        bits = np.unpackbits(content.reshape(-1, 8)[part], axis=1)
        return 64 * part + (np.cumsum(bits, axis=1) > rest[:, None]).argmax(axis=1)


def token_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where tokens start in the joined UTF-8 of some texts that start at ``texts``, and the end.

    A token is a run of the letters A-Z and a-z, or one other character; none spans two texts.
    """
    letter = _LETTER[data]
    start = np.where(letter, ~np.concatenate([[False], letter[:-1]]), ~_INSIDE_CHARACTER[data])
    start[texts[texts < len(data)]] = True
    return np.append(np.flatnonzero(start), len(data))


def draws(key, seed: int) -> tuple[int, ...]:
    """Four 32-bit numbers that depend only on ``seed`` and a document's key (null: no digits)."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16])


def fill_in_middle(docs: DataFrame, rate: int = 90, spm_rate: int = 20, seed: int = 1, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``docs`` with ``output``, ``form``, ``n``, ``prefix_chars`` and ``middle_chars``.

    ``rate`` % of the texts are cut at two of their n + 1 token boundaries, drawn from the key, and
    rearranged: prefix, suffix, middle (form psm), or in ``spm_rate`` % of these suffix, prefix,
    middle (spm), each part behind its mark. The others keep their text (plain, without lengths),
    as do empty texts and those that hold a mark themselves. A null text counts as empty. Rows with
    the same key and text give the same output. Existing columns of the five names are replaced.
    """
    made = {"output": StringType(), "form": StringType(), "n": LongType(), "prefix_chars": LongType(), "middle_chars": LongType()}
    names = [c for c in docs.columns if c not in made]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def convert(keys: list, texts: list[bytes]) -> list[tuple]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        offsets = np.cumsum(sizes) - sizes
        starts = token_starts(data, offsets)
        first = np.searchsorted(starts, offsets)
        tokens = np.searchsorted(starts, offsets + sizes) - first
        drawn = np.array([draws(k, seed) for k in keys], np.int64).reshape(-1, 4)
        cuts = np.sort(drawn[:, :2] % (tokens + 1)[:, None], axis=1) + first[:, None]
        low, high = BoundarySet(starts).select(cuts.ravel()).reshape(-1, 2).T - offsets
        rows = []
        for t, n, (_, _, keep, order), a, b in zip(texts, tokens.tolist(), drawn.tolist(), low.tolist(), high.tolist()):
            if not t or keep % 100 >= rate or any(m in t for m in marks):
                rows.append((t.decode(), "plain", n, None, None))
                continue
            prefix, middle, suffix = t[:a].decode(), t[a:b].decode(), t[b:].decode()
            spm = order % 100 < spm_rate
            head = SUFFIX + suffix + PREFIX + prefix if spm else PREFIX + prefix + SUFFIX + suffix
            rows.append((head + MIDDLE + middle, "spm" if spm else "psm", n, len(prefix), len(middle)))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            for part in slices(batch, text):
                rows = convert(part.column(key).to_pylist(), [(t or "").encode() for t in part.column(text).to_pylist()])
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *columns], names=[*names, *made])

    return docs.select(*names).mapInArrow(run, extended(docs.select(*names), *made.items()))


def restore_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    part = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(F.col(form) == "psm", F.concat(F.get(part, F.lit(1)), F.get(part, F.lit(3)), F.get(part, F.lit(2)))) \
        .when(F.col(form) == "spm", F.concat(F.get(part, F.lit(2)), F.get(part, F.lit(3)), F.get(part, F.lit(1)))) \
        .otherwise(F.col(output))
