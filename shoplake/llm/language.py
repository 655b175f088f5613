"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shoplake.llm.batches import add_columns, slices

BUCKETS = 1 << 15
UNKNOWN = "und"
_SPREAD = np.array([2654435761, 2246822519, 3266489917], np.uint32)


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every character pair and triple of the lower-cased texts, two rows of them, and
    how many columns belong to each text.

    Two zeros stand before each text, so no n-gram reaches from one text into the next.
    """
    texts = [t.lower() for t in texts]
    codes = np.frombuffer(("\0\0" + "\0\0".join(texts) + "\0\0").encode("utf-32-le"), np.uint32)
    pairs = codes[:-2] * _SPREAD[0] + codes[1:-1] * _SPREAD[1]
    triples = pairs + codes[2:] * _SPREAD[2] + np.uint32(1)
    return np.stack([pairs >> 17, (triples ^ triples >> 15) * _SPREAD[0] >> 17]), np.array([len(t) + 2 for t in texts])


@dataclass
class LanguageModel:
    """Log-probabilities of each bucket (row) under each language (column), and of each language."""

    names: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray

    def posterior(self, texts: list[str]) -> np.ndarray:
        """Probability of each language (column) for each text (row)."""
        buckets, lengths = gram_buckets(texts)
        starts = np.cumsum(lengths) - lengths
        score = self.log_prior + sum(np.add.reduceat(self.log_prob[row], starts, axis=0) for row in buckets)
        odds = np.exp(score - score.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``labelled`` that has a text and a language.

    Each task adds up its own counts; the driver gets one count per language and bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for part in (s for batch in batches for s in slices(batch, text)):
            texts, langs = part.column(text).to_pylist(), np.array(part.column(lang).to_pylist(), object)
            buckets, lengths = gram_buckets(texts)
            owners = np.repeat(langs, lengths)
            for name in set(langs):
                total = seen.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                total[:BUCKETS] += np.bincount(buckets[:, owners == name].ravel(), minlength=BUCKETS)
                total[BUCKETS] += (langs == name).sum()
        for name, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])],
                                             names=["name", "bucket", "n"])

    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    found = (known.mapInArrow(count, "name string, bucket bigint, n bigint")
             .groupBy("name", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(found.column("name").to_pylist()))
    counts = np.zeros((BUCKETS + 1, len(names)))
    column = {name: i for i, name in enumerate(names)}
    counts[found.column("bucket").to_numpy(), [column[n] for n in found.column("name").to_pylist()]] = found.column("n").to_numpy()
    grams, docs = counts[:BUCKETS] + smoothing, counts[BUCKETS]
    return LanguageModel(names, np.log(grams / grams.sum(axis=0)), np.log(docs / max(docs.sum(), 1)))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of the whole text, and its probability ``score``.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letters, or where the
    model has learned no language. Only the text is looked at; existing columns of the two names
    are replaced.
    """
    def convert(texts: list[str | None]) -> list[pa.Array]:
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        at = [i for i, t in enumerate(texts) if t and model.names and any(map(str.isalpha, t))]
        if at:
            odds = model.posterior([texts[i] for i in at])
            names[at], scores[at] = np.array(model.names, object)[odds.argmax(axis=1)], odds.max(axis=1)
        return [pa.array(names, pa.string()), pa.array(scores)]

    return add_columns(docs, text, {"lang_pred": StringType(), "score": DoubleType()}, convert)
