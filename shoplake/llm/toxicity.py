"""Toxicity scores from a classifier that is trained not to react to mentions of groups.

The classifier is a logistic regression on the presence of telling words. For every training
text that names a group of people, copies are made in which the name is swapped for another one
or left out; differences in score between a text and its copies are penalised.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shoplake.llm.batches import add_columns, slices

# Words that name groups of people; a word is swapped for the next one in its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "citizens"),
    ("disabled", "deaf", "blind"),
)
_WORD = re.compile(r"\w+")


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def counterfactuals(words: set[str], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> list[set[str]]:
    """``words`` with each group's name swapped for the next one, and without the names."""
    swap = {term: line[(i + 1) % len(line)] for line in terms for i, term in enumerate(line)}
    if not words & swap.keys():
        return []
    return [{swap.get(w, w) for w in words}, words - swap.keys()]


@dataclass
class ToxicityModel:
    """Weight of each telling word, and the intercept."""

    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = -20.0

    def score(self, text: str | None) -> float:
        logit = self.intercept + sum(self.weights[w] for w in text_words(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def telling_words(labelled: DataFrame, text: str, toxic: str, most: int) -> list[str]:
    """The ``most`` words whose presence differs most clearly between toxic and other texts.

    Counted over all of ``labelled``; tasks add up their own words first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def rows() -> pa.RecordBatch:
            words = list(seen[0].keys() | seen[1].keys())
            columns = [words, [seen[0][w] for w in words], [seen[1][w] for w in words]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
                                              names=["word", "other", "toxic"])

        for part in (s for batch in batches for s in slices(batch, text)):
            for value, label in zip(part.column(text).to_pylist(), part.column(toxic).to_pylist()):
                seen[label].update(text_words(value))
            if len(seen[0]) + len(seen[1]) > 500_000:
                yield rows()
                seen[0].clear(), seen[1].clear()
        yield rows()

    totals = {r[0]: r[1] for r in labelled.groupBy(toxic).count().collect()}
    others, toxics = max(totals.get(0, 0), 1), max(totals.get(1, 0), 1)
    share = (F.col("toxic") + F.col("other") + 1) / (others + toxics + 2)
    clarity = F.abs(F.col("toxic") / toxics - F.col("other") / others) / F.sqrt(share * (1 - share))
    counted = labelled.select(text, toxic).mapInArrow(count, "word string, other bigint, toxic bigint")
    best = (counted.groupBy("word").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
            .where("other + toxic >= 3").orderBy(F.desc(clarity), "word").limit(most))
    return [r["word"] for r in best.collect()]


def _fit_weights(labels: np.ndarray, rows: list[list[int]], changed: list[tuple[list[int], list[int]]], width: int,
                 penalty: float, ridge: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent with momentum and per-weight step sizes.

    ``rows`` holds the telling words of each text, ``changed`` those that a swap took away and
    brought in: their weights' sums should be equal.
    """
    def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return (np.array([w for row in lists for w in row], np.int64),
                np.repeat(np.arange(len(lists)), [len(row) for row in lists]))

    (words, owner), (gone, lost), (come, won) = flat(rows), flat([c[0] for c in changed]), flat([c[1] for c in changed])
    weights, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    weights[-1] = np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3))
    for step in range(1, steps + 1):
        logit = weights[-1] + np.bincount(owner, weights[words], len(rows))
        error = (1 / (1 + np.exp(-logit)) - labels) / len(rows)
        slope = np.append(np.bincount(words, error[owner], width) + ridge * weights[:-1], error.sum())
        if changed:
            shift = np.bincount(lost, weights[gone], len(changed)) - np.bincount(won, weights[come], len(changed))
            shift *= 2 * penalty / len(changed)
            slope[:-1] += np.bincount(gone, shift[lost], width) - np.bincount(come, shift[won], width)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                       features: int = 500, sample_rows: int = 20_000, penalty: float = 1.0, ridge: float = 2e-5) -> ToxicityModel:
    """Learn from the texts of ``docs`` to which ``labels`` gives the label 0 or 1 under the same ``key``.

    Words are chosen from counts over all labelled texts. Weights are fitted on the ``sample_rows``
    rows with the smallest hashes of their keys, of which only the telling words reach the driver.
    Texts without such a label take no part. Without rows of both labels the model gives every text
    a score near 0.
    """
    texts = docs.select(key, text)
    known = labels.where(F.col(toxic).isin(0, 1)).select(key, F.col(toxic).cast("int").alias(toxic))
    # Labels grow with the texts, so both are dealt out by key, whatever their size.
    labelled = texts.join(known.hint("merge"), key)
    words = telling_words(labelled, text, toxic, features)
    named = [t for line in IDENTITY_TERMS for t in line]
    index = {w: i for i, w in enumerate(dict.fromkeys(words + named))}

    def telling(texts: list[str | None]) -> list[pa.Array]:
        found, swapped = [], []
        for value in texts:
            present = text_words(value)
            found.append(sorted(index[w] for w in present & index.keys()))
            swapped.append([[sorted(index[w] for w in (a - b) & index.keys()) for a, b in ((present, other), (other, present))]
                            for other in counterfactuals(present)])
        return [pa.array(found, pa.list_(pa.int32())), pa.array(swapped, pa.list_(pa.list_(pa.list_(pa.int32()))))]

    types = labelled.sparkSession.createDataFrame([], "words array<int>, swapped array<array<array<int>>>").schema
    # Only the texts drawn are read again; there are at most ``sample_rows`` keys to look for.
    drawn = known.withColumn("draw", F.xxhash64(key)).orderBy("draw", key, toxic).limit(sample_rows)
    sample = (add_columns(texts.join(F.broadcast(drawn), key), text, {f.name: f.dataType for f in types}, telling, (text,))
              .orderBy("draw", key, toxic, "words").limit(sample_rows).collect())
    labels = np.array([r[toxic] for r in sample], float)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel()
    weights, intercept = _fit_weights(labels, [r["words"] for r in sample], [tuple(c) for r in sample for c in r["swapped"]],
                                      len(index), penalty, ridge)
    return ToxicityModel({w: float(weights[i]) for w, i in index.items() if weights[i]}, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic in the column ``score``.

    A null or empty text gets the score of a text without telling words. Only the text is looked
    at; an existing column ``score`` is replaced.
    """
    return add_columns(docs, text, {score: DoubleType()}, lambda texts: [pa.array([model.score(t) for t in texts], pa.float64())])
