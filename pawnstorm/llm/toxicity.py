"""Toxicity by a linear classifier over character n-grams.

A text's features are the n-grams of letters that it holds at least once, hashed
into a fixed table. Each is scaled by its naive Bayes log-count ratio, and a
regularised logistic regression is fitted on top.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pawnstorm.llm.storage import save
from pawnstorm.llm.textbytes import blocks, byte_codes, fold_case

SIZES = (4, 5)
TABLE_BITS = 19  # per n-gram size

# Labelled texts per class that a fit uses at most, those with the lowest hashed IDs.
TRAINING_ROWS = 4000

# An n-gram counts from this many texts on, and from this log-count ratio on.
LEAST_TEXTS = 4
LEAST_RATIO = 0.7

_CODES = byte_codes(7, np.uint32)
_PAD = 8

# Letters and bytes of non-ASCII characters stay; anything else is a word boundary.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


def _ngrams(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each size, the table index of the n-gram that starts at each byte."""
    folded = fold_case(data)
    one = _CODES[np.where(_LETTER[folded], folded, np.uint8(32))]
    base = 0x9E3779B1
    power = lambda k: np.uint32(pow(base, k, 1 << 32))
    for k, size in enumerate(SIZES):
        total = one[: len(one) - size + 1].copy()
        for j in range(1, size):
            total += one[j : len(one) - size + 1 + j] * power(j)
        total ^= total >> np.uint32(15)
        total *= np.uint32(0x85EBCA6B)
        yield (total >> np.uint32(32 - TABLE_BITS)).astype(np.int64) + (k << TABLE_BITS)


def text_features(texts: pd.Series) -> list[np.ndarray]:
    """Each text's distinct n-grams as table indices."""
    out: list[np.ndarray] = []
    for _, data, starts in blocks(texts, _PAD):
        grams = list(_ngrams(data))
        ends = [*(starts[1:] - _PAD), len(data) - _PAD]
        # One boundary before and after the text belongs to its n-grams.
        out += [np.unique(np.concatenate([g[a - 1 : max(a - 1, b + 2 - n)] for g, n in zip(grams, SIZES)])).astype(np.int32) for a, b in zip(starts, ends)]
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the n-grams that count, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability of the toxic class for each text, empty ones included."""
        table = np.zeros(len(SIZES) << TABLE_BITS, np.float32)
        table[self.grams] = self.weights
        total = np.full(len(texts), self.bias)
        for first, data, starts in blocks(texts, _PAD):
            for grams in _ngrams(data):
                at = np.flatnonzero(table[grams])
                text = np.searchsorted(starts, at + 1, side="right") - 1
                seen = np.unique(np.maximum(text, 0) * (len(SIZES) << TABLE_BITS) + grams[at])
                text, gram = np.divmod(seen, len(SIZES) << TABLE_BITS)
                total[first : first + len(starts)] += np.bincount(text, table[gram], len(starts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_weights(features: list[np.ndarray], labels: np.ndarray, strength: float = 1.0, steps: int = 200) -> ToxicityModel:
    """Log-count ratios of ``features`` and a logistic regression on the scaled presences.

    With one class only, or nothing at all, the model is the smoothed share of label 1.
    """
    size = len(SIZES) << TABLE_BITS
    labels = np.asarray(labels, float)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    toxic, clean = np.zeros(size), np.zeros(size)
    for grams, label in zip(features, labels):  # a text's n-grams are distinct
        (toxic if label else clean)[grams] += 1
    ratio = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((clean + 1) / (len(labels) - labels.sum() + 2))
    kept = np.flatnonzero((toxic + clean >= LEAST_TEXTS) & (np.abs(ratio) >= LEAST_RATIO))
    if not 0 < labels.sum() < len(labels) or not len(kept):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0, np.float32), bias)
    number = np.full(size, -1, np.int32)
    number[kept] = np.arange(len(kept))
    # Most n-grams tell nothing and are left out before the texts are joined.
    columns = [c[c >= 0] for c in (number[grams] for grams in features)]
    row = np.repeat(np.arange(len(columns), dtype=np.int32), [len(c) for c in columns])
    col = np.concatenate(columns)
    value = ratio[kept][col]

    weight, first, second = (np.zeros(len(kept) + 1) for _ in range(3))
    for step in range(1, steps + 1):  # Adam on the full sample
        score = weight[-1] + np.bincount(row, value * weight[col], len(labels))
        error = 1 / (1 + np.exp(-np.clip(score, -500, 500))) - labels
        slope = np.append(np.bincount(col, value * error[row], len(kept)) + strength * weight[:-1], error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weight -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return ToxicityModel(kept, (weight[:-1] * ratio[kept]).astype(np.float32), float(weight[-1]))


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on the texts that ``labels(doc_id, toxic)`` marks with 0 or 1.

    At most ``rows_per_class`` of each class are used, which bounds what reaches
    the one machine that fits. Other labels and IDs without a text are ignored.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    some = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id").select("toxic", "text")

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"toxic": b["toxic"], "grams": [g.tobytes() for g in text_features(b["text"])]})

    # Read part by part, so that the sample is held only once.
    rows = [(r["toxic"], np.frombuffer(r["grams"], np.int32)) for r in save(sample.mapInPandas(featured, "toxic int, grams binary"), "toxicity-sample").toLocalIterator()]
    return fit_weights([grams for _, grams in rows], np.array([toxic for toxic, _ in rows]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Column with the model's score from 0 to 1 of each text; a null text counts as empty."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)
