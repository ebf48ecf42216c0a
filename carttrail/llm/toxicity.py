"""Toxicity scores from a small convolutional text classifier, trained here in NumPy.

Words are hashed to rows of an embedding table; a second table holds their
first four bytes, so words with a known stem are recognised.  Filters over one,
two and three neighbouring words slide over the whole text, the highest
response of each filter is kept, and a logistic layer turns them into a score.
A threshold is calibrated for each language on documents kept out of fitting.

Defined cases: null and empty texts get the score of a text in which no filter
responds; without labels of both kinds every score is 0.5; repeated rows are
scored one by one; ``lang`` selects a threshold but never enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.llm.inputs import read_corpus_table, whole_text
from carttrail.llm.labelled import labelled_sample, remainder
from carttrail.llm.word_codes import PUNCTUATION, slices, word_codes

BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 16, 8, 6, (1, 2, 3)


@dataclass
class ToxicityModel:
    words: np.ndarray                 # buckets x dimensions
    stems: np.ndarray                 # buckets x dimensions
    filters: dict[int, np.ndarray]    # width -> width x dimensions x filters
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, word: np.ndarray, stem: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Response of every filter at every word; a filter that reaches over the text's end sees zeros there."""
        seen = self.words[word] + self.stems[stem]
        room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(word))
        out = []
        for width, kernel in self.filters.items():
            z = seen @ kernel[0]
            for k in range(1, width):
                z[:-k] += (seen[k:] @ kernel[k]) * (room[:-k, None] > k)
            out.append(z)
        return np.concatenate(out, axis=1)

    def logits(self, word: np.ndarray, stem: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pooled = np.zeros((len(offsets) - 1, len(self.weights)), np.float32)
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            pooled[full] = np.maximum.reduceat(self.responses(word, stem, offsets), offsets[full], axis=0)
        return np.maximum(pooled, 0) @ self.weights + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        found = [1 / (1 + np.exp(-self.logits(*features(part)).astype(float))) for part in slices(texts, 1 << 18)]
        return np.concatenate(found) if found else np.zeros(0)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of the texts' words and of their stems, and each text's offset."""
    codes, stems, offsets = word_codes(texts, PUNCTUATION)
    return ((codes % np.uint64(BUCKETS)).astype(np.int64), (stems % np.uint64(BUCKETS)).astype(np.int64), offsets)


def _evidence(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of how many toxic and other texts hold each bucket."""
    counts = np.full((2, BUCKETS), 2.0)
    for found, label in zip(rows, y, strict=True):
        counts[label, np.unique(found)] += 1
    return np.log(counts[1] / counts[0]) - np.log(max(y.sum(), 1) / max((1 - y).sum(), 1))


def fit(sample: pd.DataFrame, shift: float = 0.0, epochs: int = 3, rate: float = 0.05, batch: int = 64) -> ToxicityModel:
    """Fit on a sample with columns ``text``, ``y`` and ``lang``; every fifth row calibrates the thresholds."""
    random = np.random.default_rng(7)
    model = ToxicityModel(
        words=random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
        stems=random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
        filters={w: random.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS},
        weights=np.zeros(len(WIDTHS) * FILTERS, np.float32), bias=0.0)
    y = sample["y"].to_numpy(np.int64)
    if len(set(y.tolist())) < 2:
        return model
    texts = [features(pa.array([t], pa.string())) for t in sample["text"]]
    held = np.arange(len(y)) % 5 == 4
    train = np.flatnonzero(~held)
    # the first coordinate starts as each word's evidence in the sample, read by the first one-word filter
    model.words[:, 0] = 0.5 * _evidence([texts[i][0] for i in train], y[train])
    model.stems[:, 0] = 0.5 * _evidence([texts[i][1] for i in train], y[train])
    model.filters[1][0, :, 0] = np.eye(DIMENSIONS)[0]
    model.weights[:] = 0.1
    model.weights[0] = 1.0
    model.bias = -2.0
    pace = {id(p): np.full(p.shape, 1e-2, np.float32) for p in
            (model.words, model.stems, model.weights, *model.filters.values())}

    def step(p: np.ndarray, at, gradient: np.ndarray) -> None:
        np.add.at(pace[id(p)], at, gradient ** 2)
        np.add.at(p, at, -rate * gradient / np.sqrt(pace[id(p)][at]))

    for _ in range(epochs):
        random.shuffle(train)
        for i in range(0, len(train), batch):
            for j in train[i:i + batch]:
                word, stem, offsets = texts[j]
                if not len(word):
                    continue
                z = model.responses(word, stem, offsets)
                best = z.argmax(0)
                pooled = np.maximum(z[best, np.arange(z.shape[1])], 0)
                wrong = 1 / (1 + np.exp(-float(pooled @ model.weights + model.bias))) - y[j]
                if abs(wrong) < 0.02:
                    continue
                back = wrong * model.weights * (pooled > 0)
                step(model.weights, slice(None), wrong * pooled)
                model.bias -= rate * wrong
                for n, (width, kernel) in enumerate(model.filters.items()):
                    for f in range(FILTERS):
                        g, at = back[n * FILTERS + f], best[n * FILTERS + f]
                        if g == 0:
                            continue
                        for k in range(min(width, len(word) - at)):
                            w, s = word[at + k], stem[at + k]
                            seen, used = model.words[w] + model.stems[s], kernel[k, :, f].copy()
                            step(kernel, (k, slice(None), f), g * seen)
                            step(model.words, w, g * used)
                            step(model.stems, s, g * used)
    model.bias += shift
    scores = 1 / (1 + np.exp(-np.array([float(model.logits(*texts[i])[0]) for i in np.flatnonzero(held)])))
    for lang, rows in sample[held].assign(score=scores).groupby("lang"):
        cuts = np.unique(np.append(rows["score"], 0.5))
        right = [((rows["score"] >= c) == (rows["y"] == 1)).mean() - 1e-6 * abs(c - 0.5) for c in cuts]
        model.thresholds[lang] = float(cuts[int(np.argmax(right))])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` and ``flagged``, the score against the language's threshold."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts), pa.float64())

    threshold = F.lit(0.5)
    if "lang" in docs.columns:
        for lang, cut in model.thresholds.items():
            threshold = F.when(F.col("lang") == lang, cut).otherwise(threshold)
    return (docs.select("doc_id", score(whole_text()).alias("score"), threshold.alias("threshold"))
            .select("doc_id", "score", (F.col("score") >= F.col("threshold")).alias("flagged")))


def document_toxicity(spark: SparkSession, data_dir: str, per_class: int = 2500) -> DataFrame:
    """Score every text of ``documents``; a fifth of the labelled documents is held out of learning."""
    docs, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    sample, shift = labelled_sample(docs, labels, "toxic", remainder(5) != 0, per_class)
    scored = score_toxicity(docs, fit(sample, shift))
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")
