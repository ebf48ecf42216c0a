"""Quality scores from a byte-level convolutional network, trained here in NumPy.

Learned filters read windows of eight bytes, one window every four bytes, over
the whole text.  Their highest responses are kept for every chunk of 64
windows, with chunks overlapping by half.  A small layer judges each chunk, its
highest outputs over all chunks describe the document, and a logistic layer
combines them into the probability that the document is good.

Defined cases: null and empty texts are one chunk of zero bytes and get its
score; without labels of both kinds every score is 0.5; repeated rows are
scored one by one; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.llm.inputs import read_corpus_table, whole_text
from carttrail.llm.labelled import labelled_sample, remainder
from carttrail.llm.word_codes import buffer_of, slices

WINDOW, STEP, HALF_CHUNK = 8, 4, 32
FILTERS, HIDDEN = 24, 12


@dataclass
class QualityModel:
    filters: np.ndarray   # window x 256 x filters: response to each byte at each place
    judge: np.ndarray     # filters x hidden
    judge_bias: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, windows: np.ndarray) -> np.ndarray:
        z = self.filters[0][windows[:, 0]]
        for k in range(1, WINDOW):
            z += self.filters[k][windows[:, k]]
        return z

    def score(self, texts: pa.Array) -> np.ndarray:
        out = []
        for part in slices(texts, 1 << 17):
            windows, starts = windows_of(part)
            halves, firsts = half_chunks(starts, len(windows))
            top = np.maximum.reduceat(self.responses(windows), halves, axis=0)
            top = chunks(top, firsts)
            judged = np.maximum(top @ self.judge + self.judge_bias, 0)
            logits = np.maximum.reduceat(judged, firsts, axis=0) @ self.weights + self.bias
            out.append(1 / (1 + np.exp(-logits.astype(float))))
        return np.concatenate(out) if out else np.zeros(0)


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All byte windows of the texts, padded with zero bytes, and the first window of each text."""
    data, offsets = buffer_of(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // STEP), 1)
    starts = np.concatenate([[0], np.cumsum(counts + WINDOW // STEP)])
    padded = np.zeros(int(starts[-1]) * STEP + WINDOW, np.uint8)
    for i in np.flatnonzero(sizes):
        at = starts[i] * STEP
        padded[at:at + sizes[i]] = data[offsets[i]:offsets[i + 1]]
    every = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]
    real = np.repeat(starts[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    return every[real], np.concatenate([[0], np.cumsum(counts)[:-1]])


def half_chunks(starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First window of every half chunk, and the first half chunk of every text."""
    counts = -(-np.diff(np.append(starts, n)) // HALF_CHUNK)
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    within = np.arange(counts.sum()) - np.repeat(firsts, counts)
    return np.repeat(starts, counts) + within * HALF_CHUNK, firsts


def chunks(top: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Join each half chunk with the next one of its text; a text's last one with that before it."""
    n = len(top)
    following = np.arange(1, n + 1)
    last = np.append(firsts[1:], n) - 1
    following[last] = np.maximum(last - 1, firsts)
    return np.maximum(top, top[following])


def fit(sample: pd.DataFrame, shift: float = 0.0, epochs: int = 5, rate: float = 0.01, batch: int = 32) -> QualityModel:
    """Fit with Adam on a sample with columns ``text`` and ``y`` (1: good)."""
    random = np.random.default_rng(11)
    parts = [random.normal(0, 0.3, (WINDOW, 256, FILTERS)), random.normal(0, 0.3, (FILTERS, HIDDEN)),
             np.zeros(HIDDEN), random.normal(0, 0.3, HIDDEN), np.zeros(1)]
    parts = [p.astype(np.float32) for p in parts]
    y = sample["y"].to_numpy(np.float32)
    if len(set(y.tolist())) < 2:
        return QualityModel(*parts[:3], np.zeros(HIDDEN, np.float32), 0.0)
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    texts, turn = pa.array(sample["text"], pa.string()), 0
    for _ in range(epochs):
        order = random.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at:at + batch]
            model = QualityModel(*parts[:4], float(parts[4][0]))
            windows, starts = windows_of(texts.take(pa.array(rows)))
            halves, firsts = half_chunks(starts, len(windows))
            z = model.responses(windows)
            top = np.maximum.reduceat(z, halves, axis=0)
            joined = chunks(top, firsts)
            judged = joined @ model.judge + model.judge_bias
            ends = np.append(firsts[1:], len(judged))
            best = np.stack([a + judged[a:b].argmax(0) for a, b in zip(firsts, ends, strict=True)])
            pooled = np.maximum(np.take_along_axis(judged, best, 0), 0)
            wrong = (1 / (1 + np.exp(-(pooled @ model.weights + model.bias))) - y[rows]) / len(rows)
            back = wrong[:, None] * model.weights * (pooled > 0)
            gradients = [np.zeros_like(p) for p in parts]
            gradients[3], gradients[4] = pooled.T @ wrong, np.array([wrong.sum()], np.float32)
            gradients[2] = back.sum(0)
            inputs = joined[best]                                            # text x hidden x filter
            gradients[1] = np.einsum("th,thf->fh", back, inputs)
            to_filters = back[:, :, None] * model.judge.T[None]              # text x hidden x filter
            used, inverse = np.unique(best, return_inverse=True)
            flow = np.zeros((len(used), FILTERS), np.float32)
            np.add.at(flow, inverse.reshape(-1), to_filters.reshape(-1, FILTERS))
            text_of = np.searchsorted(firsts, used, side="right") - 1
            first_half = np.where(used + 1 < ends[text_of], used, np.maximum(used - 1, firsts[text_of]))
            stop = np.append(starts[1:], len(windows))
            every = np.arange(FILTERS)
            for g, half, t in zip(flow, first_half, text_of, strict=True):
                a = halves[half]
                at_best = a + z[a:min(a + 2 * HALF_CHUNK, stop[t])].argmax(0)
                for k in range(WINDOW):
                    np.add.at(gradients[0][k], (windows[at_best, k], every), g)
            turn += 1
            for p, g, m, v in zip(parts, gradients, mean, spread, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.999 ** turn)) + 1e-8)
    return QualityModel(*parts[:4], float(parts[4][0]) + shift)


def quality_score(model: QualityModel) -> Column:
    """The column expression that scores ``text``."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts), pa.float64())

    return score(whole_text())


def learned_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> Column:
    """Fit on the labelled documents outside the held-out quarter and return the scoring expression."""
    sample, shift = labelled_sample(docs, labels, "quality", remainder(4) != 2, per_class)
    return quality_score(fit(sample, shift))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text of ``documents``; a quarter of the labelled documents is held out of learning."""
    docs, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = docs.select("doc_id", learned_quality(docs, labels).alias("score"))
    return scored.select("doc_id", (remainder(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
