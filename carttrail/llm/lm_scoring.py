"""Cross-entropy difference: which documents read like a target corpus?

Two word-bigram models, one of the target documents and one of all documents,
share a hashed vocabulary and the same smoothing.  A document's score is its
mean loss per word under the target model less that under the background model;
the lower, the more it reads like the target.  A document that a model has counted
is judged by the counts of all others, so its score doesn't tell that it was counted.

Counting covers every word of every document: each task sums its part of the
count tables, and the sums meet block by block.  The tables grow with the square
root of the text, as vocabularies do.  They reach the driver and every scoring
task, which takes about 1,200 bytes for each unit of that root: 35 MB for 1 GB of
text, 1.1 GB for 1 TB.

Defined cases: null and empty texts have no words and score 0; a null target
mark counts as false; without target documents the target model is uniform;
repeated rows count, and are scored, as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.llm.inputs import read_corpus_table, whole_text
from carttrail.llm.word_codes import PUNCTUATION, mix64, slices, word_codes

BLOCK = 1 << 12           # slots that travel together
SLOTS_PER_ROOT = (16, 128)  # slots for words and for bigrams, by the square root of the text's bytes
PRIOR = 20.0  # words of evidence that the unigram estimate counts for


def table_sizes(text_bytes: int) -> tuple[int, int]:
    """Slots for words and for bigrams in the count tables of a corpus, in whole blocks."""
    return tuple((1 + int(slots * text_bytes ** 0.5) // BLOCK) * BLOCK for slots in SLOTS_PER_ROOT)


def slots(texts: pa.Array, vocabulary: int, pairs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary slot and bigram slot of every word, and each text's offset."""
    codes, _, offsets = word_codes(texts, PUNCTUATION)
    before = np.zeros_like(codes)
    before[1:] = codes[:-1]
    before[offsets[:-1][offsets[:-1] < len(codes)]] = 0
    pair = mix64(before * np.uint64(3) + codes) % np.uint64(pairs)
    return (codes % np.uint64(vocabulary)).astype(np.int64), pair.astype(np.int64), offsets


def own_counts(slot: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every word, how often its slot occurs in its own text."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    _, same, counts = np.unique((text << 40) + slot, return_inverse=True, return_counts=True)
    return counts[same]


@dataclass
class BigramModel:
    words: np.ndarray
    pairs: np.ndarray

    def losses(self, word: np.ndarray, pair: np.ndarray, offsets: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """Negative log probability of every word after the one before it.

        ``counted`` marks the texts that the model has counted; each of them is judged by the counts of all others.
        """
        sizes = np.diff(offsets)
        inside = np.repeat(counted, sizes)
        words = np.maximum(self.words[word] - inside * own_counts(word, offsets), 0)
        pairs = np.maximum(self.pairs[pair] - inside * own_counts(pair, offsets), 0)
        total = self.words.sum(dtype=np.float64) - inside * np.repeat(sizes, sizes)
        single = (words + 1) / (total + len(self.words))
        context = np.zeros(len(word))
        context[1:] = words[:-1]
        context[offsets[:-1][offsets[:-1] < len(word)]] = 0
        known = np.minimum(pairs, context)
        return -np.log((known + PRIOR * single) / (context + PRIOR))


def _counter(vocabulary: int, pairs: int):
    """Arrow function that sums the slots of a task's texts, for the target and for all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, vocabulary + pairs), np.int64)
        for batch in batches:
            marks = np.asarray(batch.column("target").to_pylist(), bool)
            at = 0
            for part in slices(batch.column("text")):
                word, pair, offsets = slots(part, vocabulary, pairs)
                inside = np.repeat(marks[at:at + len(part)], np.diff(offsets))
                at += len(part)
                for row, chosen in ((0, inside), (1, slice(None))):
                    np.add.at(counts[row], word[chosen], 1)
                    np.add.at(counts[row], pair[chosen] + vocabulary, 1)
        yield from _blocks({b: counts[:, b * BLOCK:(b + 1) * BLOCK] for b in range(counts.shape[1] // BLOCK)})

    return count


def _blocks(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block, counts in sums.items():
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts.tobytes()], pa.binary())],
                                             names=["block", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
            part = np.frombuffer(counts.as_buffer(), np.int64).reshape(2, BLOCK)
            sums[block] = sums[block] + part if block in sums else part
    yield from _blocks(sums)


def fit(docs: DataFrame, target: Column) -> tuple[BigramModel, BigramModel]:
    """The target model, counted where ``target`` holds, and the background model, counted everywhere."""
    vocabulary, pairs = table_sizes(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    marked = docs.select(whole_text().alias("text"), F.coalesce(target, F.lit(False)).alias("target"))
    kind = "block int, counts binary"
    parts = marked.mapInArrow(_counter(vocabulary, pairs), kind).repartition("block").mapInArrow(_add, kind)
    counts = np.zeros((2, vocabulary + pairs), np.int64)
    for row in parts.collect():
        counts[:, row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["counts"], np.int64).reshape(2, BLOCK)
    return tuple(BigramModel(c[:vocabulary].astype(np.float32), c[vocabulary:].astype(np.float32)) for c in counts)


def score_documents(docs: DataFrame, target: BigramModel, background: BigramModel,
                    in_target: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and ``score``.

    For the documents that the models were fitted on, ``in_target`` tells which the target model has counted.  Their own
    counts are taken out, so that a score tells likeness and not membership.  Without it the documents are new to both.
    """
    new = in_target is None

    @F.arrow_udf("n_words long, target_loss double, background_loss double")
    def losses(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out, at = [np.zeros((3, 0))], 0
        marks = np.asarray(marks.to_pylist(), bool)
        for part in slices(texts):
            word, pair, offsets = slots(part, len(target.words), len(target.pairs))
            counts = np.diff(offsets)
            counted = marks[at:at + len(part)], np.full(len(part), not new)
            at += len(part)
            sums = [np.diff(np.append(0, np.cumsum(m.losses(word, pair, offsets, c)))[offsets])
                    for m, c in zip((target, background), counted, strict=True)]
            out.append(np.stack([counts, *(s / np.maximum(counts, 1) for s in sums)]))
        n, a, b = np.concatenate(out, axis=1)
        return pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), pa.array(a), pa.array(b)],
                                          names=["n_words", "target_loss", "background_loss"])

    mark = F.lit(False) if new else F.coalesce(in_target, F.lit(False))
    return (docs.select("doc_id", losses(whole_text(), mark).alias("l")).select("doc_id", "l.*")
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))


def documents_like_good_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``documents`` by how much they read like those labelled good and not toxic."""
    docs, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    good = (labels.where("quality = 1 and toxic = 0").select("doc_id").distinct().withColumn("good", F.lit(True)))
    # one way of joining at every size; the side that is hashed holds only ids
    marked = docs.select("doc_id", "text").join(good.hint("shuffle_hash"), "doc_id", "left")
    return score_documents(marked, *fit(marked, F.col("good")), F.col("good"))
