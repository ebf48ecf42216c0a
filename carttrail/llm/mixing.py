"""Mixing documents so that domains meet target shares of all tokens.

A classifier fitted on labelled documents gives every document a posterior over
domains, so a document can belong to several.  Each document then gets a
nonnegative rate, the expected number of times it is read.  Projected gradient
steps on a least-squares problem move the rates from 1 until the expected tokens
of every domain match the targets.  A step needs one small sum over the
documents; a document's rate follows from the steps taken so far.

The total is set so that no domain shrinks: the domain that is most plentiful
for its target keeps its size and the others are repeated.

Defined cases: null and empty texts have no tokens and the posterior of the
labelled documents as a whole; domains without a target keep their tokens;
targets for domains that no labelled document has are ignored; repeated rows
get a rate each.  Where no rates meet the targets, as when all documents are alike,
the nearest ones in the least-squares sense are returned with a warning.  Columns of
the documents may have any name; the results replace those of the same name.  An
empty table gives an empty result.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.llm.inputs import read_corpus_table, saved, whole_text
from carttrail.llm.word_codes import PUNCTUATION, slices, word_codes

BUCKETS = 1 << 16
EVIDENCE = 30  # a text counts as at most so many independent words
SAVE_EVERY = 20  # steps after which the rates so far are stored
RESULTS = ("n_tokens", "posterior", "rate", "copies")
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


@dataclass
class DomainModel:
    domains: list[str]
    prior: np.ndarray   # log share of each domain
    words: np.ndarray   # buckets x domains: log probability of a word

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of words of each text, and its posterior over the domains."""
        counts, logits = [np.zeros(0, np.int64)], [np.zeros((0, len(self.domains)))]
        for part in slices(texts):
            codes, _, offsets = word_codes(part, PUNCTUATION)
            n = np.diff(offsets)
            mean = np.zeros((len(n), len(self.domains)))
            full = np.flatnonzero(n)
            if len(full):
                likely = self.words[(codes % np.uint64(BUCKETS)).astype(np.int64)]
                mean[full] = np.add.reduceat(likely, offsets[full], axis=0) / n[full, None]
            counts.append(n)
            logits.append(mean * np.minimum(n, EVIDENCE)[:, None] + self.prior)
        z = np.concatenate(logits)
        p = np.exp(z - z.max(1, keepdims=True, initial=-np.inf))
        return np.concatenate(counts), p / p.sum(1, keepdims=True)


def fit_domains(labelled: pd.DataFrame) -> DomainModel:
    """Fit on a bounded sample with columns ``text`` and ``domain``."""
    domains = sorted(labelled["domain"].unique())
    counts = np.full((len(domains), BUCKETS), 0.1)
    for i, domain in enumerate(domains):
        for part in slices(pa.array(labelled.loc[labelled["domain"] == domain, "text"], pa.string())):
            codes = word_codes(part, PUNCTUATION).codes % np.uint64(BUCKETS)
            counts[i] += np.bincount(codes.astype(np.int64), minlength=BUCKETS)
    shares = labelled["domain"].value_counts(normalize=True).reindex(domains).to_numpy()
    return DomainModel(domains, np.log(shares), np.log(counts / counts.sum(1, keepdims=True)).T.copy())


def mixing_rates(docs: DataFrame, model: DomainModel, targets: dict[str, float],
                 tolerance: float = 1e-6, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``carried`` columns, ``n_tokens`` (words), ``posterior`` by domain, ``rate`` and
    ``copies``, a whole number whose expectation is the rate."""

    @F.arrow_udf("n_tokens long, p array<double>")
    def membership(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, p = model.posteriors(texts)
            ends = pa.array((np.arange(len(n) + 1) * len(model.domains)).astype(np.int32))
            yield pa.StructArray.from_arrays([pa.array(n), pa.ListArray.from_arrays(ends, pa.array(p.ravel()))],
                                             names=["n_tokens", "p"])

    # the carried columns stay in a struct, so that their names can't meet those used here
    doc = F.struct("doc_id", F.struct(*carried).alias("carried")).alias("doc")
    members = saved(docs.select(doc, membership(whole_text()).alias("m")).select("doc", "m.*"), "membership")
    every = range(len(model.domains))

    def tokens(rate: F.Column) -> np.ndarray:
        sums = members.agg(*[F.sum(F.col("n_tokens") * F.col("p")[d] * rate) for d in every]).first()
        return np.array([x or 0.0 for x in sums])

    rate = F.lit(1.0)
    supply = tokens(rate)
    share = np.array([targets.get(domain, 0.0) for domain in model.domains])
    wanted = (share > 0) & (supply > 0)
    if wanted.any():
        goal = np.where(wanted, share * np.max(supply[wanted] / share[wanted]), supply)
        step, before = 0, np.inf
        while True:
            miss = np.where(supply > 0, (tokens(rate) - goal) / np.maximum(supply, 1e-9), 0.0)
            if np.abs(miss).max() < tolerance:
                break
            squares = float((supply * miss ** 2).sum())
            if squares > 0.98 * before:
                warnings.warn(f"no rates meet the targets; tokens by domain are off by {dict(zip(model.domains, miss.round(4)))}",
                              stacklevel=2)
                break
            rate = F.greatest(F.lit(0.0), rate - sum((F.col("p")[d] * float(miss[d]) for d in every), F.lit(0.0)))
            step, before = step + 1, squares
            if step % SAVE_EVERY == 0:
                members = saved(members.withColumn("rate", rate), "rates")
                rate = F.col("rate")
    chance = F.pmod(F.xxhash64("doc.doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    kept = [F.col("doc.carried")[c].alias(c) for c in carried if c.lower() not in RESULTS]
    return members.select(
        *kept, "n_tokens", F.map_from_arrays(F.lit(model.domains), F.col("p")).alias("posterior"),
        rate.alias("rate"), F.floor(rate + chance).alias("copies"))


def labelled_languages(docs: DataFrame, labels: DataFrame, most: int = 4000) -> pd.DataFrame:
    """Up to ``most`` documents of the labelled table, in the order of a hash, with their language as domain."""
    ids = labels.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return (docs.where("lang is not null").select("doc_id", whole_text().alias("text"), F.col("lang").alias("domain"))
            .join(F.broadcast(ids), "doc_id").toPandas())


def mix_languages(docs: DataFrame, labels: DataFrame, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Rates that bring the languages of ``docs`` to their target shares of all words, beside the ``carried`` columns."""
    labelled = labelled_languages(docs, labels)
    if labelled.empty:
        labelled = pd.DataFrame({"text": [""], "domain": ["unknown"]})
    return mixing_rates(docs, fit_domains(labelled), LANGUAGE_TARGETS, carried=carried)


def repeated(docs: DataFrame) -> DataFrame:
    """Every document as often as its ``copies`` say; those with none are left out."""
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return docs.where("copies > 0").select(F.struct("*").alias("doc"), times.alias("copy")).select("doc.*")


def language_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all ``documents`` to the target shares of four languages."""
    docs, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    return mix_languages(docs, labels)
