"""Seeded, partitioning-independent train/test split and class-balanced sample.

Rows are ordered by a seeded 64-bit hash of the session id (ties broken by
the id itself), so the choice depends only on the data and the seed.  The cut
in that order is found with :func:`carttrail.functions.ranking.first_n`, which
keeps every class distributed instead of ranking it inside one task.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carttrail.functions.ranking import first_n


def _hash(key: str, salt: str, seed: int) -> Column:
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key))


def _hashed(df: DataFrame, key: str, label: str, salt: str, seed: int) -> DataFrame:
    return df.select(key, F.col(label).cast("int").alias(label), _hash(key, salt, seed).alias("_h"))


def _label_counts(base: DataFrame, label: str) -> dict[int, int]:
    # One row per label value.
    return {r[label]: r["count"] for r in base.groupBy(label).count().collect()}


def add_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
              key: str = "user_session", label: str = "label") -> DataFrame:
    """Add ``split`` ('train' or 'test'); per label, round(test_size * m) rows go to test."""
    base = _hashed(df, key, label, "split", seed).persist()

    def cut(value, m):
        k = int(math.floor(test_size * m + 0.5))
        in_class = F.col(label) == F.lit(value) if value is not None else F.col(label).isNull()
        return in_class & first_n(base.filter(in_class), "_h", key, k)

    # The classes' cuts are independent Spark jobs; run them side by side.
    classes = sorted(_label_counts(base, label).items(), key=lambda kv: str(kv[0]))
    with ThreadPoolExecutor(max_workers=max(1, len(classes))) as pool:
        cuts = list(pool.map(lambda kv: cut(*kv), classes))
    test = F.lit(False)
    for c in cuts:
        test = test | c
    base.unpersist()  # the cut is now a predicate on literal values
    return (df.withColumn("_h", _hash(key, "split", seed))
            .withColumn("split", F.when(test, "test").otherwise("train")).drop("_h"))


def balanced_rows(df: DataFrame, seed: int = 42, key: str = "user_session",
                  label: str = "label") -> DataFrame:
    """Every row of the smaller class plus as many distinct rows of the larger class."""
    base = _hashed(df, key, label, "balance", seed).persist()
    counts = _label_counts(base, label)
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    if pos == neg:
        keep = F.lit(True)
    else:
        larger, k = (1, neg) if pos > neg else (0, pos)
        in_larger = F.col(label) == F.lit(larger)
        keep = ~in_larger | (in_larger & first_n(base.filter(in_larger), "_h", key, k))
    keep = keep & F.col(label).isin(0, 1)
    base.unpersist()  # the cut is now a predicate on literal values
    return df.withColumn("_h", _hash(key, "balance", seed)).filter(keep).drop("_h")


def stratified_split(features: DataFrame, test_size: float = 0.2, seed: int = 42,
                     key: str = "user_session", label: str = "label") -> DataFrame:
    """(key, label, split) for every row of the feature table."""
    return add_split(features, test_size, seed, key, label).select(
        key, F.col(label).cast("int").alias(label), "split")


def balanced_sample(df: DataFrame, seed: int = 42, key: str = "user_session",
                    label: str = "label") -> DataFrame:
    """(key, label) of the class-balanced sample."""
    return balanced_rows(df, seed, key, label).select(key, F.col(label).cast("int").alias(label))
