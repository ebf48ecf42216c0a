"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carttrail.llm.inputs import whole_text


def remainder(divisor: int) -> Column:
    """crc32 of the ``doc_id`` written as text, modulo ``divisor``: a fixed split of the documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, eligible: Column,
                    per_class: int) -> tuple[pd.DataFrame, float]:
    """Up to ``per_class`` documents of label 0 and of label 1, as ``text``, ``lang``, ``y``.

    Rows are taken in the order of a hash of ``doc_id``.  The second value is the difference between
    the log odds of label 1 in all eligible labels and in the sample; adding it to a model's output
    corrects for the balanced sample.  Labels that are null, or for a null ``doc_id``, do not count.
    """
    known = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("y"))
             .where(F.col("doc_id").isNotNull() & F.col("y").isin(0, 1) & eligible).dropDuplicates(["doc_id"]))
    totals = {row["y"]: row["count"] for row in known.groupBy("y").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("y") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select("doc_id", whole_text().alias("text"), lang.alias("lang"))
    # at most twice per_class ids, so broadcasting them is safe
    sample = (texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
              .toPandas().sort_values("doc_id", ignore_index=True).drop_duplicates("doc_id", ignore_index=True))
    ones = int(sample["y"].sum())
    if ones == 0 or ones == len(sample):
        return sample, 0.0
    return sample, math.log(totals[1] / totals[0]) - math.log(ones / (len(sample) - ones))
