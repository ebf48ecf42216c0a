"""The cleaning pipeline for a training corpus: five stages from raw documents to a mixed corpus.

Every stage takes the documents that the one before it kept.  ``run`` writes each
stage's result as Parquet in the shared work folder and hands it on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.llm.decontamination import drop_contaminated
from carttrail.llm.inputs import read_corpus_table, saved
from carttrail.llm.minhash_dedup import drop_near_duplicates
from carttrail.llm.mixing import mix_languages, repeated
from carttrail.llm.pii import masked
from carttrail.llm.quality import learned_quality

LEAST_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are more likely bad than good."""
    score = learned_quality(docs, read_corpus_table(spark, data_dir, "labels"))
    return docs.where(score >= LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out or repeat documents so that languages meet their target shares; each keeps its columns and gets its rate."""
    return repeated(mix_languages(docs, read_corpus_table(spark, data_dir, "labels"), carried=docs.columns))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("mixing", mix_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
