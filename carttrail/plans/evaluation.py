"""Evaluation jobs on fixed scores derived from the session feature table.

A fixed score (the cart ratio ``cr`` as a purchase score, ``-n`` as an anomaly
score) exercises the evaluators on real feature data without a model, so the
results are reproducible and checkable against plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.operators import evaluation
from carttrail.plans.sessions import clean_features


def _cart_ratio_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_features(spark, data_dir).select(F.col("cr").alias("score"), "label")


def _size_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_features(spark, data_dir).select((-F.col("n").cast("double")).alias("score"))


def roc_auc_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_cart_ratio_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(_cart_ratio_scores(spark, data_dir))


def precision_recall_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.precision_recall(_cart_ratio_scores(spark, data_dir))


def anomaly_rate_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _size_scores(spark, data_dir).persist()
    return evaluation.anomaly_rate(scores, "score", 0.05)


def approx_anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.approx_anomaly_rate(_size_scores(spark, data_dir), "score", 0.05)
