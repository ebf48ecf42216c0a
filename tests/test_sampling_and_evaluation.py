"""Split, balanced sample and evaluation metrics: exactness, laws and independence of partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carttrail.operators import evaluation
from carttrail.operators.sampling import balanced_sample, stratified_split
from carttrail.plans import evaluation as eval_jobs
from carttrail.plans.sessions import clean_features


@pytest.fixture(scope="module")
def features(spark, sf01):
    return clean_features(spark, sf01).persist()


def test_split_counts_and_coverage(features):
    split = stratified_split(features).persist()
    assert split.count() == features.count()
    assert split.select("user_session").distinct().count() == features.count()
    per = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    total_test = 0
    for lb in (0, 1):
        m = per.get((lb, "test"), 0) + per.get((lb, "train"), 0)
        assert abs(per.get((lb, "test"), 0) - 0.2 * m) <= 1
        total_test += per.get((lb, "test"), 0)
    assert abs(total_test - 0.2 * features.count()) <= 1


def test_split_ignores_partitioning_and_order(features):
    a = {r["user_session"]: r["split"] for r in stratified_split(features).collect()}
    shuffled = features.repartition(13).orderBy(F.rand(3))
    b = {r["user_session"]: r["split"] for r in stratified_split(shuffled).collect()}
    assert a == b


def test_balanced_sample(features):
    sample = balanced_sample(features).persist()
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    pos = features.filter("label = 1").count()
    neg = features.filter("label = 0").count()
    assert counts[0] == counts[1] == min(pos, neg)
    assert sample.select("user_session").distinct().count() == sample.count()
    smaller = 1 if pos < neg else 0
    assert sample.filter(F.col("label") == smaller).count() == min(pos, neg)
    again = {r["user_session"] for r in balanced_sample(features.repartition(5)).collect()}
    assert again == {r["user_session"] for r in sample.collect()}


def test_auc_precision_recall_on_fixed_pairs(spark):
    rows = [(1, 0.9), (1, 0.5), (1, 0.4), (0, 0.6), (0, 0.5), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, score double")
    r = evaluation.roc_auc(df).first()
    assert (r["positives"], r["negatives"]) == (3, 3)
    assert r["auc"] == pytest.approx(11 / 18)
    pr = evaluation.precision_recall(df).first()
    assert pr["precision"] == pytest.approx(1 / 2)
    assert pr["recall"] == pytest.approx(2 / 3)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.2)], "label int, score double")
    assert evaluation.roc_auc(df).first()["auc"] is None


def test_binned_auc_close_to_exact(spark, sf01):
    exact = eval_jobs.roc_auc_fixed_score(spark, sf01).first()
    approx = eval_jobs.approx_roc_auc(spark, sf01).first()
    assert (approx["positives"], approx["negatives"]) == (exact["positives"], exact["negatives"])
    assert abs(approx["auc"] - exact["auc"]) <= 0.01


def test_approx_threshold_rank_error(spark, sf01, features):
    approx = eval_jobs.approx_anomaly_threshold(spark, sf01).first()
    scores = sorted(-float(r["n"]) for r in features.select("n").collect())
    n = len(scores)
    thr = approx["threshold"]
    assert thr in scores
    lo = sum(1 for s in scores if s < thr)
    hi = sum(1 for s in scores if s <= thr)
    target = 0.05 * n
    assert lo - 0.001 * n <= target <= hi + 0.001 * n
    assert approx["flagged"] == lo
    assert approx["anomaly_rate"] == pytest.approx(lo / n)


def test_exact_percentile_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in [10, 20, 30, 40, 50]], "s double")
    # position 0.05 * 4 = 0.2 -> 10 + 0.2 * (20 - 10)
    assert evaluation.exact_percentile(df, "s", 0.05) == pytest.approx(12.0)
    assert math.isclose(evaluation.exact_percentile(df, "s", 0.5), 30.0)
