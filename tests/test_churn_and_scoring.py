"""Jobs that need trained models: laws of the churn table and of the live and batch scorers."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from carttrail.operators.churn import ALL_FEATURES
from carttrail.plans import churn


def test_churn_prediction_table_laws(spark, sf001):
    table = churn.churn_prediction_table(spark, sf001).persist()
    users = spark.read.parquet(f"{sf001}/shop_events.parquet").filter(
        F.col("event_time") < F.lit("2019-10-23 00:00:00").cast("timestamp")).select("user_id").distinct()
    assert table.count() == users.count()
    assert table.filter("churn_probability < 0 OR churn_probability > 1").count() == 0
    bad_label = table.filter("(churn_probability >= 0.5) <> (prediction_label = 'Yes')").count()
    assert bad_label == 0
    for r in table.collect():
        factors = [r["top_factor1"], r["top_factor2"], r["top_factor3"]]
        assert len(set(factors)) == 3 and set(factors) <= set(ALL_FEATURES)
        assert str(r["predict_dt"]) == "2019-10-22"
    top = churn.churn_top_factors(spark, sf001)
    ranks = top.groupBy("user_id").agg(F.collect_list("rank").alias("r")).collect()
    assert all(sorted(x["r"]) == [1, 2, 3] for x in ranks)


def test_churn_table_trains_and_factors_reuse_the_model(spark, sf001, monkeypatch):
    trained = []
    monkeypatch.setattr(churn.churn, "GBT_CHURN_PARAMS", {"maxIter": 2, "maxDepth": 2, "seed": 42})
    fit = churn.churn.fit_churn
    monkeypatch.setattr(churn.churn, "fit_churn", lambda rows: trained.append(1) or fit(rows))
    for _ in range(2):
        churn.churn_prediction_table(spark, sf001, end="2019-10-20")
    churn.churn_top_factors(spark, sf001, end="2019-10-20")
    assert len(trained) == 2
