"""Products bought together, corrected purchase scores, and churn of the present users."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carttrail import operators
from carttrail.operators.related import ALSO_BOUGHT_SQL, also_bought
from carttrail.operators.users import CHURN_FEATURES
from carttrail.plans import churn, reporting
from tests.helpers import events_df
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_also_bought_equals_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(reporting.also_bought(spark, data_dir), data_dir, ALSO_BOUGHT_SQL)


def test_also_bought_by_hand(spark):
    # made up for the test: user 1 buys everything, user 2 products 5 and 6, user 3 only product 9
    bought = [(1, p) for p in (1, 2, 3, 4, 5, 6, None)] + [(2, 5), (2, 6), (2, 6), (3, 9)]
    rows = [(i, i, "purchase", p, None, None, None, u, None) for i, (u, p) in enumerate(bought)]
    rows += [(50, 0, "view", 9, None, None, None, 1, None), (51, 0, None, 9, None, None, None, 1, None)]
    found = {}
    for r in also_bought(events_df(spark, rows), k=2).orderBy("product_id", "rank").collect():
        found.setdefault(r.product_id, []).append((r.rank, r.other_product_id, r.common_buyers, r.share))
    assert found == {
        1: [(1, 2, 1, 1.0), (2, 3, 1, 1.0)], 2: [(1, 1, 1, 1.0), (2, 3, 1, 1.0)], 3: [(1, 1, 1, 1.0), (2, 2, 1, 1.0)],
        4: [(1, 1, 1, 1.0), (2, 2, 1, 1.0)], 5: [(1, 6, 2, 1.0), (2, 1, 1, 0.5)], 6: [(1, 5, 2, 1.0), (2, 1, 1, 0.5)]}
    assert also_bought(events_df(spark, [])).isEmpty()


def test_present_users_get_the_saved_models_predictions(spark, sf001, tmp_path):
    out = str(tmp_path / "predictions")
    trained = churn.churn_prediction_table(spark, sf001, output=out)
    then = churn.current_churn_risk(spark, sf001, as_of=churn.END, output=out)
    assert sorted(then.select(*trained.columns).collect()) == sorted(trained.collect())
    now = churn.current_churn_risk(spark, sf001, output=out)
    last = spark.read.parquet(f"{sf001}/shop_events.parquet").agg(F.to_date(F.max("event_time"))).first()[0]
    assert {r.predict_dt for r in now.select("predict_dt").distinct().collect()} == {last}
    stored = churn.stored_churn_predictions(spark, out)
    assert stored.count() == then.count() + now.count() == stored.select("user_id", "predict_dt").distinct().count()


def test_the_churn_model_sees_a_crawlers_average_that_the_user_table_cannot_hold(spark, monkeypatch):
    monkeypatch.setattr(operators.churn, "GBT_CHURN_PARAMS", {"maxIter": 2, "maxDepth": 2, "seed": 42})
    # made up for the test: only the average tells the two kinds of users apart, and it is NULL for the crawlers
    rows = spark.range(40).select(
        F.col("id").alias("user_id"), (F.col("id") % 2).alias("is_churn"), F.lit("phone").alias("top1_category"),
        *[F.lit(1.0).alias(c) for c in CHURN_FEATURES if c not in ("total_events", "avg_events_per_session")],
        F.lit(3_000_000).alias("total_events"),
        F.when(F.col("id") % 2 == 0, F.lit(0)).cast("decimal(8,2)").alias("avg_events_per_session"))
    model = operators.churn.fit_churn(rows)
    assert model.baselines["avg_events_per_session"] == 1_500_000
    leading = operators.churn.top_factors(model, rows.where("is_churn = 1")).where("rank = 1").select("feature").distinct()
    assert [r.feature for r in leading.collect()] == ["avg_events_per_session"]
