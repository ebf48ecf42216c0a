"""Whole training jobs: models of a past day score a grown log, and sessions in progress are held out whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from carttrail.plans import intent


def test_sessions_in_progress_are_held_out_whole(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    scored = intent.train_intent_model(spark, sf001, out)
    rows = intent.purchase_intent_table(spark, sf001)
    held_out = rows.join(scored.select("user_session").distinct(), "user_session", "left_semi")
    assert 0 < scored.count() == held_out.count() < rows.count()
    alike = rows.join(scored, ["event_id", "user_session", "label"]).groupBy("n", "v", "c", "np", "nc", "nb", "pmax", "pmin")
    assert alike.agg(F.countDistinct("buy_prob").alias("k")).where("k > 1").isEmpty()
    assert spark.read.parquet(f"{out}/report").count() == 1
