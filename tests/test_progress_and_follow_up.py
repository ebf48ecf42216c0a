"""Sessions in progress, open carts, judged scores and merged sources, on SQL and on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carttrail.operators import follow_up, merge, progress
from carttrail.plans import follow_up as jobs
from carttrail.plans import intent
from tests.helpers import BASE_TIME, events_df, score_log_df
from tests.oracle import assert_matches

# Made up for the tests: ties in time, a repeated event, a late purchase, and events hours apart.
SESSION_ROWS = [
    (4, 10, "view", 1, "lamp", "acme", 5.0, 1, "s"), (3, 10, "cart", 1, "lamp", "", 5.0, 1, "s"),
    (5, 10, "purchase", 1, "lamp", "acme", 1.0, 1, "s"), (6, 7200, "view", 2, None, "bolt", 0.0, 1, "s"),
    (7, 7200, "view", 2, None, "bolt", 9.0, 1, "s"), (8, 9000, "purchase", 2, None, "bolt", 9.0, 1, "s"),
    (2, 9001, "View", None, "", None, None, 1, "s"), (9, None, "view", 3, "x", "x", 3.0, 1, "s"),
    (10, 5, None, 3, "x", "x", 3.0, 1, "s"), (11, 5, "view", 3, "x", "x", 3.0, 1, ""),
    (12, 5, "purchase", 3, "x", "x", 3.0, 1, "only"),
]


def test_session_in_progress_by_hand(spark):
    rows = {r.event_id: tuple(r)[2:] for r in progress.purchase_intent(events_df(spark, SESSION_ROWS)).collect()}
    assert rows == {
        3: (1, 0, 1, 1.0, 1, 1, 0, 5.0, 5.0, 1), 4: (2, 1, 1, 0.5, 1, 1, 1, 5.0, 5.0, 1),
        6: (3, 2, 1, 1 / 3, 2, 1, 2, 5.0, 5.0, 1), 7: (4, 3, 1, 0.25, 2, 1, 2, 9.0, 5.0, 1),
        2: (5, 3, 1, 0.2, 2, 1, 2, 9.0, 5.0, 0)}


def test_running_values_and_block_totals_share_one_shuffle(spark, capsys):
    table = progress.purchase_intent(events_df(spark, SESSION_ROWS))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reused shuffles before it runs
    try:
        table.explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    plan = capsys.readouterr().out
    assert any("ReusedExchange" in line and "REPARTITION_BY_COL" in line for line in plan.splitlines())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_equal_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(intent.purchase_intent_table(spark, data_dir), data_dir, progress.PURCHASE_INTENT_SQL)
    assert_matches(jobs.open_carts(spark, data_dir), data_dir, follow_up.OPEN_CARTS_SQL)
    assert_matches(jobs.score_log_evaluation(spark, data_dir), data_dir, follow_up.SCORE_LOG_EVALUATION_SQL)


def log_row(i, session, xgb, mlp):
    return (i, session, "view", xgb and Decimal(xgb), mlp and Decimal(mlp), Decimal("-0.5"), BASE_TIME)


def test_open_carts_by_hand(spark):
    events = events_df(spark, [
        (1, 1, "cart", 7, "a", "a", 2.0, 1, "s1"), (2, 5, "purchase", 7, "a", "a", 2.0, 1, "s2"),  # closed elsewhere
        (3, 1, "purchase", 8, "a", "a", 2.0, 1, "s1"), (4, 1, "cart", 8, "a", "a", None, 1, "s1"),  # carted again
        (5, 9, "cart", 9, "a", "a", 2.0, 1, None), (6, 9, "Purchase", 9, "a", "a", 2.0, 1, "s1"),
        (7, 1, "cart", 9, "a", "a", 2.0, 2, ""), (8, None, "remove_from_cart", 9, "a", "a", 2.0, 2, "s1")])
    log = score_log_df(spark, [log_row(1, "s1", "0.9", None), log_row(2, "s1", None, None), log_row(3, "s1", "0.2", None), log_row(4, "", "0.7", None)])
    assert {(r.user_id, r.product_id, r.price, r.user_session, r.buy_prob_xgb) for r in follow_up.open_carts(events, log).collect()} == {
        (1, 8, None, "s1", Decimal("0.20000")), (1, 9, 2.0, None, None), (2, 9, 2.0, "", None)}


def test_scores_judged_by_hand(spark):
    events = events_df(spark, [(1, 1, "purchase", 1, "", "", 1.0, 1, "a"), (2, 1, "view", 1, "", "", 1.0, 1, "b"),
                               (3, 1, None, 1, "", "", 1.0, 1, "c"), (4, 1, "purchase", 1, "", "", 1.0, 1, "")])
    log = score_log_df(spark, [log_row(1, "a", "0.1", "0.9"), log_row(2, "a", "0.5", None), log_row(3, "b", "0.5", "0.6"),
                               log_row(4, "c", "0.4", "0.1"), log_row(5, "gone", "0.4", "0.1"), log_row(6, "", "0.4", "0.1")])
    rows = {r.model: tuple(r)[1:] for r in follow_up.score_log_evaluation(log, events).collect()}
    assert rows == {"xgb": (3, 1, 1, 0.75, 0.5, 1.0), "mlp": (2, 0, 1, None, 0.0, 0.0)}
    rows = follow_up.score_log_evaluation(log.limit(0), events).collect()
    assert {tuple(r) for r in rows} == {(m, 0, 0, 0, None, 0.0, 0.0) for m in ("xgb", "mlp")}


def test_merged_sources_hold_each_event_once(spark):
    log = events_df(spark, [(1, 1, "view", 7, None, "a", None, 1, "s"), (2, 1, "view", 7, "", "a", 0.0, 1, "s"),
                            (3, None, None, None, "c", "a", 2.0, 1, None)])
    topic = (log.where("event_id = 1").withColumn("product_id", F.lit("7"))
             .unionByName(log.where("event_id = 1").withColumn("product_id", F.lit("7x")))
             .withColumn("event_time", F.col("event_time") + F.expr("INTERVAL 900 MILLISECONDS")))
    merged = merge.merge_sources(log=log, export=log.limit(0), topic=topic)
    assert sorted((r.product_id or 0, r.log_rows, r.export_rows, r.topic_rows) for r in merged.collect()) == [
        (0, 0, 0, 1), (0, 1, 0, 0), (7, 2, 0, 1)]


def test_merge_counts_every_row_of_every_source(spark, odd):
    merged = jobs.merge_event_sources(spark, odd)
    sums = merged.agg(F.sum("log_rows"), F.sum("export_rows"), F.sum("topic_rows"), F.count("*")).first()
    assert sums[0] == spark.read.parquet(f"{odd}/shop_events.parquet").count() and min(sums) > 0
    assert merged.select(*merge.FIELDS).distinct().count() == sums[3]
