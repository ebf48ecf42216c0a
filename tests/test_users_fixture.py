"""User profile and churn label on hand-made events around the 2019-10-22 cutoff."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carttrail.operators import users
from carttrail.plans.users import user_feature_table
from carttrail.sources.tables import SHOP_EVENTS_SCHEMA, read_shop_events


def _events(spark):
    t = dt.datetime.fromisoformat
    rows = [
        (1, t("2019-10-05 23:00:00"), "view", 101, "phone", "acme", 100.0, 1, "a"),
        (2, t("2019-10-07 06:00:00"), "cart", 102, "desk", "bolt", 50.0, 1, "b"),
        (3, t("2019-10-07 06:05:00"), "purchase", 102, "desk", "bolt", 50.0, 1, "b"),
        (4, t("2019-10-22 22:00:00"), "view", 101, "phone", "acme", 100.0, 1, "c"),
        (5, t("2019-10-23 00:00:00"), "purchase", 101, "phone", "acme", 100.0, 1, "d"),
        (6, t("2019-10-20 05:59:59"), "purchase", 103, None, None, 30.0, 2, "e"),
        (7, t("2019-10-25 12:00:00"), "view", 101, "phone", "acme", 100.0, 3, "f"),
    ]
    return spark.createDataFrame(rows, SHOP_EVENTS_SCHEMA)


def test_profile_values(spark):
    p = {r["user_id"]: r for r in users.user_profile(_events(spark)).collect()}
    assert set(p) == {1, 2}
    u1, u2 = p[1], p[2]
    assert (u1["total_events"], u1["view_count"], u1["cart_count"], u1["purchase_count"]) == (4, 2, 1, 1)
    assert float(u1["avg_price"]) == 75.0 and float(u1["total_spend"]) == 50.0
    assert (u1["n_sessions"], u1["recency_days"], u1["active_days"]) == (3, 0, 3)
    assert float(u1["weekend_ratio"]) == pytest.approx(0.25)
    assert float(u1["night_ratio"]) == pytest.approx(0.5)
    assert u1["is_churn"] == 0
    assert (u2["total_events"], u2["purchase_count"], u2["recency_days"]) == (1, 1, 2)
    assert float(u2["weekend_ratio"]) == 1.0 and float(u2["night_ratio"]) == 1.0
    assert u2["is_churn"] == 1


def _with_crawler(spark):
    """The events above and a made-up user with a million events in one session."""
    day = dt.datetime.fromisoformat("2019-10-05 12:00:00")
    crawler = spark.range(1_000_000).select(
        F.col("id").alias("event_id"), F.lit(day).alias("event_time"), F.lit("view").alias("event_type"),
        F.lit(101).cast("long").alias("product_id"), F.lit("phone").alias("category_code"), F.lit("acme").alias("brand"),
        F.lit(100.0).alias("price"), F.lit(9).cast("long").alias("user_id"), F.lit("bot").alias("user_session"))
    return crawler.unionByName(_events(spark))


def test_a_crawler_with_a_million_events_in_one_session_keeps_its_row(spark):
    table = users.user_engagement(_with_crawler(spark))
    assert dict(table.dtypes)["avg_events_per_session"] == "decimal(8,2)"
    rows = {r["user_id"]: r for r in table.collect()}
    # the average, 1000000.00, has more digits than the column
    assert tuple(rows[9]) == (9, 1, None, 17, 1)
    assert float(rows[1]["avg_events_per_session"]) == 1.33


def test_the_stored_user_table_keeps_a_crawler(spark, tmp_path):
    _with_crawler(spark).write.parquet(str(tmp_path / "shop_events.parquet"))
    table = user_feature_table(spark, str(tmp_path), output=str(tmp_path / "out"))
    assert dict(table.dtypes)["avg_events_per_session"] == "decimal(8,2)"
    rows = {r["user_id"]: r for r in table.collect()}
    assert set(rows) == {1, 2, 9}
    assert (rows[9]["total_events"], rows[9]["n_sessions"], rows[9]["avg_events_per_session"]) == (1_000_000, 1, None)
    assert rows[9]["top1_category"] == "phone" and rows[9]["is_churn"] == 1


def test_top_category_ties_to_smallest(spark):
    top = {r["user_id"]: r["top1_category"] for r in users.user_top_category(_events(spark)).collect()}
    assert top == {1: "desk", 2: None}


def test_rfm_buckets_follow_ntile(spark):
    rows = [(i, i % 7, i % 3, float(i % 4)) for i in range(1, 23)]
    df = spark.createDataFrame(rows, "user_id long, recency_days int, purchase_count int, "
                                     "total_spend double")
    got = {r["user_id"]: r for r in users.rfm_scores(df).collect()}
    order = sorted(rows, key=lambda r: (r[2], r[0]))
    sizes = [5, 5, 4, 4, 4]
    expected, pos = {}, 0
    for bucket, size in enumerate(sizes, start=1):
        for r in order[pos:pos + size]:
            expected[r[0]] = bucket
        pos += size
    assert {u: got[u]["f_score"] for u in got} == expected


def test_segments_are_a_kmeans_fixed_point(spark, sf01):
    from carttrail.plans.sessions import load_events
    profile = users.user_profile(load_events(spark, sf01)).persist()
    seg = users.user_segments(profile)
    z = users.standardized_rfm(profile).join(seg, "user_id").collect()
    pts = {}
    for r in z:
        pts.setdefault(r["cluster"], []).append((r["z_recency_days"], r["z_purchase_count"],
                                                 r["z_total_spend"]))
    centres = {c: tuple(sum(p[i] for p in ps) / len(ps) for i in range(3)) for c, ps in pts.items()}
    for c, ps in pts.items():
        for p in ps:
            own = sum((p[i] - centres[c][i]) ** 2 for i in range(3))
            for o, centre in centres.items():
                other = sum((p[i] - centre[i]) ** 2 for i in range(3))
                assert own <= other + 1e-6 * max(1.0, other)
    assert set(pts) <= {0, 1, 2, 3}


def test_no_table_with_a_row_per_user_is_sent_to_every_task(spark, sf001, capsys):
    users.user_feature_table(read_shop_events(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [user_id" in plan
    assert "BroadcastHashJoin [user_id" not in plan
