"""Builders for small hand-made tables used by the tests."""

from __future__ import annotations

import datetime as dt

from carttrail.sources.tables import SCORE_LOG_SCHEMA, SHOP_EVENTS_SCHEMA

BASE_TIME = dt.datetime(2019, 10, 1, 0, 0, 0)


def events_df(spark, rows):
    """rows: (event_id, seconds after 2019-10-01 00:00 UTC or None, type, product, category,
    brand, price, user_id, session)."""
    data = []
    for r in rows:
        eid, t, etype, prod, cat, brand, price, uid, sess = r
        ts = None if t is None else BASE_TIME + dt.timedelta(seconds=t)
        data.append((eid, ts, etype, prod, cat, brand, price, uid, sess))
    return spark.createDataFrame(data, SHOP_EVENTS_SCHEMA)


def score_log_df(spark, rows):
    return spark.createDataFrame(rows, SCORE_LOG_SCHEMA)


# Made up for the tests.  The edge-case sessions: s1 mixes types with a purchase last; s2 is purchase-only;
# s3 has blanks and a missing price; s4 opens with a purchase; s5 has an unknown
# type; event 12 has no session and is always dropped.
EDGE_ROWS = [
    (1, 0, "view", 101, "phone", "acme", 100.0, 1, "s1"),
    (2, 1, "view", 102, "phone", "", 250.0, 1, "s1"),
    (3, 2, "purchase", 104, "shoes", "core", 40.0, 2, "s2"),
    (4, 2, "view", 105, "", "", 0.0, 3, "s3"),
    (5, 3, "cart", 101, "phone", "acme", 100.0, 1, "s1"),
    (6, 4, "view", 105, "", "", None, 3, "s3"),
    (7, 4, "purchase", 106, "lamp", "dyna", 20.0, 4, "s4"),
    (8, 6, "purchase", 103, "kettle", "bolt", 300.0, 1, "s1"),
    (9, 7, "view", 107, "lamp", "dyna", 25.0, 4, "s4"),
    (10, 8, "cart", 108, "desk", "echo", 60.0, 5, "s5"),
    (11, 8, "signup", 108, "desk", "echo", 60.0, 5, "s5"),
    (12, 9, "view", 109, "desk", "echo", 70.0, 6, ""),
]
