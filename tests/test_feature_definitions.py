"""The three feature definitions on hand-made sessions, and their laws."""

from __future__ import annotations

import pytest

from carttrail.operators.features import (FEATURES, serving_features, session_features,
                                          session_features_legacy, session_labels)
from tests.helpers import EDGE_ROWS, events_df

EXPECTED = {
    "clean": {
        "s1": (3, 2, 1, 1 / 3, 2, 1, 1, 250.0, 100.0, 1),
        "s3": (2, 2, 0, 0.0, 1, 0, 0, 0.0, 0.0, 0),
        "s4": (1, 1, 0, 0.0, 1, 1, 1, 25.0, 25.0, 1),
        "s5": (2, 0, 1, 0.5, 1, 1, 1, 60.0, 60.0, 0),
    },
    "all_events": {
        "s1": (4, 2, 1, 0.25, 3, 2, 2, 300.0, 100.0),
        "s2": (1, 0, 0, 0.0, 1, 1, 1, 40.0, 40.0),
        "s3": (2, 2, 0, 0.0, 1, 0, 0, 0.0, 0.0),
        "s4": (2, 1, 0, 0.0, 2, 1, 1, 25.0, 20.0),
        "s5": (2, 0, 1, 0.5, 1, 1, 1, 60.0, 60.0),
    },
    "legacy": {
        "s1": (4, 2, 1, 0.25, 2, 1, 1, 250.0, 100.0, 1),
        "s2": (0, 0, 0, 0.0, 0, 0, 0, 0.0, 0.0, 1),
        "s3": (2, 2, 0, 0.0, 1, 0, 0, 0.0, 0.0, 0),
        "s4": (1, 1, 0, 0.0, 1, 1, 1, 25.0, 25.0, 1),
        "s5": (2, 0, 1, 0.5, 1, 1, 1, 60.0, 60.0, 0),
    },
}


def _as_dict(df, with_label):
    cols = FEATURES + (["label"] if with_label else [])
    return {r["user_session"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("mode", ["clean", "all_events", "legacy"])
def test_edge_sessions(spark, mode):
    ev = events_df(spark, EDGE_ROWS)
    df = session_features_legacy(ev) if mode == "legacy" else session_features(ev, mode)
    got = _as_dict(df, mode != "all_events")
    assert set(got) == set(EXPECTED[mode])
    for s, exp in EXPECTED[mode].items():
        assert got[s] == pytest.approx(exp), (mode, s)


def test_adding_purchases_never_changes_clean_features(spark):
    ev = events_df(spark, EDGE_ROWS)
    extra = events_df(spark, [(100 + i, 20 + i, "purchase", 900 + i, "x", "y", 999.0, 1, s)
                              for i, s in enumerate(["s1", "s3", "s5", "s9"])])
    before = _as_dict(session_features(ev, "clean").drop("label"), False)
    after = _as_dict(session_features(ev.unionByName(extra), "clean").drop("label"), False)
    assert before == after


def test_labels_count_exact_purchases(spark):
    rows = EDGE_ROWS + [(13, 10, "Purchase", 1, "a", "b", 1.0, 1, "s3"),
                        (14, 11, None, 1, "a", "b", 1.0, 1, "s3"),
                        (15, 12, "purchase", 1, "a", "b", 1.0, 1, "s1")]
    got = {r["user_session"]: (r["label"], r["purchases"])
           for r in session_labels(events_df(spark, rows)).collect()}
    assert got == {"s1": (1, 2), "s2": (1, 1), "s4": (1, 1)}


def test_serving_features_add_last_arrival_type(spark):
    df = serving_features(events_df(spark, EDGE_ROWS))
    got = {r["user_session"]: r["last_event_type"] for r in df.collect()}
    assert got == {"s1": "purchase", "s2": "purchase", "s3": "view", "s4": "view", "s5": "signup"}


def test_hot_session_plans_without_collect_set(spark, capsys):
    ev = events_df(spark, EDGE_ROWS)
    session_features(ev, "clean").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Expand" in plan and "collect_set" not in plan


def test_label_join_equals_fused_aggregation(spark):
    from carttrail.operators.features import attach_label

    ev = events_df(spark, EDGE_ROWS)
    fused = _as_dict(session_features(ev, "clean"), True)
    unlabeled = session_features(ev, "clean").drop("label")
    joined = _as_dict(attach_label(unlabeled, session_labels(ev)), True)
    assert joined == fused


def test_purchase_split_and_sessionless_drop(spark):
    from carttrail.operators.events import drop_sessionless, split_purchases

    rows = EDGE_ROWS + [(13, 10, None, 1, "a", "b", 1.0, 1, "s3"),
                        (14, 11, "purchase", 1, "a", "b", 1.0, 1, None)]
    ev = events_df(spark, rows)
    behaviour, purchases = split_purchases(ev)
    assert sorted(r["event_id"] for r in purchases.collect()) == [3, 7, 8, 14]
    assert 13 not in {r["event_id"] for r in behaviour.collect()}
    assert behaviour.count() + purchases.count() == len(rows) - 1
    assert sorted(r["event_id"] for r in drop_sessionless(ev).collect()) == list(range(1, 12)) + [13]
