"""Session-level jobs against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from carttrail.operators import evaluation as ev_sql
from carttrail.operators import events as events_sql
from carttrail.operators import features as feat_sql
from carttrail.operators import reports as reports_sql
from carttrail.plans import evaluation, sessions
from tests.oracle import assert_matches

CASES = [
    (sessions.session_feature_table, feat_sql.SESSION_FEATURE_TABLE_SQL),
    (sessions.session_features_all_events, feat_sql.SESSION_FEATURES_ALL_EVENTS_SQL),
    (sessions.session_features_legacy, feat_sql.SESSION_FEATURES_LEGACY_SQL),
    (sessions.session_labels, feat_sql.SESSION_LABELS_SQL),
    (sessions.last_event_type, feat_sql.LAST_EVENT_TYPE_SQL),
    (sessions.feature_vectors, feat_sql.FEATURE_VECTORS_SQL),
    (sessions.train_serve_skew, feat_sql.TRAIN_SERVE_SKEW_SQL),
    (sessions.clean_events, events_sql.CLEAN_EVENTS_SQL),
    (sessions.head_events, events_sql.HEAD_EVENTS_SQL),
    (sessions.event_type_mix, events_sql.EVENT_TYPE_MIX_SQL),
    (sessions.dataset_summary, reports_sql.DATASET_SUMMARY_SQL),
    (sessions.class_weight, reports_sql.CLASS_WEIGHT_SQL),
    (sessions.purchase_rate_by_cart, reports_sql.PURCHASE_RATE_BY_CART_SQL),
    (sessions.cart_label_crosstab, reports_sql.CART_LABEL_CROSSTAB_SQL),
    (evaluation.roc_auc_fixed_score, ev_sql.ROC_AUC_FIXED_SCORE_SQL),
    (evaluation.precision_recall_fixed_score, ev_sql.PRECISION_RECALL_FIXED_SCORE_SQL),
    (evaluation.anomaly_rate_fixed_score, ev_sql.ANOMALY_RATE_FIXED_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_dirty_copy(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_small(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def test_events_are_read_in_small_splits_unless_the_session_sets_them(spark, sf01, monkeypatch):
    kept = spark.conf.get(sessions.SPLIT_CONF, None)
    monkeypatch.setattr(sessions, "SPLIT_BYTES", 100_000)
    try:
        spark.conf.unset(sessions.SPLIT_CONF)
        assert sessions.load_events(spark, sf01).rdd.getNumPartitions() >= 7
        spark.conf.set(sessions.SPLIT_CONF, "128m")
        assert sessions.load_events(spark, sf01).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set(sessions.SPLIT_CONF, kept) if kept else spark.conf.unset(sessions.SPLIT_CONF)
