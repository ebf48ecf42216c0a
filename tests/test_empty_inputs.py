"""Every non-model job runs on empty tables and returns an empty (or all-zero) result."""

from __future__ import annotations

import pytest

from carttrail.plans import dashboard, evaluation, sessions
from carttrail.sources.tables import SCHEMAS
from carttrail.streaming import metrics


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("empty-tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(d / f"{name}.parquet"))
    return str(d)


def test_empty_tables_give_zero_metrics(spark, empty_dir):
    assert tuple(dashboard.score_averages(spark, empty_dir).first()) == (0.0, 0.0, 0.0)
    assert tuple(metrics.log_totals_stream(spark, empty_dir).first()) == (0, 0, 0)
    summary = sessions.dataset_summary(spark, empty_dir).first()
    assert (summary["events"], summary["sessions"], summary["positive_rate"]) == (0, 0, 0.0)
    auc = evaluation.roc_auc_fixed_score(spark, empty_dir).first()
    assert (auc["positives"], auc["negatives"], auc["auc"]) == (0, 0, None)
