"""Sales report, purchase journeys and feature drift, on SQL and on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carttrail.operators import drift, sales
from carttrail.plans import reporting
from tests.helpers import BASE_TIME, events_df
from tests.oracle import assert_matches

CASES = [(reporting.sales_report, sales.SALES_REPORT_SQL), (reporting.purchase_journeys, sales.PURCHASE_JOURNEYS_SQL),
         (reporting.feature_drift, drift.FEATURE_DRIFT_SQL)]

# Made up for the tests: a redelivered purchase, ties in time, a repeat purchase hours later, rows without a session or a type.
ROWS = [
    (1, 0, "view", 1, "a.b", "x", 5.0, 1, "s"), (2, 9, "cart", 1, "a.b", "x", None, 1, ""),
    (4, 10, "purchase", 1, "a.b", "x", 4.0, 1, "t"), (3, 10, "purchase", 1, "a.b", "x", 4.0, 1, "t"),
    (5, 10, "view", 1, None, "x", None, 1, "t"), (6, 90_000, "purchase", 1, "a", "x", 2.5, 1, "u"),
    (7, 90_001, "view", 1, "a", "x", 2.5, 1, "u"), (8, 90_001, "purchase", 2, "", "x", None, 2, None),
    (9, None, "purchase", 2, "", "x", 1.0, 2, "u"), (10, 5, None, 1, "a", "x", 1.0, 3, "s"),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_equal_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_sales_report_by_hand(spark):
    rows = {(r.level, r.day and r.day.day, r.category): tuple(r)[3:] for r in sales.sales_report(events_df(spark, ROWS)).collect()}
    assert len(rows) == 9  # two days by two categories, both days, both categories, the total
    assert rows["total", None, None] == (3, 1, 3, Decimal("6.50"), 3, 2)
    assert rows["day", 1, None] == (2, 1, 1, Decimal("4.00"), 2, 1)
    assert rows["category", None, ""] == (1, 0, 1, Decimal("0.00"), 1, 1)


def test_no_events_give_the_total_alone(spark):
    row, = sales.sales_report(events_df(spark, [])).collect()
    assert tuple(row) == ("total", None, None, 0, 0, 0, Decimal("0.00"), 0, 0)


def test_purchase_journeys_by_hand(spark):
    at = lambda s: BASE_TIME + dt.timedelta(seconds=s)
    rows = {r.event_id: tuple(r)[3:] for r in sales.purchase_journeys(events_df(spark, ROWS)).collect()}
    assert rows == {3: (at(10), 4.0, 1, 1, at(0), 5.0, 2), 6: (at(90_000), 2.5, 1, 0, at(10), None, 2),
                    8: (at(90_001), None, 0, 0, None, None, 0)}


def test_drift_without_a_baseline(spark):
    rows = drift.feature_drift(events_df(spark, ROWS), "2019-09-30").collect()
    assert len(rows) == 20 and all(r.distance is None and r.baseline_mean is None for r in rows)
    rows = {r.feature: r for r in drift.feature_drift(events_df(spark, ROWS), "2019-10-01").collect()}
    assert len(rows) == 10 and rows["label"].distance == abs(rows["label"].mean - rows["label"].baseline_mean)


def test_journeys_deal_out_whole_events_once(spark):
    """Dropping repeated events needs no shuffle of its own, by all their columns."""
    plan = sales.purchase_journeys(events_df(spark, ROWS))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan
    assert "hashpartitioning(event_time" not in plan
