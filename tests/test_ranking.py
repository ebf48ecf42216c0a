"""Distributed order statistics against plain Python on random data with ties."""

from __future__ import annotations

import random

import pytest

from carttrail.functions.ranking import first_n, global_rank, nth_smallest, running_sum_before


@pytest.fixture(scope="module")
def data(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]) * 1.0 + rng.choice([0.0, 0.5]),
             rng.randint(0, 10)) for i in range(3000)]
    return rows, spark.createDataFrame(rows, "id long, x double, w long").repartition(7)


def test_nth_smallest_matches_sort(data):
    rows, df = data
    xs = sorted(r[1] for r in rows)
    for k in [0, 1, 150, 1499, 2998, 2999]:
        assert nth_smallest(df, "x", k) == xs[k]
    assert nth_smallest(df, "x", 3000) is None


def test_nth_smallest_on_longs(data):
    rows, df = data
    ids = sorted(r[0] for r in rows)
    assert nth_smallest(df, "id", 1234) == ids[1234]


@pytest.mark.parametrize("n", [0, 1, 777, 2999, 3000, 5000])
def test_first_n_is_exact(data, n):
    rows, df = data
    expected = set(r[0] for r in sorted(rows, key=lambda r: (r[1], r[0]))[:n])
    got = set(r[0] for r in df.filter(first_n(df, "x", "id", n)).select("id").collect())
    assert got == expected


def test_global_rank_matches_sort(data):
    rows, df = data
    ranked = global_rank(df, ["x", "id"], "r")
    got = {r["id"]: r["r"] for r in ranked.collect()}
    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_running_sum_before_matches_prefix_sums(data):
    rows, df = data
    out = running_sum_before(df, ["x", "id"], "w", "before")
    got = {r["id"]: r["before"] for r in out.collect()}
    acc, expected = 0, {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        expected[r[0]] = acc
        acc += r[2]
    assert got == expected


def test_nth_smallest_on_constant_and_skewed_columns(spark):
    const = spark.createDataFrame([(5.0,)] * 50, "x double")
    assert nth_smallest(const, "x", 0) == 5.0 and nth_smallest(const, "x", 49) == 5.0
    skewed_rows = [(0,)] * 900 + [(i,) for i in range(1, 101)]
    skewed = spark.createDataFrame(skewed_rows, "x long")
    xs = sorted(r[0] for r in skewed_rows)
    for k in [0, 899, 900, 950, 999]:
        assert nth_smallest(skewed, "x", k) == xs[k]
