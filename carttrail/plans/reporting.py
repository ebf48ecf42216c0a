"""Reports on the event log: sales, the way to each purchase, products bought together, and drift of the models' features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carttrail.operators import drift, related, sales
from carttrail.plans.sessions import load_events


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_report(load_events(spark, data_dir))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.purchase_journeys(load_events(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str, end: str = "2019-10-22") -> DataFrame:
    """``end`` is the last day of the sessions that the models were trained on."""
    return drift.feature_drift(load_events(spark, data_dir), end)


def also_bought(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return related.also_bought(load_events(spark, data_dir), k)
