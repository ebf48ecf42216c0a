"""Dashboard jobs over the score log ``score_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carttrail.operators import dashboard
from carttrail.runtime import use_utc
from carttrail.sources.tables import read_score_log


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_score_log(spark, data_dir)


def log_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.log_totals(load_log(spark, data_dir))


def recent_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return dashboard.recent_activity(load_log(spark, data_dir), as_of)


def score_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.score_averages(load_log(spark, data_dir))


def latest_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return dashboard.latest_scores(load_log(spark, data_dir), k)


def dashboard_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return dashboard.dashboard_snapshot(load_log(spark, data_dir), as_of)
