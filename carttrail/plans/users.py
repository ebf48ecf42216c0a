"""User-level jobs over the event log: profiles, RFM, segments, churn labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carttrail.operators import users
from carttrail.plans.sessions import load_events
from carttrail.runtime import input_key, run_name, work_dir
from carttrail.streaming.sinks import latest_per_key

END = users.DEFAULT_END


def user_funnel(spark: SparkSession, data_dir: str, end: str = END) -> DataFrame:
    return users.user_funnel(load_events(spark, data_dir), end)


def user_diversity(spark: SparkSession, data_dir: str, end: str = END) -> DataFrame:
    return users.user_diversity(load_events(spark, data_dir), end)


def user_spend(spark: SparkSession, data_dir: str, end: str = END) -> DataFrame:
    return users.user_spend(load_events(spark, data_dir), end)


def user_engagement(spark: SparkSession, data_dir: str, end: str = END) -> DataFrame:
    return users.user_engagement(load_events(spark, data_dir), end)


def user_time_profile(spark: SparkSession, data_dir: str, end: str = END) -> DataFrame:
    return users.user_time_profile(load_events(spark, data_dir), end)


def user_top_category(spark: SparkSession, data_dir: str, end: str = END) -> DataFrame:
    return users.user_top_category(load_events(spark, data_dir), end)


def churn_labels(spark: SparkSession, data_dir: str, end: str = END) -> DataFrame:
    return users.churn_labels(load_events(spark, data_dir), end)


def rfm_scores(spark: SparkSession, data_dir: str, end: str = END) -> DataFrame:
    return users.rfm_scores(users.user_profile(load_events(spark, data_dir), end, with_churn=False))


def user_segments(spark: SparkSession, data_dir: str, end: str = END) -> DataFrame:
    return users.user_segments(users.user_profile(load_events(spark, data_dir), end, with_churn=False))


def user_feature_table(spark: SparkSession, data_dir: str, end: str = END,
                       output: str | None = None) -> DataFrame:
    """Build the user feature table for ``end``, store it and return its rows.

    Each run is stored beside the earlier ones; :func:`stored_user_features` reads one row per user.
    """
    out = output or work_dir(spark, "user_features", input_key(data_dir))
    table = users.user_feature_table(load_events(spark, data_dir), end)
    run = run_name()
    table.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(out)
    # with a schema, a run without users can be read too
    columns = T.StructType([*table.schema.fields, T.StructField("run", T.StringType())])
    return spark.read.schema(columns).parquet(out).where(F.col("run") == run).select(*table.columns)


def stored_user_features(spark: SparkSession, output: str) -> DataFrame:
    """The stored feature table: for every user the row of the newest run that had the user."""
    return latest_per_key(spark.read.parquet(output), ["user_id"], "run").drop("run")
