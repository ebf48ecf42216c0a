"""Churn jobs: train the churn model on the user feature table, predict and explain."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.operators import churn, users
from carttrail.operators.evaluation import roc_auc_value
from carttrail.operators.sampling import add_split
from carttrail.plans.sessions import load_events
from carttrail.runtime import checkpoint_dir, fresh_name, input_key, run_name, unless_missing, work_dir

END = users.DEFAULT_END
PREDICTIONS = ("user_id long, total_events int, recency_days int, churn_probability decimal(6,5), prediction_label string, "
               "predict_dt date, top_factor1 string, top_factor2 string, top_factor3 string, run string")


def _user_table(spark: SparkSession, data_dir: str, end: str) -> DataFrame:
    checkpoint_dir(spark)
    table = users.user_feature_table(load_events(spark, data_dir), end)
    return table.checkpoint(eager=True)


def _fingerprint(table: DataFrame) -> str:
    row = table.agg(F.count(F.lit(1)).alias("n"),
                    F.sum((F.xxhash64(*[F.col(c) for c in table.columns if c != "cluster"])
                           % 1_000_000_007).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{row['h'] or 0}"


def _model_folder(spark: SparkSession, data_dir: str, end: str, table: DataFrame) -> str:
    return work_dir(spark, "churn_model", f"{input_key(data_dir)}-{end}-{_fingerprint(table)}")


def train_churn_model(spark: SparkSession, data_dir: str, table: DataFrame, end: str = END) -> churn.ChurnModel:
    """Fit the churn model on the user table, save it with its AUC on held-out users, and return it.

    Each model gets a new folder that is recorded as complete afterwards, so an interrupted save is never loaded.
    """
    if table.isEmpty():
        raise ValueError(f"no user has an event before {end} + 1 day: nothing to train on")
    root, name = _model_folder(spark, data_dir, end, table), run_name()
    split = add_split(table, 0.2, 42, key="user_id", label="is_churn")
    model = churn.fit_churn(split.filter("split = 'train'"))
    test = churn.churn_probability(model, split.filter("split = 'test'"), "p")
    _, _, auc = roc_auc_value(test, "p", "is_churn")
    model.pipeline.write().save(f"{root}/{name}/pipeline")
    meta = {"baselines": model.baselines, "test_auc": auc, "end": end}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
        .write.text(f"{root}/{name}/meta")
    spark.createDataFrame([(name,)], "value string").coalesce(1) \
        .write.mode("append").text(f"{root}/complete")
    return model


def saved_churn_model(spark: SparkSession, data_dir: str, table: DataFrame, end: str = END) -> churn.ChurnModel | None:
    """The newest model that was trained on this user table, if there is one."""
    root = _model_folder(spark, data_dir, end, table)
    try:
        newest = max((r[0] for r in spark.read.text(f"{root}/complete").collect()), default=None)
    except AnalysisException as error:  # not trained yet for this data
        unless_missing(error)
        newest = None
    if newest is None:
        return None
    meta = json.loads(spark.read.text(f"{root}/{newest}/meta").first()[0])
    return churn.ChurnModel(PipelineModel.load(f"{root}/{newest}/pipeline"), meta["baselines"])


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Append one run's predictions to the table at ``path`` and return them as stored."""
    run = run_name()
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(path)
    return rows.sparkSession.read.schema(PREDICTIONS).parquet(path).where(F.col("run") == run).select(*rows.columns)


def stored_churn_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The prediction table at ``path``; of several runs for one date only the newest counts."""
    table = spark.read.schema(PREDICTIONS).parquet(path)
    newest = table.groupBy("predict_dt").agg(F.max("run").alias("run"))
    return table.join(newest, ["predict_dt", "run"]).select(*[c for c in table.columns if c != "run"])


def churn_prediction_table(spark: SparkSession, data_dir: str, end: str = END,
                           output: str | None = None) -> DataFrame:
    """Train the churn model, then give each user a probability, Yes/No label, prediction date and three leading factors."""
    table = _user_table(spark, data_dir, end)
    model = train_churn_model(spark, data_dir, table, end)
    return _stored(churn.prediction_rows(model, table, end), output or work_dir(spark, "churn_predictions", input_key(data_dir)))


def current_churn_risk(spark: SparkSession, data_dir: str, end: str = END, as_of: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Predict churn of the users seen lately, with the saved model of ``end``; trains one only where there is none.

    Users are described by as many days up to ``as_of`` (default: the last day of the log) as the model's users were
    up to ``end``, so that counts compare.
    """
    events = load_events(spark, data_dir)
    table = _user_table(spark, data_dir, end)
    model = saved_churn_model(spark, data_dir, table, end) or train_churn_model(spark, data_dir, table, end)
    log = events.agg(F.to_date(F.min("event_time")).alias("first"), F.to_date(F.max("event_time")).alias("last")).first()
    last = dt.date.fromisoformat(as_of) if as_of else log["last"]
    before = last - (dt.date.fromisoformat(end) - log["first"]) - dt.timedelta(days=1)
    recent = events.where(F.col("event_time") >= F.to_timestamp(F.lit(f"{users.next_day(before.isoformat())} 00:00:00")))
    present = users.user_profile(recent, last.isoformat(), with_churn=False).join(
        users.user_top_category(recent, last.isoformat()), "user_id", "left").checkpoint()
    rows = churn.prediction_rows(model, present, last.isoformat()).join(
        present.select("user_id", "total_events", "recency_days"), "user_id")
    columns = ["user_id", "total_events", "recency_days", *[c for c in rows.columns if c not in present.columns]]
    return _stored(rows.select(*columns), output or work_dir(spark, "churn_predictions", input_key(data_dir)))


def churn_top_factors(spark: SparkSession, data_dir: str, end: str = END) -> DataFrame:
    """(user_id, rank, feature, contribution): the three features that raise each churn probability most.

    Explains the saved model of these users, and trains one only where there is none.
    """
    table = _user_table(spark, data_dir, end)
    model = saved_churn_model(spark, data_dir, table, end) or train_churn_model(spark, data_dir, table, end)
    return churn.top_factors(model, table.select("user_id", *churn.ALL_FEATURES))
