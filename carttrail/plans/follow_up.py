"""Jobs that hold carts and live scores against what happened, and the merged event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carttrail.operators import follow_up
from carttrail.operators.merge import merge_sources
from carttrail.plans.ingest import ingest_export_files
from carttrail.plans.sessions import load_events, write_table
from carttrail.runtime import fresh_name, input_key, work_dir
from carttrail.sources.tables import read_score_log
from carttrail.streaming.ingest import ingest_event_messages


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_up.open_carts(load_events(spark, data_dir), read_score_log(spark, data_dir))


def score_log_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_up.score_log_evaluation(read_score_log(spark, data_dir), load_events(spark, data_dir))


def merge_event_sources(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write one log that holds each event of the landed log, the CSV exports and the event topic once."""
    out = output or work_dir(spark, "merged_events", input_key(data_dir), fresh_name("run"))
    return write_table(merge_sources(log=load_events(spark, data_dir), export=ingest_export_files(spark, data_dir),
                                     topic=ingest_event_messages(spark, data_dir)), out)
