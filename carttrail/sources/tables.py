"""Typed readers for the stored tables.

Every reader binds columns by name and casts them to the canonical types, so a
file with reordered or extra columns reads the same, and a missing column fails
at once instead of shifting values into the wrong field.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_FIELDS = [
    "event_time", "event_type", "product_id", "category_code",
    "brand", "price", "user_id", "user_session",
]

SHOP_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("buy_prob_xgb", T.DecimalType(6, 5)),
    T.StructField("buy_prob_mlp", T.DecimalType(6, 5)),
    T.StructField("anomaly_score", T.DecimalType(6, 5)),
    T.StructField("created_at", T.TimestampType()),
])

EVENT_MESSAGES_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STREAM_METRICS_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("metric_key", T.StringType()),
    T.StructField("metric_value", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

SCHEMAS = {
    "shop_events": SHOP_EVENTS_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "event_messages": EVENT_MESSAGES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "stream_metrics": STREAM_METRICS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them; fail on a missing column."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its canonical schema (columns bound by name)."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def stream_source_path(path: str) -> str:
    """Path for a file stream source.

    A file stream needs a directory or a glob.  A single stored file is turned
    into a one-file glob by bracketing its last character.
    """
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream with its canonical schema.

    In production the same jobs take a Kafka or directory stream; the file
    source lets a stored table drive them to completion with ``availableNow``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(table_path(data_dir, name)))
