"""Batch ingestion and publishing jobs: raw CSV exports in, topic messages out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.operators.events import head_events
from carttrail.runtime import fresh_name, input_key, use_utc, work_dir
from carttrail.sources.export_csv import (OUTPUT_COLUMNS, check_export_lines, missing_columns,
                                          quarantined_lines, read_export_files, read_ingested,
                                          valid_lines, write_ingested)
from carttrail.sources.messages import encode_events, publish_events
from carttrail.sources.tables import read_shop_events, read_table


def ingest_export_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parse the landed lines of ``export_lines``; see :func:`ingest_lines`."""
    out = output or work_dir(spark, "export_ingest", input_key(data_dir))
    return ingest_lines(read_table(spark, data_dir, "export_lines"), out)


def ingest_csv_folder(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Parse the CSV files at ``path`` (a file, a folder or a glob); see :func:`ingest_lines`."""
    return ingest_lines(read_export_files(spark, path), output or work_dir(spark, "export_ingest", input_key(path)))


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write the typed events and the quarantined lines of some files; return the events of these files.

    Files whose header lacks a required column give no events; ``failed_files`` lists them.
    """
    spark = lines.sparkSession
    use_utc(spark)
    # Parsed once, written twice (typed events and quarantine).
    checked = check_export_lines(lines).persist()
    files = missing_columns(lines)
    write_ingested(files, valid_lines(checked), quarantined_lines(checked), output)
    checked.unpersist()
    return (read_ingested(spark, output).join(files.select("file_name"), "file_name", "left_semi")
            .select(*OUTPUT_COLUMNS))


def publish_event_messages(spark: SparkSession, data_dir: str, limit: int = 50_000,
                           output: str | None = None) -> DataFrame:
    """Encode the first ``limit`` events (smallest event_id) as messages and write them in order."""
    use_utc(spark)
    events = read_shop_events(spark, data_dir)
    messages = encode_events(head_events(events, limit))
    out = output or work_dir(spark, "published", input_key(data_dir), fresh_name("run"))
    publish_events(messages, out)
    return spark.read.parquet(out).select("event_id", F.col("value").cast("string").alias("value"))
