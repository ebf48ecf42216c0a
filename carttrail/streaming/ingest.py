"""Decode the event topic into an events table as a restartable stream.

Invalid payloads (bad UTF-8, not a JSON object, no session) are dropped, as the
live consumer drops them, and counted per batch.  The checkpoint records which
messages are done; each batch is written idempotently, so a restart neither
loses nor repeats messages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.runtime import input_key, unless_missing, use_utc, work_dir
from carttrail.sources.messages import DECODED_COLUMNS, decode_messages
from carttrail.sources.tables import read_table_stream
from carttrail.streaming.sinks import run_to_end, write_batch


def start_ingest(messages: DataFrame, output: str, trigger: dict | None = None):
    """Start the decode stream from a message stream; returns the StreamingQuery.

    Writes ``output/events`` (decoded rows by batch) and ``output/stats``
    (valid and dropped counts by batch).
    """
    decoded = decode_messages(messages, keep_invalid=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter("valid").select(*DECODED_COLUMNS, "timestamp"),
                    f"{output}/events", batch_id)
        stats = batch.agg(F.count_if("valid").alias("valid"),
                          F.count_if(~F.col("valid")).alias("dropped"))
        write_batch(stats, f"{output}/stats", batch_id)
        batch.unpersist()

    return (decoded.writeStream.foreachBatch(sink)
            .option("checkpointLocation", f"{output}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def dropped_messages(spark: SparkSession, output: str) -> DataFrame:
    """Valid and dropped message counts over all batches."""
    return spark.read.parquet(f"{output}/stats").agg(
        F.sum("valid").alias("valid"), F.sum("dropped").alias("dropped"))


def ingest_event_messages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the decode stream over ``event_messages`` to the end; return the decoded events."""
    use_utc(spark)
    out = output or work_dir(spark, "message_ingest", input_key(data_dir))
    messages = read_table_stream(spark, data_dir, "event_messages")
    run_to_end(start_ingest(messages, out))
    try:
        return spark.read.parquet(f"{out}/events").select(*DECODED_COLUMNS)
    except AnalysisException as error:  # an empty topic wrote no batch yet
        unless_missing(error)
        empty = decode_messages(messages).schema
        return spark.createDataFrame([], empty).select(*DECODED_COLUMNS)
