"""Streams equal their batch counterparts and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import tempfile
from carttrail.streaming import ingest, metrics
from tests.oracle import assert_matches


def test_log_totals_stream_equals_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="totals-")
    first = metrics.log_totals_stream(spark, sf001, output=out)
    assert_matches(first, sf001, metrics.LOG_TOTALS_STREAM_SQL)
    again = metrics.log_totals_stream(spark, sf001, output=out)
    assert again.first() == first.first()


def test_message_ingest_restart_adds_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = ingest.ingest_event_messages(spark, sf001, output=out)
    n = first.count()
    again = ingest.ingest_event_messages(spark, sf001, output=out)
    assert again.count() == n
    assert again.select("partition", "offset").distinct().count() == n
    stats = ingest.dropped_messages(spark, out).first()
    total = spark.read.parquet(os.path.join(sf001, "event_messages.parquet")).count()
    assert stats["valid"] == n and stats["valid"] + stats["dropped"] == total
