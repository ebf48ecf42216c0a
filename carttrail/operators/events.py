"""Event-level operators: missing-value defaults, head of the log, event mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carttrail.functions.columns import has_session, is_type
from carttrail.functions.ranking import first_n

EVENT_COLUMNS = [
    "event_id", "event_time", "event_type", "product_id", "category_code",
    "brand", "price", "user_id", "user_session",
]


def clean_events(events: DataFrame) -> DataFrame:
    """Missing price becomes 0.0, missing category or brand becomes ''.

    Nothing else changes: no trimming, case folding or row filtering.
    """
    return events.select(
        "event_id", "event_time", "event_type", "product_id",
        F.coalesce("category_code", F.lit("")).alias("category_code"),
        F.coalesce("brand", F.lit("")).alias("brand"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        "user_id", "user_session")


def drop_sessionless(events: DataFrame) -> DataFrame:
    """Events whose session id is neither NULL nor empty."""
    return events.filter(has_session())


def split_purchases(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(behaviour rows, purchase rows): purchases feed labels only.

    A NULL event type lands on neither side.
    """
    behaviour = events.filter(F.col("event_type").isNotNull() & ~is_type("purchase"))
    purchases = events.filter(is_type("purchase"))
    return behaviour, purchases


def head_events(events: DataFrame, n: int = 2_000_000) -> DataFrame:
    """The ``n`` events with the smallest event_id (source order), before any filter.

    The cut is an exact event_id threshold found with bounded histograms, so the
    result is a filter on the scan (row groups outside it are skipped) instead
    of a sort of the whole log.
    """
    return events.filter(first_n(events, "event_id", "event_id", n))


def event_type_mix(events: DataFrame) -> DataFrame:
    """Count and share of events per exact event_type value (NULL is its own row)."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    # One row per distinct event type, so the total over all rows is cheap.
    total = F.sum("events").over(Window.partitionBy())
    return counts.select("event_type", "events",
                         (F.col("events") / total).cast("double").alias("share"))


CLEAN_EVENTS_SQL = """
SELECT event_id, event_time, event_type, product_id,
       coalesce(category_code, '') AS category_code,
       coalesce(brand, '') AS brand,
       coalesce(price, 0.0) AS price,
       user_id, user_session
FROM shop_events
"""

HEAD_EVENTS_SQL = """
SELECT * FROM shop_events ORDER BY event_id LIMIT 2000000
"""

EVENT_TYPE_MIX_SQL = """
SELECT event_type, count(*) AS events,
       count(*)::DOUBLE / (SELECT count(*) FROM shop_events) AS share
FROM shop_events GROUP BY event_type
"""
