"""One event log out of the landed log, the CSV exports and the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ["event_time", "event_type", "product_id", "category_code", "brand", "price", "user_id", "user_session"]


def _one_form(events: DataFrame) -> DataFrame:
    product = F.col("product_id")
    if events.schema["product_id"].dataType.simpleString() == "string":
        product = F.when(product.rlike(r"\A[0-9]{1,18}\z"), product).try_cast("bigint")
    texts = {c: F.coalesce(F.col(c), F.lit("")) for c in ("category_code", "brand", "user_session")}
    return events.select(*FIELDS).withColumns(texts | {
        "event_time": F.date_trunc("second", "event_time"), "product_id": product.cast("bigint"),
        "price": F.coalesce(F.col("price").cast("double"), F.lit(0.0)), "user_id": F.col("user_id").cast("bigint")})


def merge_sources(**sources: DataFrame) -> DataFrame:
    """Each distinct event once, with a column ``<source>_rows`` that counts it in each source.

    Events are equal if all eight fields are, null fields included, once times are cut to whole seconds and missing
    texts and prices are filled.  The sum of a count is the number of the source's rows.
    """
    merged = None
    for name, events in sources.items():
        part = _one_form(events).select("*", F.lit(name).alias("source"))
        merged = part if merged is None else merged.unionByName(part)
    return merged.groupBy(*FIELDS).agg(*[F.count_if(F.col("source") == name).alias(f"{name}_rows") for name in sources])
