"""Sessions in progress: what is known of a session at each of its events, and whether a purchase follows.

A session may hold a large share of the log, so it is never processed in one
piece.  Its rows are cut into blocks of one hour.  Running values inside a
block come from a window over that block; each block then gets the totals of the
blocks before it.  A distinct count grows where a value occurs first, so one
aggregation finds these places and they join the rows as markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carttrail.functions.columns import SESSION, has_session, is_type, non_blank, ratio
from carttrail.operators.features import FEATURES

BLOCK_SECONDS = 3600
_COUNTS = ["n", "v", "c", "np", "nc", "nb"]


def _place() -> Column:
    """One number that orders a session's rows by time, then by ``event_id``."""
    return F.expr("cast(unix_micros(event_time) as decimal(38,0)) * 10000000000000000000 + event_id")


def _markers(rows: DataFrame) -> DataFrame:
    """One row per session and distinct product, category or brand, at its first occurrence."""
    values = {"np": F.col("product_id").cast("string"), "nc": non_blank("category_code"), "nb": non_blank("brand")}
    spread = rows.select(SESSION, "place", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in values.items()])).alias("x"))
    first = (spread.where("x.value is not null").groupBy(SESSION, "x.kind", "x.value").agg(F.min("place").alias("place")))
    return first.select(SESSION, "place", *[F.when(F.col("kind") == k, 1).otherwise(0).alias(k) for k in values])


def purchase_intent(events: DataFrame) -> DataFrame:
    """One row per event that is no purchase: its session's features up to and with it, and ``label``.

    ``label`` is 1 if a purchase comes later in the session.  Events without a time, a session or a type have no row.
    """
    rows = events.where(F.col("event_time").isNotNull() & has_session() & F.col("event_type").isNotNull())
    rows = rows.withColumn("place", _place()).withColumn("bought", is_type("purchase"))
    steps = rows.select(SESSION, "place", "event_id", "bought", is_type("view").cast("int").alias("v"), is_type("cart").cast("int").alias("c"),
                        F.when(~F.col("bought") & (F.col("price") > 0), F.col("price")).alias("price"))
    steps = (steps.unionByName(_markers(rows.where("not bought")), allowMissingColumns=True)
             .withColumn("block", F.expr(f"place div 10000000000000000000 div {BLOCK_SECONDS * 1_000_000}")))
    # Running values and block totals both need every column of these rows, so one shuffle serves both.
    steps = steps.where("block is not null").repartition(SESSION, "block")
    is_row = F.col("event_id").isNotNull() & ~F.col("bought")
    sums = [F.count_if(is_row), *[F.sum(c) for c in _COUNTS[1:]], F.max("price"), F.min("price")]
    names = [*_COUNTS, "pmax", "pmin"]

    # the default frame takes in all rows at the same place, so an event counts its own markers
    here = Window.partitionBy(SESSION, "block").orderBy("place")
    running = steps.select(SESSION, "block", "place", "event_id", is_row.alias("is_row"), *[s.over(here).alias(c) for s, c in zip(sums, names)])
    blocks = steps.groupBy(SESSION, "block").agg(*[s.alias(c) for s, c in zip(sums, names)],
                                                 F.max(F.when(F.col("bought"), F.col("place"))).alias("sale"))
    before = Window.partitionBy(SESSION).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(SESSION, "block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in _COUNTS],
                           F.max("pmax").over(before).alias("pmax_before"), F.min("pmin").over(before).alias("pmin_before"),
                           F.max("sale").over(Window.partitionBy(SESSION)).alias("last_sale"))
    found = running.where("is_row").join(blocks, [SESSION, "block"])
    out = found.select(
        "event_id", SESSION, *[(F.coalesce(c, F.lit(0)) + F.col(f"{c}_before")).cast("long").alias(c) for c in _COUNTS],
        F.coalesce(F.greatest("pmax", "pmax_before"), F.lit(0.0)).alias("pmax"),
        F.coalesce(F.least("pmin", "pmin_before"), F.lit(0.0)).alias("pmin"),
        F.coalesce(F.col("last_sale") > F.col("place"), F.lit(False)).cast("int").alias("label"))
    return out.withColumn("cr", ratio("c", "n")).select("event_id", SESSION, *FEATURES, "label")


PURCHASE_INTENT_SQL = """
with r as (
  select *, coalesce(event_type = 'purchase', false) as bought from shop_events
  where event_time is not null and user_session <> '' and event_type is not null
), f as (
  select *,
    row_number() over (partition by user_session, bought, product_id order by event_time, event_id) = 1 and product_id is not null as new_p,
    row_number() over (partition by user_session, bought, category_code order by event_time, event_id) = 1 and category_code <> '' as new_c,
    row_number() over (partition by user_session, bought, brand order by event_time, event_id) = 1 and brand <> '' as new_b
  from r
), g as (
  select event_id, user_session, bought,
    count(*) filter (not bought) over w as n,
    count(*) filter (event_type = 'view') over w as v,
    count(*) filter (event_type = 'cart') over w as c,
    count(*) filter (not bought and new_p) over w as np,
    count(*) filter (not bought and new_c) over w as nc,
    count(*) filter (not bought and new_b) over w as nb,
    coalesce(max(price) filter (not bought and price > 0) over w, 0) as pmax,
    coalesce(min(price) filter (not bought and price > 0) over w, 0) as pmin,
    count(*) filter (bought) over (partition by user_session order by event_time, event_id
                                   rows between 1 following and unbounded following) > 0 as later
  from f window w as (partition by user_session order by event_time, event_id rows unbounded preceding)
)
select event_id, user_session, n, v, c, c::double / n as cr, np, nc, nb, pmax, pmin, later::int as label
from g where not bought
"""
