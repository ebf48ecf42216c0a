"""Sales reporting: traffic and revenue by day and main category, and the way to each purchase.

The event topic can deliver an event again under a new ``event_id``.  Rows that are
equal in every other column count as one event here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carttrail.functions.columns import SESSION, is_type, non_blank

LEVELS = {0: "day_category", 1: "day", 2: "category", 3: "total"}
BLOCK_MICROS = 3_600_000_000
PAIR = ["user_id", "product_id"]


def sales_report(events: DataFrame) -> DataFrame:
    """One row per day and main category, with the subtotals of both and the total; summed-over columns are null.

    Rows of a visitor are summed up before the subtotals are made, so these repeat few rows.  No events give the
    total row alone, with zeros.
    """
    once = events.where("event_time is not null").drop("event_id").distinct()
    bought = is_type("purchase")
    price = F.coalesce(F.round("price", 2).try_cast("decimal(18,2)"), F.lit(0))
    visits = once.groupBy(
        F.to_date("event_time").alias("day"), F.substring_index(F.coalesce("category_code", F.lit("")), ".", 1).alias("category"),
        non_blank(SESSION).alias("session"), "user_id").agg(
        F.count_if(is_type("view")).alias("views"), F.count_if(is_type("cart")).alias("carts"),
        F.count_if(bought).alias("purchases"), F.sum(F.when(bought, price)).alias("revenue"))
    # a row without a day keeps the total in place when there are no events, and adds nothing to it
    nothing = events.sparkSession.range(1).select()
    cube = visits.unionByName(nothing, allowMissingColumns=True).cube("day", "category").agg(
        F.grouping_id().alias("summed"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("views", "carts", "purchases")],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.countDistinct("session").alias("sessions"), F.countDistinct(F.when(F.col("purchases") > 0, F.col("user_id"))).alias("buyers"))
    level = F.element_at(F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair]), F.col("summed").cast("int"))
    real = (F.col("day").isNotNull() | (F.col("summed") >= 2)) & (F.col("category").isNotNull() | F.col("summed").isin(1, 3))
    return cube.where(real).select(level.alias("level"), "day", "category", "views", "carts", "purchases", "revenue", "sessions", "buyers")


def purchase_journeys(events: DataFrame) -> DataFrame:
    """One row per purchase: what its user did with the product since buying it last.

    Purchases before a row number its journey.  They are counted within blocks of an hour, and each block adds the
    count of those before it, so that no task holds all rows of a busy user and product.  The events are dealt out by
    these blocks once, which serves both to drop repeated events and to count.
    """
    used = events.where("event_time is not null and product_id is not null")
    used = used.withColumn("block", F.expr(f"unix_micros(event_time) div {BLOCK_MICROS}")).repartition(*PAIR, "block")
    rows = used.groupBy(*[c for c in used.columns if c != "event_id"]).agg(F.min("event_id").alias("event_id"))
    bought = is_type("purchase")
    rows = (rows.withColumn("bought", bought.cast("int"))
            .withColumn("place", F.expr("cast(unix_micros(event_time) as decimal(38,0)) * 10000000000000000000 + event_id")))
    in_block = Window.partitionBy(*PAIR, "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*PAIR).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*PAIR, "block").agg(F.sum("bought").alias("sold")).select(
        *PAIR, "block", F.coalesce(F.sum("sold").over(earlier), F.lit(0)).alias("sold_before"))
    journey = F.col("sold_before") + F.col("sold_in_block")
    numbered = (rows.withColumn("sold_in_block", F.coalesce(F.sum("bought").over(in_block), F.lit(0)))
                .join(blocks, [*PAIR, "block"]).withColumn("journey", journey))
    before = F.when(~bought, F.col("place"))
    # a journey holds one purchase at most, so the largest value is that purchase's own
    return (numbered.groupBy(*PAIR, "journey").agg(
        *[F.max(F.when(bought, F.col(c))).alias(name) for c, name in
          (("event_id", "event_id"), ("event_time", "purchased_at"), ("price", "price"))],
        F.count_if(is_type("view")).alias("views"), F.count_if(is_type("cart")).alias("carts"),
        F.min_by("event_time", before).alias("first_seen_at"), F.min_by("price", before).alias("first_price"),
        F.countDistinct(non_blank(SESSION)).alias("sessions")).where("event_id is not null")
        .select("event_id", *PAIR, "purchased_at", "price", "views", "carts", "first_seen_at", "first_price", "sessions"))


SALES_REPORT_SQL = """
with e as (select distinct * exclude (event_id) from shop_events where event_time is not null),
r as (select *, event_time::date as day, split_part(coalesce(category_code, ''), '.', 1) as category, event_type = 'purchase' as bought from e)
select case grouping(day, category) when 0 then 'day_category' when 1 then 'day' when 2 then 'category' else 'total' end as level,
  day, category, count(*) filter (event_type = 'view') as views, count(*) filter (event_type = 'cart') as carts,
  count(*) filter (bought) as purchases, coalesce(sum(round(price, 2)::decimal(18,2)) filter (bought), 0)::decimal(18,2) as revenue,
  count(distinct nullif(user_session, '')) as sessions, count(distinct user_id) filter (bought) as buyers
from r group by cube (day, category)
"""

PURCHASE_JOURNEYS_SQL = """
with e as (
  select min(event_id) as event_id, * exclude (event_id) from shop_events
  where event_time is not null and product_id is not null group by all
), r as (
  select *, coalesce(event_type = 'purchase', false) as bought, row_number() over w as place,
    coalesce(sum(coalesce(event_type = 'purchase', false)::int) over (w rows between unbounded preceding and 1 preceding), 0) as journey
  from e window w as (partition by user_id, product_id order by event_time, event_id)
)
select max(event_id) filter (bought) as event_id, user_id, product_id, max(event_time) filter (bought) as purchased_at,
  max(price) filter (bought) as price, count(*) filter (event_type = 'view') as views, count(*) filter (event_type = 'cart') as carts,
  min(event_time) filter (not bought) as first_seen_at,
  (arg_min(struct_pack(p := price), place) filter (not bought)).p as first_price, count(distinct nullif(user_session, '')) as sessions
from r group by user_id, product_id, journey having count(*) filter (bought) > 0
"""
