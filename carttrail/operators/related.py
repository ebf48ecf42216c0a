"""Products that are bought by the same people.

Pairs are not counted product by product.  Products with exactly the same buyers
are alike to every other product, so one of them stands for all: a visitor who
bought a large part of the shop alone adds one such group, not all pairs of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carttrail.functions.columns import is_type

BUYERS = ["buyers", "code_a", "code_b"]  # equal for products with the same set of buyers


def also_bought(events: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that share the most buyers with it, ties to the smaller ``other_product_id``.

    A user counts once for a product.  Purchases without a product or a user count nowhere, and products that share
    no buyer have no row.
    """
    bought = (events.where(is_type("purchase") & F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
              .select("product_id", "user_id").distinct())
    products = bought.groupBy("product_id").agg(
        F.count("*").alias("buyers"), F.bit_xor(F.xxhash64("user_id")).alias("code_a"),
        F.bit_xor(F.xxhash64(F.lit("b"), "user_id")).alias("code_b"))
    # one more than asked for, as a product meets itself in the list of its group
    place = F.row_number().over(Window.partitionBy(*BUYERS).orderBy("product_id"))
    groups = (products.withColumn("place", place).where(F.col("place") <= k + 1).groupBy(*BUYERS)
              .agg(F.collect_list("product_id").alias("others")).withColumn("group", F.array_min("others")))
    buyers = bought.join(groups.select(F.col("group").alias("product_id")), "product_id").withColumnRenamed("product_id", "group")
    common = (buyers.join(buyers.withColumnRenamed("group", "other_group"), "user_id")
              .groupBy("group", "other_group").agg(F.count("*").alias("common_buyers")))
    others = common.join(groups.select(F.col("group").alias("other_group"), "others"), "other_group")
    order = Window.partitionBy("group").orderBy(F.desc("common_buyers"), "other_product_id")
    lists = (others.select("group", "common_buyers", F.explode("others").alias("other_product_id"))
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
             .groupBy("group").agg(F.sort_array(F.collect_list(F.struct("place", "other_product_id", "common_buyers"))).alias("found")))
    found = products.join(groups.join(lists, "group").select(*BUYERS, "found"), BUYERS).select(
        "product_id", "buyers",
        F.posexplode(F.slice(F.filter("found", lambda o: o["other_product_id"] != F.col("product_id")), 1, k)).alias("at", "o"))
    return found.select("product_id", (F.col("at") + 1).alias("rank"), "o.other_product_id", "o.common_buyers",
                        (F.col("o.common_buyers") / F.col("buyers")).alias("share"))


ALSO_BOUGHT_SQL = """
with b as (select distinct product_id, user_id from shop_events
           where event_type = 'purchase' and product_id is not null and user_id is not null),
n as (select product_id, count(*) as buyers from b group by product_id),
p as (select x.product_id, y.product_id as other_product_id, count(*) as common_buyers
      from b x join b y on x.user_id = y.user_id and x.product_id <> y.product_id group by all)
select product_id, (row_number() over (partition by product_id order by common_buyers desc, other_product_id))::int as rank,
  other_product_id, common_buyers, common_buyers / buyers as share
from p join n using (product_id) qualify rank <= 10
"""
