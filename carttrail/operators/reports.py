"""Small reports over the session feature table: summary, class weight, leakage study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carttrail.functions.columns import ratio
from carttrail.operators.features import SESSION_FEATURE_TABLE_SQL


def dataset_summary(events: DataFrame, features: DataFrame) -> DataFrame:
    """Raw event count, feature-table sessions and the share of them with a purchase."""
    spark = features.sparkSession
    n_events = events.count()
    row = features.agg(F.count(F.lit(1)).alias("sessions"),
                       F.coalesce(F.avg("label"), F.lit(0.0)).alias("positive_rate")).first()
    return spark.createDataFrame(
        [(n_events, row["sessions"], float(row["positive_rate"]))],
        "events bigint, sessions bigint, positive_rate double")


def class_weight(features: DataFrame) -> DataFrame:
    """Positive-class weight for boosting: negatives / max(positives, 1)."""
    return features.agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ).select("positives", "negatives",
             (F.col("negatives").cast("double")
              / F.greatest(F.col("positives"), F.lit(1)).cast("double")).alias("pos_weight"))


def purchase_rate_by_cart(features: DataFrame) -> DataFrame:
    """Sessions and purchase rate with and without a cart event; both rows always present."""
    has_cart = F.col("c") > 0
    agg = features.agg(
        F.count_if(has_cart).alias("s_t"), F.count_if(~has_cart).alias("s_f"),
        F.count_if(has_cart & (F.col("label") == 1)).alias("p_t"),
        F.count_if(~has_cart & (F.col("label") == 1)).alias("p_f"))
    rows = F.explode(F.array(
        F.struct(F.lit(True).alias("has_cart"), F.col("s_t").alias("sessions"),
                 ratio("p_t", "s_t").alias("purchase_rate")),
        F.struct(F.lit(False).alias("has_cart"), F.col("s_f").alias("sessions"),
                 ratio("p_f", "s_f").alias("purchase_rate"))))
    return agg.select(rows.alias("r")).select("r.*")


def cart_label_crosstab(features: DataFrame) -> DataFrame:
    """Two-by-two session counts of has-cart against label, empty cells as 0."""
    has_cart = F.col("c") > 0
    cells = [(hc, lb) for hc in (True, False) for lb in (0, 1)]
    agg = features.agg(*[
        F.count_if((has_cart if hc else ~has_cart) & (F.col("label") == lb)).alias(f"k{i}")
        for i, (hc, lb) in enumerate(cells)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(hc).alias("has_cart"), F.lit(lb).cast("int").alias("label"),
                 F.col(f"k{i}").alias("sessions"))
        for i, (hc, lb) in enumerate(cells)]))
    return agg.select(rows.alias("r")).select("r.*")


DATASET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM shop_events) AS events,
       count(*) AS sessions,
       coalesce(avg(label), 0.0)::DOUBLE AS positive_rate
FROM ({features}) f
"""

CLASS_WEIGHT_SQL = """
SELECT count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       (count(*) FILTER (WHERE label = 0))::DOUBLE
         / greatest(count(*) FILTER (WHERE label = 1), 1) AS pos_weight
FROM ({features}) f
"""

PURCHASE_RATE_BY_CART_SQL = """
WITH f AS ({features}), k AS (SELECT true AS has_cart UNION ALL SELECT false)
SELECT k.has_cart, count(f.user_session) AS sessions,
       coalesce(avg(f.label), 0.0)::DOUBLE AS purchase_rate
FROM k LEFT JOIN f ON (f.c > 0) = k.has_cart
GROUP BY k.has_cart
"""

CART_LABEL_CROSSTAB_SQL = """
WITH f AS ({features}),
k AS (SELECT * FROM (SELECT true AS has_cart UNION ALL SELECT false)
      CROSS JOIN (SELECT 0 AS label UNION ALL SELECT 1))
SELECT k.has_cart, k.label::INTEGER AS label, count(f.user_session) AS sessions
FROM k LEFT JOIN f ON (f.c > 0) = k.has_cart AND f.label = k.label
GROUP BY k.has_cart, k.label
"""

DATASET_SUMMARY_SQL = DATASET_SUMMARY_SQL.format(features=SESSION_FEATURE_TABLE_SQL)
CLASS_WEIGHT_SQL = CLASS_WEIGHT_SQL.format(features=SESSION_FEATURE_TABLE_SQL)
PURCHASE_RATE_BY_CART_SQL = PURCHASE_RATE_BY_CART_SQL.format(features=SESSION_FEATURE_TABLE_SQL)
CART_LABEL_CROSSTAB_SQL = CART_LABEL_CROSSTAB_SQL.format(features=SESSION_FEATURE_TABLE_SQL)
