"""User-level profile: funnel, diversity, spend, engagement, time profile,
top category, RFM scores, segments and churn labels.

The observation window holds the rows with a non-NULL event_time before
``end + 1 day`` (UTC); everything after it is the churn label window.  All
per-user columns except the top category come out of one aggregation over the
event log grouped by user; conditions select the window rows inside the
aggregates, so the churn label needs no second scan or join.  Distinct counts
deduplicate on (user, value) first, which spreads a hot user (a crawler) over
many tasks.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carttrail.functions.columns import has_session, is_type, non_blank
from carttrail.functions.ranking import global_rank

DEFAULT_END = "2019-10-22"

CHURN_FEATURES = [
    "total_events", "view_count", "cart_count", "purchase_count",
    "view_to_cart_rate", "view_to_purchase_rate", "cart_to_purchase_rate",
    "unique_products", "unique_categories", "unique_brands",
    "avg_price", "total_spend", "n_sessions", "avg_events_per_session",
    "recency_days", "active_days", "weekend_ratio", "night_ratio",
]


def next_day(end: str) -> str:
    return (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()


def _cutoff(end: str) -> Column:
    return F.to_timestamp(F.lit(next_day(end) + " 00:00:00"))


def in_window(end: str) -> Column:
    """Rows of the observation window (session time zone must be UTC)."""
    return F.coalesce(F.col("event_time").isNotNull() & (F.col("event_time") < _cutoff(end)),
                      F.lit(False))


def _exact_ratio(num: Column, den: Column, places: int, precision: int) -> Column:
    """num / den rounded half up as decimal(precision, places); 0 when den is 0, NULL when the type can't hold it."""
    q = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.coalesce(F.round(q, places), F.lit(0)).try_cast(f"decimal({precision},{places})")


def _rate(num: str, den: str) -> Column:
    r = F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
    return F.coalesce(F.round(r, 5), F.lit(0.0))


def window_rows(events: DataFrame, end: str = DEFAULT_END) -> DataFrame:
    """Only the observation-window rows, as a plain comparison Parquet can push down."""
    return events.filter(F.col("event_time") < _cutoff(end))


def user_profile(events: DataFrame, end: str = DEFAULT_END, with_churn: bool = True) -> DataFrame:
    """One row per user with a window row: every aggregate profile column and is_churn.

    Without the churn label only window rows are needed, so they are filtered
    at the scan and row groups after the cutoff are skipped.
    """
    if not with_churn:
        events = window_rows(events, end)
    w = in_window(end)
    price = F.col("price")
    day = F.to_date("event_time")
    hour = F.hour("event_time")
    weekend = F.dayofweek("event_time").isin(1, 7)
    night = (hour >= 22) | (hour < 6)
    later_purchase = is_type("purchase") & F.coalesce(F.col("event_time") >= _cutoff(end), F.lit(False))
    agg = events.groupBy("user_id").agg(
        F.count_if(w).alias("_rows"),
        F.count_if(w & is_type("view")).alias("_views"),
        F.count_if(w & is_type("cart")).alias("_carts"),
        F.count_if(w & is_type("purchase")).alias("_purchases"),
        F.countDistinct(F.when(w, F.col("product_id"))).alias("_products"),
        F.countDistinct(F.when(w, non_blank("category_code"))).alias("_categories"),
        F.countDistinct(F.when(w, non_blank("brand"))).alias("_brands"),
        F.sum(F.when(w & (price > 0), price.cast("decimal(12,2)"))).alias("_price_sum"),
        F.count_if(w & (price > 0)).cast("decimal(20,0)").alias("_priced"),
        F.sum(F.when(w & is_type("purchase"),
                     F.coalesce(price, F.lit(0.0)).cast("decimal(12,2)"))).alias("_spend"),
        F.countDistinct(F.when(w & has_session(), F.col("user_session"))).alias("_sessions"),
        F.max(F.when(w, day)).alias("_last_day"),
        F.countDistinct(F.when(w, day)).alias("_days"),
        F.count_if(w & weekend).alias("_weekend"),
        F.count_if(w & night).alias("_night"),
        F.count_if(later_purchase).alias("_later_purchases"),
    ).filter(F.col("_rows") > 0)
    return agg.select(
        "user_id",
        F.col("_rows").cast("int").alias("total_events"),
        F.col("_views").cast("int").alias("view_count"),
        F.col("_carts").cast("int").alias("cart_count"),
        F.col("_purchases").cast("int").alias("purchase_count"),
        _rate("_carts", "_views").alias("view_to_cart_rate"),
        _rate("_purchases", "_views").alias("view_to_purchase_rate"),
        _rate("_purchases", "_carts").alias("cart_to_purchase_rate"),
        F.col("_products").cast("int").alias("unique_products"),
        F.col("_categories").cast("int").alias("unique_categories"),
        F.col("_brands").cast("int").alias("unique_brands"),
        F.coalesce(F.round(F.try_divide("_price_sum", "_priced"), 2), F.lit(0)).cast("decimal(10,2)").alias("avg_price"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(12,2)").alias("total_spend"),
        F.col("_sessions").cast("int").alias("n_sessions"),
        _exact_ratio(F.col("_rows"), F.col("_sessions"), 2, 8).alias("avg_events_per_session"),
        F.datediff(F.to_date(F.lit(end)), F.col("_last_day")).cast("int").alias("recency_days"),
        F.col("_days").cast("int").alias("active_days"),
        _exact_ratio(F.col("_weekend"), F.col("_rows"), 5, 6).alias("weekend_ratio"),
        _exact_ratio(F.col("_night"), F.col("_rows"), 5, 6).alias("night_ratio"),
        F.when(F.col("_later_purchases") > 0, F.lit(0)).otherwise(F.lit(1))
        .cast("tinyint").alias("is_churn"),
    )


def user_funnel(events: DataFrame, end: str = DEFAULT_END) -> DataFrame:
    return user_profile(events, end, with_churn=False).select(
        "user_id", "total_events", "view_count", "cart_count", "purchase_count",
        "view_to_cart_rate", "view_to_purchase_rate", "cart_to_purchase_rate")


def user_diversity(events: DataFrame, end: str = DEFAULT_END) -> DataFrame:
    return user_profile(events, end, with_churn=False).select(
        "user_id", "unique_products", "unique_categories", "unique_brands")


def user_spend(events: DataFrame, end: str = DEFAULT_END) -> DataFrame:
    return user_profile(events, end, with_churn=False).select("user_id", "avg_price", "total_spend")


def user_engagement(events: DataFrame, end: str = DEFAULT_END) -> DataFrame:
    return user_profile(events, end, with_churn=False).select(
        "user_id", "n_sessions", "avg_events_per_session", "recency_days", "active_days")


def user_time_profile(events: DataFrame, end: str = DEFAULT_END) -> DataFrame:
    return user_profile(events, end, with_churn=False).select("user_id", "weekend_ratio", "night_ratio")


def churn_labels(events: DataFrame, end: str = DEFAULT_END) -> DataFrame:
    return user_profile(events, end).select("user_id", "is_churn")


MAX_CODED_CATEGORIES = 100_000


def user_top_category(events: DataFrame, end: str = DEFAULT_END) -> DataFrame:
    """Most frequent non-blank category per user; ties to the smallest code; NULL if none.

    Counting per (user, category) first splits a hot user across tasks.  The
    pick per user is then a plain ``max`` over one long per category,
    ``count * (K + 1) + (K - 1 - rank)`` with ``rank`` the category's position
    in code-point order among the K distinct categories, so the largest count
    wins and ties go to the smallest code, in a hash aggregation.  The rank
    table has one row per category and is broadcast only below
    ``MAX_CODED_CATEGORIES`` rows; above it the struct-valued ``min_by`` is used.
    """
    spark = events.sparkSession
    cat = non_blank("category_code")
    window = window_rows(events, end)
    counts = (window.groupBy("user_id", cat.alias("cat"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    names = (window.select(cat.alias("cat")).filter(F.col("cat").isNotNull()).distinct()
             .limit(MAX_CODED_CATEGORIES + 1).collect())
    if len(names) > MAX_CODED_CATEGORIES:
        best = F.struct(F.col("cat").isNull(), -F.col("cnt"), F.col("cat"))
        return counts.groupBy("user_id").agg(F.min_by("cat", best).alias("top1_category"))
    # Sorting the UTF-8 bytes gives code-point order, as Spark compares strings.
    ordered = sorted((r[0] for r in names), key=lambda v: v.encode("utf-8"))
    k = len(ordered)
    ranks = F.broadcast(spark.createDataFrame(list(zip(ordered, range(k))) or [],
                                              "cat string, rank long"))
    scored = counts.join(ranks, "cat", "left").select(
        "user_id", (F.col("cnt") * F.lit(k + 1) + (F.lit(k - 1) - F.col("rank"))).alias("_score"))
    best = scored.groupBy("user_id").agg(F.max("_score").alias("_score"))
    best = best.withColumn("rank", F.lit(k - 1) - (F.col("_score") % F.lit(k + 1)))
    return best.join(ranks, "rank", "left").select(
        "user_id", F.col("cat").alias("top1_category"))


def _ntile(rank: Column, total: int, buckets: int = 5) -> Column:
    """ntile bucket (1-based) of a 1-based rank among ``total`` rows: larger buckets first."""
    base, extra = divmod(total, buckets)
    big = extra * (base + 1)
    if base == 0:
        return rank.cast("int")
    return F.when(rank <= F.lit(big), F.ceil(rank / F.lit(base + 1))) \
        .otherwise(F.lit(extra) + F.ceil((rank - F.lit(big)) / F.lit(base))).cast("int")


def rfm_scores(users: DataFrame) -> DataFrame:
    """Quintile scores, 5 best: recency (fewest days), frequency (purchases), monetary (spend).

    Each score is the ntile of an exact global rank over a total order
    (ties broken by user_id), computed by one range-partitioned sort per score.
    """
    base = users.select("user_id", "recency_days", "purchase_count", "total_spend")
    n = base.count()
    ranked = global_rank(base, [F.desc("recency_days"), F.asc("user_id")], "_r")
    ranked = global_rank(ranked, [F.asc("purchase_count"), F.asc("user_id")], "_f")
    ranked = global_rank(ranked, [F.asc("total_spend"), F.asc("user_id")], "_m")
    return ranked.select(
        "user_id", "recency_days", "purchase_count", "total_spend",
        _ntile(F.col("_r"), n).alias("r_score"),
        _ntile(F.col("_f"), n).alias("f_score"),
        _ntile(F.col("_m"), n).alias("m_score"))


def standardized_rfm(users: DataFrame) -> DataFrame:
    """(recency_days, purchase_count, total_spend) scaled to mean 0, population sd 1 (0 if constant)."""
    cols = ["recency_days", "purchase_count", "total_spend"]
    stats = users.agg(*[F.avg(F.col(c).cast("double")).alias("m_" + c) for c in cols],
                      *[F.stddev_pop(F.col(c).cast("double")).alias("s_" + c) for c in cols]).first()
    out = []
    for c in cols:
        m, s = stats["m_" + c] or 0.0, stats["s_" + c] or 0.0
        z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)
        out.append(z.alias("z_" + c))
    return users.select("user_id", *out)


def user_segments(users: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """k-means cluster (0..k-1) of the standardised RFM point, run to a fixed point."""
    z = standardized_rfm(users)
    if z.isEmpty():
        return users.sparkSession.createDataFrame([], "user_id long, cluster int")
    vec = VectorAssembler(inputCols=["z_recency_days", "z_purchase_count", "z_total_spend"],
                          outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    return model.transform(vec).select("user_id", F.col("cluster").cast("int").alias("cluster"))


def user_feature_table(events: DataFrame, end: str = DEFAULT_END, k: int = 4,
                       seed: int = 42) -> DataFrame:
    """Every user-profile column, RFM scores, segment, churn label and feature_dt."""
    profile = user_profile(events, end).persist()
    top = user_top_category(events, end)
    # The ranks (three sorts) and the k-means fit are independent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        rfm_job = pool.submit(rfm_scores, profile)
        seg_job = pool.submit(user_segments, profile, k, seed)
        rfm = rfm_job.result().select("user_id", "r_score", "f_score", "m_score")
        seg = seg_job.result()
    cols = [c for c in profile.columns if c not in ("user_id", "is_churn")]
    # Every part has a row per user. Spark takes a few columns of a stored table for small and would send them all to every task.
    top, rfm, seg = [part.hint("merge") for part in (top, rfm, seg)]
    return (profile.join(top, "user_id", "left").join(rfm, "user_id").join(seg, "user_id")
            .select("user_id", *cols, "top1_category", "r_score", "f_score", "m_score",
                    "cluster", "is_churn", F.to_date(F.lit(end)).alias("feature_dt")))


_WINDOW = "event_time IS NOT NULL AND event_time < TIMESTAMPTZ '{next} 00:00:00+00'"


def _w(end: str = DEFAULT_END) -> str:
    return _WINDOW.format(next=next_day(end))


USER_FUNNEL_SQL = f"""
SELECT user_id, count(*)::INTEGER AS total_events,
  (count(*) FILTER (WHERE event_type = 'view'))::INTEGER AS view_count,
  (count(*) FILTER (WHERE event_type = 'cart'))::INTEGER AS cart_count,
  (count(*) FILTER (WHERE event_type = 'purchase'))::INTEGER AS purchase_count,
  coalesce(round((count(*) FILTER (WHERE event_type = 'cart'))::DOUBLE
     / nullif(count(*) FILTER (WHERE event_type = 'view'), 0), 5), 0.0) AS view_to_cart_rate,
  coalesce(round((count(*) FILTER (WHERE event_type = 'purchase'))::DOUBLE
     / nullif(count(*) FILTER (WHERE event_type = 'view'), 0), 5), 0.0) AS view_to_purchase_rate,
  coalesce(round((count(*) FILTER (WHERE event_type = 'purchase'))::DOUBLE
     / nullif(count(*) FILTER (WHERE event_type = 'cart'), 0), 5), 0.0) AS cart_to_purchase_rate
FROM shop_events WHERE {_w()} GROUP BY user_id
"""

USER_DIVERSITY_SQL = f"""
SELECT user_id, count(DISTINCT product_id)::INTEGER AS unique_products,
  count(DISTINCT nullif(category_code, ''))::INTEGER AS unique_categories,
  count(DISTINCT nullif(brand, ''))::INTEGER AS unique_brands
FROM shop_events WHERE {_w()} GROUP BY user_id
"""

# Half-up rounding of a / b (both non-negative integers) to k places, in exact integer arithmetic.
def _half_up(a: str, b: str, k: int, precision: int) -> str:
    scale = 10 ** k
    return (f"(CASE WHEN ({b}) = 0 THEN 0 ELSE (2 * ({a})::HUGEINT * {scale} + ({b})) // (2 * ({b})) END)"
            f"::DECIMAL(38,0)::DECIMAL({precision},{k}) / {scale}")


USER_SPEND_SQL = f"""
SELECT user_id,
  ({_half_up("sum(round(price * 100)::BIGINT) FILTER (WHERE price > 0)",
             "count(*) FILTER (WHERE price > 0)", 0, 18)} / 100)::DECIMAL(10,2) AS avg_price,
  coalesce(sum(coalesce(price, 0)::DECIMAL(12,2)) FILTER (WHERE event_type = 'purchase'), 0)
    ::DECIMAL(12,2) AS total_spend
FROM shop_events WHERE {_w()} GROUP BY user_id
"""

USER_ENGAGEMENT_SQL = f"""
SELECT user_id,
  count(DISTINCT nullif(user_session, ''))::INTEGER AS n_sessions,
  try_cast({_half_up("count(*)", "count(DISTINCT nullif(user_session, ''))", 2, 18)} AS DECIMAL(8,2))
    AS avg_events_per_session,
  (DATE '{DEFAULT_END}' - max((event_time AT TIME ZONE 'UTC')::DATE))::INTEGER AS recency_days,
  count(DISTINCT (event_time AT TIME ZONE 'UTC')::DATE)::INTEGER AS active_days
FROM shop_events WHERE {_w()} GROUP BY user_id
"""

USER_TIME_PROFILE_SQL = f"""
SELECT user_id,
  ({_half_up("count(*) FILTER (WHERE dayofweek(event_time AT TIME ZONE 'UTC') IN (0, 6))",
             "count(*)", 5, 18)})::DECIMAL(6,5) AS weekend_ratio,
  ({_half_up("count(*) FILTER (WHERE hour(event_time AT TIME ZONE 'UTC') >= 22 "
             "OR hour(event_time AT TIME ZONE 'UTC') < 6)", "count(*)", 5, 18)})::DECIMAL(6,5)
    AS night_ratio
FROM shop_events WHERE {_w()} GROUP BY user_id
"""

USER_TOP_CATEGORY_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM shop_events WHERE {_w()}),
c AS (SELECT user_id, category_code AS cat, count(*) AS cnt FROM shop_events
      WHERE {_w()} AND category_code IS NOT NULL AND category_code <> ''
      GROUP BY user_id, category_code),
b AS (SELECT user_id, cat FROM c
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, cat::BLOB) = 1)
SELECT u.user_id, b.cat AS top1_category FROM u LEFT JOIN b USING (user_id)
"""

CHURN_LABELS_SQL = f"""
SELECT u.user_id,
  (CASE WHEN EXISTS (SELECT 1 FROM shop_events p WHERE p.user_id = u.user_id
        AND p.event_type = 'purchase'
        AND p.event_time >= TIMESTAMPTZ '{next_day(DEFAULT_END)} 00:00:00+00') THEN 0 ELSE 1 END)::TINYINT
    AS is_churn
FROM (SELECT DISTINCT user_id FROM shop_events WHERE {_w()}) u
"""

RFM_SCORES_SQL = f"""
WITH e AS ({USER_ENGAGEMENT_SQL}), f AS ({USER_FUNNEL_SQL}), s AS ({USER_SPEND_SQL}),
u AS (SELECT e.user_id, e.recency_days, f.purchase_count, s.total_spend
      FROM e JOIN f USING (user_id) JOIN s USING (user_id))
SELECT user_id, recency_days, purchase_count, total_spend,
  (ntile(5) OVER (ORDER BY recency_days DESC, user_id))::INTEGER AS r_score,
  (ntile(5) OVER (ORDER BY purchase_count, user_id))::INTEGER AS f_score,
  (ntile(5) OVER (ORDER BY total_spend, user_id))::INTEGER AS m_score
FROM u
"""
