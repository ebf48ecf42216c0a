"""Feature drift: how far each later day's sessions have moved from those the models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carttrail.functions.columns import SESSION, has_session, is_type, ratio
from carttrail.functions.ranking import running_sum_before
from carttrail.operators.features import FEATURES, SESSION_FEATURE_TABLE_SQL, feature_aggregates, purchase_label

WATCHED = [*FEATURES, "label"]


def feature_drift(events: DataFrame, end: str) -> DataFrame:
    """One row per feature and day after ``end``: both means and the largest distance of the cumulative shares.

    Sessions are counted by value first.  Between two values of a day only the baseline's share grows, so the distance
    is largest at one of the day's values or just below it, and the days never have to be laid over all values.
    """
    rows = events.where(F.col("event_time").isNotNull() & has_session())
    behaviour = F.col("event_type").isNotNull() & ~is_type("purchase")
    sessions = (rows.groupBy(SESSION).agg(*feature_aggregates(behaviour), purchase_label().alias("label"),
                                          F.to_date(F.min("event_time")).alias("day"))
                .where("n > 0").withColumn("cr", ratio("c", "n")))
    later = F.when(F.col("day") > F.lit(end).cast("date"), F.col("day"))  # null: baseline
    counts = (sessions.select(later.alias("day"), F.posexplode(F.array(*[F.col(c).cast("double") for c in WATCHED])).alias("k", "x"))
              .groupBy("day", "k", "x").agg(F.count("*").alias("sessions")))

    by_value = counts.groupBy("k", "x").agg(F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("sessions"))), F.lit(0)).alias("base"))
    ranked = running_sum_before(by_value, ["k", "x"], "base", "base_before")
    baseline = ranked.groupBy("k").agg(F.sum("base").alias("base_total"), F.sum(F.col("x") * F.col("base")).alias("base_sum"))
    # every session has a value for each feature, so each earlier feature adds the whole baseline to the running sum
    below = F.col("base_before") - F.col("k") * F.col("base_total")

    day = Window.partitionBy("day", "k")
    placed = (counts.where("day is not null")
              .withColumn("upto", F.sum("sessions").over(day.orderBy("x"))).withColumn("total", F.sum("sessions").over(day))
              .join(ranked, ["k", "x"]).join(F.broadcast(baseline), "k"))  # ten rows
    at = F.abs(F.col("upto") / F.col("total") - F.try_divide(below + F.col("base"), F.col("base_total")))
    under = F.abs((F.col("upto") - F.col("sessions")) / F.col("total") - F.try_divide(below, F.col("base_total")))
    name = F.element_at(F.array(*[F.lit(c) for c in WATCHED]), F.col("k") + 1)
    return placed.groupBy(F.col("day").alias("event_date"), name.alias("feature")).agg(
        F.sum("sessions").alias("sessions"), (F.sum(F.col("x") * F.col("sessions")) / F.sum("sessions")).alias("mean"),
        F.first(F.try_divide("base_sum", "base_total")).alias("baseline_mean"), F.max(F.greatest(at, under)).alias("distance"))


FEATURE_DRIFT_SQL = f"""
with shop_events as (select * from main.shop_events where event_time is not null),
f as ({SESSION_FEATURE_TABLE_SQL}),
s as (
  select day, {", ".join(f"{c}::double as {c}" for c in WATCHED)}
  from f join (select user_session, min(event_time)::date as day from shop_events group by 1) using (user_session)
), u as (unpivot s on {", ".join(WATCHED)} into name feature value x),
k as (select day, feature, x, count(*) as n from u group by all),
b as (select feature, x, coalesce(sum(n) filter (day <= '2019-10-22'), 0) as nb from k group by all),
g as (
  select d.day, b.*, coalesce(k.n, 0) as nd
  from (select distinct day from k where day > '2019-10-22') d cross join b
  left join k on k.day = d.day and k.feature = b.feature and k.x = b.x
), r as (
  select *, sum(nd) over w as cd, sum(nb) over w as cb, sum(nd) over p as td, nullif(sum(nb) over p, 0) as tb
  from g window w as (partition by day, feature order by x), p as (partition by day, feature)
)
select day as event_date, feature, max(td)::bigint as sessions, sum(x * nd) / max(td) as mean, sum(x * nb) / max(tb) as baseline_mean,
  max(abs(cd / td - cb / tb)) as distance
from r group by all
"""
