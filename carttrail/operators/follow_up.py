"""What became of carts and of live scores: open carts to follow up, and scores held against real purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carttrail.functions.columns import SESSION, has_session, is_type
from carttrail.operators.evaluation import precision_recall, roc_auc_value

SCORES = {"xgb": "buy_prob_xgb", "mlp": "buy_prob_mlp"}


def last_logged(log: DataFrame) -> DataFrame:
    """Each session's log row with the largest ``id``; rows without a session are left out."""
    row = F.max_by(F.struct(*SCORES.values()), "id").alias("row")
    return log.where(has_session("session_id")).groupBy("session_id").agg(row).select("session_id", "row.*")


def open_carts(events: DataFrame, log: DataFrame) -> DataFrame:
    """Products that a user's latest cart action put in the cart, with the latest score of that session.

    Carting, removing and buying count in any session, and also without one; rows without a time or a product don't.
    """
    acts = events.where(F.col("event_type").isin("cart", "remove_from_cart", "purchase")
                        & F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
    last = F.max_by(F.struct("event_type", "event_time", "price", SESSION), F.struct("event_time", "event_id"))
    carts = (acts.groupBy("user_id", "product_id").agg(last.alias("last")).where("last.event_type = 'cart'")
             .select("user_id", "product_id", F.col("last.event_time").alias("carted_at"), "last.price", f"last.{SESSION}"))
    scores = last_logged(log).select(F.col("session_id").alias(SESSION), "buy_prob_xgb")
    return carts.join(scores, SESSION, "left").select("user_id", "product_id", "carted_at", "price", SESSION, "buy_prob_xgb")


def score_log_evaluation(log: DataFrame, events: DataFrame) -> DataFrame:
    """One row per model: how well its last logged scores told the sessions that bought.

    ``unmatched`` counts logged sessions without any event; ``auc`` is null unless both outcomes occur.
    """
    outcome = (events.where(has_session()).groupBy(F.col(SESSION).alias("session_id"))
               .agg(F.max(is_type("purchase").cast("int")).alias("label")))
    judged = last_logged(log).join(outcome, "session_id", "left").persist()
    unmatched = judged.where("label is null").count()
    rows = []
    for model, score in SCORES.items():
        known = judged.where(F.col("label").isNotNull() & F.col(score).isNotNull()).select(F.col(score).cast("double").alias("score"), "label")
        positives, negatives, auc = roc_auc_value(known)
        at_half = precision_recall(known).first()
        rows.append((model, positives + negatives, positives, unmatched, auc, at_half["precision"], at_half["recall"]))
    judged.unpersist()
    return events.sparkSession.createDataFrame(
        rows, "model string, sessions bigint, positives bigint, unmatched bigint, auc double, precision double, recall double")


OPEN_CARTS_SQL = """
with a as (
  select *, row_number() over (partition by user_id, product_id order by event_time desc, event_id desc) as r
  from shop_events
  where event_type in ('cart', 'remove_from_cart', 'purchase') and event_time is not null and product_id is not null
), s as (
  select session_id, arg_max(struct_pack(p := buy_prob_xgb), id).p as p from score_log where session_id <> '' group by 1
)
select user_id, product_id, event_time as carted_at, price, user_session, p as buy_prob_xgb
from a left join s on session_id = user_session where r = 1 and event_type = 'cart'
"""

SCORE_LOG_EVALUATION_SQL = """
with l as (
  select session_id, arg_max(struct_pack(x := buy_prob_xgb, m := buy_prob_mlp), id) as p
  from score_log where session_id <> '' group by 1
), o as (
  select user_session, max(coalesce(event_type = 'purchase', false)::int) as y from shop_events where user_session <> '' group by 1
), j as (select l.*, y from l left join o on session_id = user_session),
s as (select 'xgb' as model, p.x::double as s, y from j union all select 'mlp', p.m::double, y from j),
k as (select *, rank() over (partition by model order by s) + (count(*) over (partition by model, s) - 1) / 2.0 as r
      from s where y is not null and s is not null)
select m.model, count(s) as sessions, coalesce(sum(y), 0)::bigint as positives, (select count(*) from j where y is null) as unmatched,
  case when sum(y) > 0 and sum(1 - y) > 0 then (sum(r) filter (y = 1) - sum(y) * (sum(y) + 1) / 2.0) / sum(y) / sum(1 - y) end as auc,
  coalesce(count(*) filter (y = 1 and s >= 0.5) / nullif(count(*) filter (s >= 0.5), 0), 0)::double as precision,
  coalesce(count(*) filter (y = 1 and s >= 0.5) / nullif(count(*) filter (y = 1), 0), 0)::double as recall
from (values ('xgb'), ('mlp')) m(model) left join k using (model) group by 1
"""
