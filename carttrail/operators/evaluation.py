"""Model evaluation: ROC AUC (exact and binned), precision/recall, contamination thresholds.

All metrics take a DataFrame with a score column and a 0/1 label and return a
one-row DataFrame.  Exact metrics never rank inside one task: AUC groups by
score and adds running negative counts with range-partitioned offsets, and
percentiles use bounded-histogram order statistics.
"""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carttrail.functions.ranking import nth_smallest, order_statistic, running_sum_before


def roc_auc_value(scored: DataFrame, score: str = "score", label: str = "label"):
    """Return (positives, negatives, auc); auc is P(pos > neg) + P(tie) / 2, None if a class is empty."""
    grouped = (scored.filter(F.col(score).isNotNull())
               .groupBy(F.col(score).cast("double").alias("_s"))
               .agg(F.count_if(F.col(label) == 1).alias("_p"),
                    F.count_if(F.col(label) == 0).alias("_n")))
    totals = grouped.agg(F.coalesce(F.sum("_p"), F.lit(0)).alias("p"),
                         F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).first()
    pos, neg = int(totals["p"]), int(totals["n"])
    if pos == 0 or neg == 0:
        return pos, neg, None
    cum = running_sum_before(grouped, ["_s"], "_n", "_below")
    num = cum.agg(F.sum(F.col("_p").cast("double")
                        * (F.col("_below").cast("double") + 0.5 * F.col("_n")))).first()[0]
    return pos, neg, float(num) / (float(pos) * float(neg))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    pos, neg, auc = roc_auc_value(scored, score, label)
    return scored.sparkSession.createDataFrame(
        [(pos, neg, auc)], "positives bigint, negatives bigint, auc double")


def approx_roc_auc(scored: DataFrame, score: str = "score", label: str = "label",
                   num_bins: int = 1000) -> DataFrame:
    """AUC of MLlib's binary evaluator, which draws the curve through at most ``num_bins`` thresholds."""
    counts = scored.agg(F.count_if(F.col(label) == 1).alias("p"),
                        F.count_if(F.col(label) == 0).alias("n")).first()
    pos, neg = int(counts["p"]), int(counts["n"])
    auc = None
    if pos and neg:
        ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_l",
                                           metricName="areaUnderROC", numBins=num_bins)
        auc = float(ev.evaluate(scored.select(F.col(score).cast("double").alias("_s"),
                                              F.col(label).cast("double").alias("_l"))))
    return scored.sparkSession.createDataFrame(
        [(pos, neg, auc)], "positives bigint, negatives bigint, auc double")


def precision_recall(scored: DataFrame, score: str = "score", label: str = "label",
                     threshold: float = 0.5) -> DataFrame:
    """Confusion counts with score >= threshold as positive; precision and recall 0 when undefined."""
    hit = F.coalesce(F.col(score) >= F.lit(threshold), F.lit(False))
    one, zero = F.col(label) == 1, F.col(label) == 0
    agg = scored.agg(F.count_if(one & hit).alias("tp"), F.count_if(zero & hit).alias("fp"),
                     F.count_if(one & ~hit).alias("fn"), F.count_if(zero & ~hit).alias("tn"))

    def safe(num, den):
        return F.coalesce(F.try_divide(F.col(num).cast("double"), den.cast("double")), F.lit(0.0))

    return agg.select("tp", "fp", "fn", "tn",
                      safe("tp", F.col("tp") + F.col("fp")).alias("precision"),
                      safe("tp", F.col("tp") + F.col("fn")).alias("recall"))


def exact_percentile(df: DataFrame, col: str, q: float):
    """Percentile with linear interpolation between order statistics (position q * (N - 1))."""
    n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    p = q * (n - 1)
    lo_rank, hi_rank = math.floor(p), math.ceil(p)
    lo, less, equal, _ = order_statistic(df, col, lo_rank)
    lo = float(lo)
    # The next rank often holds the same value; then no second search is needed.
    hi = lo if less + equal > hi_rank else float(nth_smallest(df, col, hi_rank))
    return lo + (p - lo_rank) * (hi - lo)


def _rate_row(df: DataFrame, col: str, threshold):
    agg = df.agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col(col) < F.lit(threshold)).alias("flagged")
                 if threshold is not None else F.lit(0).cast("bigint").alias("flagged")).first()
    sessions, flagged = int(agg["sessions"]), int(agg["flagged"])
    rate = flagged / sessions if sessions else 0.0
    return df.sparkSession.createDataFrame(
        [(sessions, None if threshold is None else float(threshold), flagged, rate)],
        "sessions bigint, threshold double, flagged bigint, anomaly_rate double")


def anomaly_rate(scored: DataFrame, score: str = "score", contamination: float = 0.05) -> DataFrame:
    """Exact threshold (linear-interpolated percentile) and the share strictly below it."""
    return _rate_row(scored, score, exact_percentile(scored, score, contamination))


def approx_anomaly_rate(scored: DataFrame, score: str = "score", contamination: float = 0.05,
                        accuracy: int = 10_000) -> DataFrame:
    """Threshold from ``percentile_approx`` (rank error at most N / accuracy), then an exact flagged count.

    The sketch is a fixed-size partial aggregate, so this costs one pass
    however large the table is.
    """
    thr = scored.agg(F.percentile_approx(F.col(score).cast("double"), contamination,
                                         accuracy).alias("t")).first()["t"]
    return _rate_row(scored, score, thr)


def _features_sql() -> str:
    from carttrail.operators.features import SESSION_FEATURE_TABLE_SQL
    return SESSION_FEATURE_TABLE_SQL


ROC_AUC_FIXED_SCORE_SQL = """
WITH f AS ({features}),
g AS (SELECT cr AS s, count(*) FILTER (WHERE label = 1) AS p,
             count(*) FILTER (WHERE label = 0) AS n FROM f GROUP BY cr),
c AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING), 0) AS nb FROM g)
SELECT coalesce(sum(p), 0)::BIGINT AS positives, coalesce(sum(n), 0)::BIGINT AS negatives,
       CASE WHEN coalesce(sum(p), 0) = 0 OR coalesce(sum(n), 0) = 0 THEN NULL
            ELSE sum(p * (nb + 0.5 * n))::DOUBLE / (sum(p)::DOUBLE * sum(n)::DOUBLE) END AS auc
FROM c
""".format(features=_features_sql())

PRECISION_RECALL_FIXED_SCORE_SQL = """
WITH f AS ({features}),
k AS (SELECT count(*) FILTER (WHERE label = 1 AND cr >= 0.5) AS tp,
             count(*) FILTER (WHERE label = 0 AND cr >= 0.5) AS fp,
             count(*) FILTER (WHERE label = 1 AND cr < 0.5) AS fn,
             count(*) FILTER (WHERE label = 0 AND cr < 0.5) AS tn FROM f)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
FROM k
""".format(features=_features_sql())

ANOMALY_RATE_FIXED_SCORE_SQL = """
WITH f AS (SELECT -(n::DOUBLE) AS score FROM ({features}) t),
q AS (SELECT quantile_cont(score, 0.05) AS threshold, count(*) AS sessions FROM f)
SELECT q.sessions, q.threshold,
       (SELECT count(*) FROM f WHERE score < q.threshold) AS flagged,
       CASE WHEN q.sessions = 0 THEN 0.0
            ELSE (SELECT count(*) FROM f WHERE score < q.threshold)::DOUBLE / q.sessions END
         AS anomaly_rate
FROM q
""".format(features=_features_sql())
