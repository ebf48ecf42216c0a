"""Streaming jobs over the score log: running totals and the dashboard metric table.

Both keep their results incrementally, so a refresh costs the size of the new
log rows, not the size of the log:

* a *partials* stream summarises every micro-batch of new log rows into a few
  small rows: one row of additive sums (rows, purchase rows, score sums and
  counts, rows above the 0.5 threshold, newest insert time), row counts per
  (insert time, event type) for the last-minute activity, and the batch's five
  newest rows;
* a *new sessions* stream keeps the set of sessions seen so far in Spark's
  state store (``dropDuplicates``) and records how many first appear in each
  micro-batch, which makes the distinct-session count exact.

Every micro-batch is written into its own ``batch_id`` partition, replacing an
earlier attempt, and both streams are checkpointed, so a restart neither double
counts nor loses rows.  The metrics are then sums over these small tables.
For a large log, use the RocksDB state store provider for the session set.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.functions.columns import is_type
from carttrail.operators import dashboard
from carttrail.runtime import input_key, unless_missing, use_utc, work_dir
from carttrail.sources.tables import SCORE_LOG_SCHEMA, read_table, read_table_stream
from carttrail.streaming.sinks import run_to_end, write_batch

LATEST_ROWS = 5
_TRACKED_TYPES = ("view", "cart", "purchase")


def _partial_sums(batch: DataFrame) -> DataFrame:
    return batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_type("purchase")).alias("purchases"),
        F.sum("buy_prob_xgb").alias("sum_xgb"), F.count("buy_prob_xgb").alias("n_xgb"),
        F.sum("anomaly_score").alias("sum_anomaly"), F.count("anomaly_score").alias("n_anomaly"),
        F.count_if(F.col("buy_prob_xgb") > F.lit(0.5)).alias("high"),
        F.max("created_at").alias("max_created_at"))


def _recent_counts(batch: DataFrame) -> DataFrame:
    return (batch.filter(F.col("event_type").isin(*_TRACKED_TYPES) & F.col("created_at").isNotNull())
            .groupBy("created_at", "event_type").agg(F.count(F.lit(1)).alias("rows")))


def _newest_rows(batch: DataFrame, k: int = LATEST_ROWS) -> DataFrame:
    return batch.orderBy(F.desc("id")).limit(k)


def start_partials(log_stream: DataFrame, output: str, trigger: dict | None = None):
    """Stream that writes each micro-batch's sums, recent counts and newest rows."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(_partial_sums(batch), f"{output}/sums", batch_id)
        write_batch(_recent_counts(batch), f"{output}/recent", batch_id)
        write_batch(_newest_rows(batch), f"{output}/newest", batch_id)
        batch.unpersist()

    return (log_stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", f"{output}/_checkpoints/partials")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def start_new_sessions(log_stream: DataFrame, output: str, trigger: dict | None = None):
    """Stream that counts, per micro-batch, the sessions never seen before."""
    first_seen = log_stream.select("session_id").dropDuplicates(["session_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count(F.lit(1)).alias("new_sessions")),
                    f"{output}/sessions", batch_id)

    return (first_seen.writeStream.foreachBatch(sink)
            .option("checkpointLocation", f"{output}/_checkpoints/sessions")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:  # nothing written yet
        unless_missing(error)
        return spark.createDataFrame([], schema)


def _totals(spark: SparkSession, output: str) -> dict:
    """Sums over the per-batch partial rows (one small row per micro-batch)."""
    sums = _read_or_empty(spark, f"{output}/sums",
                          "rows long, purchases long, sum_xgb decimal(16,5), n_xgb long, "
                          "sum_anomaly decimal(16,5), n_anomaly long, high long, "
                          "max_created_at timestamp")
    sessions = _read_or_empty(spark, f"{output}/sessions", "new_sessions long")
    s = sums.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("total_events"),
                 F.coalesce(F.sum("purchases"), F.lit(0)).alias("total_purchases"),
                 F.sum("sum_xgb").alias("sum_xgb"), F.sum("n_xgb").alias("n_xgb"),
                 F.sum("sum_anomaly").alias("sum_anomaly"), F.sum("n_anomaly").alias("n_anomaly"),
                 F.coalesce(F.sum("high"), F.lit(0)).alias("high"),
                 F.max("max_created_at").alias("max_created_at")).first().asDict()
    s["total_sessions"] = sessions.agg(F.coalesce(F.sum("new_sessions"), F.lit(0))).first()[0]
    return s


def log_totals_from(spark: SparkSession, output: str) -> DataFrame:
    t = _totals(spark, output)
    return spark.createDataFrame(
        [(int(t["total_events"]), int(t["total_purchases"]), int(t["total_sessions"]))],
        "total_events bigint, total_purchases bigint, total_sessions bigint")


def _mean(total: str, count: str) -> Column:
    return F.coalesce(F.round(F.try_divide(F.col(total).cast("decimal(28,5)"), F.col(count).cast("decimal(20,0)")), 4).cast("double"),
                      F.lit(0.0))


def snapshot_from(spark: SparkSession, output: str, as_of=None) -> DataFrame:
    """The dashboard snapshot at ``as_of`` (default: newest insert time) from the partial tables."""
    totals = _totals(spark, output)
    if as_of is None:
        as_of = totals["max_created_at"]
    recent = _read_or_empty(spark, f"{output}/recent",
                            "created_at timestamp, event_type string, rows long")
    as_of_col = F.lit(as_of).cast("timestamp")
    window = (F.col("created_at") > as_of_col - F.expr("INTERVAL 1 MINUTE")) & \
             (F.col("created_at") <= as_of_col)
    counts = recent.filter(window).groupBy().pivot("event_type", list(_TRACKED_TYPES)).agg(
        F.sum("rows")).first()
    newest = _read_or_empty(spark, f"{output}/newest", SCORE_LOG_SCHEMA)
    latest = (newest.orderBy(F.desc("id")).limit(LATEST_ROWS)
              .select(F.col("id"), dashboard.formatted_row().alias("row")))
    rows = [r["row"] for r in latest.orderBy(F.desc("id")).collect()]
    row = {
        "total_events": int(totals["total_events"]),
        "total_purchases": int(totals["total_purchases"]),
        "total_sessions": int(totals["total_sessions"]),
        "recent_views": int((counts and counts["view"]) or 0),
        "recent_carts": int((counts and counts["cart"]) or 0),
        "recent_purchases": int((counts and counts["purchase"]) or 0),
    }
    one = spark.createDataFrame(
        [(totals["sum_xgb"], totals["n_xgb"], totals["sum_anomaly"], totals["n_anomaly"],
          totals["high"], totals["total_sessions"])],
        "sum_xgb decimal(38,5), n_xgb long, sum_anomaly decimal(38,5), n_anomaly long, "
        "high long, sessions long")
    averages = one.select(
        _mean("sum_xgb", "n_xgb").alias("avg_buy_prob"),
        _mean("sum_anomaly", "n_anomaly").alias("avg_anomaly"),
        F.coalesce(F.round(F.try_divide(F.col("high").cast("double"), F.col("sessions").cast("double"))
                           * F.lit(100.0), 1), F.lit(0.0)).alias("high_prob_pct")).first()
    values = [row[m] for m in dashboard.SCALAR_METRICS[:6]] + [
        averages["avg_buy_prob"], averages["avg_anomaly"], averages["high_prob_pct"]]
    schema = ", ".join([f"{m} bigint" for m in dashboard.SCALAR_METRICS[:6]]
                       + [f"{m} double" for m in dashboard.SCALAR_METRICS[6:]]
                       + ["recent_rows array<struct<session_id:string,event_type:string,xgb:string,"
                          "mlp:string,anomaly:string,time:string>>"])
    return spark.createDataFrame([(*values, rows)], schema)


def log_totals_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """Run the totals streams over ``score_log`` to the end; return the totals."""
    use_utc(spark)
    out = output or work_dir(spark, "log_totals", input_key(data_dir))
    run_to_end(start_new_sessions(read_table_stream(spark, data_dir, "score_log"), out, trigger))
    run_to_end(start_partials(read_table_stream(spark, data_dir, "score_log"), out, trigger))
    return log_totals_from(spark, out)


def _version_before(spark: SparkSession, output: str, batch_id: int) -> DataFrame | None:
    """The metric table as written by the newest refresh before ``batch_id`` (a replay reuses it)."""
    try:
        versions = spark.read.parquet(f"{output}/metrics")
    except AnalysisException as error:  # nothing written yet
        unless_missing(error)
        return None
    prev = versions.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if prev is None:
        return None
    return versions.filter(F.col("batch_id") == prev).drop("batch_id")


def refresh_metric_table(spark: SparkSession, output: str, initial: DataFrame, batch_id: int,
                         as_of=None) -> None:
    """Upsert the nine scalars of the current snapshot into a new metric-table version."""
    previous = _version_before(spark, output, batch_id)
    base = previous if previous is not None else initial
    snapshot = snapshot_from(spark, output, as_of)
    when = as_of if as_of is not None else snapshot_as_of(spark, output)
    refreshed = dashboard.upsert_metrics(
        base.select("metric_key", "metric_value", "updated_at"),
        dashboard.metric_texts(snapshot), F.lit(when).cast("timestamp"))
    write_batch(refreshed.coalesce(1), f"{output}/metrics", batch_id)


def snapshot_as_of(spark: SparkSession, output: str):
    return _totals(spark, output)["max_created_at"]


def start_metrics_refresh(log_stream: DataFrame, initial: DataFrame, output: str,
                          as_of=None, trigger: dict | None = None):
    """Partials stream that also upserts the metric table after every micro-batch."""
    spark = log_stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(_partial_sums(batch), f"{output}/sums", batch_id)
        write_batch(_recent_counts(batch), f"{output}/recent", batch_id)
        write_batch(_newest_rows(batch), f"{output}/newest", batch_id)
        batch.unpersist()
        refresh_metric_table(spark, output, initial, batch_id, as_of)

    return (log_stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", f"{output}/_checkpoints/partials")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def current_metrics(spark: SparkSession, output: str) -> DataFrame:
    versions = spark.read.parquet(f"{output}/metrics")
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.filter(F.col("batch_id") == newest).select("metric_key", "metric_value",
                                                               "updated_at")


def live_metrics_refresh(spark: SparkSession, data_dir: str, as_of=None,
                         output: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Keep the metric table current from ``score_log``; return the table after the log is read.

    Production runs pass ``trigger={"processingTime": "3 seconds"}``: the new
    sessions stream and the refresh stream then run side by side, and each
    refresh reads what the session stream has recorded so far.  The default
    ``availableNow`` reads what is there and stops.
    """
    use_utc(spark)
    out = output or work_dir(spark, "live_metrics", input_key(data_dir))
    initial = read_table(spark, data_dir, "stream_metrics")
    sessions = start_new_sessions(read_table_stream(spark, data_dir, "score_log"), out, trigger)
    if trigger is None:
        run_to_end(sessions)
    refresh = start_metrics_refresh(read_table_stream(spark, data_dir, "score_log"), initial, out,
                                    as_of, trigger)
    run_to_end(refresh)
    if as_of is not None:
        # No new log rows means no new micro-batch; apply an explicit as_of to
        # the newest version anyway (idempotent: it rebuilds that version).
        newest = spark.read.parquet(f"{out}/metrics").agg(F.max("batch_id")).first()[0]
        refresh_metric_table(spark, out, initial, int(newest), as_of)
    return current_metrics(spark, out)


LOG_TOTALS_STREAM_SQL = dashboard.LOG_TOTALS_SQL
