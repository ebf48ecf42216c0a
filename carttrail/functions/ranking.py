"""Exact order statistics and ranks that never pull a whole table into one task.

``Window.orderBy`` without a partition, ``percentile`` and ``orderBy().limit(n)``
for a large ``n`` all funnel a whole table through a single task.  The helpers
here keep the work distributed:

* :func:`nth_smallest` starts from an approximate-quantile range and narrows
  it with bounded histograms (at most ``buckets`` rows reach the driver per
  pass) until the range holds a single value.  A few filtered scans find any
  exact order statistic; ties are fine.
* :func:`first_n` turns that into an exact "n smallest rows" predicate, breaking
  ties on a second column.
* :func:`global_rank` and :func:`running_sum_before` sort once with range
  partitioning, cut lineage with a reliable checkpoint, and add per-partition
  offsets (one small row per partition, broadcast) to positions inside each
  partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carttrail.runtime import checkpoint_dir

HISTOGRAM_BUCKETS = 1024
_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
MAX_BROADCAST_PARTITIONS = 1_000_000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _start_range(rows: DataFrame, k: int, n: int, accuracy: int = 10_000):
    """A value range [lo, hi] holding rank k, the count of rows below lo and inside it.

    Approximate quantiles around k / n (rank error at most n / accuracy) give a
    narrow candidate range in one pass; one exact count confirms it.  When the
    check fails the whole value range is used.
    """
    eps = 2.0 / accuracy
    q_lo, q_hi = max(0.0, k / n - eps), min(1.0, (k + 1) / n + eps)
    approx = rows.agg(F.percentile_approx("_x", [q_lo, q_hi], accuracy).alias("q"),
                      F.min("_x").alias("mn"), F.max("_x").alias("mx")).first()
    lo, hi = approx["q"][0], approx["q"][1]
    if q_lo == 0.0:
        lo = approx["mn"]
    if q_hi == 1.0:
        hi = approx["mx"]
    check = rows.agg(F.count_if(F.col("_x") < F.lit(lo)).alias("below"),
                     F.count_if(F.col("_x") <= F.lit(hi)).alias("upto")).first()
    if check["below"] <= k < check["upto"]:
        return lo, hi, check["below"], check["upto"] - check["below"]
    return approx["mn"], approx["mx"], 0, n


def order_statistic(df: DataFrame, value: str | Column, k: int,
                    buckets: int = HISTOGRAM_BUCKETS):
    """``(v, less, equal, n)``: the value at 0-based rank ``k`` of the non-NULL
    values, how many values are below it and equal to it, and how many there are.

    ``v`` is None when there are at most ``k`` values.  A sketch pass narrows
    the search to a small value range (see ``_start_range``).  Each further pass
    groups the rows of the current range into ``buckets`` equal-width buckets
    carrying their exact min and max, picks the bucket holding rank ``k`` and
    continues inside it, until a range holds one distinct value.
    """
    x = _c(value)
    rows = df.select(x.alias("_x")).filter(F.col("_x").isNotNull())
    if rows.schema["_x"].dataType.typeName() in ("double", "float"):
        rows = rows.filter(~F.isnan("_x"))
    n = rows.count()
    if n <= k or k < 0:
        return None, None, None, n
    lo, hi, before, inside = _start_range(rows, k, n)
    whole = rows.schema["_x"].dataType.typeName() in ("long", "integer", "short", "byte")
    exact_type = "decimal(20,0)" if whole else "double"
    exact = F.col("_x").cast(exact_type)
    while lo != hi:
        span = float(hi - lo)  # whole numbers are subtracted before they become doubles
        in_range = rows.filter((F.col("_x") >= F.lit(lo)) & (F.col("_x") <= F.lit(hi)))
        b = F.least(
            F.floor((exact - F.lit(lo).cast(exact_type)).cast("double") / F.lit(span)
                    * F.lit(buckets)),
            F.lit(buckets - 1)).cast("int")
        hist = (in_range.groupBy(b.alias("b"))
                .agg(F.count("*").alias("n"), F.min("_x").alias("lo"),
                     F.max("_x").alias("hi"))
                .collect())
        hist.sort(key=lambda r: r["b"])
        for r in hist:
            if before + r["n"] > k:
                lo, hi, inside = r["lo"], r["hi"], r["n"]
                break
            before += r["n"]
        else:
            raise RuntimeError("histogram did not cover the requested rank")
    return lo, before, inside, n


def nth_smallest(df: DataFrame, value: str | Column, k: int,
                 buckets: int = HISTOGRAM_BUCKETS):
    """Value at 0-based rank ``k`` of the non-NULL values of a numeric column (None if too few)."""
    return order_statistic(df, value, k, buckets)[0]


def first_n(df: DataFrame, value: str, tie: str, n: int) -> Column:
    """Predicate selecting exactly the ``n`` smallest rows by ``(value, tie)``.

    ``value`` is numeric and non-NULL; ``(value, tie)`` must be unique.  The
    predicate is a plain filter, so the selected rows never move.
    """
    if n <= 0:
        return F.lit(False)
    v, less, equal, total = order_statistic(df, value, n - 1)
    if v is None:
        return F.lit(True)
    need = n - less
    if need >= equal:
        return F.col(value) <= F.lit(v)
    ties = df.filter(F.col(value) == F.lit(v))
    numeric = ties.schema[tie].dataType.typeName() in (
        "long", "integer", "short", "byte", "double", "float", "decimal")
    if numeric:
        t = nth_smallest(ties, tie, need - 1)
    else:
        # Only rows sharing one value reach this limit; for hashed values that
        # is a handful of collisions.
        t = ties.orderBy(tie).limit(need).agg(F.max(tie)).first()[0]
    return (F.col(value) < F.lit(v)) | ((F.col(value) == F.lit(v)) & (F.col(tie) <= F.lit(t)))


def _ordered_with_position(df: DataFrame, order_cols: list) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_cols).withColumn("_pos", F.monotonically_increasing_id())
    return ordered.checkpoint(eager=True)


def _partition_offsets(ordered: DataFrame, value: Column) -> DataFrame:
    part = F.shiftright("_pos", _POS_BITS)
    totals = ordered.groupBy(part.alias("_part")).agg(F.sum(value).alias("_tot"))
    # One row per partition of the sorted table, so this single-task window is bounded.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_part", F.coalesce(F.sum("_tot").over(w), F.lit(0)).alias("_off"))


def _join_offsets(ordered: DataFrame, offsets: DataFrame) -> DataFrame:
    n_parts = ordered.rdd.getNumPartitions()
    small = F.broadcast(offsets) if n_parts <= MAX_BROADCAST_PARTITIONS else offsets
    return (ordered.withColumn("_part", F.shiftright("_pos", _POS_BITS))
            .join(small, "_part"))


def global_rank(df: DataFrame, order_cols: list, rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order_cols``.

    The order should be total (end with a unique column) for the ranks to be
    reproducible.
    """
    ordered = _ordered_with_position(df, order_cols)
    offsets = _partition_offsets(ordered, F.lit(1))
    local = F.col("_pos").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    return (_join_offsets(ordered, offsets)
            .withColumn(rank_col, (F.col("_off") + local + F.lit(1)).cast("long"))
            .drop("_pos", "_part", "_off"))


def running_sum_before(df: DataFrame, order_cols: list, value: str,
                       out_col: str) -> DataFrame:
    """Add the sum of ``value`` over all rows strictly before each row in the order."""
    ordered = _ordered_with_position(df, order_cols)
    offsets = _partition_offsets(ordered, F.col(value))
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    joined = _join_offsets(ordered, offsets)
    return (joined
            .withColumn(out_col, F.col("_off") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_pos", "_part", "_off"))
