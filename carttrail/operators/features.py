"""Per-session features: the nine behaviour features, labels and last event type.

Three definitions of the features are in use:

* ``clean`` (training): purchases are kept out of every feature and only feed
  the label; sessions without a non-purchase event have no row.
* ``all_events`` (serving): every row of the session counts, purchases and NULL
  types included, except that ``v`` and ``c`` count views and carts only.
* ``legacy`` (the old row-wise trainer): over the head of the log; ``n`` counts
  every row except a purchase that opens the session, distincts and prices skip
  purchases.  It leaks the label and is kept to show it.

Every definition drops rows whose session is NULL or empty and counts repeated
rows every time.  The feature order is ``FEATURES``.

Scale notes: one ``groupBy(user_session)`` computes every feature and the label
together, so there is no join.  Counts, min and max aggregate partially on the
map side, so a hot session (a crawler with a large share of all rows) costs one
partial row per input partition.  Distinct counts use ``countDistinct``: Spark
first deduplicates on (session, value), which spreads a hot session over many
tasks, instead of collecting an unbounded set into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carttrail.functions.columns import SESSION, has_session, is_type, non_blank, ratio, zero_if_missing
from carttrail.functions.ranking import first_n

FEATURES = ["n", "v", "c", "cr", "np", "nc", "nb", "pmax", "pmin"]
MODES = ("clean", "all_events", "legacy")


def _positive_price() -> Column:
    return F.coalesce(F.col("price") > F.lit(0.0), F.lit(False))


def feature_aggregates(rows: Column, prefix: str = "",
                       names: tuple[str, ...] = ("n", "v", "c", "np", "nc", "nb", "pmax", "pmin"),
                       ) -> list[Column]:
    """Aggregates of the named features over the rows where ``rows`` holds."""
    price_ok = rows & _positive_price()
    aggs = {
        "n": F.count_if(rows),
        "v": F.count_if(rows & is_type("view")),
        "c": F.count_if(rows & is_type("cart")),
        "np": F.countDistinct(F.when(rows, F.col("product_id"))),
        "nc": F.countDistinct(F.when(rows, non_blank("category_code"))),
        "nb": F.countDistinct(F.when(rows, non_blank("brand"))),
        "pmax": F.coalesce(F.max(F.when(price_ok, F.col("price"))), F.lit(0.0)),
        "pmin": F.coalesce(F.min(F.when(price_ok, F.col("price"))), F.lit(0.0)),
    }
    return [aggs[name].alias(prefix + name) for name in names]


def _ordered(with_label: bool, prefix: str = "") -> list[Column]:
    """Session key, the nine features in order (cr derived from c and n), optional label."""
    cols = [F.col(SESSION)]
    for f in FEATURES:
        if f == "cr":
            cols.append(ratio(prefix + "c", prefix + "n").alias("cr"))
        else:
            cols.append(F.col(prefix + f).alias(f))
    if with_label:
        cols.append(F.col("label").cast("int").alias("label"))
    return cols


def purchase_label() -> Column:
    return F.max(F.when(is_type("purchase"), F.lit(1)).otherwise(F.lit(0))).cast("int")


def session_features(events: DataFrame, mode: str = "clean") -> DataFrame:
    """Nine features per session under one of the three definitions.

    ``clean`` and ``legacy`` add the purchase label; ``all_events`` has none.
    """
    if mode == "legacy":
        return session_features_legacy(events)
    if mode not in MODES:
        raise ValueError(f"unknown feature mode {mode!r}")
    rows = events.filter(has_session())
    if mode == "clean":
        behaviour = F.col("event_type").isNotNull() & ~is_type("purchase")
        agg = rows.groupBy(SESSION).agg(*feature_aggregates(behaviour), purchase_label().alias("label"))
        return agg.filter(F.col("n") > 0).select(_ordered(with_label=True))
    agg = rows.groupBy(SESSION).agg(*feature_aggregates(F.lit(True)))
    return agg.select(_ordered(with_label=False))


MAX_CODED_TYPES = 64


class LastType:
    """``max_by(event_type, event_id)`` that stays a hash aggregation.

    A string-valued ``max_by`` has no fixed-width buffer, so Spark plans it as
    a sort-based aggregation over the whole log.  The distinct event types are
    few, so one cheap pass collects them (at most ``MAX_CODED_TYPES``; beyond
    that the plain string form is used), the aggregate keeps the integer code
    of the last row's type (its position in a short literal list), and a lookup
    turns it back into the type.
    """

    def __init__(self, events: DataFrame, order: str = "event_id"):
        values = (events.select("event_type").filter(F.col("event_type").isNotNull())
                  .distinct().limit(MAX_CODED_TYPES + 1).collect())
        self.order = order
        self.codes = sorted(r[0] for r in values) if len(values) <= MAX_CODED_TYPES else None

    def aggregate(self, alias: str = "_last") -> Column:
        if self.codes is None:
            return F.max_by("event_type", self.order).alias(alias)
        lookup = F.array(*[F.lit(v) for v in self.codes])
        return F.max_by(F.array_position(lookup, F.col("event_type")), self.order).alias(alias)

    def decode(self, alias: str = "_last") -> Column:
        if self.codes is None:
            return F.col(alias)
        lookup = F.array(*[F.lit(v) for v in self.codes])
        return F.try_element_at(lookup, F.col(alias).cast("int"))


def serving_features(events: DataFrame) -> DataFrame:
    """Serving features over whole sessions plus the type of each session's last row.

    One aggregation gives both, so scoring a session table needs no join.
    """
    rows = events.filter(has_session())
    last = LastType(rows)
    agg = rows.groupBy(SESSION).agg(*feature_aggregates(F.lit(True)), last.aggregate())
    return agg.select(*_ordered(with_label=False), last.decode().alias("last_event_type"))


def session_features_legacy(events: DataFrame, head: int = 2_000_000) -> DataFrame:
    """The row-wise trainer's definition over the ``head`` first events.

    ``n`` is the session's row count minus one when its first row (smallest
    event_id) is a purchase; ``v`` and ``c`` count all rows; distinct counts and
    prices skip purchases; purchase-only sessions keep a row.
    """
    first = events.filter(first_n(events, "event_id", "event_id", head))
    rows = first.filter(has_session())
    not_purchase = ~is_type("purchase")
    aggs = feature_aggregates(not_purchase, prefix="_np_",
                              names=("np", "nc", "nb", "pmax", "pmin"))
    agg = rows.groupBy(SESSION).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by(is_type("purchase").cast("int"), "event_id").alias("_first_is_purchase"),
        F.count_if(is_type("view")).alias("v"),
        F.count_if(is_type("cart")).alias("c"),
        *aggs,
        purchase_label().alias("label"))
    n = F.col("_rows") - F.col("_first_is_purchase")
    return agg.select(
        SESSION, n.alias("n"), "v", "c", ratio("c", n).alias("cr"),
        F.col("_np_np").alias("np"), F.col("_np_nc").alias("nc"), F.col("_np_nb").alias("nb"),
        F.col("_np_pmax").alias("pmax"), F.col("_np_pmin").alias("pmin"),
        F.col("label").cast("int").alias("label"))


def session_labels(events: DataFrame) -> DataFrame:
    """Sessions with at least one exact 'purchase' row, label 1 and their purchase count."""
    return (events.filter(has_session() & is_type("purchase"))
            .groupBy(SESSION)
            .agg(F.count(F.lit(1)).alias("purchases"))
            .select(SESSION, F.lit(1).cast("int").alias("label"), "purchases"))


def attach_label(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join of session labels; sessions without a purchase get label 0."""
    return (features.join(labels.select(SESSION, "label"), SESSION, "left")
            .fillna({"label": 0}))


def last_event_type(events: DataFrame) -> DataFrame:
    """Largest event_id of each session and the event_type of that row (may be NULL)."""
    rows = events.filter(has_session())
    last = LastType(rows)
    return (rows.groupBy(SESSION)
            .agg(F.max("event_id").alias("last_event_id"), last.aggregate())
            .select(SESSION, "last_event_id", last.decode().alias("last_event_type")))


def feature_vectors(features: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Ordered feature array per session (NULL and NaN as 0.0), with the label."""
    cols = list(cols or FEATURES)
    return features.select(
        SESSION, F.col("label").cast("int").alias("label"),
        F.array(*[zero_if_missing(c) for c in cols]).alias("features"))


def train_serve_skew(events: DataFrame) -> DataFrame:
    """Per feature, how often the clean and serving definitions disagree.

    Both definitions are compared on the sessions of the clean table.  Their
    distinct counts come from one list of each session's products, categories and
    brands, which marks the values that some event other than a purchase has.
    """
    rows = events.filter(has_session())
    behaviour = F.col("event_type").isNotNull() & ~is_type("purchase")
    plain = ("n", "v", "c", "pmax", "pmin")
    agg = rows.groupBy(SESSION).agg(*feature_aggregates(behaviour, "t_", plain),
                                    *feature_aggregates(F.lit(True), "s_", plain))
    names = {"np": F.col("product_id").cast("string"), "nc": non_blank("category_code"), "nb": non_blank("brand")}
    values = rows.select(SESSION, behaviour.alias("seen"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), v.alias("value")) for f, v in names.items()])).alias("x"))
    values = (values.filter(F.col("x.value").isNotNull())
              .groupBy(SESSION, "x.feature", "x.value").agg(F.max("seen").alias("seen")))
    distinct = values.groupBy(SESSION).agg(
        *[F.count_if((F.col("feature") == f) & F.col("seen")).alias("t_" + f) for f in names],
        *[F.count_if(F.col("feature") == f).alias("s_" + f) for f in names])
    agg = (agg.filter(F.col("t_n") > 0).join(distinct, SESSION, "left")
           .fillna(0, [p + f for p in ("t_", "s_") for f in names])
           .withColumn("t_cr", ratio("t_c", "t_n"))
           .withColumn("s_cr", ratio("s_c", "s_n")))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.col("t_" + f).cast("double").alias("train"),
                 F.col("s_" + f).cast("double").alias("serve"))
        for f in FEATURES]))
    long = agg.select(pairs.alias("p")).select("p.*")
    diff = F.abs(F.col("train") - F.col("serve"))
    return (long.groupBy("feature")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("train") != F.col("serve")).alias("differing"),
                 F.coalesce(F.avg(diff), F.lit(0.0)).alias("mean_abs_diff")))


SESSION_FEATURE_TABLE_SQL = """
WITH s AS (
  SELECT *, (event_type IS NOT NULL AND event_type <> 'purchase') AS b
  FROM shop_events WHERE user_session IS NOT NULL AND user_session <> '')
SELECT user_session,
  count(*) FILTER (WHERE b) AS n,
  count(*) FILTER (WHERE b AND event_type = 'view') AS v,
  count(*) FILTER (WHERE b AND event_type = 'cart') AS c,
  (count(*) FILTER (WHERE b AND event_type = 'cart'))::DOUBLE / count(*) FILTER (WHERE b) AS cr,
  count(DISTINCT product_id) FILTER (WHERE b) AS np,
  count(DISTINCT nullif(category_code, '')) FILTER (WHERE b) AS nc,
  count(DISTINCT nullif(brand, '')) FILTER (WHERE b) AS nb,
  coalesce(max(price) FILTER (WHERE b AND price > 0), 0.0) AS pmax,
  coalesce(min(price) FILTER (WHERE b AND price > 0), 0.0) AS pmin,
  max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)::INTEGER AS label
FROM s GROUP BY user_session HAVING count(*) FILTER (WHERE b) > 0
"""

SESSION_FEATURES_ALL_EVENTS_SQL = """
SELECT user_session,
  count(*) AS n,
  count(*) FILTER (WHERE event_type = 'view') AS v,
  count(*) FILTER (WHERE event_type = 'cart') AS c,
  (count(*) FILTER (WHERE event_type = 'cart'))::DOUBLE / count(*) AS cr,
  count(DISTINCT product_id) AS np,
  count(DISTINCT nullif(category_code, '')) AS nc,
  count(DISTINCT nullif(brand, '')) AS nb,
  coalesce(max(price) FILTER (WHERE price > 0), 0.0) AS pmax,
  coalesce(min(price) FILTER (WHERE price > 0), 0.0) AS pmin
FROM shop_events WHERE user_session IS NOT NULL AND user_session <> ''
GROUP BY user_session
"""

SESSION_FEATURES_LEGACY_SQL = """
WITH h AS (SELECT * FROM shop_events ORDER BY event_id LIMIT 2000000),
s AS (SELECT *, NOT coalesce(event_type = 'purchase', false) AS np_row
      FROM h WHERE user_session IS NOT NULL AND user_session <> ''),
f AS (SELECT user_session, event_type AS first_type FROM s
      QUALIFY row_number() OVER (PARTITION BY user_session ORDER BY event_id) = 1),
g AS (
  SELECT user_session,
    count(*) AS rows_,
    count(*) FILTER (WHERE event_type = 'view') AS v,
    count(*) FILTER (WHERE event_type = 'cart') AS c,
    count(DISTINCT product_id) FILTER (WHERE np_row) AS np,
    count(DISTINCT nullif(category_code, '')) FILTER (WHERE np_row) AS nc,
    count(DISTINCT nullif(brand, '')) FILTER (WHERE np_row) AS nb,
    coalesce(max(price) FILTER (WHERE np_row AND price > 0), 0.0) AS pmax,
    coalesce(min(price) FILTER (WHERE np_row AND price > 0), 0.0) AS pmin,
    max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)::INTEGER AS label
  FROM s GROUP BY user_session)
SELECT g.user_session,
  g.rows_ - CASE WHEN f.first_type = 'purchase' THEN 1 ELSE 0 END AS n,
  v, c,
  CASE WHEN g.rows_ - CASE WHEN f.first_type = 'purchase' THEN 1 ELSE 0 END = 0 THEN 0.0
       ELSE c::DOUBLE / (g.rows_ - CASE WHEN f.first_type = 'purchase' THEN 1 ELSE 0 END) END AS cr,
  np, nc, nb, pmax, pmin, label
FROM g JOIN f USING (user_session)
"""

SESSION_LABELS_SQL = """
SELECT user_session, 1::INTEGER AS label, count(*) AS purchases
FROM shop_events
WHERE user_session IS NOT NULL AND user_session <> '' AND event_type = 'purchase'
GROUP BY user_session
"""

LAST_EVENT_TYPE_SQL = """
SELECT user_session, event_id AS last_event_id, event_type AS last_event_type
FROM shop_events WHERE user_session IS NOT NULL AND user_session <> ''
QUALIFY row_number() OVER (PARTITION BY user_session ORDER BY event_id DESC) = 1
"""

FEATURE_VECTORS_SQL = """
SELECT user_session, label,
  [n::DOUBLE, v::DOUBLE, c::DOUBLE, cr, np::DOUBLE, nc::DOUBLE, nb::DOUBLE, pmax, pmin] AS features
FROM (""" + SESSION_FEATURE_TABLE_SQL + """) t
"""

TRAIN_SERVE_SKEW_SQL = """
WITH t AS (""" + SESSION_FEATURE_TABLE_SQL + """),
s AS (""" + SESSION_FEATURES_ALL_EVENTS_SQL + """),
j AS (SELECT t.user_session,
        t.n::DOUBLE AS t_n, s.n::DOUBLE AS s_n, t.v::DOUBLE AS t_v, s.v::DOUBLE AS s_v,
        t.c::DOUBLE AS t_c, s.c::DOUBLE AS s_c, t.cr AS t_cr, s.cr AS s_cr,
        t.np::DOUBLE AS t_np, s.np::DOUBLE AS s_np, t.nc::DOUBLE AS t_nc, s.nc::DOUBLE AS s_nc,
        t.nb::DOUBLE AS t_nb, s.nb::DOUBLE AS s_nb, t.pmax AS t_pmax, s.pmax AS s_pmax,
        t.pmin AS t_pmin, s.pmin AS s_pmin
      FROM t JOIN s USING (user_session)),
l AS (
  SELECT 'n' AS feature, t_n AS a, s_n AS b FROM j UNION ALL
  SELECT 'v', t_v, s_v FROM j UNION ALL
  SELECT 'c', t_c, s_c FROM j UNION ALL
  SELECT 'cr', t_cr, s_cr FROM j UNION ALL
  SELECT 'np', t_np, s_np FROM j UNION ALL
  SELECT 'nc', t_nc, s_nc FROM j UNION ALL
  SELECT 'nb', t_nb, s_nb FROM j UNION ALL
  SELECT 'pmax', t_pmax, s_pmax FROM j UNION ALL
  SELECT 'pmin', t_pmin, s_pmin FROM j)
SELECT feature, count(*) AS sessions, count(*) FILTER (WHERE a <> b) AS differing,
       coalesce(avg(abs(a - b)), 0.0) AS mean_abs_diff
FROM l GROUP BY feature
"""
