"""Churn model on the user feature table: boosted trees, per-user probability and top factors.

The model uses the 18 numeric profile columns plus ``top1_category`` as a
category (indexed by frequency).

Top factors explain one prediction by occlusion: each feature in turn is set to
its training baseline (the mean, or the most frequent category) and the user is
scored again; the features whose replacement lowers the probability most are
the ones that raise it most.  This costs one extra scoring pass over
``users x features`` rows and keeps every user's work to a bounded group of
19 rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carttrail.operators.models import canonical_layout, positive_probability
from carttrail.operators.users import CHURN_FEATURES

CATEGORY = "top1_category"
ALL_FEATURES = [*CHURN_FEATURES, CATEGORY]
GBT_CHURN_PARAMS = {"maxIter": 150, "maxDepth": 5, "stepSize": 0.08, "subsamplingRate": 0.8,
                    "featureSubsetStrategy": "0.8", "seed": 42}


@dataclass
class ChurnModel:
    pipeline: PipelineModel
    baselines: dict


def _with_average(df: DataFrame) -> DataFrame:
    """The average of a crawler can be too large for the user table's column; here it is worked out as a double."""
    average = F.try_divide(F.col("total_events").cast("double"), F.col("n_sessions").cast("double"))
    return df.withColumn("avg_events_per_session", F.coalesce(F.col("avg_events_per_session").cast("double"), average))


def _numeric(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_x_{c}")
                            for c in CHURN_FEATURES],
                     F.coalesce(F.col(CATEGORY), F.lit("")).alias("_x_cat"))


def fit_churn(train: DataFrame, label: str = "is_churn") -> ChurnModel:
    """Fit the churn pipeline (category indexer, assembler, boosted trees)."""
    data = _numeric(_with_average(canonical_layout(train, "user_id"))).withColumn("_label", F.col(label).cast("double"))
    n_cats = data.select("_x_cat").distinct().count()
    indexer = StringIndexer(inputCol="_x_cat", outputCol="_x_cat_idx", handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=[f"_x_{c}" for c in CHURN_FEATURES] + ["_x_cat_idx"],
                                outputCol="_vec")
    gbt = GBTClassifier(featuresCol="_vec", labelCol="_label", lossType="logistic",
                        maxBins=max(32, n_cats + 2), **GBT_CHURN_PARAMS)
    pipeline = Pipeline(stages=[indexer, assembler, gbt]).fit(data)
    means = data.agg(*[F.avg(f"_x_{c}").alias(c) for c in CHURN_FEATURES]).first().asDict()
    top_cat = (data.groupBy("_x_cat").count().orderBy(F.desc("count"), "_x_cat")
               .limit(1).first())
    baselines = {**{k: float(v or 0.0) for k, v in means.items()},
                 CATEGORY: top_cat["_x_cat"] if top_cat else ""}
    return ChurnModel(pipeline=pipeline, baselines=baselines)


def churn_probability(model: ChurnModel, users: DataFrame, out: str = "churn_probability") -> DataFrame:
    scored = model.pipeline.transform(_numeric(_with_average(users)))
    return scored.select(*users.columns, positive_probability().alias(out))


def top_factors(model: ChurnModel, users: DataFrame, k: int = 3, key: str = "user_id") -> DataFrame:
    """(user_id, rank, feature, contribution) for the ``k`` features that raise each probability most."""
    names = ALL_FEATURES
    base = churn_probability(model, _with_average(users), "_p0")
    variant = F.posexplode(F.array(*[F.lit(n) for n in names])).alias("_i", "_feature")
    long = base.select("*", variant)
    replaced = long.select(
        key, "_p0", "_feature",
        *[F.when(F.col("_feature") == F.lit(c), F.lit(model.baselines[c]))
          .otherwise(F.col(c)).alias(c) for c in names])
    scored = churn_probability(model, replaced, "_p1")
    contrib = scored.select(key, "_feature", (F.col("_p0") - F.col("_p1")).alias("contribution"))
    # Each window partition is one user's 19 rows.
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("contribution"), "_feature"))
    return (contrib.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(key, F.col("rank").cast("int").alias("rank"),
                    F.col("_feature").alias("feature"), "contribution"))


def factor_columns(factors: DataFrame, k: int = 3, key: str = "user_id") -> DataFrame:
    """One row per user with top_factor1 .. top_factor{k}."""
    grouped = factors.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("rank", "feature"))).alias("_f"))
    return grouped.select(key, *[F.element_at("_f", i + 1)["feature"].alias(f"top_factor{i + 1}")
                                 for i in range(k)])


def prediction_rows(model: ChurnModel, users: DataFrame, end: str, key: str = "user_id") -> DataFrame:
    """Churn prediction table rows: probability (5 places), Yes/No at 0.5, date and top factors."""
    probs = churn_probability(model, users.select(key, *ALL_FEATURES), "_p")
    preds = probs.select(
        key, F.round("_p", 5).cast("decimal(6,5)").alias("churn_probability"),
        F.when(F.col("_p") >= 0.5, F.lit("Yes")).otherwise(F.lit("No")).alias("prediction_label"),
        F.to_date(F.lit(end)).alias("predict_dt"))
    factors = factor_columns(top_factors(model, users.select(key, *ALL_FEATURES)))
    return preds.join(factors, key, "left")

