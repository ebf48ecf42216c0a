"""Purchase scores that can be read as probabilities.

The boosted trees weight purchases up, so their scores run too high.  A second
set of trees, fitted without a fifth of the training sessions, scores that fifth;
a rising curve through these scores and what the sessions did then corrects the
trees that were fitted on all of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carttrail.operators.features import FEATURES
from carttrail.operators.models import fit_gbt, positive_probability, with_numbers
from carttrail.operators.sampling import add_split

CURVE_SEED = 43


def fit_calibrated(train: DataFrame) -> PipelineModel:
    """Fit trees and curve on the training sessions; with too few of them to set any aside, all draw the curve."""
    parts = add_split(train.drop("split"), seed=CURVE_SEED).checkpoint()
    fitted, aside = parts.where("split = 'train'"), parts.where("split = 'test'")
    if aside.isEmpty():
        fitted = aside = parts
    with ThreadPoolExecutor(max_workers=2) as pool:  # two chains of small independent jobs
        trees, judged = pool.map(fit_gbt, [train, fitted])
    scored = judged.transform(with_numbers(aside, FEATURES)).withColumn("label", F.col("label").cast("double"))
    curve = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="label", predictionCol="buy_prob").fit(scored)
    return PipelineModel(stages=[trees, curve])


def calibrated_scores(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Add ``raw_score``, which the trees give, and ``buy_prob``, the corrected probability."""
    scored = model.transform(with_numbers(sessions, FEATURES)).withColumn("raw_score", positive_probability())
    return scored.select(*sessions.columns, "raw_score", "buy_prob")
