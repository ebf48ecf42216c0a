"""Jobs on sessions in progress: the training table, and a model that scores events while a session runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carttrail.functions.columns import SESSION
from carttrail.operators import models
from carttrail.operators.evaluation import precision_recall, roc_auc_value
from carttrail.operators.features import session_features
from carttrail.operators.progress import purchase_intent
from carttrail.operators.sampling import stratified_split
from carttrail.plans.sessions import load_events, write_table
from carttrail.runtime import checkpoint_dir, fresh_name, input_key, work_dir


def purchase_intent_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """At every event the session's features so far and whether a purchase follows, written as a training table."""
    out = output or work_dir(spark, "purchase_intent", input_key(data_dir), fresh_name("run"))
    return write_table(purchase_intent(load_events(spark, data_dir)), out)


def train_intent_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit boosted trees on the events of the training sessions and score those of the held-out sessions.

    ``output`` gets the ``model``, the scored rows (``scores``) and a ``report`` with AUC, precision and recall.
    """
    checkpoint_dir(spark)
    out = output or work_dir(spark, "intent_model", input_key(data_dir), fresh_name("run"))
    split = stratified_split(session_features(load_events(spark, data_dir), "clean"))
    rows = write_table(purchase_intent_table(spark, data_dir).join(split.select(SESSION, "split"), SESSION), f"{out}/rows")
    if rows.where("split = 'train'").isEmpty():
        raise ValueError("no event of a training session: nothing to train on")
    model = models.fit_gbt(rows.where("split = 'train'"), key="event_id")  # a long session's rows spread over all tasks
    model.write().save(f"{out}/model")
    scored = models.gbt_probability(model, rows.where("split = 'test'")).select("event_id", SESSION, "label", "buy_prob")
    scored = write_table(scored, f"{out}/scores")
    auc, at_half = roc_auc_value(scored, "buy_prob")[2], precision_recall(scored, "buy_prob").first()
    spark.createDataFrame([(auc, at_half["precision"], at_half["recall"])], "auc double, precision double, recall double") \
        .write.parquet(f"{out}/report")
    return scored
