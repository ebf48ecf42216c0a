"""Session-level jobs over the event log ``shop_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carttrail.operators import events as ev
from carttrail.operators import features as feat
from carttrail.operators import reports, sampling
from carttrail.runtime import fresh_name, input_key, use_utc, work_dir
from carttrail.sources.tables import read_shop_events


SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 16 * 2**20


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log, read in small splits unless the session sets their size.

    Grouping by session or user first collects the groups of one split in memory, and stored events are
    compressed so well that Spark's usual 128 MB hold many millions of them.
    """
    use_utc(spark)
    if spark.conf.get(SPLIT_CONF, None) is None:
        spark.conf.set(SPLIT_CONF, SPLIT_BYTES)
    return read_shop_events(spark, data_dir)


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean (training) feature table, computed from the event log."""
    return feat.session_features(load_events(spark, data_dir), "clean")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table as Parquet and return it read back from storage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def session_feature_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Nine behaviour features and the purchase label per session, written as the training table."""
    out = output or work_dir(spark, "session_features", input_key(data_dir), fresh_name("run"))
    return write_table(clean_features(spark, data_dir), out)


def session_features_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.session_features(load_events(spark, data_dir), "all_events")


def session_features_legacy(spark: SparkSession, data_dir: str, head: int = 2_000_000) -> DataFrame:
    return feat.session_features_legacy(load_events(spark, data_dir), head)


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.session_labels(load_events(spark, data_dir))


def last_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.last_event_type(load_events(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return feat.feature_vectors(clean_features(spark, data_dir), cols)


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.train_serve_skew(load_events(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.clean_events(load_events(spark, data_dir))


def head_events(spark: SparkSession, data_dir: str, n: int = 2_000_000) -> DataFrame:
    return ev.head_events(load_events(spark, data_dir), n)


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_type_mix(load_events(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load_events(spark, data_dir)
    return reports.dataset_summary(events, feat.session_features(events, "clean"))


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_weight(clean_features(spark, data_dir))


def purchase_rate_by_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purchase_rate_by_cart(clean_features(spark, data_dir))


def cart_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cart_label_crosstab(clean_features(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    return sampling.stratified_split(clean_features(spark, data_dir), test_size, seed)


def balanced_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.balanced_sample(clean_features(spark, data_dir), seed)
