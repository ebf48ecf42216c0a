"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.runtime import fresh_name, work_dir
from carttrail.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored corpus table as it is."""
    return spark.read.parquet(table_path(data_dir, name))


def whole_text(column: str = "text") -> F.Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared work folder and read it back.

    This cuts the lineage: if an executor is lost, later stages read the table
    again instead of repeating the work behind it.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", fresh_name(label))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
