"""Values at the edge of what the helpers must keep exact, on invented rows."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from carttrail.functions.ranking import first_n
from carttrail.operators.users import user_spend
from carttrail.runtime import input_key, unless_missing
from carttrail.sources.export_csv import parse_export_lines
from carttrail.sources.tables import read_table
from tests.helpers import events_df


def test_dense_ids_near_the_largest_long(spark):
    ids = spark.range(2**62, 2**62 + 3000)
    assert ids.where(first_n(ids, "id", "id", 1234)).agg(F.max("id"), F.count("*")).first() == (2**62 + 1233, 1234)


def test_mean_price_is_rounded_once(spark):
    prices = [1.0] * 199 + [1.99]  # the mean is 1.00495
    rows = [(i, i, "view", 1, "c", "b", p, 1, "s") for i, p in enumerate(prices)]
    assert str(user_spend(events_df(spark, rows), "2019-10-22").first()["avg_price"]) == "1.00"


def test_csv_line_with_empty_first_field_and_quoted_header(spark):
    header = '"brand",event_time,event_type,product_id,category_code,price,user_id,user_session'
    lines = [("f", 1, header), ("f", 2, ",2019-10-01 00:00:00 UTC,view,5,a.b,1.5,7,s"),
             ("f", 3, '"x, ""y""",2019-10-01 00:00:00 UTC,view,5,,1.5,7,s')]
    events, quarantine = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [(r.brand, r.category_code, r.user_id) for r in events.orderBy("line_no").collect()] == [
        (None, "a.b", 7), ('x, "y"', None, 7)]
    assert quarantine.count() == 0


def test_stored_export_lines_all_arrive(spark, sf01):
    events, _ = parse_export_lines(read_table(spark, sf01, "export_lines"))
    assert events.count() == 4098


def test_keys_of_uris_do_not_depend_on_the_working_folder(monkeypatch, tmp_path):
    before = input_key("s3://bucket/shop")
    monkeypatch.chdir(tmp_path)
    assert input_key("s3://bucket/shop") == before
    assert input_key("shop") == input_key(os.path.join(str(tmp_path), "shop"))


def test_only_a_missing_path_counts_as_nothing_stored(spark, tmp_path):
    with pytest.raises(AnalysisException) as missing:
        spark.read.parquet(str(tmp_path / "none"))
    unless_missing(missing.value)
    with pytest.raises(AnalysisException) as other:
        spark.range(1).select("no_such_column")
    with pytest.raises(AnalysisException):
        unless_missing(other.value)
