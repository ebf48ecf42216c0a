"""What jobs leave behind: reruns replace rows, and written logs feed the reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from carttrail.plans import ingest, users
from carttrail.sources import export_csv

HEADER = "event_time,event_type,product_id,category_code,brand,price,user_id,user_session"
EVENT = "2019-10-01 00:00:00 UTC,view,101,phone,acme,35.79,7,s1"


def test_rerun_of_csv_files_replaces_their_rows(spark, tmp_path):
    # Made up for the test: a good file, one with a quoted header, and one without a price column.
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    (source / "a.csv").write_text(f"{HEADER}\n{EVENT}\n{EVENT}\n")
    (source / "b.csv").write_text('"' + HEADER.replace(",", '","') + f'"\n{EVENT}\n')
    (source / "c.csv").write_text(HEADER.replace("price,", "") + "\n")
    first = ingest.ingest_csv_folder(spark, str(source), out)
    assert sorted((r.file_name, r.line_no) for r in first.collect()) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2)]
    assert [(r.file_name, r.missing) for r in export_csv.failed_files(spark, out).collect()] == [("c.csv", ["price"])]

    (source / "a.csv").write_text(f"{HEADER}\nno event\n")
    again = ingest.ingest_csv_folder(spark, str(source / "a.csv"), out)
    assert again.count() == 0
    assert [r.file_name for r in export_csv.read_ingested(spark, out).collect()] == ["b.csv"]
    assert [r.line for r in export_csv.read_ingested(spark, out, "quarantine").collect()] == ["no event"]


def test_each_user_is_stored_once(spark, sf001, tmp_path):
    out = str(tmp_path / "features")
    early = users.user_feature_table(spark, sf001, "2019-10-15", out)
    late = users.user_feature_table(spark, sf001, "2019-10-22", out)
    stored = users.stored_user_features(spark, out)
    ids = {r.user_id for r in early.collect()} | {r.user_id for r in late.collect()}
    assert sorted(r.user_id for r in stored.collect()) == sorted(ids)
    assert stored.select(*late.columns).join(late.select("user_id"), "user_id").exceptAll(late).count() == 0
