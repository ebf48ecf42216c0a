"""CSV export parsing and message encoding/decoding on hand-made input."""

from __future__ import annotations

import datetime as dt
import json

from carttrail.sources.export_csv import parse_export_lines

HEADER = "event_time,event_type,product_id,category_code,brand,price,user_id,user_session"


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_binds_by_header_name(spark):
    # Made up for the test: the same event in three export layouts.
    files = {
        "a.csv": [HEADER, "2019-10-01 00:00:00 UTC,view,101,phone,acme,35.79,7,s1"],
        "b.csv": ["﻿user_session,price,brand,category_code,product_id,event_type,user_id,event_time\r",
                  "s1,35.79,acme,phone,101,view,7,2019-10-01 00:00:00 UTC\r"],
        "c.csv": ["event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session",
                  "2019-10-01 00:00:00 UTC,view,101,2053013555631882655,phone,acme,35.79,7,s1"],
    }
    events, quarantine = parse_export_lines(_lines(spark, files))
    got = [r.asDict() for r in events.collect()]
    assert quarantine.count() == 0
    assert len(got) == 3
    for r in got:
        assert (r["user_session"], r["price"], r["product_id"], r["user_id"]) == ("s1", 35.79, 101, 7)
        assert r["event_time"] == dt.datetime(2019, 10, 1)
        assert (r["category_code"], r["brand"], r["event_type"]) == ("phone", "acme", "view")


def test_quoting_blanks_and_quarantine(spark):
    # Made up for the test: deliberately broken lines (bad prices, a short line,
    # bad times, an unclosed quote) next to valid ones.
    files = {"d.csv": [
        HEADER,
        '2019-10-01 00:00:01 UTC,view,1,,"brand, with ""quote""",1.5,7,s2',
        "",
        HEADER,
        "2019-10-01 00:00:02 UTC,view,1,,x,N/A,7,s2",
        '2019-10-01 00:00:03 UTC,view,1,,x,"1,5",7,s2',
        "2019-10-01 00:00:04 UTC,view,1,,x,-,7,s2",
        "2019-10-01 00:00:05 UTC,view,1,,x,2.0,7",
        "bad time,view,1,,x,2.0,7,s2",
        ",view,1,,x,2.0,7,s2",
        '2019-10-01 00:00:06 UTC,view,1,,"unclosed,2.0,7,s2',
        "2019-10-01 00:00:07 UTC,view,1,,x,,7,",
        "2019-10-01 00:00:07 UTC,view,1,,x,,7,",
    ]}
    events, quarantine = parse_export_lines(_lines(spark, files))
    good = {r["line_no"]: r for r in events.collect()}
    assert set(good) == {2, 12, 13}
    assert good[2]["brand"] == 'brand, with "quote"'
    assert good[2]["category_code"] is None
    assert good[12]["price"] is None and good[12]["user_session"] is None
    bad = {r["line_no"]: r["reason"] for r in quarantine.collect()}
    assert set(bad) == {5, 6, 7, 8, 9, 10, 11}
    assert bad[5] == "bad price" and bad[8] == "field count differs from header"


def test_file_without_required_column_is_rejected(spark):
    files = {"e.csv": ["event_time,event_type,product_id,brand,price,user_id,user_session",
                       "2019-10-01 00:00:00 UTC,view,1,x,1.0,7,s1"]}
    events, quarantine = parse_export_lines(_lines(spark, files))
    assert events.count() == 0
    assert [r["reason"] for r in quarantine.collect()] == ["header lacks a required column"]


def _messages(spark, payloads):
    rows = [(None, p, "user_actions", 0, i, dt.datetime(2019, 10, 1), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")


def test_reading_files_numbers_lines_across_splits(spark, tmp_path):
    from carttrail.sources.export_csv import read_export_files

    (tmp_path / "a.csv").write_text("\n".join(f"line {i} of a" for i in range(1, 401)) + "\n")
    (tmp_path / "b.csv").write_text("\r\n".join(f"b{i}" for i in range(1, 51)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        df = read_export_files(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 2
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = {r["line_no"]: r["line"] for r in rows if r["file_name"] == "a.csv"}
    b = {r["line_no"]: r["line"] for r in rows if r["file_name"] == "b.csv"}
    assert a == {i: f"line {i} of a" for i in range(1, 401)}
    assert b == {i: f"b{i}" for i in range(1, 51)}
