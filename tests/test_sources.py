"""Readers on hand-built inputs with odd rows. All rows are made up for the tests."""

import datetime as dt

from tablier.sources.reports import classify_responses, scan_fields, scan_records
from tablier.sources.sheets import read_grid

T0 = dt.datetime(2025, 5, 1, 10, 0)
SCHEMA = "response_id long, report_kind string, period_from date, period_to date, include_high boolean, fetched_at timestamp_ntz, http_status int, body string"


def responses(spark, bodies):
    d = dt.date(2025, 5, 1)
    rows = [(i, "load_hourly", d, d, False, T0 + dt.timedelta(minutes=i), status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def test_classify_and_scan_odd_bodies(spark):
    df = responses(spark, [
        (200, '{"data": [{"HourOpen": "12 всего", "DishSumInt": 1.50, "X": 1E3, "Y": true, "Z": null, "W": -0.0}]}'),
        (500, "<html>error</html>"),
        (200, '{"data": [{"HourOpen": "1'),
        (200, '[{"HourOpen": "1"}]'),
        (200, '{"status": "ok"}'),
        (200, '{"data": []}'),
        (200, '{"data": [{"a": 1}]} trailing'),
        (200, '{"data": [7, "x", {"HourOpen": "09"}]}'),
        (200, '{"data": 5}'),
    ])
    reasons = {r.response_id: r.reason for r in classify_responses(df).collect()}
    assert reasons == {0: None, 1: "status", 2: "unreadable", 3: "unreadable", 4: "no_data", 5: None, 6: "unreadable", 7: None, 8: "no_data"}
    fields = {(r.response_id, r.record_no, r.field): r.value for r in scan_fields(df).collect()}
    assert fields == {
        (0, 0, "HourOpen"): "12 всего", (0, 0, "DishSumInt"): "1.50", (0, 0, "X"): "1E3", (0, 0, "Y"): "true",
        (0, 0, "Z"): None, (0, 0, "W"): "-0.0", (7, 2, "HourOpen"): "09",
    }
    recs = {(r.response_id, r.record_no): r.HourOpen for r in scan_records(df, ["load_hourly"], ["HourOpen", "Missing.Field"]).collect()}
    assert recs == {(0, 0): "12 всего", (7, 2): "09"}
    assert "Missing_Field" in scan_records(df, None, ["Missing.Field"]).columns


def test_grid_skips_header_and_short_rows(spark):
    rows = [
        (1, "s", 1, ["Day", "a", "b", "c", "d", "Place", "e", "f"]),
        (2, "s", 2, ["1.1.25", "1", "2", "3", "4", "A", "5", "6", "extra"]),
        (3, "s", 3, ["1.1.25", "1"]),
        (4, "s", 4, [""] * 8),
        (5, "t", 1, ["2.1.25", "1", "2", "3", "4", "B", "5", "6"]),
    ]
    sheet = spark.createDataFrame(rows, "row_id long, sheet_name string, row_no int, cells array<string>")
    got = {r.row_id: (r.day, r.place) for r in read_grid(sheet, {0: "day", 5: "place"}).collect()}
    assert got == {2: ("1.1.25", "A"), 4: ("", "")}


def test_quarantine_sets_aside_failed_and_unreadable_responses(spark):
    from tablier.plans.responses import quarantine

    df = responses(spark, [(200, '{"data": []}'), (401, '{"error": "token expired"}'), (200, '{"data": [{'), (200, '{"x": 1}')])
    got = {(r.response_id, r.reason) for r in quarantine(df).collect()}
    assert got == {(1, "status"), (2, "unreadable")}
