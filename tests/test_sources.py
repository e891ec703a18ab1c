"""Readers of raw exports take declared types and fail on what does not fit.  The files are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.sources import scan_csv, scan_csv_dated, scan_csv_drop_index, scan_json_records, sink_scores_csv
from quarry.sources.exports import load_exports


def _file(folder, name: str, text: str) -> str:
    (folder / name).write_text(text, encoding="utf-8")
    return str(folder / name)


def test_csv_keeps_texts_and_types(spark, tmp_path):
    path = _file(tmp_path, "a.csv", '_c0,at,text,x\n0,2026-01-02 03:04:05.000007,"a ""b"", \\c\nd ",1.5\n1,,NA,\n2,,"",\n')
    schema = "_c0 LONG, at TIMESTAMP_NTZ, text STRING, x DOUBLE"
    rows = [tuple(r) for r in scan_csv(spark, path, schema).collect()]
    assert rows == [(0, dt.datetime(2026, 1, 2, 3, 4, 5, 7), 'a "b", \\c\nd ', 1.5), (1, None, "NA", None), (2, None, None, None)]
    assert scan_csv_drop_index(spark, path, schema).columns == ["at", "text", "x"]


def test_dates_in_their_own_format(spark, tmp_path):
    path = _file(tmp_path, "w.csv", "series_id;month;value\ns;01.03.2026;2.5\n")
    assert scan_csv_dated(spark, path, "series_id STRING, month DATE, value DOUBLE").first()["month"] == dt.date(2026, 3, 1)


def test_json_lists_stay_lists(spark, tmp_path):
    path = _file(tmp_path, "r.json", '[{"id": 1, "items": ["salt", "olive oil"]},\n {"id": 2, "items": []}]')
    rows = scan_json_records(spark, path, "id LONG, items ARRAY<STRING>").collect()
    assert [r["items"] for r in rows] == [["salt", "olive oil"], []]


@pytest.mark.parametrize("text", ["id,at\n1,yesterday\n", "id,at\none,2026-01-02 03:04:05.000000\n", "id,when\n1,\n"])
def test_what_does_not_fit_fails(spark, tmp_path, text):
    with pytest.raises(Exception, match="MALFORMED|CSV header|FAILED_READ_FILE"):
        scan_csv(spark, _file(tmp_path, "a.csv", text), "id LONG, at TIMESTAMP_NTZ").collect()


def test_a_missing_export_fails_before_anything_is_written(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_exports(spark, str(tmp_path), f"{tmp_path}/tables")
    assert not (tmp_path / "tables").exists()


def test_scores_are_written_with_a_header(spark, tmp_path):
    scores = spark.createDataFrame([("a", 0.5), ("b", 1.0)], "lead_id STRING, score DOUBLE")
    back = sink_scores_csv(scores, f"{tmp_path}/new/folder/scores")
    assert sorted(map(tuple, back.collect())) == [("a", 0.5), ("b", 1.0)]
