"""Removal of frequent lines against its SQL and a plain version.  All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm.jobs import lines_removed
from quarry.llm.repeated_lines import REPEATED_LINES_SQL, drop_repeated_lines
from tests.conftest import assert_rows_match, duck_for, rows_of

SCHEMA = "doc_id LONG, text STRING, line STRING, n_lines INT"  # the last two clash with inner names


def _key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


@pytest.mark.parametrize(("min_docs", "min_chars"), [(3, 1), (2, 5)])
def test_frequent_lines_go_from_every_document(spark, min_docs, min_chars):
    texts = ["Home\n  about \nfirst", "HOME \r\nAbout\n\nsecond", "home\nÀ propos\nhome", "\n\n", None, "", "À PROPOS\nà propos",
             "about", "same", "same", "same", "\n".join(f"line {i % 700}" for i in range(30000))]
    rows = [(i if i != 5 else None, t, "x", 1) for i, t in enumerate(texts)] + [(8, "same", "x", 1)]
    documents = Counter(k for _, t, *_ in rows for k in {_key(x) for x in (t or "").split("\n")})
    expected = []
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < min_chars or documents[_key(x)] < min_docs]
        expected.append((i, t if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4), min_docs, min_chars)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_an_empty_table_has_no_lines(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_job_equals_its_sql_and_uses_no_python_workers(spark, sf_dir):
    found = lines_removed(spark, sf_dir)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.agg(F.sum("n_dropped")).first()[0] > 0
    assert_rows_match(rows_of(found), duck_for(sf_dir).execute(REPEATED_LINES_SQL).fetchall())
