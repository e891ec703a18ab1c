"""Distinct values and nulls of each column."""

from __future__ import annotations

from quarry.operators.profiling import column_cardinality


def test_each_column_is_counted_on_its_own(spark):
    rows = [(1, "a", None), (1, None, None), (2, "a", None), (None, "b", None)]
    found = column_cardinality(spark.createDataFrame(rows, "x INT, y STRING, z DOUBLE"), ["x", "y", "z"])
    assert "Expand" not in found._jdf.queryExecution().toString()
    assert sorted(map(tuple, found.collect())) == [("x", 2, 1), ("y", 2, 1), ("z", 0, 4)]
    empty = column_cardinality(spark.createDataFrame([], "x INT"), ["x"])
    assert [tuple(r) for r in empty.collect()] == [("x", 0, 0)]
