"""Removing copies. All rows are made up for the test."""

from __future__ import annotations

from crashlens.operators import distinct_by_key


def test_copies_are_looked_for_after_rows_are_dealt_out_by_key(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (None, "b"), (None, "b")], "k int, v string")
    found = distinct_by_key(rows, ["k"], ["v"])
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a"), (2, None), (None, "b")]
    exchange = distinct_by_key(rows, ["k"], ["v"])._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(k")
    assert len(exchange) == 2 and "Aggregate" not in exchange[1]
