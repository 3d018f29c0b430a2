"""Leaving out rows whose key is listed, or has no partner. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.operators import exclusion


@pytest.mark.parametrize("few", [0, 1_000_000])
@pytest.mark.parametrize("most", [1, 1 << 13])
def test_listed_keys_are_left_out_and_all_other_rows_stay(spark, monkeypatch, few, most):
    monkeypatch.setattr(exclusion, "MOST_BITMAPS", most)
    ids = [*range(-3000, 9000), None, None, 7, 7, 8, 8]
    rows = spark.createDataFrame([(f"row {i}", i) for i in ids], "text string, id bigint")
    listed = spark.range(-2000, 8000).where("id % 4 = 0")
    got = exclusion.without_listed(listed, few)(rows)
    assert got.columns == rows.columns
    want = Counter((f"row {i}", i) for i in ids if i is None or i % 4 or not -2000 <= i < 8000)
    assert Counter(map(tuple, got.collect())) == want


def test_only_listed_rows_and_few_others_are_joined(spark):
    listed = spark.range(0, 100_000, 10)
    marked = exclusion._may_be_listed(listed, 10_000)(spark.range(100_000)).where("_listed")
    assert marked.where("id % 10 = 0").count() == 10_000
    assert marked.count() < 15_000


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_rows_with_a_partner_stay_and_few_others(spark, kind):
    ids = [*range(-3000, 9000), None, 50, 50]
    rows = spark.createDataFrame([(f"row {i}", i) for i in ids], "text string, id bigint")
    partners = spark.range(0, 8000, 50).select(F.col("id").cast(kind)).withColumn("more", F.lit(1))
    got = exclusion.with_partners(rows, partners, "id")
    assert got.columns == rows.columns
    want = Counter((f"row {i}", i) for i in ids if i is not None and i % 50 == 0 and 0 <= i < 8000)
    assert Counter(map(tuple, got.join(partners, "id", "left_semi").select("text", "id").collect())) == want
    assert kind == "int" or got.count() < 200
