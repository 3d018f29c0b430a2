"""Approximate answers checked against exact brute-force values within their stated bounds."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

from crashlens.plans import approx
from crashlens.plans import vehicles as v


def test_distinct_crashes_estimates_within_bound(spark, sf001):
    exact = {r[0]: r[1] for r in v.distinct_crashes_per_make(spark, sf001).collect()}
    est = {r[0]: r[1] for r in approx.approx_distinct_crashes_by_make(spark, sf001).collect()}
    assert set(est) == set(exact)
    for make, n in exact.items():
        if n < 100:
            assert est[make] == n
        else:
            assert abs(est[make] - n) <= 0.05 * n


def test_distinct_crashes_estimate_on_a_large_group(spark):
    # Made-up units: one make in 50,000 crashes, so the sketch, not the exact recount, answers.
    df = spark.range(50000).selectExpr("id AS CRASH_ID", "1 AS UNIT_NBR", "'FORD' AS VEH_MAKE_ID")
    est = approx.approx_distinct_crashes_by_make(spark, {"crash_units": df}).collect()
    assert len(est) == 1 and abs(est[0][1] - 50000) <= 2500


def test_top_driver_zips_include_and_exclude(spark, sf001):
    zips = pq.read_table(f"{sf001}/crash_persons.parquet", columns=["DRVR_ZIP"]).to_pandas()["DRVR_ZIP"].dropna()
    counts = zips.value_counts()
    n = len(zips)
    got = {r[0]: r[1] for r in approx.approx_top_driver_zips(spark, sf001).collect()}
    for z, c in counts.items():
        share = c / n
        if share >= 0.01:
            assert z in got and abs(got[z] - c) <= 0.05 * c
        if share < 0.005:
            assert z not in got


def test_age_quantiles_within_rank_bound(spark, sf001):
    pdf = pq.read_table(f"{sf001}/crash_persons.parquet").to_pandas().astype({"PRSN_TYPE_ID": object, "PRSN_AGE": object})
    d = pdf[pdf["PRSN_TYPE_ID"].fillna("").str.startswith("DRIVER")].drop_duplicates(["CRASH_ID", "UNIT_NBR", "PRSN_NBR"])
    ages = sorted(int(a.strip()) for a in d["PRSN_AGE"].dropna() if a.strip().isdigit() and len(a.strip()) <= 3)
    n = len(ages)
    got = approx.approx_age_quantiles(spark, sf001).collect()
    assert [r.quantile for r in got] == list(approx.AGE_QUANTILES)
    for r in got:
        lo = max(0, math.floor((r.quantile - 0.01) * n))
        hi = min(n - 1, math.ceil((r.quantile + 0.01) * n))
        assert r.age in ages[lo:hi + 1]


def test_age_quantiles_empty(spark):
    df = spark.createDataFrame([], "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string, PRSN_AGE string")
    assert approx.approx_age_quantiles(spark, {"crash_persons": df}).count() == 0
