"""Streaming jobs fed in several arrivals with a stop in between, checked against batch answers."""

from __future__ import annotations

import glob
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.plans import crashes, reports
from crashlens.streaming import jobs


def _split(df, staging, n=4):
    """Write the whole table once as up to ``n`` files, rows of a crash in one file; files ``i`` of
    two tables split alike hold the same crashes."""
    folder = f"{staging}/{uuid.uuid4().hex}"
    df.repartition(n, "CRASH_ID").write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def _drop(path, incoming, i):
    os.makedirs(incoming, exist_ok=True)
    os.rename(path, f"{incoming}/{i:03d}-{os.path.basename(path)}")


@pytest.fixture()
def folders(tmp_root):
    base = f"{tmp_root}/stream-{uuid.uuid4().hex[:8]}"
    return {k: f"{base}/{k}" for k in ("in", "in2", "out", "ckpt", "staging")}


def _feed_and_run(files, incoming, run):
    """Deliver the files in two arrivals, running (and so restarting) the job after each, then
    once more with nothing new."""
    half = len(files) // 2
    for i, path in enumerate(files[:half]):
        _drop(path, incoming, i)
    run()
    for i, path in enumerate(files[half:], start=half):
        _drop(path, incoming, i)
    run()
    return run()


def test_ingest_units_exactly_once(spark, sf0001, folders):
    units = spark.read.parquet(f"{sf0001}/crash_units.parquet")
    f = folders
    out = _feed_and_run(_split(units, f["staging"]), f["in"], lambda: jobs.ingest_units(spark, f["in"], f["out"], f["ckpt"], 1))
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in units.collect())


def test_make_casualty_totals(spark, sf0001, folders):
    units = spark.read.parquet(f"{sf0001}/crash_units.parquet")
    f = folders
    out = _feed_and_run(_split(units, f["staging"]), f["in"],
                        lambda: jobs.maintain_make_casualty_totals(spark, f["in"], f["out"], f["ckpt"], 1))
    want = reports.make_casualty_sums(spark, sf0001)
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in want.collect())


def test_hit_and_run_units_never_count_twice(spark, sf0001, folders):
    units = spark.read.parquet(f"{sf0001}/crash_units.parquet")
    repeated = units.unionByName(units.where(F.col("VEH_HNR_FL") == "Y"))
    f = folders
    out = _feed_and_run(_split(repeated, f["staging"]), f["in"],
                        lambda: jobs.maintain_hit_and_run_units(spark, f["in"], f["out"], f["ckpt"], 1))
    want = units.where(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID", "UNIT_NBR").distinct().count()
    assert out.collect()[0][0] == want


def test_charge_counts(spark, sf0001, folders):
    charges = spark.read.parquet(f"{sf0001}/crash_charges.parquet")
    f = folders
    out = _feed_and_run(_split(charges, f["staging"]), f["in"],
                        lambda: jobs.maintain_charge_counts(spark, f["in"], f["out"], f["ckpt"], 1))
    want = crashes.charge_frequency(spark, sf0001).select("charge_text", "charges")
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in want.collect())


def test_alcohol_zip_pairs_with_either_side_first(spark, sf0001, folders):
    units = spark.read.parquet(f"{sf0001}/crash_units.parquet")
    persons = spark.read.parquet(f"{sf0001}/crash_persons.parquet")
    # Rows of no crash must not pair with each other.
    nowhere = F.lit(None).cast("bigint")
    units = units.unionByName(units.where("CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%'").limit(3).withColumn("CRASH_ID", nowhere))
    persons = persons.unionByName(persons.where("DRVR_ZIP IS NOT NULL").limit(3).withColumn("CRASH_ID", nowhere))
    f = folders

    def run():
        return jobs.maintain_alcohol_zip_pairs(spark, f["in"], f["in2"], f["out"], f["ckpt"], 2)

    u, pp = _split(units, f["staging"]), _split(persons, f["staging"])
    assert len(u) == len(pp) == 4
    # Persons of some crashes arrive before their units, units of others before their persons.
    _drop(u[0], f["in"], 0)
    _drop(pp[1], f["in2"], 1)
    run()
    _drop(pp[0], f["in2"], 0)
    _drop(u[1], f["in"], 1)
    _drop(u[2], f["in"], 2)
    run()
    _drop(u[3], f["in"], 3)
    _drop(pp[2], f["in2"], 2)
    _drop(pp[3], f["in2"], 3)
    out = run()
    want = reports.alcohol_zip_pair_counts(spark, sf0001).where(F.col("pairs") > 0)
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in want.collect())


def test_jobs_without_any_file_yet(spark, folders):
    os.makedirs(folders["in"])
    count = jobs.maintain_hit_and_run_units(spark, folders["in"], folders["out"], folders["ckpt"])
    assert [row[0] for row in count.collect()] == [0]
    units = jobs.ingest_units(spark, folders["in"], folders["out"] + "-units", folders["ckpt"] + "-units")
    assert units.count() == 0 and "CRASH_ID" in units.columns
    totals = jobs.maintain_make_casualty_totals(spark, folders["in"], folders["out"] + "-sums", folders["ckpt"] + "-sums")
    assert totals.count() == 0 and totals.columns == ["VEH_MAKE_ID", "TOT_INJRY_DEATH_VEH_WISE"]
