"""Restarts, stale input and unusual values. The texts and rows are made up for the tests."""

from __future__ import annotations

import gzip
from collections import Counter

from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions.parse import decimal_value
from crashlens.functions.text import normalise_text
from crashlens.operators import descending, global_rank
from crashlens.plans import approx, batch
from crashlens.sources.csv import csv_round_trip, files_by_header, read_csv_report, read_text_csv
from crashlens.sources.publish import input_signature
from crashlens.sources.tables import CrashTables
from crashlens.streaming.runner import changelog_writer


def test_resume_replaces_reports_of_other_input_over_the_same_files(spark, sf0001, tmp_path):
    tables = CrashTables(spark, folder=sf0001)
    doubled = CrashTables(spark, frames={n: tables.table(n).unionByName(tables.table(n)) for n in schemas.TABLE_NAMES})
    filtered = CrashTables(spark, frames={n: tables.table(n).where("CRASH_ID % 2 = 0") for n in schemas.TABLE_NAMES})
    resumed, clean = f"{tmp_path}/resumed", f"{tmp_path}/clean"
    batch.run_crash_reports(spark, doubled, resumed, [6, 10])
    batch.run_crash_reports(spark, filtered, resumed, [1, 3])
    batch.resume_crash_reports(spark, tables, resumed)
    batch.run_crash_reports(spark, tables, clean)
    for report_id in batch.REPORTS:
        got, want = (read_csv_report(spark, batch.report_folder(root, report_id)).collect() for root in (resumed, clean))
        assert Counter(map(tuple, got)) == Counter(map(tuple, want)), report_id


def test_a_value_that_moves_to_an_empty_column_makes_reports_stale(spark, sf0001):
    tables = CrashTables(spark, folder=sf0001)
    frames = {name: tables.table(name) for name in schemas.TABLE_NAMES}

    def with_counts(injured, killed) -> str:
        counts = {"TOT_INJRY_CNT": F.lit(injured).cast("int"), "DEATH_CNT": F.lit(killed).cast("int")}
        return input_signature(CrashTables(spark, frames=frames | {schemas.UNITS: tables.units.withColumns(counts)}))

    assert with_counts(5, None) != with_counts(None, 5)
    assert with_counts(5, None) == with_counts(5, None)


def test_files_of_a_folder_are_known_without_reading_them(spark, sf0001, tmp_path):
    for name in schemas.TABLE_NAMES:
        (tmp_path / f"{name}.parquet").write_bytes(b"no table")
    first = input_signature(CrashTables(spark, folder=str(tmp_path)))
    assert first == input_signature(CrashTables(spark, folder=str(tmp_path)))
    (tmp_path / f"{schemas.DAMAGES}.parquet").write_bytes(b"another length")
    assert first != input_signature(CrashTables(spark, folder=str(tmp_path)))


def test_replayed_batch_is_computed_but_stored_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            seen.add(1)
            yield row

    rows = spark.range(5)
    counted = spark.createDataFrame(rows.rdd.mapPartitions(count), rows.schema)
    write = changelog_writer(str(tmp_path / "log"))
    write(counted, 0)
    write(counted, 0)
    assert seen.value == 10
    assert spark.read.parquet(str(tmp_path / "log")).count() == 5


def test_global_rank_with_a_column_outside_the_order(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("n"), F.col("id").alias("k"), F.rand(3).alias("other"))
    ranks = global_rank(rows, descending("n", "k"), partitions=7)
    low, high, different = ranks.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert (low, high, different) == (1, 300_000, 300_000)


def test_files_with_other_column_orders_load_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CRASH_ID,DAMAGED_PROPERTY\n1,FENCE\n")
    (tmp_path / "b.csv").write_text("DAMAGED_PROPERTY,CRASH_ID\nGATE,4\n")
    got = read_text_csv(spark, str(tmp_path)).select("CRASH_ID", "DAMAGED_PROPERTY").collect()
    assert sorted(map(tuple, got)) == [("1", "FENCE"), ("4", "GATE")]


def test_headers_come_from_the_first_lines(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("X,Y\n1,2\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"Y,X\n3,4\n"))
    (tmp_path / "empty.csv").write_text("")
    assert {h: len(files) for h, files in files_by_header(spark, str(tmp_path)).items()} == {"X,Y": 1, "Y,X": 1}
    assert sorted(map(tuple, read_text_csv(spark, str(tmp_path)).select("X", "Y").collect())) == [("1", "2"), ("4", "3")]


def test_empty_text_and_null_stay_apart_in_csv(spark, tmp_path):
    df = spark.createDataFrame([("1", ""), ("2", None), ("3", "x")], "a string, b string")
    assert sorted(map(tuple, csv_round_trip(spark, df, str(tmp_path / "r")).collect())) == [("1", ""), ("2", None), ("3", "x")]


def test_small_makes_are_counted_exactly(spark, sf001):
    units = CrashTables(spark, folder=sf001).units
    exact = {r[0]: r[1] for r in units.groupBy("VEH_MAKE_ID").agg(F.countDistinct("CRASH_ID")).collect()}
    for make, estimate in approx.approx_distinct_crashes_by_make(spark, sf001).collect():
        assert estimate == exact[make] if exact[make] < 100 else abs(estimate / exact[make] - 1) < 0.05


def test_values_at_the_edges(spark):
    df = spark.createDataFrame([("straße é",)], "t string")
    assert df.select(normalise_text(F.col("t"))).first()[0] == "STRAßE É"
    numbers = spark.createDataFrame([("0.0799999999999999",), ("0.080",), ("1" * 30,), ("x",)], "t string")
    over = [r[0] for r in numbers.select(decimal_value(F.col("t")) >= F.lit("0.08").cast("decimal(38,12)")).collect()]
    assert over == [False, True, True, None]
