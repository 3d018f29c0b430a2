"""CSV loading, CSV report folders and the report batch with its restart."""

from __future__ import annotations

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.plans import batch
from crashlens.plans import reports as r
from crashlens.sources import csv as csvio
from crashlens.sources.publish import read_manifest
from crashlens.sources.tables import CrashTables


def test_csv_report_round_trip_replaces_old_content(spark, sf001, tmp_root):
    damages = spark.read.parquet(f"{sf001}/crash_damages.parquet")
    path = f"{tmp_root}/sink"
    csvio.write_csv_report(spark.range(3).selectExpr("'old' AS x"), path)
    back = csvio.csv_round_trip(spark, damages, path)
    assert back.columns == ["CRASH_ID", "DAMAGED_PROPERTY"]
    assert back.where(F.col("CRASH_ID") == "old").count() == 0
    want = Counter((str(c), None if d is None else d.strip(" \t\r\n")) for c, d in damages.collect())
    got = Counter((c, d) for c, d in back.collect())
    assert got == want


def test_csv_report_quotes_and_empty_tables(spark, tmp_root):
    # Made-up free text with separators, quotes, a line break and non-ASCII letters.
    rows = [(1, 'POLE, "LIGHT"'), (2, "FENCE\nGATE"), (3, "CAÑA – CERCA"), (4, None)]
    df = spark.createDataFrame(rows, "CRASH_ID bigint, DAMAGED_PROPERTY string")
    back = csvio.csv_round_trip(spark, df, f"{tmp_root}/quoted")
    assert sorted(back.collect(), key=lambda x: x[0]) == [(str(a), b) for a, b in rows]
    empty = csvio.csv_round_trip(spark, df.limit(0), f"{tmp_root}/empty")
    assert empty.columns == ["CRASH_ID", "DAMAGED_PROPERTY"] and empty.count() == 0


def test_load_crash_tables_binds_by_header(spark, sf001, tmp_root):
    source = f"{tmp_root}/csv-in"
    paths = {}
    for name in schemas.TABLE_NAMES:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        reordered = df.select(*reversed(df.columns), F.lit("x").alias("EXTRA_NOTE"))
        reordered.coalesce(1).write.mode("overwrite").options(**csvio.CSV_OPTIONS).options(
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{source}/{name}")
        paths[name] = f"{source}/{name}"
    counts = {row.table_name: row.rows for row in csvio.load_crash_tables(spark, paths, f"{tmp_root}/typed").collect()}
    for name in schemas.TABLE_NAMES:
        original = spark.read.parquet(f"{sf001}/{name}.parquet")
        loaded = spark.read.parquet(f"{tmp_root}/typed/{name}.parquet")
        assert counts[name] == original.count()
        assert loaded.columns == [*schemas.column_names(name), "EXTRA_NOTE"]
        assert [f.dataType.simpleString() for f in loaded.schema.fields][:-1] == [t for _, t in schemas.COLUMNS[name]]
        cols = schemas.column_names(name)
        assert original.select(*cols).exceptAll(loaded.select(*cols)).count() == 0


def test_load_turns_bad_numbers_into_null(spark, tmp_root):
    path = f"{tmp_root}/bad.csv"
    with open(path, "w") as f:
        # Made-up extract rows: a non-integer count and a zip code with a leading zero.
        f.write("UNIT_NBR,CRASH_ID,DRVR_ZIP,DEATH_CNT,PRSN_NBR\n1,10000001,07302,1.5,1\n2,10000002,,x,2\n")
    df = csvio.read_crash_csv(spark, path, schemas.PERSONS)
    assert [tuple(x) for x in df.orderBy("UNIT_NBR").collect()] == [
        (10000001, 1, 1, None, "07302"), (10000002, 2, 2, None, None)]


def test_batch_stores_every_report(spark, sf001, tmp_root):
    root = f"{tmp_root}/reports"
    summary = {row.report_id: row.rows for row in batch.crash_report_batch(spark, sf001, root).collect()}
    assert sorted(summary) == list(range(1, 11))
    for report_id, query in batch.REPORTS.items():
        assert summary[report_id] == query(spark, sf001).count()
    answers = {row.report_id: row.answer for row in batch.report_answers(spark, root).collect()}
    assert answers[1] == str(r.male_fatality_count(spark, sf001).first()[0])
    assert answers[4] == str(r.licensed_hit_and_run_count(spark, sf001).first()[0])
    assert answers[5] == r.top_non_female_state(spark, sf001).first()[0]


def test_resume_finishes_a_stopped_batch(spark, sf001, tmp_root):
    root = f"{tmp_root}/resume"
    tables = CrashTables(spark, folder=sf001)
    # An earlier run on another delivery (every row twice) left report 6 stale, and the current
    # run stopped after reports 1-3.
    doubled = CrashTables(spark, frames={n: tables.table(n).unionByName(tables.table(n))
                                      for n in schemas.TABLE_NAMES})
    batch.run_crash_reports(spark, doubled, root, [6])
    batch.run_crash_reports(spark, tables, root, [1, 2, 3])
    before = {i: read_manifest(spark, batch.report_folder(root, i))["run_id"] for i in (1, 2, 3)}
    summary = {row.report_id: row.rows for row in batch.resume_crash_reports(spark, tables, root).collect()}
    for report_id, query in batch.REPORTS.items():
        assert summary[report_id] == query(spark, tables).count()
    after = {i: read_manifest(spark, batch.report_folder(root, i))["run_id"] for i in batch.REPORTS}
    assert all(after[i] == before[i] for i in (1, 2, 3))
    batch.resume_crash_reports(spark, tables, root)
    again = {i: read_manifest(spark, batch.report_folder(root, i))["run_id"] for i in batch.REPORTS}
    assert again == after
    names = os.listdir(batch.report_folder(root, 6))
    assert sum(1 for n in names if n.startswith("part-")) >= 1 and "_manifest" in names


def test_report_answers_match_sql(spark, sf001, duck001, tmp_root):
    from tests.compare import assert_same_rows
    answers = batch.crash_report_answers(spark, sf001, f"{tmp_root}/answers")
    assert_same_rows(answers, duck001, batch.CRASH_REPORT_ANSWERS_SQL)


def test_header_only_extract_keeps_declared_types(spark, tmp_root):
    path = f"{tmp_root}/header-only.csv"
    with open(path, "w") as f:
        f.write("CRASH_ID,UNIT_NBR,DEATH_CNT,VEH_MAKE_ID\n")
    df = csvio.read_crash_csv(spark, path, schemas.UNITS)
    assert [(x.name, x.dataType.simpleString()) for x in df.schema.fields] == [
        ("CRASH_ID", "bigint"), ("UNIT_NBR", "int"), ("VEH_MAKE_ID", "string"), ("DEATH_CNT", "int")]
    assert df.count() == 0


def test_inferred_read_guesses_types_the_typed_load_keeps_text(spark, tmp_root):
    path = f"{tmp_root}/zips.csv"
    with open(path, "w") as f:
        # Made-up person rows: an all-digit zip column with a leading zero, and a time of death.
        f.write("CRASH_ID,UNIT_NBR,PRSN_NBR,DRVR_ZIP,PRSN_DEATH_TIME,PRSN_AGE\n1,1,1,01234,21:40:00,NA\n2,1,1,76010,,34\n")
    inferred = csvio.read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["DRVR_ZIP"] == "int"
    typed = csvio.read_crash_csv(spark, path, schemas.PERSONS)
    assert [tuple(r) for r in typed.orderBy("CRASH_ID").select("DRVR_ZIP", "PRSN_DEATH_TIME", "PRSN_AGE").collect()] == [
        ("01234", "21:40:00", "NA"), ("76010", None, "34")]


def test_scratch_folders_are_new_and_under_the_checkpoint_dir(spark):
    from crashlens.sources.workspace import checkpoint_root, fresh_folder

    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark))


def test_analyses_run_on_csv_extracts(spark, sf0001, tmp_root):
    paths = {}
    for name in schemas.TABLE_NAMES:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        df.write.mode("overwrite").options(**csvio.CSV_OPTIONS).options(
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp_root}/extracts/{name}")
        paths[name] = f"{tmp_root}/extracts/{name}"
    from_csv = csvio.csv_crash_tables(spark, paths)
    for query in (r.speeding_makes, r.body_style_ethnicity, r.insured_damage_crash_count):
        assert sorted(query(spark, from_csv).collect()) == sorted(query(spark, sf0001).collect())


def test_replacing_a_folder_moves_the_old_content_aside(spark, tmp_root):
    path = f"{tmp_root}/replaced/report"
    csvio.write_csv_report(spark.range(2).selectExpr("'old' AS x"), path)
    csvio.write_csv_report(spark.range(3).selectExpr("'new' AS x"), path)
    assert sorted(r.x for r in csvio.read_csv_report(spark, path).collect()) == ["new"] * 3
    superseded = [os.path.join(d, "report") for d in glob.glob(f"{tmp_root}/replaced/_superseded/*")]
    assert len(superseded) == 1
    assert [r.x for r in csvio.read_csv_report(spark, superseded[0]).collect()] == ["old"] * 2
