"""Data-quality jobs: dedupe, validation report and copies, profiling, counter checks."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from crashlens import schemas
from crashlens.plans import quality as qa
from crashlens.sources.tables import CrashTables
from tests.compare import assert_same_rows


def test_distinct_units_and_persons(spark, sf001, duck001):
    assert_same_rows(qa.distinct_units(spark, sf001), duck001, qa.DISTINCT_UNITS_SQL)
    assert_same_rows(qa.distinct_persons(spark, sf001), duck001, qa.DISTINCT_PERSONS_SQL)


def test_injury_count_consistency(spark, sf001, duck001):
    assert_same_rows(qa.injury_count_consistency(spark, sf001), duck001, qa.INJURY_COUNT_CONSISTENCY_SQL)


def test_validation_report_and_copies(spark, sf001, duck001, tmp_root):
    out = f"{tmp_root}/validated"
    report = qa.validate_crash_extracts(spark, sf001, out)
    assert_same_rows(report, duck001, qa.VALIDATE_CRASH_EXTRACTS_SQL)
    for name in schemas.TABLE_NAMES:
        valid = qa.read_validated(spark, out, name).count()
        quarantined = qa.read_validated(spark, out, name, "quarantine").count()
        assert valid + quarantined == pq.ParquetFile(f"{sf001}/{name}.parquet").metadata.num_rows


def test_validation_quarantines_rows_with_missing_keys(spark):
    # Made-up rows: a person with no person number and a charge with no unit number.
    frames = {
        schemas.UNITS: spark.createDataFrame([(1, 1), (1, 1), (2, 1)], "CRASH_ID bigint, UNIT_NBR int"),
        schemas.PERSONS: spark.createDataFrame(
            [(1, 1, 1), (1, 1, None), (3, 1, 1)], "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int"),
        schemas.CHARGES: spark.createDataFrame([(1, None, "SPEEDING"), (2, 1, None)],
                                               "CRASH_ID bigint, UNIT_NBR int, CHARGE string"),
        schemas.DAMAGES: spark.createDataFrame([(9, "FENCE"), (1, None)], "CRASH_ID bigint, DAMAGED_PROPERTY string"),
        schemas.ENDORSEMENTS: spark.createDataFrame([], "CRASH_ID bigint, UNIT_NBR int, DRVR_LIC_ENDORS_ID string"),
        schemas.RESTRICTIONS: spark.createDataFrame([(2, 1, "NONE")], "CRASH_ID bigint, UNIT_NBR int, DRVR_LIC_RESTRIC_ID string"),
    }
    rows = {r.table_name: r for r in qa.validation_report(spark, CrashTables(spark, frames=frames)).collect()}
    assert (rows["crash_units"].rows, rows["crash_units"].repeated_rows) == (3, 1)
    assert (rows["crash_persons"].missing_key_rows, rows["crash_persons"].orphan_rows) == (1, 1)
    assert (rows["crash_charges"].missing_key_rows, rows["crash_charges"].orphan_rows) == (1, 1)
    assert rows["crash_damages"].orphan_rows == 1
    assert rows["crash_endorsements"].rows == 0


def test_sentinel_profile_matches_brute_force(spark, sf001):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in qa.sentinel_profile(spark, sf001).collect()}
    for name in schemas.TABLE_NAMES:
        pdf = pq.read_table(f"{sf001}/{name}.parquet").to_pandas()
        for column, sql_type in schemas.COLUMNS[name]:
            if sql_type != "string":
                continue
            values = pdf[column].astype(object)
            present = [v for v in values if v is not None and v == v]
            want = (
                len(values),
                len(values) - len(present),
                sum(1 for v in present if v == "NA"),
                sum(1 for v in present if v.strip().upper() == "UNKNOWN"),
                sum(1 for v in present if v.strip() == ""),
                len(set(present)),
            )
            assert got[(name, column)] == want, (name, column)


# Made-up rows.
def test_repeated_rows_are_found_without_moving_whole_rows(spark):
    schema = schemas.struct_type(schemas.DAMAGES)
    frames = {name: spark.createDataFrame([], schemas.struct_type(name)) for name in schemas.TABLE_NAMES}
    frames[schemas.DAMAGES] = spark.createDataFrame([(1, "A"), (1, "A"), (1, None), (1, None), (None, "A"), (2, "A")], schema)
    checks = qa.extract_checks(CrashTables(spark, frames=frames), schemas.DAMAGES)
    assert {r["metric"]: r["value"] for r in checks.collect()}["repeated_rows"] == 2
    moved = [line for line in checks._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("DAMAGED_PROPERTY" in line for line in moved)


def test_validated_copies_are_written_without_a_sort(spark, tmp_path):
    frames = {name: spark.createDataFrame([], schemas.struct_type(name)) for name in schemas.TABLE_NAMES}
    rows = [(1, "A"), (None, "B"), (None, None), (3, None)]
    frames[schemas.DAMAGES] = spark.createDataFrame(rows, schemas.struct_type(schemas.DAMAGES))
    qa.write_validated_copies(spark, CrashTables(spark, frames=frames), str(tmp_path))
    for status, missing in (("valid", False), ("quarantine", True)):
        stored = qa.read_validated(spark, str(tmp_path), schemas.DAMAGES, status)
        assert Counter(map(tuple, stored.collect())) == Counter(r for r in rows if (r[0] is None) == missing)
    for name in schemas.TABLE_NAMES:
        if name != schemas.DAMAGES:
            assert qa.read_validated(spark, str(tmp_path), name).count() == 0
