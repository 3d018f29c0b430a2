"""Replacing reissued crashes in the stored tables. The crashes and rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.plans import batch, corrections
from crashlens.sources.snapshots import latest_version, publish_version, read_version
from crashlens.sources.tables import CrashTables


def contents(tables: CrashTables) -> dict[str, Counter]:
    return {name: Counter(map(tuple, tables.table(name).collect())) for name in schemas.TABLE_NAMES}


def keyed(spark, name: str, crashes: list) -> "DataFrame":
    """Rows that have a crash number, a first unit and nothing else."""
    schema = schemas.struct_type(name)
    fixed = {"UNIT_NBR": 1, "PRSN_NBR": 1}
    return spark.createDataFrame([tuple({"CRASH_ID": c, **fixed}.get(f.name) for f in schema) for c in crashes], schema)


@pytest.fixture
def store(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    tables = CrashTables(spark, folder=sf0001)
    publish_version(spark, root, {name: tables.table(name) for name in schemas.TABLE_NAMES}, 0)
    return root


def delivery_of(tables: CrashTables) -> dict:
    """Every third crash without its second units, and each of them once more as a new crash."""
    rows = {}
    for name in schemas.TABLE_NAMES:
        chosen = tables.table(name).where("CRASH_ID % 3 = 0")
        chosen = chosen.where("UNIT_NBR <> 2") if "UNIT_NBR" in chosen.columns else chosen
        rows[name] = chosen.unionByName(chosen.withColumn("CRASH_ID", -F.col("CRASH_ID")))
    return rows


def expected(tables: CrashTables, delivery: dict) -> dict[str, Counter]:
    given = {name: delivery[name].collect() if name in delivery else [] for name in schemas.TABLE_NAMES}
    crashes = {row["CRASH_ID"] for rows in given.values() for row in rows} - {None}
    return {
        name: Counter(tuple(r) for r in tables.table(name).collect() if r["CRASH_ID"] not in crashes)
        + Counter(tuple(r) for r in given[name] if r["CRASH_ID"] is not None)
        for name in schemas.TABLE_NAMES
    }


def test_every_table_changes_as_a_direct_replacement_does(spark, store):
    before = read_version(spark, store)
    delivery = delivery_of(before)
    summary = {r["table_name"]: r for r in corrections.apply_corrections(spark, store, delivery).collect()}
    want = expected(before, delivery)
    assert contents(read_version(spark, store)) == want
    for name, row in summary.items():
        assert row["rows"] == sum(want[name].values())
        assert row["added_rows"] == delivery[name].count()
        assert before.table(name).count() - row["removed_rows"] + row["added_rows"] == row["rows"]


def test_a_run_stopped_between_two_tables_changes_nothing_and_can_be_repeated(spark, store):
    before = read_version(spark, store)
    delivery = delivery_of(before)
    broken = dict(delivery)
    stop = F.when(F.lit(True), F.raise_error(F.lit("stopped"))).cast("string")
    broken[schemas.CHARGES] = delivery[schemas.CHARGES].withColumn("CITATION_NBR", stop)
    with pytest.raises(Exception, match="stopped"):
        corrections.apply_corrections(spark, store, broken)
    assert latest_version(spark, store) == 1
    assert contents(read_version(spark, store)) == contents(before)
    corrections.apply_corrections(spark, store, delivery)
    once = contents(read_version(spark, store))
    assert once == expected(before, delivery)
    corrections.apply_corrections(spark, store, delivery)
    assert latest_version(spark, store) == 3
    assert contents(read_version(spark, store)) == once


def test_a_crash_delivered_in_one_table_leaves_all_others(spark, tmp_path):
    root = str(tmp_path / "small")
    publish_version(spark, root, {name: keyed(spark, name, [1, 1, 2, None]) for name in schemas.TABLE_NAMES}, 0)
    delivery = {schemas.DAMAGES: keyed(spark, schemas.DAMAGES, [1, 9, None])}
    rows = {r["table_name"]: tuple(r)[1:] for r in corrections.apply_corrections(spark, root, delivery).collect()}
    assert rows.pop(schemas.DAMAGES) == (2, 2, 4)
    assert set(rows.values()) == {(2, 0, 2)}


def test_a_version_that_another_run_published_is_not_overwritten(spark, store):
    with pytest.raises(FileExistsError):
        publish_version(spark, store, {schemas.DAMAGES: keyed(spark, schemas.DAMAGES, [1])}, 0)
    assert latest_version(spark, store) == 1


def test_changed_rows_count_repeats_and_match_null_with_null(spark):
    before = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a"), (3, "b")], "k int, v string")
    after = spark.createDataFrame([(1, None), (2, "c"), (3, "b"), (4, None)], "k int, v string")
    got = sorted(map(tuple, corrections.changed_rows(before, after).collect()), key=str)
    assert got == [("added", 2, "c"), ("added", 4, None), ("removed", 1, None), ("removed", 1, None), ("removed", 2, "a")]


def test_reports_do_not_change_when_stored_rows_are_delivered_again(spark, sf0001, tmp_path):
    tables = CrashTables(spark, folder=sf0001)
    same = {name: tables.table(name).where("CRASH_ID % 4 = 0") for name in schemas.TABLE_NAMES}
    corrected = corrections.corrected_tables(tables, same)
    lines = corrections.report_changes(spark, tables, corrected, str(tmp_path / "changes")).collect()
    assert sorted(r["report_id"] for r in lines) == sorted(batch.REPORTS)
    assert all(r["removed_rows"] == r["added_rows"] == 0 and r["rows_before"] == r["rows_after"] for r in lines)


def test_each_report_is_computed_once_for_either_input(spark, sf0001, monkeypatch, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def keep(value):
        computed.add(1)
        return True

    kept = F.udf(keep, "boolean").asNondeterministic()
    monkeypatch.setattr(corrections, "REPORTS", {1: lambda session, tables: session.range(4).where(kept("id"))})
    assert [tuple(r) for r in corrections.report_changes(spark, sf0001, sf0001, str(tmp_path / "changes")).collect()] == [(1, 4, 4, 0, 0)]
    assert computed.value == 8
