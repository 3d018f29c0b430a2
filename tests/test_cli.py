"""The command line: argument parsing and a full batch run in-process."""

from __future__ import annotations

import pytest

from crashlens import cli
from crashlens.plans import batch
from crashlens.sources.publish import read_manifest


def test_parse_extracts():
    assert cli.parse_extracts(["crash_units=/a.csv", "crash_damages=/b"]) == {"crash_units": "/a.csv", "crash_damages": "/b"}
    with pytest.raises(SystemExit):
        cli.parse_extracts(["units=/a.csv"])


def test_reports_then_resume(spark, sf0001, tmp_root):
    root = f"{tmp_root}/cli-reports"
    cli.run(spark, ["reports", "--tables", sf0001, "--output", root])
    runs = {read_manifest(spark, batch.report_folder(root, i))["run_id"] for i in batch.REPORTS}
    assert len(runs) == 1
    cli.run(spark, ["resume", "--tables", sf0001, "--output", root])
    assert {read_manifest(spark, batch.report_folder(root, i))["run_id"] for i in batch.REPORTS} == runs


def test_reports_to_configured_folders(spark, sf0001, tmp_root):
    folders = {i: f"{tmp_root}/configured/analysis-{i}" for i in batch.REPORTS}
    args = ["reports", "--tables", sf0001]
    for i, path in folders.items():
        args += ["--report-path", f"{i}={path}"]
    cli.run(spark, args)
    for i, path in folders.items():
        assert read_manifest(spark, path)["report_id"] == i
    with pytest.raises(SystemExit):
        cli.parse_report_paths(["1=/a"])


def test_load_single_line_extract(spark, tmp_path):
    extract = tmp_path / "damages.csv"
    extract.write_text("DAMAGED_PROPERTY,CRASH_ID\nGATE,4\nFENCE,5\n")
    cli.run(spark, ["load-csv", "--single-line", "--output", str(tmp_path / "typed"), f"crash_damages={extract}"])
    rows = spark.read.parquet(str(tmp_path / "typed" / "crash_damages.parquet")).collect()
    assert sorted((row["CRASH_ID"], row["DAMAGED_PROPERTY"]) for row in rows) == [(4, "GATE"), (5, "FENCE")]
