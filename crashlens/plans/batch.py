"""The report batch: compute the ten crash reports over one loaded input and store each as CSV.

``run_crash_reports`` computes each report from the same ``CrashTables`` (every extract is
resolved once and shared), writes it to a staging folder, records a manifest and publishes the
folder atomically as ``{root}/result_{N}`` (or at a folder configured per report id).
``resume_crash_reports`` finishes a batch that
stopped part-way: a published folder whose manifest matches the current input and whose row count
matches its files is kept, anything else is recomputed. Running either twice changes nothing
beyond the first run's result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import descending
from crashlens.plans import reports as r
from crashlens.sources.csv import CSV_OPTIONS, read_csv_report, write_csv_folder
from crashlens.sources.publish import input_signature, publish, read_manifest, side_folder, write_manifest
from crashlens.sources.tables import crash_tables
from crashlens.sources.workspace import fresh_folder

# The ten reports by id, as the batch stores them.
REPORTS: dict[int, Callable[..., DataFrame]] = {
    1: r.male_fatality_records,
    2: r.two_wheeler_units,
    3: r.fatal_no_airbag_makes,
    4: r.licensed_hit_and_run,
    5: r.non_female_states,
    6: r.casualty_make_ranks,
    7: r.body_style_ethnicity,
    8: r.alcohol_zip_codes,
    9: r.insured_damage_crashes,
    10: r.speeding_makes,
}

# Reports whose answer is their number of rows.
ROW_COUNT_ANSWERS = (1, 2, 4, 9)
# The report whose answer is its leading licence state.
LEADING_STATE_ANSWER = 5


def report_folder(output: "str | Mapping[int, str]", report_id: int) -> str:
    """Where report ``report_id`` is stored: ``output[report_id]`` when ``output`` maps report ids
    to folders (as a deployment's configuration does), else ``{output}/result_{report_id}``."""
    if isinstance(output, Mapping):
        return str(output[report_id]).rstrip("/")
    return f"{output.rstrip('/')}/result_{report_id}"


def _stored_rows(spark: SparkSession, folder: str) -> int:
    return read_csv_report(spark, folder).count()


def _write_report(spark, tables, report_id: int, output, signature: str, run_id: str) -> None:
    target = report_folder(output, report_id)
    staged = side_folder(target, "_staging", run_id)
    report = REPORTS[report_id](spark, tables)
    write_csv_folder(report, staged)
    # The columns are known, so the count reads the files without a header-inference pass.
    text_schema = ", ".join(f"`{c}` string" for c in report.columns)
    rows = spark.read.schema(text_schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(staged).count()
    write_manifest(spark, staged, report_id, rows, signature, run_id)
    publish(spark, staged, target, side_folder(target, "_superseded", run_id))


def _is_current(spark: SparkSession, output, report_id: int, signature: str) -> bool:
    folder = report_folder(output, report_id)
    manifest = read_manifest(spark, folder)
    if manifest is None or manifest["input_signature"] != signature or manifest["report_id"] != report_id:
        return False
    return manifest["rows"] == _stored_rows(spark, folder)


def batch_summary(spark: SparkSession, output, report_ids: Iterable[int] = REPORTS) -> DataFrame:
    """(report_id, rows) for the stored report folders, read back from the files."""
    frames = [
        read_csv_report(spark, report_folder(output, i)).agg(
            F.lit(i).cast("int").alias("report_id"), F.count(F.lit(1)).alias("rows")
        )
        for i in report_ids
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def report_answers(spark: SparkSession, output) -> DataFrame:
    """The scalar answers of reports 1, 2, 4, 5 and 9, read from the stored folders.

    Reports 1, 2, 4 and 9 answer with their row count, report 5 with its leading state (no row
    when it is empty).
    """
    counts = [
        read_csv_report(spark, report_folder(output, i)).agg(
            F.lit(i).cast("int").alias("report_id"), F.count(F.lit(1)).cast("string").alias("answer")
        )
        for i in ROW_COUNT_ANSWERS
    ]
    states = read_csv_report(spark, report_folder(output, LEADING_STATE_ANSWER)).withColumn(
        "count", F.col("count").cast("long")
    )
    leading = states.orderBy(*descending("count", "DRVR_LIC_STATE_ID")).limit(1).select(
        F.lit(LEADING_STATE_ANSWER).cast("int").alias("report_id"), F.col("DRVR_LIC_STATE_ID").alias("answer")
    )
    out = counts[0]
    for c in [*counts[1:], leading]:
        out = out.unionByName(c)
    return out


def _each(work: Callable[[int], object], report_ids: list[int], parallelism: int) -> list:
    """Run ``work`` for every report id, ``parallelism`` at a time.

    Spark schedules jobs submitted from several threads side by side, so small reports fill the
    cluster together instead of leaving it idle one after another. Errors are raised here.
    """
    if parallelism <= 1:
        return [work(i) for i in report_ids]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(work, report_ids))


def run_crash_reports(
    spark: SparkSession, source, output: "str | Mapping[int, str]", report_ids: Iterable[int] = REPORTS,
    parallelism: int = 4,
) -> DataFrame:
    """Compute and publish the given reports (all ten by default); returns ``batch_summary``.

    ``output`` is a root folder (reports go to ``result_1`` … ``result_10`` in it) or a mapping
    of report id to folder. Every extract is resolved once and shared by all reports; up to
    ``parallelism`` reports are computed at the same time.
    """
    tables = crash_tables(spark, source)
    signature = input_signature(tables)
    run_id = uuid.uuid4().hex[:12]
    ids = list(report_ids)
    _each(lambda i: _write_report(spark, tables, i, output, signature, run_id), ids, parallelism)
    return batch_summary(spark, output, ids)


def resume_crash_reports(
    spark: SparkSession, source, output: "str | Mapping[int, str]", parallelism: int = 4
) -> DataFrame:
    """Finish a stopped batch: recompute only reports that are missing, partial or stale."""
    tables = crash_tables(spark, source)
    signature = input_signature(tables)
    run_id = uuid.uuid4().hex[:12]

    def finish(report_id: int) -> None:
        if not _is_current(spark, output, report_id, signature):
            _write_report(spark, tables, report_id, output, signature, run_id)

    _each(finish, list(REPORTS), parallelism)
    return batch_summary(spark, output)


def crash_report_batch(spark: SparkSession, source, output_root: str | None = None) -> DataFrame:
    """Run all ten reports into ``output_root`` (a new folder under the checkpoint directory if
    not given) and return the rows stored per report."""
    root = output_root or fresh_folder(spark, "reports")
    return run_crash_reports(spark, source, root)


# DuckDB statement of the rows each report stores, from the reports' own statements.
REPORT_SQL = {
    1: r.MALE_FATALITY_RECORDS_SQL,
    2: r.TWO_WHEELER_UNITS_SQL,
    3: r.FATAL_NO_AIRBAG_MAKES_SQL,
    4: r.LICENSED_HIT_AND_RUN_SQL,
    5: r.NON_FEMALE_STATES_SQL,
    6: r.CASUALTY_MAKE_RANKS_SQL,
    7: r.BODY_STYLE_ETHNICITY_SQL,
    8: r.ALCOHOL_ZIP_CODES_SQL,
    9: r.INSURED_DAMAGE_CRASHES_SQL,
    10: r.SPEEDING_MAKES_SQL,
}

CRASH_REPORT_BATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT {i}::INT AS report_id, (SELECT count(*) FROM ({sql.strip()}))::BIGINT AS rows"
    for i, sql in REPORT_SQL.items()
)


def crash_report_answers(spark: SparkSession, source, output_root: str | None = None) -> DataFrame:
    """Run the batch and return the scalar answers of reports 1, 2, 4, 5 and 9 from its folders.

    ``answer`` is text: a row count for reports 1, 2, 4 and 9, the leading licence state for
    report 5 (no row when that report is empty).
    """
    root = output_root or fresh_folder(spark, "reports")
    run_crash_reports(spark, source, root)
    return report_answers(spark, root)


CRASH_REPORT_ANSWERS_SQL = "\nUNION ALL\n".join(
    [f"SELECT {i}::INT AS report_id, (SELECT count(*) FROM ({REPORT_SQL[i].strip()}))::VARCHAR AS answer"
     for i in ROW_COUNT_ANSWERS]
    + [f"SELECT {LEADING_STATE_ANSWER}::INT AS report_id, DRVR_LIC_STATE_ID AS answer FROM ({r.TOP_NON_FEMALE_STATE_SQL.strip()})"]
)
