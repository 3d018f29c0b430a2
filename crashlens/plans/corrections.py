"""Corrected crash reports: bringing the stored extracts up to date, and what that changes.

The police reissue a crash as a whole. A delivery holds rows for the six extracts; a crash found in any
of them replaces all that is stored about it, in every table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.operators import without_listed
from crashlens.plans.batch import REPORTS
from crashlens.sources.snapshots import latest_version, publish_version, read_version
from crashlens.sources.tables import CrashTables, crash_tables
from crashlens.sources.workspace import fresh_folder

REMOVED, ADDED = "removed", "added"


def _delivered(tables: CrashTables, delivery: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The delivered rows of each table in the columns of the stored one; none where it isn't delivered.

    Rows without a ``CRASH_ID`` belong to no crash and are left out: they could not be replaced later.
    """
    rows = {}
    for name in schemas.TABLE_NAMES:
        stored = tables.table(name)
        given = delivery[name].where(F.col("CRASH_ID").isNotNull()) if name in delivery else stored.limit(0)
        rows[name] = given.select(*[F.col(field.name).cast(field.dataType) for field in stored.schema])
    return rows


def corrected_tables(tables: CrashTables, delivery: Mapping[str, DataFrame]) -> CrashTables:
    """The tables with every delivered crash replaced by its delivered rows; a plan, nothing is written.

    Rows are told apart by nothing but their crash, so repeated rows stay as often as they occur, and
    the same delivery applied again changes nothing.
    """
    delivered = _delivered(tables, delivery)
    crashes = reduce(DataFrame.union, [rows.select("CRASH_ID") for rows in delivered.values()]).distinct()
    # Stored once: six tables are compared with the list, and all must see the same one.
    path = fresh_folder(tables.spark, "reissued-crashes")
    crashes.write.parquet(path)
    kept = without_listed(tables.spark.read.schema(crashes.schema).parquet(path))
    return CrashTables(
        tables.spark,
        frames={
            name: kept(tables.table(name)).unionByName(rows)
            for name, rows in delivered.items()
        },
    )


def apply_corrections(spark: SparkSession, root: str, delivery: Mapping[str, DataFrame]) -> DataFrame:
    """Apply a delivery to the newest version of the tables under ``root`` and publish the next one.

    Either all six tables change or none (see ``crashlens.sources.snapshots``); a run that was stopped can
    simply be repeated. Returns ``table_name, removed_rows, added_rows, rows``: stored rows taken out,
    delivered rows put in, and the table's rows afterwards.
    """
    version = latest_version(spark, root)
    before = read_version(spark, root, version)
    after_frames = corrected_tables(before, delivery).frames
    after = read_version(spark, root, publish_version(spark, root, after_frames, version))
    counts = []
    for name, added in _delivered(before, delivery).items():
        # The stored counts come from the files' footers.
        sides = [("stored", before.table(name)), ("added", added), ("rows", after.table(name))]
        counts += [df.agg(F.lit(name).alias("table_name"), F.lit(side).alias("side"), F.count(F.lit(1)).alias("n")) for side, df in sides]
    sums = reduce(DataFrame.union, counts).groupBy("table_name").pivot("side", ["stored", "added", "rows"]).agg(F.sum("n"))
    removed = F.col("stored") + F.col("added") - F.col("rows")
    return sums.select("table_name", removed.alias("removed_rows"), F.col("added").alias("added_rows"), "rows")


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``before`` without an equal partner in ``after``, and the other way round.

    ``change`` says which of both a row is. NULL equals NULL, and a row that occurs three times before and
    once after is removed twice. Columns are compared by position.
    """
    columns = before.columns
    both = before.withColumn("_side", F.lit(1)).union(after.withColumn("_side", F.lit(-1)))
    left = both.groupBy(*columns).agg(F.sum("_side").alias("_left")).where("_left != 0")
    copies = left.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_left"))))
    return copies.select(F.when(F.col("_left") > 0, REMOVED).otherwise(ADDED).alias("change"), *columns)


def report_changes(spark: SparkSession, source, corrected, output: str | None = None) -> DataFrame:
    """How the ten crash reports differ between ``source`` and ``corrected``.

    The removed and added rows of each report are stored in ``{output}/changes_{report_id}`` as Parquet
    (``output`` is a new folder under the checkpoint directory if not given). Returns
    ``report_id, rows_before, rows_after, removed_rows, added_rows``, one row for each report.
    """
    old, new = crash_tables(spark, source), crash_tables(spark, corrected)
    root = (output or fresh_folder(spark, "report-changes")).rstrip("/")
    compared = fresh_folder(spark, "compared-reports")
    counts = []
    for report_id, report in REPORTS.items():
        # Each report runs once over either input: comparing and counting read the rows stored here.
        before, after = report(spark, old), report(spark, new)
        both = before.withColumn("_input", F.lit("before")).union(after.withColumn("_input", F.lit("after")))
        both.write.parquet(f"{compared}/report_{report_id}")
        rows = spark.read.schema(both.schema).parquet(f"{compared}/report_{report_id}")
        before, after = (rows.where(F.col("_input") == side).drop("_input") for side in ("before", "after"))
        changes = changed_rows(before, after)
        folder = f"{root}/changes_{report_id}"
        changes.write.parquet(folder)
        stored = spark.read.schema(changes.schema).parquet(folder)
        key = F.lit(report_id).cast("int").alias("report_id")
        counts.append(before.select(key, F.lit("before").alias("change")))
        counts.append(stored.select(key, "change"))
        counts.append(spark.range(1).select(key, F.lit(None).cast("string").alias("change")))
    found = reduce(DataFrame.union, [df.groupBy("report_id", "change").count() for df in counts])

    def rows(change: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("change") == change, F.col("count"))), F.lit(0))

    before_rows, removed, added = rows("before"), rows(REMOVED), rows(ADDED)
    return found.groupBy("report_id").agg(
        before_rows.alias("rows_before"), (before_rows - removed + added).alias("rows_after"),
        removed.alias("removed_rows"), added.alias("added_rows"),
    )
