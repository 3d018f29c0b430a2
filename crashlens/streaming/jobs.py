"""The streaming crash jobs.

* ``ingest_units``: append arriving vehicle files to a Parquet table, exactly once.
* ``maintain_make_casualty_totals``: per-make injuries plus deaths, as a running aggregate.
* ``maintain_hit_and_run_units``: distinct hit-and-run units, deduplicated in the state store.
* ``maintain_charge_counts``: counts of normalised charge texts, as a running aggregate.
* ``maintain_alcohol_zip_pairs``: unit-person pair counts per driver zip in alcohol crashes, with
  rows of a crash arriving in either extract first and at any later time.

Each job takes its input folder(s), an output folder and a checkpoint folder, processes what has
arrived and stops; starting it again with the same folders continues from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens import schemas
from crashlens.functions import predicates as p
from crashlens.functions.text import normalise_text
from crashlens.plans.reports import ALCOHOL_FACTOR_COLUMNS, casualties
from crashlens.streaming.runner import appended_rows, changelog_writer, latest_values, read_extract_stream, run_available


def ingest_units(
    spark: SparkSession, incoming: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append every arriving vehicle row to the Parquet table at ``target``; returns the table.

    The file sink records each committed micro-batch in ``target/_spark_metadata`` and the source
    records the files it has taken in the checkpoint, so a restart re-reads no file twice and a
    replayed batch is never listed twice. Reading ``target`` with Spark honours that log.
    """
    stream = read_extract_stream(spark, incoming, schemas.UNITS, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    run_available(writer.outputMode("append"))
    return appended_rows(spark, target, stream.schema)


def maintain_make_casualty_totals(
    spark: SparkSession, incoming: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep per-make sums of injuries plus deaths (make ``NA`` and NULL left out) up to date.

    The aggregate lives in the state store, one entry per make; every micro-batch appends the
    makes it changed to a changelog at ``target``. Returns the current totals.
    """
    units = read_extract_stream(spark, incoming, schemas.UNITS, max_files_per_trigger)
    totals = units.where(p.known_make()).groupBy("VEH_MAKE_ID").agg(
        F.sum(casualties()).cast("long").alias("TOT_INJRY_DEATH_VEH_WISE")
    )
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    run_available(writer.foreachBatch(changelog_writer(target)))
    return latest_values(spark, target, ["VEH_MAKE_ID"], totals.schema)


def maintain_hit_and_run_units(
    spark: SparkSession, incoming: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the number of distinct hit-and-run units as vehicle rows arrive, repeated and late.

    Each unit key is remembered in the state store the first time it arrives; only first
    arrivals are appended to the table at ``target``, so its row count is the running answer.
    Returns that count as a one-row table.
    """
    units = read_extract_stream(spark, incoming, schemas.UNITS, max_files_per_trigger)
    first_seen = units.where(F.col("VEH_HNR_FL") == "Y").select(*schemas.UNIT_KEY).dropDuplicates(schemas.UNIT_KEY)
    writer = first_seen.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    run_available(writer.outputMode("append"))
    return appended_rows(spark, target, first_seen.schema).agg(F.count(F.lit(1)).alias("hit_and_run_units"))


def maintain_charge_counts(
    spark: SparkSession, incoming: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep counts of normalised charge texts up to date as charge rows arrive.

    Charge text is free text, so the number of groups grows with the data: only the texts a
    micro-batch touched are written (a changelog at ``target``). Returns the current counts.
    """
    charges = read_extract_stream(spark, incoming, schemas.CHARGES, max_files_per_trigger)
    texts = charges.select(normalise_text(F.col("CHARGE")).alias("charge_text")).where(F.col("charge_text").isNotNull())
    counts = texts.groupBy("charge_text").agg(F.count(F.lit(1)).alias("charges"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    run_available(writer.foreachBatch(changelog_writer(target)))
    return latest_values(spark, target, ["charge_text"], counts.schema)


def maintain_alcohol_zip_pairs(
    spark: SparkSession,
    units_incoming: str,
    persons_incoming: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep pair counts per driver zip in alcohol crashes, as unit and person rows arrive.

    Every micro-batch is reduced to counts per crash (persons: per crash and zip), which are appended to a table
    of its side under ``target``, once each. Rows of a crash may arrive on either side first and at any later time,
    since nothing is paired before the totals are read (``alcohol_zip_pair_totals``). Rows without a
    ``CRASH_ID`` are in no crash and pair with nothing.
    """
    units = read_extract_stream(spark, units_incoming, schemas.UNITS, max_files_per_trigger)
    persons = read_extract_stream(spark, persons_incoming, schemas.PERSONS, max_files_per_trigger)
    sides = {
        "units": (units.where(p.contains_any(ALCOHOL_FACTOR_COLUMNS, "ALCOHOL")), ["CRASH_ID"]),
        "persons": (persons.where(F.col("DRVR_ZIP").isNotNull()), ["CRASH_ID", "DRVR_ZIP"]),
    }
    for side, (rows, keys) in sides.items():
        write = changelog_writer(f"{target}/{side}")

        def append(batch: DataFrame, batch_id: int, keys=keys, write=write) -> None:
            write(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")), batch_id)

        kept = rows.where(F.col("CRASH_ID").isNotNull()).select(*keys)
        run_available(kept.writeStream.option("checkpointLocation", f"{checkpoint}/{side}").foreachBatch(append))
    return alcohol_zip_pair_totals(spark, target)


def alcohol_zip_pair_totals(spark: SparkSession, target: str) -> DataFrame:
    """Pair counts per driver zip, from the counts that both sides have appended so far.

    Each side is summed per crash before both meet, so a crash costs a row for each of its zips, not for each pair.
    """
    units = appended_rows(spark, f"{target}/units", StructType.fromDDL("CRASH_ID bigint, rows bigint"))
    persons = appended_rows(spark, f"{target}/persons", StructType.fromDDL("CRASH_ID bigint, DRVR_ZIP string, rows bigint"))
    per_crash = units.groupBy("CRASH_ID").agg(F.sum("rows").alias("units"))
    per_zip = persons.groupBy("CRASH_ID", "DRVR_ZIP").agg(F.sum("rows").alias("persons"))
    pairs = per_crash.join(per_zip, "CRASH_ID").groupBy("DRVR_ZIP")
    return pairs.agg(F.sum(F.col("units") * F.col("persons")).alias("pairs"))
