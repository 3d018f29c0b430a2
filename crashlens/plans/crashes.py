"""Crash-level summaries, counts over the crash join, free-text terms and licence records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import predicates as p
from crashlens.functions.text import normalise_text, normalise_text_sql
from crashlens.operators import count_over_join, count_where, distinct_by_key
from crashlens.sources.tables import crash_tables

UNIT_KEY = schemas.UNIT_KEY
PERSON_KEY = schemas.PERSON_KEY


def crash_severity_summary(spark: SparkSession, source) -> DataFrame:
    """One row per crash seen in units or persons: units, persons, killed, injured, hit and run.

    Each side is reduced to one row per crash before the full outer join, so the join is
    one-to-one on ``CRASH_ID``.
    """
    t = crash_tables(spark, source)
    units = distinct_by_key(t.units, UNIT_KEY, ["VEH_HNR_FL"]).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("units"), F.max(p.definitely(F.col("VEH_HNR_FL") == "Y")).alias("hit_and_run")
    )
    persons = distinct_by_key(t.persons, PERSON_KEY, ["PRSN_INJRY_SEV_ID"]).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        count_where(p.is_killed()).alias("killed"),
        count_where(p.is_injured()).alias("injured"),
    )
    joined = units.join(persons, "CRASH_ID", "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "CRASH_ID",
        F.coalesce("units", zero).alias("units"),
        F.coalesce("persons", zero).alias("persons"),
        F.coalesce("killed", zero).alias("killed"),
        F.coalesce("injured", zero).alias("injured"),
        F.coalesce("hit_and_run", F.lit(False)).alias("hit_and_run"),
    )


CRASH_SEVERITY_SUMMARY_SQL = """
WITH u AS (
  SELECT CRASH_ID, count(*) AS units, bool_or(coalesce(VEH_HNR_FL = 'Y', false)) AS hnr
  FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_HNR_FL FROM crash_units) GROUP BY CRASH_ID),
p AS (
  SELECT CRASH_ID, count(*) AS persons,
         count(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 END) AS killed,
         count(CASE WHEN PRSN_INJRY_SEV_ID IN ('INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY')
               THEN 1 END) AS injured
  FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID FROM crash_persons) GROUP BY CRASH_ID)
SELECT coalesce(u.CRASH_ID, p.CRASH_ID) AS CRASH_ID, coalesce(units, 0)::BIGINT AS units,
       coalesce(persons, 0)::BIGINT AS persons, coalesce(killed, 0)::BIGINT AS killed,
       coalesce(injured, 0)::BIGINT AS injured, coalesce(hnr, false) AS hit_and_run
FROM u FULL OUTER JOIN p ON u.CRASH_ID = p.CRASH_ID
"""


def multiway_charge_rows(spark: SparkSession, source) -> DataFrame:
    """Per crash present in charges, persons and units: charge x person x unit row triples."""
    t = crash_tables(spark, source)
    return count_over_join(
        [(t.charges, ["CRASH_ID"]), (t.persons, []), (t.units, [])], "CRASH_ID", "triples"
    )


MULTIWAY_CHARGE_ROWS_SQL = """
SELECT c.CRASH_ID, (c.n * p.n * u.n)::BIGINT AS triples
FROM (SELECT CRASH_ID, count(*) AS n FROM crash_charges GROUP BY 1) c
JOIN (SELECT CRASH_ID, count(*) AS n FROM crash_persons GROUP BY 1) p ON p.CRASH_ID = c.CRASH_ID
JOIN (SELECT CRASH_ID, count(*) AS n FROM crash_units GROUP BY 1) u ON u.CRASH_ID = c.CRASH_ID
"""


def count_over_join_style_severity(spark: SparkSession, source) -> DataFrame:
    """(unit, person) pairs sharing a crash, per body style and injury severity, every pair counted."""
    t = crash_tables(spark, source)
    return count_over_join(
        [(t.units, ["VEH_BODY_STYL_ID"]), (t.persons, ["PRSN_INJRY_SEV_ID"])], "CRASH_ID", "pairs"
    )


COUNT_OVER_JOIN_STYLE_SEVERITY_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_INJRY_SEV_ID, count(*)::BIGINT AS pairs
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
GROUP BY 1, 2
"""


def text_frequency(df: DataFrame, column: str, text_name: str, rows_name: str) -> DataFrame:
    """Rows and distinct crashes per normalised text of ``column`` (empty text left out).

    Aggregates per (text, crash) first, then per text, so a very common text is combined
    map-side at both levels.
    """
    texts = df.select(normalise_text(F.col(column)).alias(text_name), "CRASH_ID").where(
        F.col(text_name).isNotNull()
    )
    per_crash = texts.groupBy(text_name, "CRASH_ID").agg(F.count(F.lit(1)).alias("_rows"))
    return per_crash.groupBy(text_name).agg(
        F.sum("_rows").cast("long").alias(rows_name), F.count(F.lit(1)).alias("crashes")
    )


def charge_frequency(spark: SparkSession, source) -> DataFrame:
    """Charge rows and crashes per charge text, ignoring case and spacing differences."""
    return text_frequency(crash_tables(spark, source).charges, "CHARGE", "charge_text", "charges")


def damaged_property_terms(spark: SparkSession, source) -> DataFrame:
    """Damages rows and crashes per damaged-property text, ignoring case and spacing differences."""
    return text_frequency(crash_tables(spark, source).damages, "DAMAGED_PROPERTY", "property_text", "entries")


def _text_frequency_sql(table: str, column: str, text_name: str, rows_name: str) -> str:
    return f"""
SELECT {text_name}, count(*)::BIGINT AS {rows_name}, count(DISTINCT CRASH_ID)::BIGINT AS crashes
FROM (SELECT {normalise_text_sql(column)} AS {text_name}, CRASH_ID FROM {table})
WHERE {text_name} IS NOT NULL
GROUP BY {text_name}
"""


CHARGE_FREQUENCY_SQL = _text_frequency_sql("crash_charges", "CHARGE", "charge_text", "charges")

DAMAGED_PROPERTY_TERMS_SQL = _text_frequency_sql("crash_damages", "DAMAGED_PROPERTY", "property_text", "entries")


ENDORSEMENT_FATAL_CRASHES_SQL = """
WITH e AS (SELECT DISTINCT DRVR_LIC_ENDORS_ID, CRASH_ID, UNIT_NBR FROM crash_endorsements),
f AS (SELECT DISTINCT CRASH_ID FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')
SELECT DRVR_LIC_ENDORS_ID, count(*)::BIGINT AS units, count(f.CRASH_ID)::BIGINT AS fatal_units
FROM e LEFT JOIN f ON e.CRASH_ID = f.CRASH_ID
GROUP BY DRVR_LIC_ENDORS_ID
"""


def endorsement_fatal_crashes(spark: SparkSession, source) -> DataFrame:
    """Per licence endorsement: distinct driver units carrying it, and those in fatal crashes.

    Units are counted per (endorsement, crash) before the fatal-crash flag is attached, so the
    join moves one row per endorsement and crash.
    """
    t = crash_tables(spark, source)
    endorsed = t.endorsements.select("DRVR_LIC_ENDORS_ID", *UNIT_KEY).distinct()
    per_crash = endorsed.groupBy("DRVR_LIC_ENDORS_ID", "CRASH_ID").agg(F.count(F.lit(1)).alias("_units"))
    fatal = t.persons.where(p.is_killed()).select("CRASH_ID").distinct().withColumn("_fatal", F.lit(True))
    flagged = per_crash.join(fatal, "CRASH_ID", "left")
    return flagged.groupBy("DRVR_LIC_ENDORS_ID").agg(
        F.sum("_units").cast("long").alias("units"),
        F.coalesce(F.sum(F.when(F.col("_fatal"), F.col("_units"))), F.lit(0)).cast("long").alias("fatal_units"),
    )


def restriction_driver_crashes(spark: SparkSession, source) -> DataFrame:
    """Per licence restriction: distinct driver units and distinct crashes carrying it."""
    restricted = crash_tables(spark, source).restrictions.select("DRVR_LIC_RESTRIC_ID", *UNIT_KEY).distinct()
    per_crash = restricted.groupBy("DRVR_LIC_RESTRIC_ID", "CRASH_ID").agg(F.count(F.lit(1)).alias("_units"))
    return per_crash.groupBy("DRVR_LIC_RESTRIC_ID").agg(
        F.sum("_units").cast("long").alias("units"), F.count(F.lit(1)).alias("crashes")
    )


RESTRICTION_DRIVER_CRASHES_SQL = """
SELECT DRVR_LIC_RESTRIC_ID, count(*)::BIGINT AS units, count(DISTINCT CRASH_ID)::BIGINT AS crashes
FROM (SELECT DISTINCT DRVR_LIC_RESTRIC_ID, CRASH_ID, UNIT_NBR FROM crash_restrictions)
GROUP BY DRVR_LIC_RESTRIC_ID
"""
