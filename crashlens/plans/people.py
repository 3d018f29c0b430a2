"""Person-level breakdowns: drivers, riders, victims and their licences.

Persons are distinct person keys: repeated rows of a person count once. Copies are removed first
with a narrow projection and map-side dedupe; every breakdown then aggregates with partial
aggregation. Where a breakdown also counts distinct crashes per group (zip codes, where one zip
holds a tenth of all rows), it aggregates per (group, crash) first, so the hot group is spread
over many crash keys before it is combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import predicates as p
from crashlens.functions.parse import age_years, clock_hour, decimal_value
from crashlens.operators import count_where, distinct_by_key, frequency_table
from crashlens.sources.tables import crash_tables

UNIT_KEY = schemas.UNIT_KEY
PERSON_KEY = schemas.PERSON_KEY


def injury_severity_frequency(spark: SparkSession, source) -> DataFrame:
    """Person rows per injury severity value, NULL a group, repeated rows counted."""
    return frequency_table(crash_tables(spark, source).persons, "PRSN_INJRY_SEV_ID")


INJURY_SEVERITY_FREQUENCY_SQL = """
SELECT PRSN_INJRY_SEV_ID, count(*)::BIGINT AS count FROM crash_persons GROUP BY PRSN_INJRY_SEV_ID
"""


def fatal_person_vehicle_extract(spark: SparkSession, source) -> DataFrame:
    """Each killed person with the make, body style and plate state of their own unit."""
    t = crash_tables(spark, source)
    killed = distinct_by_key(t.persons.where(p.is_killed()), PERSON_KEY, ["PRSN_TYPE_ID"])
    units = distinct_by_key(t.units, UNIT_KEY, ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID"])
    return killed.join(units, UNIT_KEY, "left").select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID"
    )


FATAL_PERSON_VEHICLE_EXTRACT_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_TYPE_ID, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID, u.VEH_LIC_STATE_ID
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_TYPE_ID FROM crash_persons
      WHERE PRSN_INJRY_SEV_ID = 'KILLED') p
LEFT JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID, VEH_LIC_STATE_ID FROM crash_units) u
  ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def injury_severity_by_restraint(spark: SparkSession, source) -> DataFrame:
    """Distinct persons per (restraint use, injury severity)."""
    persons = distinct_by_key(crash_tables(spark, source).persons, PERSON_KEY, ["PRSN_REST_ID", "PRSN_INJRY_SEV_ID"])
    return persons.groupBy("PRSN_REST_ID", "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("persons"))


INJURY_SEVERITY_BY_RESTRAINT_SQL = """
SELECT PRSN_REST_ID, PRSN_INJRY_SEV_ID, count(*)::BIGINT AS persons
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_REST_ID, PRSN_INJRY_SEV_ID FROM crash_persons)
GROUP BY 1, 2
"""


def motorcycle_helmet_outcomes(spark: SparkSession, source) -> DataFrame:
    """Among motorcycle riders, per helmet status: riders, killed, incapacitated, killed share."""
    persons = crash_tables(spark, source).persons.where(F.col("PRSN_TYPE_ID").contains("MOTORCYCLE"))
    riders = distinct_by_key(persons, PERSON_KEY, ["PRSN_HELMET_ID", "PRSN_INJRY_SEV_ID"])
    counts = riders.groupBy("PRSN_HELMET_ID").agg(
        F.count(F.lit(1)).alias("riders"),
        count_where(p.is_killed()).alias("killed"),
        count_where(F.col("PRSN_INJRY_SEV_ID") == "INCAPACITATING INJURY").alias("incapacitated"),
    )
    return counts.withColumn("killed_share", F.col("killed").cast("double") / F.col("riders"))


MOTORCYCLE_HELMET_OUTCOMES_SQL = """
SELECT PRSN_HELMET_ID, count(*)::BIGINT AS riders,
       count(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 END)::BIGINT AS killed,
       count(CASE WHEN PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY' THEN 1 END)::BIGINT AS incapacitated,
       count(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 END)::DOUBLE / count(*) AS killed_share
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_HELMET_ID, PRSN_INJRY_SEV_ID FROM crash_persons
      WHERE contains(PRSN_TYPE_ID, 'MOTORCYCLE'))
GROUP BY PRSN_HELMET_ID
"""

# Upper bounds (inclusive) of the driver age bands, in years, with the band labels.
AGE_BANDS = [(15, "0-15"), (20, "16-20"), (24, "21-24"), (34, "25-34"), (44, "35-44"),
             (54, "45-54"), (64, "55-64"), (74, "65-74")]
OLDEST_BAND = "75+"
UNKNOWN_BAND = "unknown"


def age_band(age: "F.Column") -> "F.Column":
    """Band label of an age in years; NULL age is ``unknown``."""
    expr = F.when(age.isNull(), F.lit(UNKNOWN_BAND))
    for upper, label in AGE_BANDS:
        expr = expr.when(age <= upper, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def driver_age_bands(spark: SparkSession, source) -> DataFrame:
    """Distinct drivers and killed drivers per age band."""
    drivers = distinct_by_key(
        crash_tables(spark, source).persons.where(p.is_driver()), PERSON_KEY, ["PRSN_AGE", "PRSN_INJRY_SEV_ID"]
    )
    banded = drivers.withColumn("age_band", age_band(age_years(F.col("PRSN_AGE"))))
    return banded.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("drivers"), count_where(p.is_killed()).alias("killed")
    )


DRIVER_AGE_BANDS_SQL = """
WITH d AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_AGE, PRSN_INJRY_SEV_ID FROM crash_persons
  WHERE starts_with(PRSN_TYPE_ID, 'DRIVER')),
a AS (
  SELECT *, CASE WHEN regexp_matches(trim(PRSN_AGE), '^[0-9]{1,3}$') THEN trim(PRSN_AGE)::INT END AS age FROM d)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 15 THEN '0-15' WHEN age <= 20 THEN '16-20'
            WHEN age <= 24 THEN '21-24' WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44'
            WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' WHEN age <= 74 THEN '65-74'
            ELSE '75+' END AS age_band,
       count(*)::BIGINT AS drivers,
       count(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 END)::BIGINT AS killed
FROM a GROUP BY 1
"""


def driver_zip_crash_counts(spark: SparkSession, source) -> DataFrame:
    """Per driver zip code: distinct drivers, distinct crashes and killed drivers.

    Aggregates per (zip, crash) first, then per zip: the dominant zip is spread over its crashes
    in the first shuffle and reaches the second one already combined.
    """
    drivers = distinct_by_key(
        crash_tables(spark, source).persons.where(p.is_driver()), PERSON_KEY, ["DRVR_ZIP", "PRSN_INJRY_SEV_ID"]
    )
    per_crash = drivers.groupBy("DRVR_ZIP", "CRASH_ID").agg(
        F.count(F.lit(1)).alias("_drivers"), count_where(p.is_killed()).alias("_killed")
    )
    return per_crash.groupBy("DRVR_ZIP").agg(
        F.sum("_drivers").cast("long").alias("drivers"),
        F.count(F.lit(1)).alias("crashes"),
        F.sum("_killed").cast("long").alias("killed"),
    )


DRIVER_ZIP_CRASH_COUNTS_SQL = """
SELECT DRVR_ZIP, count(*)::BIGINT AS drivers, count(DISTINCT CRASH_ID)::BIGINT AS crashes,
       count(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 END)::BIGINT AS killed
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_ZIP, PRSN_INJRY_SEV_ID FROM crash_persons
      WHERE starts_with(PRSN_TYPE_ID, 'DRIVER'))
GROUP BY DRVR_ZIP
"""

# Blood alcohol concentration at or above which a driver is over the legal limit.
BAC_LIMIT = "0.08"


def bac_over_limit_drivers(spark: SparkSession, source) -> DataFrame:
    """Per licence state: drivers with a numeric blood-alcohol result, and those at or over 0.08."""
    drivers = distinct_by_key(
        crash_tables(spark, source).persons.where(p.is_driver()),
        PERSON_KEY, ["DRVR_LIC_STATE_ID", "PRSN_BAC_TEST_RSLT"],
    )
    tested = drivers.withColumn("_bac", decimal_value(F.col("PRSN_BAC_TEST_RSLT"))).where(
        F.col("_bac").isNotNull()
    )
    return tested.groupBy("DRVR_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("tested"),
        count_where(F.col("_bac") >= F.lit(BAC_LIMIT).cast("decimal(38,12)")).alias("over_limit"),
    )


BAC_OVER_LIMIT_DRIVERS_SQL = """
WITH d AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID, trim(PRSN_BAC_TEST_RSLT) AS bac
  FROM crash_persons WHERE starts_with(PRSN_TYPE_ID, 'DRIVER'))
SELECT DRVR_LIC_STATE_ID, count(*)::BIGINT AS tested,
       count(CASE WHEN bac::DECIMAL(38,12) >= 0.08 THEN 1 END)::BIGINT AS over_limit
FROM d WHERE regexp_matches(bac, '^[0-9]*\\.?[0-9]*$') AND regexp_matches(bac, '[0-9]')
GROUP BY DRVR_LIC_STATE_ID
"""


def death_hour_profile(spark: SparkSession, source) -> DataFrame:
    """Distinct killed persons per hour of the recorded time of death (NULL hour a group)."""
    killed = distinct_by_key(
        crash_tables(spark, source).persons.where(p.is_killed()), PERSON_KEY, ["PRSN_DEATH_TIME"]
    )
    return killed.groupBy(clock_hour(F.col("PRSN_DEATH_TIME")).alias("hour")).agg(
        F.count(F.lit(1)).alias("killed")
    )


DEATH_HOUR_PROFILE_SQL = """
WITH k AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, trim(PRSN_DEATH_TIME) AS t FROM crash_persons
  WHERE PRSN_INJRY_SEV_ID = 'KILLED'),
h AS (
  SELECT CASE WHEN regexp_matches(t, '^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$')
              THEN split_part(t, ':', 1)::INT END AS hour FROM k)
SELECT CASE WHEN hour BETWEEN 0 AND 23 THEN hour END AS hour, count(*)::BIGINT AS killed FROM h GROUP BY 1
"""


def commercial_driver_fatal_crashes(spark: SparkSession, source) -> DataFrame:
    """Crashes with a killed person and a driver holding a commercial licence."""
    persons = distinct_by_key(
        crash_tables(spark, source).persons, PERSON_KEY, ["PRSN_INJRY_SEV_ID", "PRSN_TYPE_ID", "DRVR_LIC_TYPE_ID"]
    )
    commercial = p.is_driver() & (F.col("DRVR_LIC_TYPE_ID") == "COMMERCIAL DRIVER LIC.")
    per_crash = persons.groupBy("CRASH_ID").agg(
        count_where(p.is_killed()).alias("killed"), count_where(commercial).alias("commercial_drivers")
    )
    return per_crash.where((F.col("killed") > 0) & (F.col("commercial_drivers") > 0))


COMMERCIAL_DRIVER_FATAL_CRASHES_SQL = """
SELECT CRASH_ID, count(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 END)::BIGINT AS killed,
       count(CASE WHEN starts_with(PRSN_TYPE_ID, 'DRIVER') AND DRVR_LIC_TYPE_ID = 'COMMERCIAL DRIVER LIC.'
                  THEN 1 END)::BIGINT AS commercial_drivers
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID, PRSN_TYPE_ID, DRVR_LIC_TYPE_ID
      FROM crash_persons)
GROUP BY CRASH_ID HAVING killed > 0 AND commercial_drivers > 0
"""


def injured_persons_by_unit_type(spark: SparkSession, source) -> DataFrame:
    """Distinct persons per unit description of their own unit and injury severity.

    Shows how outcomes differ between motor-vehicle occupants, pedestrians and pedalcyclists.
    Persons are counted per (unit, severity) before meeting their unit, so the join is one row
    per unit and severity; persons whose unit is absent from the vehicle extract get a NULL
    unit description.
    """
    t = crash_tables(spark, source)
    persons = distinct_by_key(t.persons, PERSON_KEY, ["PRSN_INJRY_SEV_ID"])
    per_unit = persons.groupBy(*UNIT_KEY, "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("_persons"))
    units = distinct_by_key(t.units, UNIT_KEY, ["UNIT_DESC_ID"])
    return per_unit.join(units, UNIT_KEY, "left").groupBy("UNIT_DESC_ID", "PRSN_INJRY_SEV_ID").agg(
        F.sum("_persons").cast("long").alias("persons")
    )


INJURED_PERSONS_BY_UNIT_TYPE_SQL = """
SELECT u.UNIT_DESC_ID, p.PRSN_INJRY_SEV_ID, count(*)::BIGINT AS persons
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID FROM crash_persons) p
LEFT JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, UNIT_DESC_ID FROM crash_units) u
  ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
GROUP BY 1, 2
"""


def restraint_use_by_seat(spark: SparkSession, source) -> DataFrame:
    """Distinct occupants per seat position and restraint use, with killed and incapacitated counts."""
    persons = distinct_by_key(
        crash_tables(spark, source).persons, PERSON_KEY, ["PRSN_OCCPNT_POS_ID", "PRSN_REST_ID", "PRSN_INJRY_SEV_ID"]
    )
    return persons.groupBy("PRSN_OCCPNT_POS_ID", "PRSN_REST_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        count_where(p.is_killed()).alias("killed"),
        count_where(F.col("PRSN_INJRY_SEV_ID") == "INCAPACITATING INJURY").alias("incapacitated"),
    )


RESTRAINT_USE_BY_SEAT_SQL = """
SELECT PRSN_OCCPNT_POS_ID, PRSN_REST_ID, count(*)::BIGINT AS persons,
       count(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 END)::BIGINT AS killed,
       count(CASE WHEN PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY' THEN 1 END)::BIGINT AS incapacitated
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_OCCPNT_POS_ID, PRSN_REST_ID, PRSN_INJRY_SEV_ID
      FROM crash_persons)
GROUP BY 1, 2
"""


def alcohol_test_outcomes_by_state(spark: SparkSession, source) -> DataFrame:
    """Distinct drivers per licence state, alcohol specimen type and alcohol result."""
    drivers = distinct_by_key(
        crash_tables(spark, source).persons.where(p.is_driver()),
        PERSON_KEY, ["DRVR_LIC_STATE_ID", "PRSN_ALC_SPEC_TYPE_ID", "PRSN_ALC_RSLT_ID"],
    )
    return drivers.groupBy("DRVR_LIC_STATE_ID", "PRSN_ALC_SPEC_TYPE_ID", "PRSN_ALC_RSLT_ID").agg(
        F.count(F.lit(1)).alias("drivers")
    )


ALCOHOL_TEST_OUTCOMES_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, PRSN_ALC_SPEC_TYPE_ID, PRSN_ALC_RSLT_ID, count(*)::BIGINT AS drivers
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID, PRSN_ALC_SPEC_TYPE_ID, PRSN_ALC_RSLT_ID
      FROM crash_persons WHERE starts_with(PRSN_TYPE_ID, 'DRIVER'))
GROUP BY 1, 2, 3
"""
