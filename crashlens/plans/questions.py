"""The crash questions as they are worded, vehicle by vehicle and crash by crash.

The ten reports (``plans.reports``) pair every unit of a crash with every person of that crash.
These analyses answer the same questions at their natural grain instead: a person belongs to the
unit with the same ``(CRASH_ID, UNIT_NBR)``, repeated rows of a unit or person count once, and a
driver is a person whose type starts with ``DRIVER``.

Repeated rows are removed by key before anything else (map-side first, so copies never cross the
network), and per-unit questions are semi joins on the two-column unit key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import predicates as p
from crashlens.functions.parse import damage_level
from crashlens.operators import descending, distinct_by_key, global_rank, top_k, top_per_group, top_values
from crashlens.sources.tables import crash_tables

UNIT_KEY = schemas.UNIT_KEY
PERSON_KEY = schemas.PERSON_KEY


def multi_male_fatality_crashes(spark: SparkSession, source, min_deaths: int = 2) -> DataFrame:
    """Crashes whose males killed, summed over the crash's distinct male persons, exceed two."""
    persons = crash_tables(spark, source).persons
    males = distinct_by_key(persons.where(F.col("PRSN_GNDR_ID") == "MALE"), PERSON_KEY, ["DEATH_CNT"])
    deaths = males.groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").cast("long").alias("male_deaths"))
    return deaths.where(F.col("male_deaths") > min_deaths)


MULTI_MALE_FATALITY_CRASHES_SQL = """
SELECT CRASH_ID, sum(DEATH_CNT)::BIGINT AS male_deaths FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DEATH_CNT FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE')
GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2
"""


def charged_two_wheelers(spark: SparkSession, source) -> DataFrame:
    """Motorcycle-style units with at least one charge booked on the same unit."""
    t = crash_tables(spark, source)
    bikes = t.units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")).select(*UNIT_KEY).distinct()
    return bikes.join(t.charges.select(*UNIT_KEY).distinct(), UNIT_KEY, "left_semi")


CHARGED_TWO_WHEELERS_SQL = """
SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM crash_units u
WHERE contains(u.VEH_BODY_STYL_ID, 'MOTORCYCLE')
  AND EXISTS (SELECT 1 FROM crash_charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)
"""


def driver_fatality_makes(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Top ``k`` makes by distinct cars in crashes where a driver died with the airbag not deployed."""
    t = crash_tables(spark, source)
    fatal = t.persons.where(
        p.is_driver() & p.is_killed() & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    ).select("CRASH_ID").distinct()
    cars = distinct_by_key(t.units.where(p.is_car() & p.known_make()), UNIT_KEY, ["VEH_MAKE_ID"])
    counted = cars.join(fatal, "CRASH_ID", "left_semi").groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_k(counted, descending("count", "VEH_MAKE_ID"), k)


DRIVER_FATALITY_MAKES_SQL = """
SELECT VEH_MAKE_ID, count(*)::BIGINT AS count FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM crash_units u
  WHERE contains(VEH_BODY_STYL_ID, 'CAR') AND VEH_MAKE_ID <> 'NA'
    AND CRASH_ID IN (SELECT CRASH_ID FROM crash_persons WHERE starts_with(PRSN_TYPE_ID, 'DRIVER')
                     AND PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_AIRBAG_ID = 'NOT DEPLOYED'))
GROUP BY VEH_MAKE_ID ORDER BY count DESC, VEH_MAKE_ID ASC LIMIT 5
"""


def licensed_hit_and_run_vehicles(spark: SparkSession, source) -> DataFrame:
    """Hit-and-run units whose own driver holds a valid licence."""
    t = crash_tables(spark, source)
    fled = t.units.where(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY).distinct()
    drivers = t.persons.where(p.is_driver() & p.is_licensed()).select(*UNIT_KEY).distinct()
    return fled.join(drivers, UNIT_KEY, "left_semi")


LICENSED_HIT_AND_RUN_VEHICLES_SQL = """
SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM crash_units u
WHERE u.VEH_HNR_FL = 'Y' AND EXISTS (
  SELECT 1 FROM crash_persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
    AND starts_with(p.PRSN_TYPE_ID, 'DRIVER')
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
"""


def female_free_crash_states(spark: SparkSession, source) -> DataFrame:
    """Licence states ranked by crashes in which no female was involved.

    Persons are first reduced to distinct (state, crash) pairs, so the anti join against crashes
    with a female moves one row per state and crash rather than every person row.
    """
    persons = crash_tables(spark, source).persons
    with_female = persons.where(F.col("PRSN_GNDR_ID") == "FEMALE").select("CRASH_ID").distinct()
    state_crashes = persons.where(p.not_in("DRVR_LIC_STATE_ID", p.LICENCE_STATE_SENTINELS)).select(
        "DRVR_LIC_STATE_ID", "CRASH_ID"
    ).distinct()
    counts = (
        state_crashes.join(with_female, "CRASH_ID", "left_anti")
        .groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.orderBy(*descending("count", "DRVR_LIC_STATE_ID"))


FEMALE_FREE_CRASH_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID)::BIGINT AS count FROM crash_persons
WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_persons WHERE PRSN_GNDR_ID = 'FEMALE')
  AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Other', 'Unknown')
GROUP BY DRVR_LIC_STATE_ID ORDER BY count DESC, DRVR_LIC_STATE_ID ASC
"""


def occupant_ethnicity(spark: SparkSession, source) -> DataFrame:
    """For each body style, the most common ethnicity among the people riding in that style.

    Persons are counted per (unit, ethnicity) before they meet their unit, so a bus with dozens
    of riders joins as a handful of rows.
    """
    t = crash_tables(spark, source)
    units = distinct_by_key(
        t.units.where(p.not_in("VEH_BODY_STYL_ID", p.BODY_STYLE_SENTINELS)), UNIT_KEY, ["VEH_BODY_STYL_ID"]
    )
    eth = F.upper(F.col("PRSN_ETHNICITY_ID"))
    persons = distinct_by_key(
        t.persons.where(~eth.isin("NA", "UNKNOWN")), PERSON_KEY, ["PRSN_ETHNICITY_ID"]
    )
    per_unit = persons.groupBy(*UNIT_KEY, "PRSN_ETHNICITY_ID").agg(F.count(F.lit(1)).alias("_persons"))
    counts = per_unit.join(units, UNIT_KEY).groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID").agg(
        F.sum("_persons").cast("long").alias("persons")
    )
    leaders = top_per_group(counts, ["VEH_BODY_STYL_ID"], descending("persons", "PRSN_ETHNICITY_ID"))
    return leaders.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


OCCUPANT_ETHNICITY_SQL = """
WITH u AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM crash_units
  WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')),
p AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_ETHNICITY_ID FROM crash_persons
  WHERE upper(PRSN_ETHNICITY_ID) NOT IN ('NA', 'UNKNOWN')),
c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC, PRSN_ETHNICITY_ID) AS rn FROM c)
WHERE rn = 1
"""


def alcohol_driver_zip_codes(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Top ``k`` driver zips by crashes where a car with an alcohol factor was driven from that zip."""
    t = crash_tables(spark, source)
    cars = t.units.where(p.is_car() & p.contains_any(("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"), "ALCOHOL"))
    drivers = t.persons.where(p.is_driver() & F.col("DRVR_ZIP").isNotNull()).select(*UNIT_KEY, "DRVR_ZIP").distinct()
    pairs = drivers.join(cars.select(*UNIT_KEY).distinct(), UNIT_KEY, "left_semi")
    counts = (
        pairs.select("DRVR_ZIP", "CRASH_ID").distinct()
        .groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k(counts, descending("count", "DRVR_ZIP"), k)


ALCOHOL_DRIVER_ZIP_CODES_SQL = """
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID)::BIGINT AS count
FROM crash_persons p JOIN (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units
  WHERE contains(VEH_BODY_STYL_ID, 'CAR')
    AND (contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'))) u
  ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE starts_with(p.PRSN_TYPE_ID, 'DRIVER') AND p.DRVR_ZIP IS NOT NULL
GROUP BY p.DRVR_ZIP ORDER BY count DESC, p.DRVR_ZIP ASC LIMIT 5
"""


def no_property_damage_crashes(spark: SparkSession, source, above: int = 4) -> DataFrame:
    """Crashes with no damaged property, an insured car, and vehicle damage above level ``above``.

    A crash with no damages row at all has no damaged property. Either damage scale may carry the
    level; ``NO DAMAGE``, ``INVALID VALUE`` and ``NA`` never pass.
    """
    t = crash_tables(spark, source)
    damaged = t.damages.where(
        F.col("DAMAGED_PROPERTY").isNotNull() & (F.col("DAMAGED_PROPERTY") != "NONE")
    ).select("CRASH_ID").distinct()
    heavy = (damage_level(F.col("VEH_DMAG_SCL_1_ID")) > above) | (damage_level(F.col("VEH_DMAG_SCL_2_ID")) > above)
    insured_cars = t.units.where(
        p.is_car() & F.col("FIN_RESP_TYPE_ID").contains("INSURANCE") & p.definitely(heavy)
    ).select("CRASH_ID").distinct()
    return insured_cars.join(damaged, "CRASH_ID", "left_anti")


NO_PROPERTY_DAMAGE_CRASHES_SQL = """
SELECT DISTINCT CRASH_ID FROM crash_units
WHERE contains(VEH_BODY_STYL_ID, 'CAR') AND contains(FIN_RESP_TYPE_ID, 'INSURANCE')
  AND (coalesce(TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)( .+)?$', 1) AS DECIMAL(38,0)), 0) > 4
    OR coalesce(TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '^DAMAGED ([0-9]+)( .+)?$', 1) AS DECIMAL(38,0)), 0) > 4)
  AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_damages
                       WHERE DAMAGED_PROPERTY IS NOT NULL AND DAMAGED_PROPERTY <> 'NONE')
"""


def offence_counts_by_plate_state(spark: SparkSession, source) -> DataFrame:
    """Charge rows per valid plate state of the charged unit (each charge row counted).

    Charges are first counted per unit key, so the join with the distinct units is one row per
    charged unit however many charges it carries.
    """
    t = crash_tables(spark, source)
    units = distinct_by_key(t.units.where(p.is_valid_plate_state()), UNIT_KEY, ["VEH_LIC_STATE_ID"])
    per_unit = t.charges.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_charges"))
    return (
        per_unit.join(units, UNIT_KEY)
        .groupBy("VEH_LIC_STATE_ID").agg(F.sum("_charges").cast("long").alias("charges"))
    )


def speeding_driver_makes(
    spark: SparkSession, source, k: int = 5, states: int = 25, colours: int = 10
) -> DataFrame:
    """Top ``k`` makes of units whose own licensed driver was charged with speeding.

    The unit must be in one of the ``states`` plate states with most charges booked on their
    vehicles and one of the ``colours`` most common colours. Counts distinct units per make.
    """
    t = crash_tables(spark, source)
    top_states = top_k(offence_counts_by_plate_state(spark, t), descending("charges", "VEH_LIC_STATE_ID"), states)
    top_colours = top_values(t.units, "VEH_COLOR_ID", colours, F.col("VEH_COLOR_ID") != "NA")
    units = distinct_by_key(
        t.units.where(p.known_make()), UNIT_KEY, ["VEH_MAKE_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID"]
    )
    # Both lists are limited to ``states`` and ``colours`` rows, the bound that makes broadcasting safe.
    units = units.join(F.broadcast(top_states.select("VEH_LIC_STATE_ID")), "VEH_LIC_STATE_ID", "left_semi")
    units = units.join(F.broadcast(top_colours.select("VEH_COLOR_ID")), "VEH_COLOR_ID", "left_semi")
    speeding = t.charges.where(F.col("CHARGE").contains("SPEED")).select(*UNIT_KEY).distinct()
    drivers = t.persons.where(p.is_driver() & p.is_licensed()).select(*UNIT_KEY).distinct()
    kept = units.join(speeding, UNIT_KEY, "left_semi").join(drivers, UNIT_KEY, "left_semi")
    counts = kept.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, descending("count", "VEH_MAKE_ID"), k)


_OFFENCE_STATES_CTE = """
units AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID, VEH_COLOR_ID, VEH_MAKE_ID FROM crash_units),
offences AS (
  SELECT u.VEH_LIC_STATE_ID, count(*)::BIGINT AS charges
  FROM crash_charges c JOIN units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE regexp_matches(u.VEH_LIC_STATE_ID, '^[^0-9]+$') AND u.VEH_LIC_STATE_ID <> 'NA'
  GROUP BY 1)"""

SPEEDING_DRIVER_MAKES_SQL = f"""
WITH {_OFFENCE_STATES_CTE},
states AS (SELECT VEH_LIC_STATE_ID FROM offences ORDER BY charges DESC, VEH_LIC_STATE_ID LIMIT 25),
colours AS (
  SELECT VEH_COLOR_ID FROM crash_units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10)
SELECT VEH_MAKE_ID, count(*)::BIGINT AS count FROM units u
WHERE VEH_MAKE_ID <> 'NA'
  AND VEH_LIC_STATE_ID IN (SELECT * FROM states) AND VEH_COLOR_ID IN (SELECT * FROM colours)
  AND EXISTS (SELECT 1 FROM crash_charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
              AND contains(c.CHARGE, 'SPEED'))
  AND EXISTS (SELECT 1 FROM crash_persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
              AND starts_with(p.PRSN_TYPE_ID, 'DRIVER')
              AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
GROUP BY VEH_MAKE_ID ORDER BY count DESC, VEH_MAKE_ID LIMIT 5
"""


def plate_state_offence_ranking(spark: SparkSession, source) -> DataFrame:
    """All valid plate states ranked by the charges booked on vehicles registered there.

    Positions come from ``global_rank``, so no single task has to hold the whole list, however
    many distinct plate-state values the extracts carry.
    """
    counts = offence_counts_by_plate_state(spark, source)
    ranked = global_rank(counts, descending("charges", "VEH_LIC_STATE_ID"))
    return ranked.select("rank", "VEH_LIC_STATE_ID", "charges")


PLATE_STATE_OFFENCE_RANKING_SQL = f"""
WITH {_OFFENCE_STATES_CTE}
SELECT row_number() OVER (ORDER BY charges DESC, VEH_LIC_STATE_ID)::INT AS rank, VEH_LIC_STATE_ID, charges
FROM offences
"""
