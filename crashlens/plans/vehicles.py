"""Vehicle-level breakdowns: makes, body styles, plate states and colours.

Units are distinct unit keys: repeated rows of a unit count once. Each breakdown removes copies
first (``distinct_by_key``, narrow projection) and then aggregates with partial
aggregation, so a make or state holding a large share of all rows is combined inside each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import predicates as p
from crashlens.functions.parse import damage_level
from crashlens.functions.text import normalise_text, normalise_text_sql
from crashlens.operators import count_where, descending, distinct_by_key, rank_slice, top_k, top_per_group
from crashlens.sources.tables import crash_tables

UNIT_KEY = schemas.UNIT_KEY
PERSON_KEY = schemas.PERSON_KEY


def airbag_deployment_by_make(spark: SparkSession, source) -> DataFrame:
    """Per make of the units: occupants recorded and occupants whose airbag deployed.

    Persons are counted per unit first (one row per unit key), then attached to their unit, so the
    join is one-to-one on the unit key. Every make of the units appears, with 0 occupants when its
    units carry no person; persons whose unit is absent are left out.
    """
    t = crash_tables(spark, source)
    units = distinct_by_key(t.units, UNIT_KEY, ["VEH_MAKE_ID"])
    persons = distinct_by_key(t.persons, PERSON_KEY, ["PRSN_AIRBAG_ID"])
    per_unit = persons.groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("_occupants"),
        count_where(F.col("PRSN_AIRBAG_ID").startswith("DEPLOYED")).alias("_deployed"),
    )
    joined = units.join(per_unit, UNIT_KEY, "left")
    return joined.groupBy("VEH_MAKE_ID").agg(
        F.coalesce(F.sum("_occupants"), F.lit(0)).cast("long").alias("occupants"),
        F.coalesce(F.sum("_deployed"), F.lit(0)).cast("long").alias("deployed"),
    )


AIRBAG_DEPLOYMENT_BY_MAKE_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM crash_units),
p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_AIRBAG_ID FROM crash_persons)
SELECT u.VEH_MAKE_ID, count(p.PRSN_NBR)::BIGINT AS occupants,
       count(CASE WHEN starts_with(p.PRSN_AIRBAG_ID, 'DEPLOYED') THEN 1 END)::BIGINT AS deployed
FROM u LEFT JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
GROUP BY u.VEH_MAKE_ID
"""


def fatalities_by_body_style(spark: SparkSession, source) -> DataFrame:
    """Per body style: distinct units, their summed deaths and units with a death."""
    units = distinct_by_key(crash_tables(spark, source).units, UNIT_KEY, ["VEH_BODY_STYL_ID", "DEATH_CNT"])
    return units.groupBy("VEH_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("units"),
        F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("long").alias("deaths"),
        count_where(F.col("DEATH_CNT") > 0).alias("fatal_units"),
    )


FATALITIES_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, count(*)::BIGINT AS units, coalesce(sum(DEATH_CNT), 0)::BIGINT AS deaths,
       count(CASE WHEN DEATH_CNT > 0 THEN 1 END)::BIGINT AS fatal_units
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, DEATH_CNT FROM crash_units)
GROUP BY VEH_BODY_STYL_ID
"""

ALCOHOL_WORDS = ("ALCOHOL", "DRINKING")
ALL_FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")


def alcohol_makes(spark: SparkSession, source) -> DataFrame:
    """Per make: distinct units and those naming alcohol or drinking in any contributing factor."""
    units = distinct_by_key(crash_tables(spark, source).units, UNIT_KEY, ["VEH_MAKE_ID", *ALL_FACTOR_COLUMNS])
    alcohol = p.contains_any(ALL_FACTOR_COLUMNS, ALCOHOL_WORDS[0]) | p.contains_any(ALL_FACTOR_COLUMNS, ALCOHOL_WORDS[1])
    return units.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("units"), count_where(alcohol).alias("alcohol_units")
    )


ALCOHOL_MAKES_SQL = """
SELECT VEH_MAKE_ID, count(*)::BIGINT AS units,
  count(CASE WHEN coalesce(contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_1_ID, 'DRINKING'), false)
              OR coalesce(contains(CONTRIB_FACTR_2_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'DRINKING'), false)
              OR coalesce(contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_P1_ID, 'DRINKING'), false)
        THEN 1 END)::BIGINT AS alcohol_units
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID
      FROM crash_units)
GROUP BY VEH_MAKE_ID
"""


def speeding_share_by_make(spark: SparkSession, source) -> DataFrame:
    """Per make: distinct units, those with a speeding charge on the unit (any letter case), share."""
    t = crash_tables(spark, source)
    units = distinct_by_key(t.units, UNIT_KEY, ["VEH_MAKE_ID"])
    speeding = (
        t.charges.where(F.upper(F.col("CHARGE")).contains("SPEED"))
        .select(*UNIT_KEY).distinct().withColumn("_speeding", F.lit(1))
    )
    flagged = units.join(speeding, UNIT_KEY, "left")
    counts = flagged.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("units"), F.count("_speeding").cast("long").alias("speeding_units")
    )
    return counts.withColumn("share", F.col("speeding_units").cast("double") / F.col("units"))


SPEEDING_SHARE_BY_MAKE_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM crash_units),
s AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_charges WHERE contains(upper(CHARGE), 'SPEED'))
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS units, count(s.CRASH_ID)::BIGINT AS speeding_units,
       count(s.CRASH_ID)::DOUBLE / count(*) AS share
FROM u LEFT JOIN s ON u.CRASH_ID = s.CRASH_ID AND u.UNIT_NBR = s.UNIT_NBR
GROUP BY u.VEH_MAKE_ID
"""


def distinct_crashes_per_make(spark: SparkSession, source) -> DataFrame:
    """Per make: the number of distinct crashes with a unit of that make.

    Two-level aggregation, (make, crash) then make, so a dominant make is combined map-side.
    """
    units = crash_tables(spark, source).units
    return (
        units.select("VEH_MAKE_ID", "CRASH_ID").distinct()
        .groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("crashes"))
    )


DISTINCT_CRASHES_PER_MAKE_SQL = """
SELECT VEH_MAKE_ID, count(DISTINCT CRASH_ID)::BIGINT AS crashes FROM crash_units GROUP BY VEH_MAKE_ID
"""


def hit_and_run_by_plate_state(spark: SparkSession, source) -> DataFrame:
    """Per plate state: distinct units and the hit-and-run units among them."""
    units = distinct_by_key(crash_tables(spark, source).units, UNIT_KEY, ["VEH_LIC_STATE_ID", "VEH_HNR_FL"])
    return units.groupBy("VEH_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("units"), count_where(F.col("VEH_HNR_FL") == "Y").alias("hit_and_run_units")
    )


HIT_AND_RUN_BY_PLATE_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, count(*)::BIGINT AS units,
       count(CASE WHEN VEH_HNR_FL = 'Y' THEN 1 END)::BIGINT AS hit_and_run_units
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID, VEH_HNR_FL FROM crash_units)
GROUP BY VEH_LIC_STATE_ID
"""


def make_color_leaders(spark: SparkSession, source) -> DataFrame:
    """For each make, its most common colour by distinct units (ties to the first colour)."""
    units = crash_tables(spark, source).units.where(
        p.known_make() & (F.col("VEH_COLOR_ID") != "NA")
    )
    units = distinct_by_key(units, UNIT_KEY, ["VEH_MAKE_ID", "VEH_COLOR_ID"])
    counts = units.groupBy("VEH_MAKE_ID", "VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("units"))
    return top_per_group(counts, ["VEH_MAKE_ID"], descending("units", "VEH_COLOR_ID"))


MAKE_COLOR_LEADERS_SQL = """
WITH c AS (
  SELECT VEH_MAKE_ID, VEH_COLOR_ID, count(*)::BIGINT AS units FROM (
    SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_COLOR_ID FROM crash_units
    WHERE VEH_MAKE_ID <> 'NA' AND VEH_COLOR_ID <> 'NA')
  GROUP BY 1, 2)
SELECT VEH_MAKE_ID, VEH_COLOR_ID, units FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_MAKE_ID ORDER BY units DESC, VEH_COLOR_ID) AS rn FROM c)
WHERE rn = 1
"""


def unlicensed_driver_makes(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """Top ``k`` makes by distinct units driven by an unlicensed driver."""
    t = crash_tables(spark, source)
    units = distinct_by_key(t.units.where(p.known_make()), UNIT_KEY, ["VEH_MAKE_ID"])
    drivers = t.persons.where(p.is_driver() & (F.col("DRVR_LIC_TYPE_ID") == "UNLICENSED")).select(*UNIT_KEY).distinct()
    counts = units.join(drivers, UNIT_KEY, "left_semi").groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_k(counts, descending("count", "VEH_MAKE_ID"), k)


UNLICENSED_DRIVER_MAKES_SQL = """
SELECT VEH_MAKE_ID, count(*)::BIGINT AS count FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM crash_units u
  WHERE VEH_MAKE_ID <> 'NA' AND EXISTS (
    SELECT 1 FROM crash_persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
      AND starts_with(p.PRSN_TYPE_ID, 'DRIVER') AND p.DRVR_LIC_TYPE_ID = 'UNLICENSED'))
GROUP BY VEH_MAKE_ID ORDER BY count DESC, VEH_MAKE_ID LIMIT 10
"""


def plate_state_validity(spark: SparkSession, source) -> DataFrame:
    """Unit rows per plate state value, with a flag telling whether it is a valid state code."""
    units = crash_tables(spark, source).units
    counts = units.groupBy("VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "VEH_LIC_STATE_ID", p.definitely(p.is_valid_plate_state()).alias("valid"), "count"
    )


PLATE_STATE_VALIDITY_SQL = """
SELECT VEH_LIC_STATE_ID,
       coalesce(regexp_matches(VEH_LIC_STATE_ID, '^[^0-9]+$') AND VEH_LIC_STATE_ID <> 'NA', false) AS valid,
       count(*)::BIGINT AS count
FROM crash_units GROUP BY VEH_LIC_STATE_ID
"""


def rank_slice_make_units(spark: SparkSession, source, first: int = 11, last: int = 20) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by unit rows (NULL make a group, placed last on ties)."""
    units = crash_tables(spark, source).units
    counts = units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("count"))
    return rank_slice(counts, descending("count", "VEH_MAKE_ID"), first, last, rank="rank")


RANK_SLICE_MAKE_UNITS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, VEH_MAKE_ID ASC NULLS LAST)::INT AS rank,
         VEH_MAKE_ID, count(*)::BIGINT AS count
  FROM crash_units GROUP BY VEH_MAKE_ID)
WHERE rank BETWEEN 11 AND 20
"""


def top_makes_per_body_style(spark: SparkSession, source, n: int = 3) -> DataFrame:
    """For each body style, the ``n`` makes with most unit rows, ranked."""
    units = crash_tables(spark, source).units
    counts = units.groupBy("VEH_BODY_STYL_ID", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_per_group(counts, ["VEH_BODY_STYL_ID"], descending("count", "VEH_MAKE_ID"), n, rank="rank")
    return ranked.select("VEH_BODY_STYL_ID", "rank", "VEH_MAKE_ID", "count")


TOP_MAKES_PER_BODY_STYLE_SQL = """
SELECT * FROM (
  SELECT VEH_BODY_STYL_ID,
         row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC, VEH_MAKE_ID ASC NULLS LAST)::INT AS rank,
         VEH_MAKE_ID, count(*)::BIGINT AS count
  FROM crash_units GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID)
WHERE rank <= 3
"""


def vehicles_per_crash(spark: SparkSession, source) -> DataFrame:
    """How many crashes have 1, 2, 3 ... distinct units."""
    units = crash_tables(spark, source).units
    per_crash = units.select(*UNIT_KEY).distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"))
    return per_crash.groupBy(F.col("n").cast("long").alias("units_in_crash")).agg(
        F.count(F.lit(1)).alias("crashes")
    )


VEHICLES_PER_CRASH_SQL = """
SELECT n::BIGINT AS units_in_crash, count(*)::BIGINT AS crashes FROM (
  SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n FROM crash_units GROUP BY CRASH_ID)
GROUP BY n
"""


def towing_destinations(spark: SparkSession, source) -> DataFrame:
    """Distinct units per towing destination and firm, and those damaged above level 4.

    Both names are normalised for case and spacing; ``NA`` and empty text are NULL. Units without
    a destination are left out; those without a firm are a group.
    """
    units = distinct_by_key(
        crash_tables(spark, source).units.where(F.col("VEH_TRANSP_DEST").isNotNull()),
        UNIT_KEY, ["VEH_TRANSP_DEST", "VEH_TRANSP_NAME", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"],
    )
    heavy = p.definitely((damage_level(F.col("VEH_DMAG_SCL_1_ID")) > 4) | (damage_level(F.col("VEH_DMAG_SCL_2_ID")) > 4))
    named = units.select(
        F.nullif(normalise_text(F.col("VEH_TRANSP_DEST")), F.lit("NA")).alias("towing_destination"),
        F.nullif(normalise_text(F.col("VEH_TRANSP_NAME")), F.lit("NA")).alias("towing_firm"),
        heavy.alias("_heavy"),
    )
    return named.where(F.col("towing_destination").isNotNull()).groupBy("towing_destination", "towing_firm").agg(
        F.count(F.lit(1)).alias("units"), count_where(F.col("_heavy")).cast("long").alias("heavy_units")
    )


def towed_units_by_firm(spark: SparkSession, source) -> DataFrame:
    """Per towing firm: distinct units towed, distinct crashes, and units damaged above level 4.

    The firm is the towing-name text normalised for case and spacing; units with no firm (NULL,
    empty, or the ``NA`` sentinel) are left out. ``heavy_share`` is heavy units over units.
    """
    units = distinct_by_key(
        crash_tables(spark, source).units.where(F.col("VEH_TRANSP_NAME").isNotNull()),
        UNIT_KEY, ["VEH_TRANSP_NAME", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"],
    )
    heavy = p.definitely((damage_level(F.col("VEH_DMAG_SCL_1_ID")) > 4) | (damage_level(F.col("VEH_DMAG_SCL_2_ID")) > 4))
    firms = units.select("CRASH_ID", normalise_text(F.col("VEH_TRANSP_NAME")).alias("towing_firm"), heavy.alias("_heavy"))
    per_crash = firms.where(F.col("towing_firm") != "NA").groupBy("towing_firm", "CRASH_ID").agg(
        F.count(F.lit(1)).alias("_units"), count_where(F.col("_heavy")).alias("_heavy_units")
    )
    counts = per_crash.groupBy("towing_firm").agg(
        F.sum("_units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("crashes"),
        F.sum("_heavy_units").cast("long").alias("heavy_units"),
    )
    return counts.withColumn("heavy_share", F.col("heavy_units").cast("double") / F.col("units"))


_LEVEL = "TRY_CAST(regexp_extract({c}, '^DAMAGED ([0-9]+)( .+)?$', 1) AS DECIMAL(38,0))"

TOWED_UNITS_BY_FIRM_SQL = f"""
WITH u AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_TRANSP_NAME, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID FROM crash_units
  WHERE VEH_TRANSP_NAME <> 'NA'),
f AS (
  SELECT CRASH_ID,
         {normalise_text_sql("VEH_TRANSP_NAME")} AS towing_firm,
         coalesce({_LEVEL.format(c="VEH_DMAG_SCL_1_ID")} > 4, false) OR coalesce({_LEVEL.format(c="VEH_DMAG_SCL_2_ID")} > 4, false)
           AS heavy
  FROM u)
SELECT towing_firm, count(*)::BIGINT AS units, count(DISTINCT CRASH_ID)::BIGINT AS crashes,
       count(CASE WHEN heavy THEN 1 END)::BIGINT AS heavy_units,
       count(CASE WHEN heavy THEN 1 END)::DOUBLE / count(*) AS heavy_share
FROM f WHERE towing_firm IS NOT NULL
GROUP BY towing_firm
"""
