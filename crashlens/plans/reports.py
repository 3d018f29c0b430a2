"""The ten crash reports, with their one-row answers and the building blocks they share.

Each report is a pure function ``(spark, source, **parameters) -> DataFrame``: it builds one lazy
plan and runs nothing. The reports keep the exact semantics of the original analyses:

* joins between units and persons are on ``CRASH_ID`` alone, so a unit pairs with every person of
  its crash and counts are counts of pairs (repeated rows pair again);
* sentinel text such as ``NA`` is matched exactly and case-sensitively, and NULL fails every test;
* rankings are total: measure descending, then key ascending, NULL last.

Counts over pairs never materialise the pairs (see ``operators.count_over_join``); data-dependent
filters (the top plate states and colours) are broadcast semi joins against bounded top-k lists.
Where one side of a join holds few crashes, rows of other crashes are left out before they are shuffled
(see ``operators.with_partners``).

Each report has a DuckDB statement of the same result over the raw tables, written as plain joins,
that the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import predicates as p
from crashlens.operators import (
    count_over_join,
    descending,
    keep_top_values,
    number_rows,
    rank_slice,
    row_count,
    top_k,
    top_per_group,
    top_values,
    with_partners,
)
from crashlens.sources.tables import crash_tables

# ---------------------------------------------------------------------------------------------
# Report 1: male persons whose own death count exceeds two.


def male_fatality_records(spark: SparkSession, source, min_deaths: int = 2) -> DataFrame:
    """Person rows with gender exactly ``MALE`` and their own ``DEATH_CNT`` above ``min_deaths``.

    Repeated rows stay; nothing is summed per crash.
    """
    persons = crash_tables(spark, source).persons
    kept = persons.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > min_deaths))
    return kept.select(*schemas.column_names(schemas.PERSONS))


def male_fatality_count(spark: SparkSession, source) -> DataFrame:
    """The first report's answer: its number of rows."""
    return row_count(male_fatality_records(spark, source))


MALE_FATALITY_RECORDS_SQL = """
SELECT * FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
"""

MALE_FATALITY_COUNT_SQL = """
SELECT count(*)::BIGINT AS count FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
"""

# ---------------------------------------------------------------------------------------------
# Report 2: motorcycle-style units.


def two_wheeler_units(spark: SparkSession, source) -> DataFrame:
    """Unit rows whose body style contains ``MOTORCYCLE`` (police motorcycles included)."""
    units = crash_tables(spark, source).units
    kept = units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"))
    return kept.select(*schemas.column_names(schemas.UNITS))


def two_wheeler_count(spark: SparkSession, source) -> DataFrame:
    """The second report's answer: its number of rows."""
    return row_count(two_wheeler_units(spark, source))


TWO_WHEELER_UNITS_SQL = """
SELECT * FROM crash_units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""

TWO_WHEELER_COUNT_SQL = """
SELECT count(*)::BIGINT AS count FROM crash_units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""

# ---------------------------------------------------------------------------------------------
# Report 3: makes of cars paired with killed persons whose airbag did not deploy.


def fatal_no_airbag_makes(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Top ``k`` makes by (car unit, killed person without airbag) pairs in the same crash.

    The person need not ride in that car: every pair sharing the crash counts.
    """
    t = crash_tables(spark, source)
    victims = t.persons.where(p.is_killed() & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED"))
    cars = with_partners(t.units.where(p.is_car() & p.known_make()), victims, "CRASH_ID")
    counts = count_over_join([(cars, ["VEH_MAKE_ID"]), (victims, [])], "CRASH_ID")
    return top_k(counts, descending("count", "VEH_MAKE_ID"), k)


FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS count
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
WHERE contains(u.VEH_BODY_STYL_ID, 'CAR') AND u.VEH_MAKE_ID <> 'NA'
  AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""

# ---------------------------------------------------------------------------------------------
# Report 4: hit-and-run units paired with licensed persons.


def _licensed_hit_and_run_counts(spark: SparkSession, source) -> DataFrame:
    """Pairs per (crash, licence type), computed from per-crash counts of each side."""
    t = crash_tables(spark, source)
    fled = t.units.where(F.col("VEH_HNR_FL") == "Y")
    licensed = with_partners(t.persons.where(p.is_licensed()), fled, "CRASH_ID")
    units_per_crash = fled.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_units"))
    persons_per_type = licensed.groupBy("CRASH_ID", "DRVR_LIC_TYPE_ID").agg(
        F.count(F.lit(1)).alias("_persons")
    )
    return units_per_crash.join(persons_per_type, "CRASH_ID").select(
        "CRASH_ID", "DRVR_LIC_TYPE_ID", (F.col("_units").cast("long") * F.col("_persons")).alias("pairs")
    )


# Most pairs one task generates for a single crash and licence type; larger products are split
# into chunks of this size that are spread over tasks before they are expanded.
PAIRS_PER_CHUNK = 100_000


def licensed_hit_and_run(spark: SparkSession, source) -> DataFrame:
    """Every (hit-and-run unit, licensed person) pair sharing a crash, as rows.

    The pairs are the output, so they are produced; but the join runs on per-crash counts, and
    each joined row is expanded into its pairs afterwards. A crash whose product is very large is
    first cut into chunks of ``PAIRS_PER_CHUNK`` that are hash-distributed over tasks, so no
    single task generates the pairs of a huge crash alone.
    """
    counts = _licensed_hit_and_run_counts(spark, source)
    chunks = counts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("pairs") - 1) / PAIRS_PER_CHUNK)))
    ).withColumn("_size", F.least(F.lit(PAIRS_PER_CHUNK).cast("long"), F.col("pairs") - F.col("_chunk") * PAIRS_PER_CHUNK))
    spread = chunks.repartition("CRASH_ID", "DRVR_LIC_TYPE_ID", "_chunk")
    expanded = spread.withColumn("_pair", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
    return expanded.select("CRASH_ID", F.lit("Y").alias("VEH_HNR_FL"), "DRVR_LIC_TYPE_ID")


def licensed_hit_and_run_pairs_by_crash(spark: SparkSession, source) -> DataFrame:
    """Per crash, the number of hit-and-run unit and licensed person pairs."""
    counts = _licensed_hit_and_run_counts(spark, source)
    return counts.groupBy("CRASH_ID").agg(F.sum("pairs").cast("long").alias("pairs"))


def licensed_hit_and_run_count(spark: SparkSession, source) -> DataFrame:
    """The fourth report's answer: the number of pairs."""
    counts = _licensed_hit_and_run_counts(spark, source)
    return counts.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("count"))


LICENSED_HIT_AND_RUN_SQL = """
SELECT u.CRASH_ID, u.VEH_HNR_FL, p.DRVR_LIC_TYPE_ID
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_HNR_FL = 'Y' AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""

LICENSED_HIT_AND_RUN_PAIRS_BY_CRASH_SQL = """
SELECT u.CRASH_ID, count(*)::BIGINT AS pairs
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_HNR_FL = 'Y' AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
GROUP BY u.CRASH_ID
"""

LICENSED_HIT_AND_RUN_COUNT_SQL = """
SELECT count(*)::BIGINT AS count
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_HNR_FL = 'Y' AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""

# ---------------------------------------------------------------------------------------------
# Report 5: licence states ranked by person rows that are not female.


def non_female_states(spark: SparkSession, source) -> DataFrame:
    """All licence states by person rows whose gender is not ``FEMALE``, most first.

    NULL gender and NULL state drop the row; ``UNKNOWN`` gender stays; the state sentinels
    ``NA``, ``Other`` and ``Unknown`` are removed.
    """
    persons = crash_tables(spark, source).persons
    kept = persons.where(
        (F.col("PRSN_GNDR_ID") != "FEMALE") & p.not_in("DRVR_LIC_STATE_ID", p.LICENCE_STATE_SENTINELS)
    )
    counts = kept.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(*descending("count", "DRVR_LIC_STATE_ID"))


def top_non_female_state(spark: SparkSession, source) -> DataFrame:
    """The fifth report's answer: the leading state, or no row when there is none."""
    return non_female_states(spark, source).limit(1).select("DRVR_LIC_STATE_ID")


NON_FEMALE_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*)::BIGINT AS count
FROM crash_persons
WHERE PRSN_GNDR_ID <> 'FEMALE' AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Other', 'Unknown')
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
"""

TOP_NON_FEMALE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID FROM (
  SELECT DRVR_LIC_STATE_ID, count(*) AS n
  FROM crash_persons
  WHERE PRSN_GNDR_ID <> 'FEMALE' AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Other', 'Unknown')
  GROUP BY DRVR_LIC_STATE_ID
  ORDER BY n DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
  LIMIT 1)
"""

# ---------------------------------------------------------------------------------------------
# Report 6: makes ranked third to fifth by injuries plus deaths.


def casualties() -> "F.Column":
    """Injuries plus deaths of a unit row as bigint; NULL when either counter is NULL."""
    return F.col("TOT_INJRY_CNT").cast("long") + F.col("DEATH_CNT").cast("long")


def make_casualty_sums(spark: SparkSession, source) -> DataFrame:
    """Per make other than ``NA``: the sum of injuries plus deaths over its unit rows."""
    units = crash_tables(spark, source).units
    return (
        units.where(p.known_make())
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(casualties()).cast("long").alias("TOT_INJRY_DEATH_VEH_WISE"))
    )


def casualty_make_ranks(spark: SparkSession, source, first: int = 3, last: int = 5) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by summed injuries plus deaths (NULL sums last)."""
    sums = make_casualty_sums(spark, source)
    return rank_slice(sums, descending("TOT_INJRY_DEATH_VEH_WISE", "VEH_MAKE_ID"), first, last)


def unit_casualty_totals(spark: SparkSession, source) -> DataFrame:
    """Per unit row: injuries plus deaths as bigint, NULL when either counter is missing."""
    units = crash_tables(spark, source).units
    return units.select("CRASH_ID", "UNIT_NBR", casualties().alias("casualties"))


CASUALTY_MAKE_RANKS_SQL = """
SELECT VEH_MAKE_ID, sum(TOT_INJRY_CNT::BIGINT + DEATH_CNT::BIGINT)::BIGINT AS TOT_INJRY_DEATH_VEH_WISE
FROM crash_units WHERE VEH_MAKE_ID <> 'NA'
GROUP BY VEH_MAKE_ID
ORDER BY TOT_INJRY_DEATH_VEH_WISE DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 3 OFFSET 2
"""

UNIT_CASUALTY_TOTALS_SQL = """
SELECT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT::BIGINT + DEATH_CNT::BIGINT AS casualties FROM crash_units
"""

# ---------------------------------------------------------------------------------------------
# Report 7: the leading ethnicity per body style, over unit-person pairs.


def body_style_ethnicity(spark: SparkSession, source) -> DataFrame:
    """For each body style, the ethnicity with most (unit, person) pairs sharing a crash."""
    t = crash_tables(spark, source)
    units = t.units.where(p.not_in("VEH_BODY_STYL_ID", p.BODY_STYLE_SENTINELS))
    persons = t.persons.where(p.not_in("PRSN_ETHNICITY_ID", p.ETHNICITY_SENTINELS))
    counts = count_over_join(
        [(units, ["VEH_BODY_STYL_ID"]), (persons, ["PRSN_ETHNICITY_ID"])], "CRASH_ID", "pairs"
    )
    leaders = top_per_group(counts, ["VEH_BODY_STYL_ID"], descending("pairs", "PRSN_ETHNICITY_ID"))
    return leaders.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


BODY_STYLE_ETHNICITY_SQL = """
WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'Unknown')
  GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC, PRSN_ETHNICITY_ID ASC) AS rn
  FROM c)
WHERE rn = 1
"""

# ---------------------------------------------------------------------------------------------
# Report 8: driver zip codes by pairs in crashes with an alcohol factor.

ALCOHOL_FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")


def alcohol_factor_units(spark: SparkSession, source) -> DataFrame:
    """Unit rows naming ``ALCOHOL`` in either of the first two contributing factors."""
    units = crash_tables(spark, source).units
    kept = units.where(p.contains_any(ALCOHOL_FACTOR_COLUMNS, "ALCOHOL"))
    return kept.select("CRASH_ID", "UNIT_NBR", *ALCOHOL_FACTOR_COLUMNS)


def alcohol_zip_pair_counts(spark: SparkSession, source) -> DataFrame:
    """(alcohol unit, person with a zip) pairs sharing a crash, per driver zip code."""
    t = crash_tables(spark, source)
    units = t.units.where(p.contains_any(ALCOHOL_FACTOR_COLUMNS, "ALCOHOL"))
    persons = with_partners(t.persons.where(F.col("DRVR_ZIP").isNotNull()), units, "CRASH_ID")
    return count_over_join([(units, []), (persons, ["DRVR_ZIP"])], "CRASH_ID", "pairs")


def alcohol_zip_codes(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The ``k`` driver zip codes with most pairs, most first; only the zip is kept."""
    counts = alcohol_zip_pair_counts(spark, source)
    return top_k(counts, descending("pairs", "DRVR_ZIP"), k).select("DRVR_ZIP")


ALCOHOL_FACTOR_UNITS_SQL = """
SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID FROM crash_units
WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
"""

ALCOHOL_ZIP_CODES_SQL = """
SELECT DRVR_ZIP FROM (
  SELECT p.DRVR_ZIP, count(*) AS n
  FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
  WHERE (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'))
    AND p.DRVR_ZIP IS NOT NULL
  GROUP BY p.DRVR_ZIP
  ORDER BY n DESC, p.DRVR_ZIP ASC
  LIMIT 5)
"""

# ---------------------------------------------------------------------------------------------
# Report 9: crashes with no damaged property and a heavily damaged, insured unit.


def insured_damage_crashes(spark: SparkSession, source) -> DataFrame:
    """Distinct crashes with a ``NONE`` damaged-property entry and an insured, heavily damaged unit."""
    t = crash_tables(spark, source)
    no_damage = t.damages.where(F.col("DAMAGED_PROPERTY") == "NONE").select("CRASH_ID").distinct()
    insured = t.units.where(
        F.col("VEH_DMAG_SCL_1_ID").isin(*p.HEAVY_DAMAGE_SCALES)
        & (F.col("FIN_RESP_TYPE_ID") == "PROOF OF LIABILITY INSURANCE")
    ).select("CRASH_ID").distinct()
    return no_damage.join(insured, "CRASH_ID", "left_semi")


def insured_damage_crash_count(spark: SparkSession, source) -> DataFrame:
    """The ninth report's answer: its number of crashes."""
    return row_count(insured_damage_crashes(spark, source))


INSURED_DAMAGE_CRASHES_SQL = """
SELECT DISTINCT d.CRASH_ID
FROM crash_damages d JOIN crash_units u ON d.CRASH_ID = u.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE'
  AND u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
  AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
"""

INSURED_DAMAGE_CRASH_COUNT_SQL = f"SELECT count(*)::BIGINT AS count FROM ({INSURED_DAMAGE_CRASHES_SQL})"

# ---------------------------------------------------------------------------------------------
# Report 10: makes by speeding charge, licensed person and unit triples in top colours and states.


def top_plate_state_values(units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` valid plate states with most unit rows, with their counts."""
    return top_values(units, "VEH_LIC_STATE_ID", k, p.is_valid_plate_state())


def top_colour_values(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` colours other than ``NA`` with most unit rows, with their counts."""
    return top_values(units, "VEH_COLOR_ID", k, F.col("VEH_COLOR_ID") != "NA")


def top_unit_plate_states(spark: SparkSession, source, k: int = 25) -> DataFrame:
    """The first filter list of report 10, ranked."""
    top = top_plate_state_values(crash_tables(spark, source).units, k)
    ranked = number_rows(top, descending("count", "VEH_LIC_STATE_ID"))
    return ranked.select("rank", "VEH_LIC_STATE_ID", F.col("count").cast("long").alias("count"))


def top_unit_colors(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The second filter list of report 10, ranked."""
    top = top_colour_values(crash_tables(spark, source).units, k)
    ranked = number_rows(top, descending("count", "VEH_COLOR_ID"))
    return ranked.select("rank", "VEH_COLOR_ID", F.col("count").cast("long").alias("count"))


def keep_top_plate_state_units(spark: SparkSession, source, k: int = 25) -> DataFrame:
    """Unit rows registered in one of the ``k`` plate states with most unit rows."""
    units = crash_tables(spark, source).units
    kept = keep_top_values(units, "VEH_LIC_STATE_ID", top_plate_state_values(units, k))
    return kept.select("CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID")


def speeding_makes(spark: SparkSession, source, k: int = 5, states: int = 25, colours: int = 10) -> DataFrame:
    """Top ``k`` makes by (speeding charge, licensed person, unit) triples sharing a crash.

    Units must carry one of the top plate states and one of the top colours, both found over all
    unit rows. Make ``NA`` and NULL make are groups like any other.
    """
    t = crash_tables(spark, source)
    units = keep_top_values(t.units, "VEH_LIC_STATE_ID", top_plate_state_values(t.units, states))
    units = keep_top_values(units, "VEH_COLOR_ID", top_colour_values(t.units, colours))
    charges = t.charges.where(F.col("CHARGE").contains("SPEED"))
    units = with_partners(units, charges, "CRASH_ID")
    licensed = with_partners(t.persons.where(p.is_licensed()), charges, "CRASH_ID")
    counts = count_over_join([(charges, []), (licensed, []), (units, ["VEH_MAKE_ID"])], "CRASH_ID")
    return top_k(counts, descending("count", "VEH_MAKE_ID"), k)


_TOP_STATES_CTE = """
states AS (
  SELECT VEH_LIC_STATE_ID, count(*)::BIGINT AS count FROM crash_units
  WHERE regexp_matches(VEH_LIC_STATE_ID, '^[^0-9]+$') AND VEH_LIC_STATE_ID <> 'NA'
  GROUP BY 1 ORDER BY count DESC, VEH_LIC_STATE_ID ASC LIMIT 25)"""

_TOP_COLOURS_CTE = """
colours AS (
  SELECT VEH_COLOR_ID, count(*)::BIGINT AS count FROM crash_units
  WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY count DESC, VEH_COLOR_ID ASC LIMIT 10)"""

TOP_UNIT_PLATE_STATES_SQL = f"""
WITH {_TOP_STATES_CTE}
SELECT row_number() OVER (ORDER BY count DESC, VEH_LIC_STATE_ID ASC)::INT AS rank, VEH_LIC_STATE_ID, count
FROM states
"""

TOP_UNIT_COLORS_SQL = f"""
WITH {_TOP_COLOURS_CTE}
SELECT row_number() OVER (ORDER BY count DESC, VEH_COLOR_ID ASC)::INT AS rank, VEH_COLOR_ID, count
FROM colours
"""

KEEP_TOP_PLATE_STATE_UNITS_SQL = f"""
WITH {_TOP_STATES_CTE}
SELECT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM crash_units
WHERE VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
"""

SPEEDING_MAKES_SQL = f"""
WITH {_TOP_STATES_CTE}, {_TOP_COLOURS_CTE}
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS count
FROM crash_charges c
JOIN crash_persons p ON p.CRASH_ID = c.CRASH_ID
JOIN crash_units u ON u.CRASH_ID = c.CRASH_ID
WHERE contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""
