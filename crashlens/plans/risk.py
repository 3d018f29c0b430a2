"""How strongly single traits go with harm, the others held equal."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import predicates as p
from crashlens.functions.parse import age_years
from crashlens.operators import distinct_by_key
from crashlens.operators.logistic import fit_logistic
from crashlens.plans.people import age_band
from crashlens.schemas import PERSON_KEY, UNIT_KEY
from crashlens.sources.tables import crash_tables
from crashlens.sources.workspace import fresh_folder

RISK_COLUMNS = ("PRSN_TYPE_ID", "PRSN_REST_ID", "PRSN_EJCT_ID", "PRSN_AIRBAG_ID", "PRSN_GNDR_ID")
RISK_FACTORS = (*RISK_COLUMNS, "age_band")
UNKNOWN_SEVERITIES = ("NA", "UNKNOWN")
# Injury severities of a driver, from the mildest to the worst.
HARMS = ("NOT INJURED", "POSSIBLE INJURY", "NON-INCAPACITATING INJURY", "INCAPACITATING INJURY", "KILLED")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """Fitting reads its rows once for each step, so they are computed once."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _number_of(column: str, values: list[str | None], first: int) -> Column:
    """Where the value of ``column`` stands in ``values``, counted from ``first``; NULL may be one of them."""
    found = reduce(
        lambda expr, at: expr.when(F.col(column).eqNullSafe(F.lit(at[1])), first + at[0]), enumerate(values), F
    )
    return found.cast("int")


def fatality_risk_factors(spark: SparkSession, source) -> DataFrame:
    """``factor, value, persons, killed, odds_ratio`` for every value of the six risk factors.

    ``odds_ratio`` compares the odds of being killed with those of the factor's most common value, for
    persons who are alike in the other five factors. It comes from a logistic regression over all persons
    whose injuries are known. If all or none of them were killed, nothing can be compared and every ratio is 1.
    """
    persons = crash_tables(spark, source).persons.where(p.not_in("PRSN_INJRY_SEV_ID", UNKNOWN_SEVERITIES))
    known = distinct_by_key(persons, PERSON_KEY, [*RISK_COLUMNS, "PRSN_AGE", "PRSN_INJRY_SEV_ID"])
    banded = known.withColumn("age_band", age_band(age_years(F.col("PRSN_AGE"))))
    alike = _stored(
        banded.groupBy(*RISK_FACTORS).agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(p.is_killed(), 1)).alias("hits")),
        "risk-groups",
    )
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in RISK_FACTORS]))
    totals = alike.select(pairs.alias("of"), "rows", "hits").groupBy("of.factor", "of.value").agg(F.sum("rows"), F.sum("hits"))
    # A line for each code of six columns; ordered so that a factor's most common value comes first.
    order = {f: i for i, f in enumerate(RISK_FACTORS)}
    values = sorted(map(tuple, totals.collect()), key=lambda t: (order[t[0]], -t[2], t[1] is None, t[1] or ""))
    schema = "factor string, value string, persons bigint, killed bigint, odds_ratio double"
    killed = sum(v[3] for v in values if v[0] == RISK_FACTORS[0])
    everyone = sum(v[2] for v in values if v[0] == RISK_FACTORS[0])
    if killed in (0, everyone):
        return spark.createDataFrame([(*v, 1.0) for v in values], schema)
    firsts = {f: next(i for i, v in enumerate(values) if v[0] == f) for f in RISK_FACTORS}
    numbers = [_number_of(f, [v[1] for v in values if v[0] == f], firsts[f]) for f in RISK_FACTORS]
    groups = alike.select(
        F.array(*numbers).alias("features"), F.array_repeat(F.lit(1.0), len(RISK_FACTORS)).alias("amounts"), "rows", "hits"
    )
    fitted = fit_logistic(groups, len(values))
    return spark.createDataFrame(
        [(*v, float(np.exp(fitted[i] - fitted[firsts[v[0]]]))) for i, v in enumerate(values)], schema
    )


def make_duels(spark: SparkSession, source) -> DataFrame:
    """``milder, worse, collisions``: makes of two vehicles that collided, by whose driver fared better.

    Only collisions of two motor vehicles of different, known makes count in which one driver was harmed
    more than the other. A unit's harm is that of its worst hurt driver.
    """
    tables = crash_tables(spark, source)
    harm = reduce(lambda expr, at: expr.when(F.col("PRSN_INJRY_SEV_ID") == at[1], at[0]), enumerate(HARMS), F)
    drivers = tables.persons.where(p.is_driver()).select(*UNIT_KEY, harm.alias("harm"))
    harms = drivers.groupBy(*UNIT_KEY).agg(F.max("harm").alias("harm"))
    units = distinct_by_key(tables.units, UNIT_KEY, ["UNIT_DESC_ID", "VEH_MAKE_ID"])
    vehicle = (F.col("UNIT_DESC_ID") == "MOTOR VEHICLE") & p.known_make()
    side = F.struct("harm", F.col("VEH_MAKE_ID").alias("make"))
    crashes = units.join(harms, UNIT_KEY, "left").groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("units"),
        F.count(F.when(vehicle & F.col("harm").isNotNull(), 1)).alias("known"),
        F.min(side).alias("mild"),
        F.max(side).alias("bad"),
    )
    decided = (F.col("mild.harm") < F.col("bad.harm")) & (F.col("mild.make") != F.col("bad.make"))
    counted = crashes.where((F.col("units") == 2) & (F.col("known") == 2) & decided)
    return counted.groupBy(F.col("mild.make").alias("milder"), F.col("bad.make").alias("worse")).agg(
        F.count(F.lit(1)).alias("collisions")
    )


def driver_protection_by_make(spark: SparkSession, source) -> DataFrame:
    """``VEH_MAKE_ID, collisions, wins, odds``: how well makes protect their drivers against other makes.

    Every make has a strength, and the difference of two strengths gives the chance that the driver of one
    is harmed less. ``odds`` are those of winning against an average make: above 1 is better than average.
    Since strengths are fitted together, a make that mostly meets strong ones isn't rated down.
    """
    duels = _stored(make_duels(spark, source), "make-duels")
    both = [F.struct(F.col(side).alias("make"), F.lit(won).alias("won")) for side, won in (("milder", 1), ("worse", 0))]
    sides = F.explode(F.array(*both))
    counts = duels.select(sides.alias("side"), "collisions").groupBy(F.col("side.make").alias("make")).agg(
        F.sum("collisions").alias("collisions"), F.sum(F.col("collisions") * F.col("side.won")).alias("wins")
    )
    makes = sorted(map(tuple, counts.collect()))
    schema = "VEH_MAKE_ID string, collisions bigint, wins bigint, odds double"
    if not makes:
        return spark.createDataFrame([], schema)
    numbers = spark.createDataFrame([(m[0], i) for i, m in enumerate(makes)], "make string, number int")
    numbered = duels.join(numbers.toDF("milder", "a"), "milder").join(numbers.toDF("worse", "b"), "worse")
    groups = numbered.select(
        F.array("a", "b").alias("features"), F.array(F.lit(1.0), F.lit(-1.0)).alias("amounts"),
        F.col("collisions").alias("rows"), F.col("collisions").alias("hits"),
    )
    strengths = fit_logistic(groups, len(makes), intercept=False)
    return spark.createDataFrame([(*m, float(np.exp(strengths[i]))) for i, m in enumerate(makes)], schema)
