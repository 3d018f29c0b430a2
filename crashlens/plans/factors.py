"""Contributing factors that come together in the same crash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import predicates as p
from crashlens.operators import frequent_sets
from crashlens.sources.tables import CrashTables, crash_tables
from crashlens.sources.workspace import fresh_folder

FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")
# Values that name no factor.
NO_FACTOR = ("NA", "NONE")


def factor_patterns(tables: CrashTables) -> DataFrame:
    """``factors, crashes, fatal_crashes``: crashes by the exact set of factors that their units name.

    Crashes without any factor are there with an empty set. There are far fewer patterns than crashes, so
    whatever is counted over sets of factors should start from here.
    """
    named = [F.when(p.not_in(c, NO_FACTOR), F.col(c)) for c in FACTOR_COLUMNS]
    factors = tables.units.select("CRASH_ID", F.explode(F.array(*named)).alias("factor"))
    per_crash = factors.groupBy("CRASH_ID").agg(F.sort_array(F.collect_set("factor")).alias("factors"))
    fatal = tables.persons.where(p.is_killed()).select("CRASH_ID", F.lit(1).alias("fatal")).distinct()
    return per_crash.join(fatal, "CRASH_ID", "left").groupBy("factors").agg(
        F.count(F.lit(1)).alias("crashes"), F.count("fatal").alias("fatal_crashes")
    )


def contributing_factor_sets(
    spark: SparkSession, source, least_crashes: int = 10, least_per_mille: int = 1
) -> DataFrame:
    """Sets of factors of any size with the crashes that contain them, and how many of those were fatal.

    A set is listed if at least ``least_crashes`` crashes and ``least_per_mille`` thousandths of all
    crashes contain it; further factors of a crash don't matter.
    """
    path = fresh_folder(spark, "factor-patterns")
    factor_patterns(crash_tables(spark, source)).write.parquet(path)
    patterns = spark.read.parquet(path)
    crashes = patterns.agg(F.sum("crashes")).first()[0] or 0
    measures = {name: F.sum(name) for name in ("crashes", "fatal_crashes")}
    enough = (F.col("crashes") >= least_crashes) & (F.col("crashes") * 1000 >= least_per_mille * crashes)
    return frequent_sets(patterns, "factors", measures, enough)
