"""Approximate answers with stated error bounds, for questions where an estimate is enough.

Each estimate is computed in one or two passes with bounded memory per task and merged partial
results, so its cost grows linearly with the extracts and no group is gathered in one place:

* distinct crashes per make: theta sketches, which are exact for small groups;
* heavy driver zip codes: a frequent-items sketch proposes at most ``1 / support`` candidates, and
  one counting pass measures them exactly;
* driver age quantiles: Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import predicates as p
from crashlens.functions.parse import age_years
from crashlens.operators import distinct_by_key
from crashlens.sources.tables import crash_tables

PERSON_KEY = schemas.PERSON_KEY


def approx_distinct_crashes_by_make(spark: SparkSession, source, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct crashes per make (NULL make a group), within a few percent.

    A theta sketch keeps up to ``2 ** sketch_bits`` hashes per make: makes with fewer crashes are
    counted exactly, the others with a standard error under one percent. Tasks send sketches, not
    rows, so a make that holds most units is no burden to any of them.
    """
    units = crash_tables(spark, source).units
    sketches = units.groupBy("VEH_MAKE_ID").agg(F.theta_sketch_agg("CRASH_ID", sketch_bits).alias("_crashes"))
    return sketches.select("VEH_MAKE_ID", F.theta_sketch_estimate("_crashes").cast("double").alias("crashes_estimate"))


def approx_top_driver_zips(
    spark: SparkSession, source, min_share: float = 0.01, support: float = 0.005
) -> DataFrame:
    """Driver zip codes holding at least ``min_share`` of the person rows that have a zip.

    A frequent-items sketch (Karp, Schenker and Papadimitriou) lists every zip whose share reaches
    ``support``, with possible false positives and at most about ``1 / support`` entries; that
    bound makes broadcasting the candidates safe. A second pass counts the candidates exactly,
    folding all other zips into one remainder group, and keeps zips whose share is at least
    ``(min_share + support) / 2``: every zip at ``min_share`` or above, none below ``support``.
    """
    persons = crash_tables(spark, source).persons.where(F.col("DRVR_ZIP").isNotNull()).select("DRVR_ZIP")
    candidates = persons.freqItems(["DRVR_ZIP"], support).select(
        F.explode("DRVR_ZIP_freqItems").alias("DRVR_ZIP")
    ).withColumn("_candidate", F.lit(True))
    labelled = persons.join(F.broadcast(candidates), "DRVR_ZIP", "left")
    grouped = labelled.groupBy(F.when(F.col("_candidate"), F.col("DRVR_ZIP")).alias("DRVR_ZIP"),
                               F.coalesce("_candidate", F.lit(False)).alias("_candidate")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    # At most 1 / support + 1 rows remain, so a single window over them is small.
    shares = grouped.withColumn("_share", F.col("_rows") / F.sum("_rows").over(Window.partitionBy()))
    cut = (min_share + support) / 2
    return shares.where(F.col("_candidate") & (F.col("_share") >= cut)).select(
        "DRVR_ZIP", F.col("_rows").cast("double").alias("rows_estimate")
    )


# Quantiles of driver age reported by ``approx_age_quantiles``.
AGE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_age_quantiles(
    spark: SparkSession, source, quantiles: tuple[float, ...] = AGE_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the age of distinct drivers with a numeric age.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is at most
    ``1 / accuracy`` of the number of ages. No rows when no driver has an age.
    """
    drivers = distinct_by_key(
        crash_tables(spark, source).persons.where(p.is_driver()), PERSON_KEY, ["PRSN_AGE"]
    )
    ages = drivers.select(age_years(F.col("PRSN_AGE")).alias("age")).where(F.col("age").isNotNull())
    summary = ages.agg(F.percentile_approx("age", list(quantiles), accuracy).alias("_ages"))
    levels = F.array(*[F.lit(float(q)) for q in quantiles])
    zipped = summary.where(F.col("_ages").isNotNull()).select(
        F.explode(F.arrays_zip(levels.alias("quantile"), F.col("_ages").alias("age"))).alias("_q")
    )
    return zipped.select(F.col("_q.quantile").cast("double").alias("quantile"), F.col("_q.age").cast("int").alias("age"))
