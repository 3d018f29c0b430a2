"""Data-quality jobs over the crash extracts: dedupe, validation, profiling and counter checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import predicates as p
from crashlens.functions.text import is_blank, strip_white_space
from crashlens.operators import count_where, distinct_by_key
from crashlens.sources.publish import replace_folder
from crashlens.sources.tables import CrashTables, crash_tables
from crashlens.sources.workspace import fresh_folder

UNIT_KEY = schemas.UNIT_KEY
PERSON_KEY = schemas.PERSON_KEY


def distinct_units(spark: SparkSession, source) -> DataFrame:
    """One row per unit: repeated rows of the vehicle extract removed, all columns kept."""
    units = crash_tables(spark, source).units
    return distinct_by_key(units, UNIT_KEY, schemas.column_names(schemas.UNITS))


def distinct_persons(spark: SparkSession, source) -> DataFrame:
    """One row per person: repeated rows of the person extract removed, all columns kept."""
    persons = crash_tables(spark, source).persons
    return distinct_by_key(persons, PERSON_KEY, schemas.column_names(schemas.PERSONS))


DISTINCT_UNITS_SQL = "SELECT DISTINCT * FROM crash_units"

DISTINCT_PERSONS_SQL = "SELECT DISTINCT * FROM crash_persons"


# ---------------------------------------------------------------------------------------------
# Validation: missing keys, repeated rows and orphans, with a quarantine of unusable rows.


def _missing_key(table: str) -> "F.Column":
    tests = [F.col(c).isNull() for c in schemas.REQUIRED_KEYS[table]]
    return reduce(lambda a, b: a | b, tests)


def _metric(table: str, name: str, value) -> list:
    return [F.lit(table).alias("table_name"), F.lit(name).alias("metric"), F.coalesce(value, F.lit(0)).cast("long").alias("value")]


def _fingerprint(df: DataFrame) -> list:
    """128 bits that stand for a whole row. A column also says whether it is NULL, which the hash passes over."""
    cells = [cell for name in df.columns for cell in (df[name], df[name].isNull())]
    return [F.xxhash64(*cells).alias("_hash"), F.xxhash64(F.lit(1), *cells).alias("_other_hash")]


def extract_checks(t: CrashTables, table: str) -> DataFrame:
    """Counts for ``table`` as (table_name, metric, value) rows: rows, missing-key rows, repeated
    rows and orphan rows.

    Each metric is its own aggregate, reading only the columns it needs: row and missing-key
    counts read the keys; repeated rows are those with the same key and the same fingerprint of all
    columns (NULL equal to NULL), so that only these cross the network, not whole rows; orphans are counted per key first and only
    then looked up among the unit keys, so the lookup moves one row per key, not every row.
    """
    df = t.table(table)
    missing = _missing_key(table)
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), count_where(missing).alias("_missing"))
    rows = totals.select(*_metric(table, "rows", F.col("_rows")))
    missing_rows = totals.select(*_metric(table, "missing_key_rows", F.col("_missing")))
    copies = df.select(*schemas.REQUIRED_KEYS[table], *_fingerprint(df))
    copies = copies.groupBy(*copies.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeated = copies.agg(*_metric(table, "repeated_rows", F.sum(F.col("_n") - 1)))
    if table == schemas.UNITS:
        orphans = totals.select(*_metric(table, "orphan_rows", F.lit(0)))
    else:
        key = ["CRASH_ID"] if table == schemas.DAMAGES else UNIT_KEY
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        known = t.units.select(*key).distinct().withColumn("_known", F.lit(True))
        looked_up = per_key.join(known, key, "left")
        orphans = looked_up.agg(*_metric(table, "orphan_rows", F.sum(F.when(F.col("_known").isNull(), F.col("_n")))))
    return rows.unionByName(missing_rows).unionByName(repeated).unionByName(orphans)


VALIDATION_METRICS = ("rows", "missing_key_rows", "repeated_rows", "orphan_rows")


def validation_report(spark: SparkSession, source) -> DataFrame:
    """The count report of all six extracts, one row per table, as one lazy plan."""
    t = crash_tables(spark, source)
    long = reduce(DataFrame.unionByName, [extract_checks(t, name) for name in schemas.TABLE_NAMES])
    return long.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("value"))).cast("long").alias(m) for m in VALIDATION_METRICS]
    )


def write_validated_copies(spark: SparkSession, source, output_root: str) -> dict[str, str]:
    """Split each extract into a quarantine of rows with a missing key and a valid copy of the rest.

    Each table is stored as Parquet at ``{output_root}/{table}``, partitioned by ``status`` (``valid``
    or ``quarantine``), so a reader of the valid copy prunes the quarantine away. Both parts are written
    straight from the table, without a sort; Parquet's statistics tell where no key is missing. Values are never changed; every row lands in
    exactly one part. An earlier copy at the same place is replaced atomically and moved aside.
    Returns the table paths.
    """
    t = crash_tables(spark, source)
    root = output_root.rstrip("/")
    written: dict[str, str] = {}
    for name in schemas.TABLE_NAMES:
        path = f"{root}/{name}"
        missing = _missing_key(name)
        parts = {"valid": t.table(name).where(~missing), "quarantine": t.table(name).where(missing)}

        def write(staged: str, parts: dict[str, DataFrame] = parts) -> None:
            for status, rows in parts.items():
                rows.write.parquet(f"{staged}/status={status}")

        replace_folder(spark, path, write)
        written[name] = path
    return written


def read_validated(spark: SparkSession, output_root: str, table: str, status: str = "valid") -> DataFrame:
    """The valid copy (or the quarantine) of one table written by ``write_validated_copies``."""
    # With the schema given, the copy of an empty table can be read as well.
    columns = schemas.struct_type(table).add("status", "string")
    stored = spark.read.schema(columns).parquet(f"{output_root.rstrip('/')}/{table}")
    return stored.where(F.col("status") == status).drop("status")


def validate_crash_extracts(spark: SparkSession, source, output_root: str | None = None) -> DataFrame:
    """Validate the six extracts: write quarantine and valid copies, return the count report.

    Without ``output_root`` the copies go to a new folder under the session's checkpoint
    directory (the cluster's shared scratch space).
    """
    root = output_root or fresh_folder(spark, "validated")
    write_validated_copies(spark, source, root)
    return validation_report(spark, source)


VALIDATE_CRASH_EXTRACTS_SQL = """
WITH keys AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units),
crashes AS (SELECT DISTINCT CRASH_ID FROM crash_units)
SELECT 'crash_units' AS table_name, count(*)::BIGINT AS rows,
       count(CASE WHEN CRASH_ID IS NULL OR UNIT_NBR IS NULL THEN 1 END)::BIGINT AS missing_key_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_units)))::BIGINT AS repeated_rows,
       0::BIGINT AS orphan_rows
FROM crash_units
UNION ALL
SELECT 'crash_persons', count(*)::BIGINT,
       count(CASE WHEN CRASH_ID IS NULL OR UNIT_NBR IS NULL OR PRSN_NBR IS NULL THEN 1 END)::BIGINT,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_persons)))::BIGINT,
       count(CASE WHEN NOT EXISTS (SELECT 1 FROM keys k WHERE k.CRASH_ID = x.CRASH_ID AND k.UNIT_NBR = x.UNIT_NBR)
             THEN 1 END)::BIGINT
FROM crash_persons x
UNION ALL
SELECT 'crash_charges', count(*)::BIGINT,
       count(CASE WHEN CRASH_ID IS NULL OR UNIT_NBR IS NULL THEN 1 END)::BIGINT,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_charges)))::BIGINT,
       count(CASE WHEN NOT EXISTS (SELECT 1 FROM keys k WHERE k.CRASH_ID = x.CRASH_ID AND k.UNIT_NBR = x.UNIT_NBR)
             THEN 1 END)::BIGINT
FROM crash_charges x
UNION ALL
SELECT 'crash_damages', count(*)::BIGINT,
       count(CASE WHEN CRASH_ID IS NULL THEN 1 END)::BIGINT,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_damages)))::BIGINT,
       count(CASE WHEN NOT EXISTS (SELECT 1 FROM crashes k WHERE k.CRASH_ID = x.CRASH_ID) THEN 1 END)::BIGINT
FROM crash_damages x
UNION ALL
SELECT 'crash_endorsements', count(*)::BIGINT,
       count(CASE WHEN CRASH_ID IS NULL OR UNIT_NBR IS NULL THEN 1 END)::BIGINT,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_endorsements)))::BIGINT,
       count(CASE WHEN NOT EXISTS (SELECT 1 FROM keys k WHERE k.CRASH_ID = x.CRASH_ID AND k.UNIT_NBR = x.UNIT_NBR)
             THEN 1 END)::BIGINT
FROM crash_endorsements x
UNION ALL
SELECT 'crash_restrictions', count(*)::BIGINT,
       count(CASE WHEN CRASH_ID IS NULL OR UNIT_NBR IS NULL THEN 1 END)::BIGINT,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_restrictions)))::BIGINT,
       count(CASE WHEN NOT EXISTS (SELECT 1 FROM keys k WHERE k.CRASH_ID = x.CRASH_ID AND k.UNIT_NBR = x.UNIT_NBR)
             THEN 1 END)::BIGINT
FROM crash_restrictions x
"""


# ---------------------------------------------------------------------------------------------
# Profiling of every text column.


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def _column_value_counts(name: str, df: DataFrame) -> DataFrame:
    """(table, column, value, rows) for every text column, from one pass over the table.

    The table is unpivoted to (column, value) and counted with map-side combining, so only one row
    per distinct value and task crosses the network, whatever the table size.
    """
    cols = _string_columns(df)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_cv")
    ).select("_cv.column_name", "_cv.value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "table_name", F.lit(name)
    )


def sentinel_profile(spark: SparkSession, source) -> DataFrame:
    """Per text column of the six extracts: rows, NULLs, ``NA``, ``UNKNOWN``, blanks, distinct values."""
    t = crash_tables(spark, source)
    frames = {name: t.table(name) for name in schemas.TABLE_NAMES}
    counts = reduce(
        DataFrame.unionByName,
        [_column_value_counts(name, df) for name, df in frames.items() if _string_columns(df)],
    )
    value = F.col("value")
    per_column = counts.groupBy("table_name", "column_name").agg(
        F.sum(F.when(value.isNull(), F.col("_n"))).alias("nulls"),
        F.sum(F.when(value == "NA", F.col("_n"))).alias("na_values"),
        F.sum(F.when(F.upper(strip_white_space(value)) == "UNKNOWN", F.col("_n"))).alias("unknown_values"),
        F.sum(F.when(is_blank(value), F.col("_n"))).alias("blank_values"),
        F.count(value).alias("distinct_values"),
    )
    table_rows = reduce(
        DataFrame.unionByName,
        [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in frames.items()],
    )
    listing = spark.createDataFrame(
        [(name, c) for name, df in frames.items() for c in _string_columns(df)],
        "table_name string, column_name string",
    )
    zero = F.lit(0).cast("long")
    # One row per extract: six rows to broadcast.
    out = listing.join(F.broadcast(table_rows), "table_name").join(per_column, ["table_name", "column_name"], "left")
    return out.select(
        "table_name", "column_name", F.col("rows").cast("long").alias("rows"),
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
          for c in ("nulls", "na_values", "unknown_values", "blank_values", "distinct_values")],
    )


# ---------------------------------------------------------------------------------------------
# Counter consistency.


def injury_count_consistency(spark: SparkSession, source) -> DataFrame:
    """Units whose injury total differs from its parts, or whose deaths differ from killed persons."""
    t = crash_tables(spark, source)
    counters = ["TOT_INJRY_CNT", "INCAP_INJRY_CNT", "NONINCAP_INJRY_CNT", "POSS_INJRY_CNT", "DEATH_CNT"]
    units = distinct_by_key(t.units, UNIT_KEY, counters)
    parts = F.col("INCAP_INJRY_CNT").cast("long") + F.col("NONINCAP_INJRY_CNT") + F.col("POSS_INJRY_CNT")
    total_parts = units.where(
        F.col("TOT_INJRY_CNT").isNotNull() & parts.isNotNull() & (F.col("TOT_INJRY_CNT") != parts)
    ).select(
        *UNIT_KEY, F.lit("total_parts").alias("check_name"),
        F.col("TOT_INJRY_CNT").cast("long").alias("unit_value"), parts.alias("other_value"),
    )
    killed = distinct_by_key(t.persons.where(p.is_killed()), PERSON_KEY).groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("_killed")
    )
    with_killed = units.where(F.col("DEATH_CNT").isNotNull()).join(killed, UNIT_KEY, "left").withColumn(
        "_killed", F.coalesce("_killed", F.lit(0)).cast("long")
    )
    deaths = with_killed.where(F.col("DEATH_CNT") != F.col("_killed")).select(
        *UNIT_KEY, F.lit("deaths_persons").alias("check_name"),
        F.col("DEATH_CNT").cast("long").alias("unit_value"), F.col("_killed").alias("other_value"),
    )
    return total_parts.unionByName(deaths)


INJURY_COUNT_CONSISTENCY_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT, INCAP_INJRY_CNT, NONINCAP_INJRY_CNT,
                           POSS_INJRY_CNT, DEATH_CNT FROM crash_units),
k AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM (
        SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')
      GROUP BY 1, 2)
SELECT CRASH_ID, UNIT_NBR, 'total_parts' AS check_name, TOT_INJRY_CNT::BIGINT AS unit_value,
       (INCAP_INJRY_CNT::BIGINT + NONINCAP_INJRY_CNT + POSS_INJRY_CNT)::BIGINT AS other_value
FROM u WHERE TOT_INJRY_CNT <> INCAP_INJRY_CNT::BIGINT + NONINCAP_INJRY_CNT + POSS_INJRY_CNT
UNION ALL
SELECT u.CRASH_ID, u.UNIT_NBR, 'deaths_persons', u.DEATH_CNT::BIGINT, coalesce(k.n, 0)::BIGINT
FROM u LEFT JOIN k ON u.CRASH_ID = k.CRASH_ID AND u.UNIT_NBR = k.UNIT_NBR
WHERE u.DEATH_CNT IS NOT NULL AND u.DEATH_CNT <> coalesce(k.n, 0)
"""
