"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from crashlens.functions import predicates as p
from crashlens.functions.parse import age_years, clock_hour, damage_level, decimal_value
from crashlens.functions.text import is_blank, normalise_text


def _one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def _python_normalise(text):
    if text is None:
        return None
    out = " ".join(text.split()).upper()
    return out or None


def test_normalise_text_matches_python_rules(spark):
    # Made-up charge texts with odd spacing, accents and dashes.
    values = [
        "  speeding  - over limit ", "SPEEDING - OVER LIMIT", "Speeding -  over\tlimit",
        "conducción temeraria", "", "   ", None, "a  b", "ÑANDÚ – road",
    ]
    got = [r[0] for r in _one_column(spark, values).select(normalise_text(F.col("v"))).collect()]
    assert got == [_python_normalise(v) for v in values]


def test_normalise_text_merges_case_and_spacing_variants(spark):
    # Made-up charge texts.
    df = _one_column(spark, ["Failed to Yield", " FAILED  TO YIELD", "failed to yield "])
    assert df.select(normalise_text(F.col("v")).alias("t")).distinct().count() == 1


def test_is_blank(spark):
    got = [r[0] for r in _one_column(spark, ["", " ", " \t", "x", None]).select(is_blank(F.col("v"))).collect()]
    assert got == [True, True, True, False, None]


def test_valid_plate_state(spark):
    values = ["TX", "U.S. GOVERNMENT", "NA", "98", "T1", "", " ", None, "na"]
    df = _one_column(spark, values)
    got = [r[0] for r in df.select(p.definitely(p.is_valid_plate_state("v"))).collect()]
    assert got == [True, True, False, False, False, False, True, False, True]


def test_parsers(spark):
    ages = [r[0] for r in _one_column(spark, ["34", " 7 ", "NA", "1234", "", None, "3.5"]).select(
        age_years(F.col("v"))).collect()]
    assert ages == [34, 7, None, None, None, None, None]
    bac = [r[0] for r in _one_column(spark, ["0.081", ".08", "8.", " 0.080 ", "NA", ".", "1.2.3", None]).select(
        decimal_value(F.col("v"))).collect()]
    assert [None if b is None else Decimal(b).normalize() for b in bac] == [
        Decimal("0.081"), Decimal("0.08"), Decimal("8"), Decimal("0.08"), None, None, None, None]
    hours = [r[0] for r in _one_column(spark, ["07:15:00", "7:15", "23:59", "24:00", "7:5", "NA", None, " 12:00 "]).select(
        clock_hour(F.col("v"))).collect()]
    assert hours == [7, 7, 23, None, None, None, None, 12]
    levels = [r[0] for r in _one_column(spark, ["DAMAGED 5", "DAMAGED 7 HIGHEST", "DAMAGED 1 MINIMUM", "NO DAMAGE",
                                                "INVALID VALUE", "NA", None, "damaged 6", "DAMAGED X"]).select(
        damage_level(F.col("v"))).collect()]
    assert [None if x is None else int(x) for x in levels] == [5, 7, 1, None, None, None, None, None, None]
