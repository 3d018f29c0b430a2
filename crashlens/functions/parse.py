"""Parsers for numbers and times that the extracts keep as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import strip_white_space


def age_years(c: Column) -> Column:
    """Age as an int when the trimmed text is one to three ASCII digits, else NULL."""
    t = strip_white_space(c)
    return F.when(t.rlike("^[0-9]{1,3}$"), t.cast("int"))


def decimal_value(c: Column) -> Column:
    """A decimal number when the trimmed text is digits with at most one point, else NULL.

    The value is a DECIMAL, so comparisons are exact (``0.08`` equals ``0.080``). Digits after the
    twelfth decimal place are cut off, not rounded, so a value below a limit stays below it; a
    number too large for the type becomes the largest that fits.
    """
    t = strip_white_space(c)
    cut = F.regexp_replace(t, "(\\.[0-9]{12})[0-9]+$", "$1")
    largest = F.lit("9" * 26).cast("decimal(38,12)")
    return F.when(is_decimal_text(c), F.coalesce(cut.try_cast("decimal(38,12)"), largest))


def is_decimal_text(c: Column) -> Column:
    t = strip_white_space(c)
    return F.coalesce(t.rlike("^[0-9]*\\.?[0-9]*$") & t.rlike("[0-9]"), F.lit(False))


def clock_hour(c: Column) -> Column:
    """Hour of a ``H:MM`` / ``HH:MM`` time with optional ``:SS``, when it is 0-23; else NULL."""
    t = strip_white_space(c)
    hour = F.regexp_extract(t, "^([0-9]{1,2}):[0-9]{2}(:[0-9]{2})?$", 1)
    h = F.when(hour != "", hour.cast("int"))
    return F.when(h.between(0, 23), h)


def damage_level(c: Column) -> Column:
    """``n`` of a damage scale written ``DAMAGED n`` or ``DAMAGED n <words>``, else NULL."""
    n = F.regexp_extract(c, "^DAMAGED ([0-9]+)( [^\\n]+)?$", 1)
    return F.when(n != "", n.try_cast("decimal(38,0)"))
