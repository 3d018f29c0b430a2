"""Row tests on crash extracts.

Every test is a Spark ``Column``. They follow SQL's three-valued logic on purpose: a NULL input
gives NULL, which a filter treats as false. Tests that must yield a definite boolean (for output
flags) wrap the expression in ``definitely``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence types that count as a valid driving licence (exact text, full stop included).
VALID_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Injury severities that count as an injury (the three injured classes).
INJURED_SEVERITIES = ("INCAPACITATING INJURY", "NON-INCAPACITATING INJURY", "POSSIBLE INJURY")

# Body-style values that mean the style is not known.
BODY_STYLE_SENTINELS = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")

# Ethnicity values that mean the ethnicity is not known, as stored (case matters).
ETHNICITY_SENTINELS = ("NA", "Unknown")

# Licence-state values that mean the state is not known.
LICENCE_STATE_SENTINELS = ("NA", "Other", "Unknown")

# Damage-scale values that count as heavy damage in the insured-damage report.
HEAVY_DAMAGE_SCALES = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")


def col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def definitely(test: Column) -> Column:
    """A test as a strict boolean: NULL becomes false."""
    return F.coalesce(test, F.lit(False))


def contains_any(columns: Iterable["str | Column"], text: str) -> Column:
    """True when any column contains ``text`` (case-sensitive); a NULL column fails only itself."""
    tests = [definitely(col(c).contains(text)) for c in columns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def is_driver(type_column: "str | Column" = "PRSN_TYPE_ID") -> Column:
    """A person is a driver when the person type starts with ``DRIVER``."""
    return col(type_column).startswith("DRIVER")


def is_licensed(licence_column: "str | Column" = "DRVR_LIC_TYPE_ID") -> Column:
    """The person holds a valid driving licence."""
    return col(licence_column).isin(*VALID_LICENCE_TYPES)


def is_car(style_column: "str | Column" = "VEH_BODY_STYL_ID") -> Column:
    """A unit is a car when its body style contains ``CAR`` (so police cars count, SUVs do not)."""
    return col(style_column).contains("CAR")


def is_killed(severity_column: "str | Column" = "PRSN_INJRY_SEV_ID") -> Column:
    return col(severity_column) == "KILLED"


def is_injured(severity_column: "str | Column" = "PRSN_INJRY_SEV_ID") -> Column:
    return col(severity_column).isin(*INJURED_SEVERITIES)


def is_valid_plate_state(state_column: "str | Column" = "VEH_LIC_STATE_ID") -> Column:
    """A plate state is valid when it is present, not empty, not ``NA`` and has no digit 0-9.

    Punctuation and spaces do not make a value invalid (``U.S. GOVERNMENT`` is valid).
    """
    c = col(state_column)
    return c.rlike("^[^0-9]+$") & (c != "NA")


def known_make(make_column: "str | Column" = "VEH_MAKE_ID") -> Column:
    """The make is present and not the ``NA`` sentinel."""
    return col(make_column) != "NA"


def not_in(column: "str | Column", values: Iterable[str]) -> Column:
    """Value present and not one of ``values`` (exact match; NULL fails)."""
    return ~col(column).isin(*values)
