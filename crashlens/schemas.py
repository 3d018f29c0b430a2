"""Declared columns of the six crash extracts.

Each table is a list of ``(name, type)`` pairs in the extracts' own column order. Identifiers and
counters are numeric; every code, flag, zip code, age, blood-alcohol result and time of death is
text, because sentinels such as ``NA`` and leading zeros must survive loading unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

UNITS = "crash_units"
PERSONS = "crash_persons"
CHARGES = "crash_charges"
DAMAGES = "crash_damages"
ENDORSEMENTS = "crash_endorsements"
RESTRICTIONS = "crash_restrictions"

TABLE_NAMES = (UNITS, PERSONS, CHARGES, DAMAGES, ENDORSEMENTS, RESTRICTIONS)

_S = "string"
_I = "int"
_L = "bigint"

# The vehicle extract, one row per unit in a crash.
UNIT_COLUMNS = [
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("UNIT_DESC_ID", _S), ("VEH_PARKED_FL", _S),
    ("VEH_HNR_FL", _S), ("VEH_LIC_STATE_ID", _S), ("VIN", _S), ("VEH_MOD_YEAR", _I),
    ("VEH_COLOR_ID", _S), ("VEH_MAKE_ID", _S), ("VEH_MOD_ID", _S), ("VEH_BODY_STYL_ID", _S),
    ("EMER_RESPNDR_FL", _S), ("OWNR_ZIP", _S), ("FIN_RESP_PROOF_ID", _S), ("FIN_RESP_TYPE_ID", _S),
    ("VEH_DMAG_AREA_1_ID", _S), ("VEH_DMAG_SCL_1_ID", _S), ("FORCE_DIR_1_ID", _S),
    ("VEH_DMAG_AREA_2_ID", _S), ("VEH_DMAG_SCL_2_ID", _S), ("FORCE_DIR_2_ID", _S),
    ("VEH_INVENTORIED_FL", _S), ("VEH_TRANSP_NAME", _S), ("VEH_TRANSP_DEST", _S),
    ("CONTRIB_FACTR_1_ID", _S), ("CONTRIB_FACTR_2_ID", _S), ("CONTRIB_FACTR_P1_ID", _S),
    ("VEH_TRVL_DIR_ID", _S), ("FIRST_HARM_EVT_INV_ID", _S),
    ("INCAP_INJRY_CNT", _I), ("NONINCAP_INJRY_CNT", _I), ("POSS_INJRY_CNT", _I),
    ("NON_INJRY_CNT", _I), ("UNKN_INJRY_CNT", _I), ("TOT_INJRY_CNT", _I), ("DEATH_CNT", _I),
]

# The person extract, one row per person in a unit.
PERSON_COLUMNS = [
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("PRSN_TYPE_ID", _S),
    ("PRSN_OCCPNT_POS_ID", _S), ("PRSN_INJRY_SEV_ID", _S), ("PRSN_AGE", _S),
    ("PRSN_ETHNICITY_ID", _S), ("PRSN_GNDR_ID", _S), ("PRSN_EJCT_ID", _S), ("PRSN_REST_ID", _S),
    ("PRSN_AIRBAG_ID", _S), ("PRSN_HELMET_ID", _S), ("PRSN_SOL_FL", _S),
    ("PRSN_ALC_SPEC_TYPE_ID", _S), ("PRSN_ALC_RSLT_ID", _S), ("PRSN_BAC_TEST_RSLT", _S),
    ("PRSN_DRG_SPEC_TYPE_ID", _S), ("PRSN_DRG_RSLT_ID", _S), ("DRVR_DRG_CAT_1_ID", _S),
    ("PRSN_DEATH_TIME", _S),
    ("INCAP_INJRY_CNT", _I), ("NONINCAP_INJRY_CNT", _I), ("POSS_INJRY_CNT", _I),
    ("NON_INJRY_CNT", _I), ("UNKN_INJRY_CNT", _I), ("TOT_INJRY_CNT", _I), ("DEATH_CNT", _I),
    ("DRVR_LIC_TYPE_ID", _S), ("DRVR_LIC_STATE_ID", _S), ("DRVR_LIC_CLS_ID", _S), ("DRVR_ZIP", _S),
]

CHARGE_COLUMNS = [
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("CHARGE", _S), ("CITATION_NBR", _S),
]

DAMAGE_COLUMNS = [("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S)]

ENDORSEMENT_COLUMNS = [("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_ENDORS_ID", _S)]

RESTRICTION_COLUMNS = [("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_RESTRIC_ID", _S)]

COLUMNS = {
    UNITS: UNIT_COLUMNS,
    PERSONS: PERSON_COLUMNS,
    CHARGES: CHARGE_COLUMNS,
    DAMAGES: DAMAGE_COLUMNS,
    ENDORSEMENTS: ENDORSEMENT_COLUMNS,
    RESTRICTIONS: RESTRICTION_COLUMNS,
}

# Columns that identify a row's crash, unit and person; rows equal in the key of units and
# persons are copies of each other.
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]

# Columns that must be present for a row to be usable, per table.
REQUIRED_KEYS = {
    UNITS: UNIT_KEY,
    PERSONS: PERSON_KEY,
    CHARGES: UNIT_KEY,
    DAMAGES: ["CRASH_ID"],
    ENDORSEMENTS: UNIT_KEY,
    RESTRICTIONS: UNIT_KEY,
}

_TYPES = {_S: T.StringType(), _I: T.IntegerType(), _L: T.LongType()}


def column_names(table: str) -> list[str]:
    """Names of a table's declared columns, in extract order."""
    return [name for name, _ in COLUMNS[table]]


def struct_type(table: str) -> T.StructType:
    """Declared Spark schema of a table; every column is nullable."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in COLUMNS[table]])


def declared_type(table: str, column: str) -> str | None:
    """SQL type name of a declared column, or None for a column the table does not declare."""
    for name, sql_type in COLUMNS[table]:
        if name == column:
            return sql_type
    return None
