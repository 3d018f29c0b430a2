"""Four made-up crashes, small enough to check by hand, that separate each report from the
question asked at vehicle or crash grain."""

from __future__ import annotations

import csv
import io

import pytest

from crashlens import schemas
from crashlens.plans import questions as q
from crashlens.plans import reports as r
from crashlens.plans import vehicles as v
from crashlens.sources.tables import CrashTables

# Made-up rows for the test; an empty field is NULL.
UNITS = """CRASH_ID,UNIT_NBR,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_HNR_FL,TOT_INJRY_CNT,DEATH_CNT,VEH_LIC_STATE_ID,VEH_COLOR_ID,CONTRIB_FACTR_1_ID,CONTRIB_FACTR_2_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID
1,1,"PASSENGER CAR, 4-DOOR",FORD,Y,4,1,TX,RED,,UNDER INFLUENCE - ALCOHOL,DAMAGED 5,NA,PROOF OF LIABILITY INSURANCE
1,2,"PASSENGER CAR, 2-DOOR",HONDA,N,1,0,TX,BLU,NONE,NA,DAMAGED 4,NA,NA
2,1,MOTORCYCLE,HONDA,N,0,1,98,RED,NONE,NA,DAMAGED 7 HIGHEST,NA,NA
2,2,POLICE CAR/TRUCK,DODGE,Y,0,2,TX,NA,NONE,NA,DAMAGED 2,NA,PROOF OF LIABILITY INSURANCE
3,1,POLICE MOTORCYCLE,NA,N,9,0,LA,RED,NA,NA,NA,NA,NA
4,1,"PASSENGER CAR, 4-DOOR",NISSAN,N,,1,TX,RED,NA,NA,NO DAMAGE,DAMAGED 6,INSURANCE BINDER
"""

PERSONS = """CRASH_ID,UNIT_NBR,PRSN_NBR,PRSN_TYPE_ID,PRSN_INJRY_SEV_ID,PRSN_ETHNICITY_ID,PRSN_GNDR_ID,PRSN_AIRBAG_ID,DEATH_CNT,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,1,1,DRIVER,KILLED,WHITE,MALE,NOT DEPLOYED,1,UNLICENSED,Texas,01234
1,2,1,DRIVER,NOT INJURED,HISPANIC,FEMALE,NA,0,DRIVER LICENSE,Texas,76010
2,1,1,DRIVER,KILLED,BLACK,MALE,NA,1,DRIVER LICENSE,Louisiana,
2,2,1,DRIVER,KILLED,UNKNOWN,MALE,NA,1,COMMERCIAL DRIVER LIC.,Louisiana,70001
2,2,2,PASSENGER,KILLED,UNKNOWN,MALE,NOT DEPLOYED,1,NA,NA,
3,1,1,DRIVER,NOT INJURED,Unknown,,NA,0,DRIVER LICENSE,Texas,78521
4,1,1,DRIVER,NOT INJURED,WHITE,UNKNOWN,NA,0,DRIVER LICENSE,Mexico,
"""

CHARGES = """CRASH_ID,UNIT_NBR,CHARGE
1,1,SPEEDING
1,1,FAIL TO CONTROL SPEED
2,2,SPEEDING
3,1,SPEEDING
4,1,SPEEDING
"""

DAMAGES = """CRASH_ID,DAMAGED_PROPERTY
1,NONE
1,NONE
1,FENCE
2,NONE
"""


def _frame(spark, table, text):
    types = dict(schemas.COLUMNS[table])
    rows = []
    for record in csv.DictReader(io.StringIO(text)):
        row = []
        for name, sql_type in schemas.COLUMNS[table]:
            value = record.get(name) or None
            row.append(value if value is None or sql_type == "string" else int(value))
        rows.append(tuple(row))
    assert all(name in types for name in csv.DictReader(io.StringIO(text)).fieldnames)
    return spark.createDataFrame(rows, schemas.struct_type(table))


@pytest.fixture(scope="module")
def crashes(spark):
    frames = {
        schemas.UNITS: _frame(spark, schemas.UNITS, UNITS),
        schemas.PERSONS: _frame(spark, schemas.PERSONS, PERSONS),
        schemas.CHARGES: _frame(spark, schemas.CHARGES, CHARGES),
        schemas.DAMAGES: _frame(spark, schemas.DAMAGES, DAMAGES),
    }
    return CrashTables(spark, frames=frames)


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=repr)


def test_male_deaths(spark, crashes):
    assert rows(r.male_fatality_records(spark, crashes)) == []
    assert rows(q.multi_male_fatality_crashes(spark, crashes)) == [(2, 3)]


def test_two_wheelers(spark, crashes):
    assert rows(r.two_wheeler_units(spark, crashes).select("CRASH_ID", "UNIT_NBR")) == [(2, 1), (3, 1)]
    assert rows(q.charged_two_wheelers(spark, crashes)) == [(3, 1)]


def test_fatal_makes(spark, crashes):
    assert rows(r.fatal_no_airbag_makes(spark, crashes)) == [("DODGE", 1), ("FORD", 1), ("HONDA", 1)]
    assert rows(q.driver_fatality_makes(spark, crashes)) == [("FORD", 1), ("HONDA", 1)]


def test_hit_and_run(spark, crashes):
    assert rows(r.licensed_hit_and_run(spark, crashes)) == [
        (1, "Y", "DRIVER LICENSE"), (2, "Y", "COMMERCIAL DRIVER LIC."), (2, "Y", "DRIVER LICENSE")]
    assert rows(q.licensed_hit_and_run_vehicles(spark, crashes)) == [(2, 2)]


def test_states(spark, crashes):
    assert rows(r.non_female_states(spark, crashes)) == [("Louisiana", 2), ("Mexico", 1), ("Texas", 1)]
    assert rows(q.female_free_crash_states(spark, crashes)) == [("Louisiana", 1), ("Mexico", 1), ("Texas", 1)]


def test_casualty_ranks(spark, crashes):
    assert [tuple(x) for x in r.casualty_make_ranks(spark, crashes).collect()] == [("HONDA", 2), ("NISSAN", None)]


def test_ethnicity(spark, crashes):
    assert rows(r.body_style_ethnicity(spark, crashes)) == [
        ("MOTORCYCLE", "UNKNOWN"), ("PASSENGER CAR, 2-DOOR", "HISPANIC"),
        ("PASSENGER CAR, 4-DOOR", "WHITE"), ("POLICE CAR/TRUCK", "UNKNOWN")]
    assert rows(q.occupant_ethnicity(spark, crashes)) == [
        ("MOTORCYCLE", "BLACK"), ("PASSENGER CAR, 2-DOOR", "HISPANIC"), ("PASSENGER CAR, 4-DOOR", "WHITE")]


def test_alcohol_zips(spark, crashes):
    assert [tuple(x) for x in r.alcohol_zip_codes(spark, crashes).collect()] == [("01234",), ("76010",)]
    assert rows(q.alcohol_driver_zip_codes(spark, crashes)) == [("01234", 1)]


def test_damage(spark, crashes):
    assert rows(r.insured_damage_crashes(spark, crashes)) == [(1,)]
    assert rows(q.no_property_damage_crashes(spark, crashes)) == [(4,)]


def test_speeding(spark, crashes):
    assert rows(r.speeding_makes(spark, crashes)) == [("FORD", 2), ("HONDA", 2), ("NA", 1), ("NISSAN", 1)]
    assert rows(q.speeding_driver_makes(spark, crashes)) == [("NISSAN", 1)]


# Made-up rows for the test: unit 1 of crash 1 is listed twice.
TOWED = """CRASH_ID,UNIT_NBR,VEH_TRANSP_DEST,VEH_TRANSP_NAME,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID
1,1,City  yard,Ace towing,DAMAGED 5,NA
1,1,City  yard,Ace towing,DAMAGED 5,NA
1,2,CITY YARD ,ACE  TOWING,DAMAGED 4,NA
2,1,City yard,NA,DAMAGED 1,DAMAGED 7 HIGHEST
3,1,City yard,,NA,NA
4,1,NA,Ace towing,DAMAGED 6,NA
5,1,,Ace towing,DAMAGED 6,NA
"""


def test_towing_destinations(spark):
    towed = CrashTables(spark, frames={schemas.UNITS: _frame(spark, schemas.UNITS, TOWED)})
    assert rows(v.towing_destinations(spark, towed)) == [("CITY YARD", "ACE TOWING", 2, 1), ("CITY YARD", None, 2, 1)]
