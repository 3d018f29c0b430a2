"""Vehicle, person and crash breakdowns against DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from crashlens.plans import crashes as c
from crashlens.plans import people as pp
from crashlens.plans import vehicles as v
from tests.compare import assert_same_rows

CASES = [
    (v.airbag_deployment_by_make, v.AIRBAG_DEPLOYMENT_BY_MAKE_SQL),
    (v.fatalities_by_body_style, v.FATALITIES_BY_BODY_STYLE_SQL),
    (v.alcohol_makes, v.ALCOHOL_MAKES_SQL),
    (v.speeding_share_by_make, v.SPEEDING_SHARE_BY_MAKE_SQL),
    (v.distinct_crashes_per_make, v.DISTINCT_CRASHES_PER_MAKE_SQL),
    (v.hit_and_run_by_plate_state, v.HIT_AND_RUN_BY_PLATE_STATE_SQL),
    (v.make_color_leaders, v.MAKE_COLOR_LEADERS_SQL),
    (v.unlicensed_driver_makes, v.UNLICENSED_DRIVER_MAKES_SQL),
    (v.plate_state_validity, v.PLATE_STATE_VALIDITY_SQL),
    (v.rank_slice_make_units, v.RANK_SLICE_MAKE_UNITS_SQL),
    (v.top_makes_per_body_style, v.TOP_MAKES_PER_BODY_STYLE_SQL),
    (v.vehicles_per_crash, v.VEHICLES_PER_CRASH_SQL),
    (v.towed_units_by_firm, v.TOWED_UNITS_BY_FIRM_SQL),
    (pp.injury_severity_frequency, pp.INJURY_SEVERITY_FREQUENCY_SQL),
    (pp.fatal_person_vehicle_extract, pp.FATAL_PERSON_VEHICLE_EXTRACT_SQL),
    (pp.injury_severity_by_restraint, pp.INJURY_SEVERITY_BY_RESTRAINT_SQL),
    (pp.motorcycle_helmet_outcomes, pp.MOTORCYCLE_HELMET_OUTCOMES_SQL),
    (pp.driver_age_bands, pp.DRIVER_AGE_BANDS_SQL),
    (pp.driver_zip_crash_counts, pp.DRIVER_ZIP_CRASH_COUNTS_SQL),
    (pp.bac_over_limit_drivers, pp.BAC_OVER_LIMIT_DRIVERS_SQL),
    (pp.death_hour_profile, pp.DEATH_HOUR_PROFILE_SQL),
    (pp.commercial_driver_fatal_crashes, pp.COMMERCIAL_DRIVER_FATAL_CRASHES_SQL),
    (pp.injured_persons_by_unit_type, pp.INJURED_PERSONS_BY_UNIT_TYPE_SQL),
    (pp.restraint_use_by_seat, pp.RESTRAINT_USE_BY_SEAT_SQL),
    (pp.alcohol_test_outcomes_by_state, pp.ALCOHOL_TEST_OUTCOMES_BY_STATE_SQL),
    (c.crash_severity_summary, c.CRASH_SEVERITY_SUMMARY_SQL),
    (c.multiway_charge_rows, c.MULTIWAY_CHARGE_ROWS_SQL),
    (c.count_over_join_style_severity, c.COUNT_OVER_JOIN_STYLE_SEVERITY_SQL),
    (c.endorsement_fatal_crashes, c.ENDORSEMENT_FATAL_CRASHES_SQL),
    (c.restriction_driver_crashes, c.RESTRICTION_DRIVER_CRASHES_SQL),
    (c.charge_frequency, c.CHARGE_FREQUENCY_SQL),
    (c.damaged_property_terms, c.DAMAGED_PROPERTY_TERMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_breakdown_matches_sql(spark, sf001, duck001, query, sql):
    assert_same_rows(query(spark, sf001), duck001, sql)
