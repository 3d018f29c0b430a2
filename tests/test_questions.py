"""The questions at their natural grain against DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from crashlens.plans import questions as q
from tests.compare import assert_same_rows

CASES = [
    (q.multi_male_fatality_crashes, q.MULTI_MALE_FATALITY_CRASHES_SQL),
    (q.charged_two_wheelers, q.CHARGED_TWO_WHEELERS_SQL),
    (q.driver_fatality_makes, q.DRIVER_FATALITY_MAKES_SQL),
    (q.licensed_hit_and_run_vehicles, q.LICENSED_HIT_AND_RUN_VEHICLES_SQL),
    (q.female_free_crash_states, q.FEMALE_FREE_CRASH_STATES_SQL),
    (q.occupant_ethnicity, q.OCCUPANT_ETHNICITY_SQL),
    (q.alcohol_driver_zip_codes, q.ALCOHOL_DRIVER_ZIP_CODES_SQL),
    (q.no_property_damage_crashes, q.NO_PROPERTY_DAMAGE_CRASHES_SQL),
    (q.speeding_driver_makes, q.SPEEDING_DRIVER_MAKES_SQL),
    (q.plate_state_offence_ranking, q.PLATE_STATE_OFFENCE_RANKING_SQL),
]

ORDERED = {q.driver_fatality_makes, q.female_free_crash_states, q.alcohol_driver_zip_codes, q.speeding_driver_makes}


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_question_matches_sql(spark, sf001, duck001, query, sql):
    assert_same_rows(query(spark, sf001), duck001, sql, ordered=query in ORDERED)
