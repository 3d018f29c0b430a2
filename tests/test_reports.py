"""The ten reports and their answers against DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from crashlens.plans import reports as r
from tests.compare import assert_same_rows

CASES = [
    (r.male_fatality_records, r.MALE_FATALITY_RECORDS_SQL),
    (r.male_fatality_count, r.MALE_FATALITY_COUNT_SQL),
    (r.two_wheeler_units, r.TWO_WHEELER_UNITS_SQL),
    (r.two_wheeler_count, r.TWO_WHEELER_COUNT_SQL),
    (r.fatal_no_airbag_makes, r.FATAL_NO_AIRBAG_MAKES_SQL),
    (r.licensed_hit_and_run, r.LICENSED_HIT_AND_RUN_SQL),
    (r.licensed_hit_and_run_pairs_by_crash, r.LICENSED_HIT_AND_RUN_PAIRS_BY_CRASH_SQL),
    (r.licensed_hit_and_run_count, r.LICENSED_HIT_AND_RUN_COUNT_SQL),
    (r.non_female_states, r.NON_FEMALE_STATES_SQL),
    (r.top_non_female_state, r.TOP_NON_FEMALE_STATE_SQL),
    (r.casualty_make_ranks, r.CASUALTY_MAKE_RANKS_SQL),
    (r.unit_casualty_totals, r.UNIT_CASUALTY_TOTALS_SQL),
    (r.body_style_ethnicity, r.BODY_STYLE_ETHNICITY_SQL),
    (r.alcohol_factor_units, r.ALCOHOL_FACTOR_UNITS_SQL),
    (r.alcohol_zip_codes, r.ALCOHOL_ZIP_CODES_SQL),
    (r.insured_damage_crashes, r.INSURED_DAMAGE_CRASHES_SQL),
    (r.insured_damage_crash_count, r.INSURED_DAMAGE_CRASH_COUNT_SQL),
    (r.top_unit_plate_states, r.TOP_UNIT_PLATE_STATES_SQL),
    (r.top_unit_colors, r.TOP_UNIT_COLORS_SQL),
    (r.keep_top_plate_state_units, r.KEEP_TOP_PLATE_STATE_UNITS_SQL),
    (r.speeding_makes, r.SPEEDING_MAKES_SQL),
]

ORDERED = {r.non_female_states, r.fatal_no_airbag_makes, r.alcohol_zip_codes, r.speeding_makes}


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql(spark, sf001, duck001, query, sql):
    assert_same_rows(query(spark, sf001), duck001, sql, ordered=query in ORDERED)
