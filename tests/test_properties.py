"""Properties of the operators and plans: equal to brute force, stable under layout changes,
scaled by duplication as defined, safe on empty input, and free of slow plan shapes."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.operators import count_over_join
from crashlens.plans import batch, crashes, questions, reports, vehicles
from crashlens.sources.tables import CrashTables

small_rows = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["A", "B", None])), min_size=0, max_size=12
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=small_rows, right=small_rows)
def test_count_over_join_equals_counting_the_pairs(spark, left, right):
    ldf = spark.createDataFrame(left, "k int, a string")
    rdf = spark.createDataFrame(right, "k int, b string")
    got = Counter(tuple(r) for r in count_over_join([(ldf, ["a"]), (rdf, ["b"])], "k").collect())
    want = Counter()
    for k1, a in left:
        for k2, b in right:
            if k1 == k2:
                want[(a, b)] += 1
    assert got == Counter({(a, b, n): 1 for (a, b), n in want.items()})


def _tables(spark, folder, change):
    base = CrashTables(spark, folder=folder)
    return CrashTables(spark, frames={n: change(base.table(n)) for n in schemas.TABLE_NAMES})


LAYOUT_QUERIES = [
    reports.speeding_makes, reports.body_style_ethnicity, reports.casualty_make_ranks,
    questions.speeding_driver_makes, questions.occupant_ethnicity, vehicles.top_makes_per_body_style,
    crashes.crash_severity_summary,
]


@pytest.mark.parametrize("query", LAYOUT_QUERIES, ids=[q.__name__ for q in LAYOUT_QUERIES])
def test_results_do_not_depend_on_partitioning_or_row_order(spark, sf0001, query):
    plain = Counter(tuple(r) for r in query(spark, sf0001).collect())
    shuffled = _tables(spark, sf0001, lambda df: df.repartition(7).orderBy(F.rand(7)))
    assert Counter(tuple(r) for r in query(spark, shuffled).collect()) == plain


def test_duplicating_units_doubles_pair_counts_but_not_crashes(spark, sf0001):
    def doubled(df):
        return df.unionByName(df) if "VEH_MAKE_ID" in df.columns else df

    twice = _tables(spark, sf0001, doubled)
    once = {r.VEH_MAKE_ID: r["count"] for r in
            count_over_join_makes(spark, sf0001).collect()}
    again = {r.VEH_MAKE_ID: r["count"] for r in count_over_join_makes(spark, twice).collect()}
    assert again == {k: 2 * v for k, v in once.items()}
    assert sorted(reports.insured_damage_crashes(spark, twice).collect()) == sorted(
        reports.insured_damage_crashes(spark, sf0001).collect())


def count_over_join_makes(spark, source):
    """Report 3's counts before the top-5 cut."""
    return reports.fatal_no_airbag_makes(spark, source, k=10_000)


def _empty_tables(spark):
    return CrashTables(spark, frames={n: spark.createDataFrame([], schemas.struct_type(n)) for n in schemas.TABLE_NAMES})


@pytest.mark.parametrize("report_id", sorted(batch.REPORTS))
def test_reports_accept_empty_input(spark, report_id):
    assert batch.REPORTS[report_id](spark, _empty_tables(spark)).count() == 0


def test_scalar_answers_on_empty_input(spark):
    empty = _empty_tables(spark)
    assert reports.male_fatality_count(spark, empty).collect()[0][0] == 0
    assert reports.licensed_hit_and_run_count(spark, empty).collect()[0][0] == 0
    assert reports.top_non_female_state(spark, empty).count() == 0


PLAN_QUERIES = [
    reports.fatal_no_airbag_makes, reports.licensed_hit_and_run, reports.speeding_makes,
    reports.body_style_ethnicity, reports.alcohol_zip_codes, questions.speeding_driver_makes,
    crashes.multiway_charge_rows, crashes.count_over_join_style_severity,
]


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=[q.__name__ for q in PLAN_QUERIES])
def test_plans_have_no_python_udf_or_cartesian_product(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for shape in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert shape not in plan


def test_building_an_analysis_starts_no_job(spark, sf0001):
    tables = CrashTables(spark, folder=sf0001)
    for name in schemas.TABLE_NAMES:
        tables.table(name)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "building plans")
    try:
        for query in PLAN_QUERIES:
            query(spark, tables)
        assert list(tracker.getJobIdsForGroup("build-only")) == []
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_scans_read_only_needed_columns_with_pushed_filters(spark, sf0001):
    plan = reports.insured_damage_crashes(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(DAMAGED_PROPERTY), EqualTo(DAMAGED_PROPERTY,NONE)" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,FIN_RESP_TYPE_ID:string,VEH_DMAG_SCL_1_ID:string>" in plan


def test_pair_rows_of_a_huge_crash_are_complete(spark):
    # Made-up pile-up: 400 hit-and-run units and 300 licensed persons in one crash, 120,000 pairs,
    # more than one expansion chunk; a second, small crash rides along.
    units = spark.range(402).selectExpr(
        "CAST(CASE WHEN id < 400 THEN 1 ELSE 2 END AS BIGINT) AS CRASH_ID", "CAST(id AS INT) AS UNIT_NBR",
        "'Y' AS VEH_HNR_FL")
    persons = spark.range(303).selectExpr(
        "CAST(CASE WHEN id < 300 THEN 1 ELSE 2 END AS BIGINT) AS CRASH_ID", "1 AS UNIT_NBR", "CAST(id AS INT) AS PRSN_NBR",
        "CASE WHEN id % 3 = 0 THEN 'COMMERCIAL DRIVER LIC.' ELSE 'DRIVER LICENSE' END AS DRVR_LIC_TYPE_ID")
    tables = CrashTables(spark, frames={schemas.UNITS: units, schemas.PERSONS: persons})
    got = Counter(tuple(r) for r in reports.licensed_hit_and_run(spark, tables).collect())
    assert got == Counter({
        (1, "Y", "COMMERCIAL DRIVER LIC."): 400 * 100, (1, "Y", "DRIVER LICENSE"): 400 * 200,
        (2, "Y", "COMMERCIAL DRIVER LIC."): 2 * 1, (2, "Y", "DRIVER LICENSE"): 2 * 2,
    })


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", "c", None])), min_size=0, max_size=60),
       partitions=st.sampled_from([None, 1, 2, 5]))
def test_global_rank_equals_sorted_positions(spark, values, partitions):
    from crashlens.operators import descending, global_rank

    df = spark.createDataFrame(values, "n int, k string").repartition(3)
    got = sorted((r.rank, r.n, r.k) for r in global_rank(df, descending("n", "k"), partitions=partitions).collect())
    ordered = sorted(values, key=lambda v: (-v[0], v[1] is None, v[1] or ""))
    assert [g[0] for g in got] == list(range(1, len(values) + 1))
    assert [(g[1], g[2]) for g in got] == ordered


ranked_rows = st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.sampled_from(["a", "b", "c", "d", None]),
                                 st.integers(0, 3)), min_size=0, max_size=30)


def _order_key(row):
    group, key, n = row
    return (-n, key is None, key or "")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=ranked_rows, n=st.integers(1, 3))
def test_top_per_group_equals_brute_force(spark, values, n):
    from crashlens.operators import descending, top_per_group

    df = spark.createDataFrame(values, "g string, k string, n int")
    got = Counter(tuple(r) for r in top_per_group(df, ["g"], descending("n", "k"), n, rank="rank").collect())
    want = Counter()
    for group in {v[0] for v in values}:
        members = sorted((v for v in values if v[0] == group), key=_order_key)[:n]
        want.update((g, k, c, i + 1) for i, (g, k, c) in enumerate(members))
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=ranked_rows, first=st.integers(1, 8), width=st.integers(0, 6))
def test_rank_slice_equals_brute_force(spark, values, first, width):
    from crashlens.operators import descending, rank_slice

    df = spark.createDataFrame(values, "g string, k string, n int")
    got = [tuple(r) for r in rank_slice(df, descending("n", "k"), first, first + width, rank="rank").collect()]
    ordered = sorted(values, key=_order_key)
    want = [(first + i, *row) for i, row in enumerate(ordered[first - 1:first + width])]
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [(g[2], g[3]) for g in got] == [(w[2], w[3]) for w in want]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.sampled_from(["TX", "LA", "OK", "NA", "98", None, "U.S."]), min_size=0, max_size=40),
       k=st.integers(1, 4))
def test_keep_top_values_equals_brute_force(spark, values, k):
    from crashlens.functions.predicates import is_valid_plate_state
    from crashlens.operators import keep_top_values, top_values

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, s string")
    top = top_values(df, "s", k, is_valid_plate_state("s"))
    got = sorted(r.id for r in keep_top_values(df, "s", top).collect())
    valid = [v for v in values if v is not None and v != "NA" and not any(ch.isdigit() for ch in v)]
    counts = Counter(valid)
    chosen = {v for v, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]}
    assert got == [i for i, v in enumerate(values) if v in chosen]
