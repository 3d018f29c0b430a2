"""Fitted models and factor sets against direct computations. Rows that a test builds are made up for it."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from crashlens import schemas
from crashlens.operators.logistic import fit_logistic
from crashlens.plans import factors, risk
from crashlens.sources.tables import CrashTables


def crash_rows(spark, name: str, rows: list[dict]):
    schema = schemas.struct_type(name)
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def subsets_by_listing(tables: CrashTables) -> dict[tuple, tuple[int, int]]:
    """Every set of factors of every crash, counted one by one."""
    named = defaultdict(set)
    for row in tables.units.select("CRASH_ID", *factors.FACTOR_COLUMNS).collect():
        named[row[0]] |= {v for v in row[1:] if v not in (None, "NA", "NONE")}
    killed = {r[0] for r in tables.persons.where("PRSN_INJRY_SEV_ID = 'KILLED'").select("CRASH_ID").collect()}
    crashes, fatal = Counter(), Counter()
    for crash, own in named.items():
        for size in range(1, len(own) + 1):
            for chosen in combinations(sorted(own), size):
                crashes[chosen] += 1
                fatal[chosen] += crash in killed
    return {s: (n, fatal[s]) for s, n in crashes.items() if n >= 10 and 1000 * n >= len(named)}


def test_factor_sets_equal_a_listing_of_all_subsets(spark, sf0001):
    tables = CrashTables(spark, folder=sf0001)
    got = {tuple(r["factors"]): (r["crashes"], r["fatal_crashes"]) for r in factors.contributing_factor_sets(spark, tables).collect()}
    assert got == subsets_by_listing(tables)
    assert max(map(len, got)) > 1


def test_factors_join_over_the_units_of_a_crash(spark):
    a, b = factors.FACTOR_COLUMNS[0], factors.FACTOR_COLUMNS[2]
    units = [{"CRASH_ID": c, "UNIT_NBR": u, a: "NONE" if u == 1 else "SPEED", b: "ICE" if u == 1 else None} for c in range(12) for u in (1, 2, 2)]
    units += [{"CRASH_ID": 99, "UNIT_NBR": 1, a: "SPEED", b: "NA"}, {"CRASH_ID": 98, "UNIT_NBR": 1}]
    persons = [{"CRASH_ID": c, "UNIT_NBR": 1, "PRSN_NBR": n, "PRSN_INJRY_SEV_ID": "KILLED"} for c in (3, 99) for n in (1, 2)]
    frames = {schemas.UNITS: crash_rows(spark, schemas.UNITS, units), schemas.PERSONS: crash_rows(spark, schemas.PERSONS, persons)}
    got = {tuple(r[0]): tuple(r)[1:] for r in factors.contributing_factor_sets(spark, frames).collect()}
    assert got == {("ICE",): (12, 1), ("ICE", "SPEED"): (12, 1), ("SPEED",): (13, 2)}
    empty = {name: frame.limit(0) for name, frame in frames.items()}
    assert factors.contributing_factor_sets(spark, empty).count() == 0


@pytest.mark.parametrize("intercept", [True, False])
def test_the_gradient_vanishes_at_the_fitted_point(spark, intercept):
    rng = np.random.default_rng(5)
    rows = [(rng.choice(6, 2, replace=False).tolist(), rng.normal(size=2).tolist(), int(n), int(n * rng.random())) for n in rng.integers(1, 5000, 40)]
    rows.append(([0, 1], [30.0, -30.0], 100_000, 100_000))  # steep: whole steps overshoot here
    groups = spark.createDataFrame(rows, "features array<int>, amounts array<double>, rows long, hits long")
    found = fit_logistic(groups, 6, intercept)
    gradient = np.append(found[:6], 0.0)
    for having, amounts, n, hits in rows:
        score = sum(found[f] * a for f, a in zip(having, amounts)) + found[6]
        off = n / (1 + np.exp(-score)) - hits
        for f, a in zip(having, amounts):
            gradient[f] += off * a
        gradient[6] += off * intercept
    assert np.abs(gradient).max() < 1e-5
    assert intercept or found[6] == 0


def test_every_person_counts_once_under_each_factor(spark, sf0001):
    tables = CrashTables(spark, folder=sf0001)
    table = {(r["factor"], r["value"]): r for r in risk.fatality_risk_factors(spark, tables).collect()}
    persons = {tuple(r[:3]): r for r in tables.persons.select(*schemas.PERSON_KEY, "PRSN_INJRY_SEV_ID", *risk.RISK_COLUMNS).collect()}
    known = [r for r in persons.values() if r[3] not in (None, "NA", "UNKNOWN")]
    for factor in risk.RISK_FACTORS:
        lines = [r for (f, _), r in table.items() if f == factor]
        assert sum(r["persons"] for r in lines) == len(known)
        assert sum(r["killed"] for r in lines) == sum(r[3] == "KILLED" for r in known)
        assert max(lines, key=lambda r: r["persons"])["odds_ratio"] == 1
    genders = Counter(r["PRSN_GNDR_ID"] for r in known)
    assert {v: r["persons"] for (f, v), r in table.items() if f == "PRSN_GNDR_ID"} == genders


def test_nothing_is_compared_if_nobody_was_killed(spark, sf0001):
    persons = CrashTables(spark, folder=sf0001).persons.where("PRSN_INJRY_SEV_ID <> 'KILLED'")
    assert {r["odds_ratio"] for r in risk.fatality_risk_factors(spark, {schemas.PERSONS: persons}).collect()} == {1.0}
    assert risk.fatality_risk_factors(spark, {schemas.PERSONS: persons.limit(0)}).count() == 0


def collision(number: int, first: tuple, second: tuple) -> tuple[list[dict], list[dict]]:
    """Rows of two vehicles, each given as its make and its driver's injury, and of a passenger."""
    units, persons = [], []
    for unit, (make, injury) in enumerate((first, second), 1):
        key = {"CRASH_ID": number, "UNIT_NBR": unit}
        units += [{**key, "UNIT_DESC_ID": "MOTOR VEHICLE", "VEH_MAKE_ID": make}] * unit
        persons.append({**key, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER", "PRSN_INJRY_SEV_ID": injury})
        persons.append({**key, "PRSN_NBR": 2, "PRSN_TYPE_ID": "PASSENGER/OCCUPANT", "PRSN_INJRY_SEV_ID": "KILLED"})
    return units, persons


def test_makes_are_compared_by_decided_collisions(spark):
    safe, hurt, dead = "NOT INJURED", "POSSIBLE INJURY", "KILLED"
    duels = [("A", safe, "B", hurt)] * 3 + [("B", hurt, "A", dead), ("B", safe, "C", dead)]
    ignored = [("A", safe, "A", dead), ("A", safe, "B", safe), ("A", safe, "NA", dead), ("A", safe, None, dead), ("A", "UNKNOWN", "B", dead)]
    built = [collision(i, d[:2], d[2:]) for i, d in enumerate(duels + ignored)]
    frames = {
        name: crash_rows(spark, name, [row for rows in built for row in rows[side]])
        for side, name in enumerate((schemas.UNITS, schemas.PERSONS))
    }
    got = {r[0]: tuple(r)[1:] for r in risk.driver_protection_by_make(spark, frames).collect()}
    assert {make: r[:2] for make, r in got.items()} == {"A": (4, 3), "B": (5, 2), "C": (1, 0)}
    strength = {make: np.log(r[2]) for make, r in got.items()}
    assert abs(sum(strength.values())) < 1e-9
    slope = dict(strength)
    for winner, loser in [("A", "B")] * 3 + [("B", "A"), ("B", "C")]:
        surprise = 1 / (1 + np.exp(strength[winner] - strength[loser]))
        slope[winner] -= surprise
        slope[loser] += surprise
    assert max(map(abs, slope.values())) < 1e-9
