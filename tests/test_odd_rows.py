"""Every query with a DuckDB statement, over the small tables full of NULLs, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views
from tests.test_breakdowns import CASES as BREAKDOWN_CASES
from tests.test_questions import CASES as QUESTION_CASES
from tests.test_reports import CASES as REPORT_CASES

CASES = REPORT_CASES + QUESTION_CASES + BREAKDOWN_CASES


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_views(odd_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)
