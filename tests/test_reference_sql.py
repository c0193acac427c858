"""Every job with reference SQL agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from alignkit.plans.catalog import JOBS
from tests.oracle import SQL_DIR, compare, reference_sql

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_sql_has_a_job():
    assert set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    assert compare(JOBS[name](spark, sf001), sf001, reference_sql(name)) == []


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd, name):
    assert compare(JOBS[name](spark, odd), odd, reference_sql(name)) == []
