"""Each linkage and consolidation job equals its reference SQL run by DuckDB on the same extracts."""

import pytest

from tests.oracle import assert_same_rows
from unirec.plans import jobs
from unirec.plans.reference_sql import REFERENCE_SQL, TIME_COLUMNS


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, REFERENCE_SQL[name], TIME_COLUMNS.get(name, ()))


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_odd(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, REFERENCE_SQL[name], TIME_COLUMNS.get(name, ()))
