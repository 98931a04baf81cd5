"""Every job with reference SQL returns what the SQL returns, at two scales."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duckdb_rows, spark_rows
from orderlake.plans import jobs, planning, streams, upkeep
from orderlake.plans.oracle import oracle_queries

ORACLE = oracle_queries()
ORDERED = {"check_suite", "lifecycle_check_suite", "quality_gate", "gated_refresh"}


def job(name):
    return next(getattr(module, name) for module in (jobs, planning, streams, upkeep) if hasattr(module, name))


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_sql_small(spark, small_dir, name):
    result = job(name)(spark, small_dir)
    assert_same_rows(spark_rows(result), duckdb_rows(ORACLE[name], small_dir), ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_sql_mid(spark, mid_dir, name):
    result = job(name)(spark, mid_dir)
    assert_same_rows(spark_rows(result), duckdb_rows(ORACLE[name], mid_dir), ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_sql_odd(spark, odd_dir, name):
    result = job(name)(spark, odd_dir)
    assert_same_rows(spark_rows(result), duckdb_rows(ORACLE[name], odd_dir), ordered=name in ORDERED)
