"""Each job equals its reference SQL (DuckDB) on the small copy of the tables with nulls,
repeated rows and repeated keys, and the pipeline's main outputs also at scale 0.01."""

import pytest

from parcelmend import jobs, reference_sql
from parcelmend.testing import differences, duckdb_connection

ALL = sorted(reference_sql.QUERIES)
MAIN_STEPS = ["stage_candidates", "counted_matches", "exception_report", "no_match_report",
            "reconcile_addresses", "reconcile_summary", "classify_updates"]


@pytest.fixture(scope="module")
def odd(data_root):
    folder = f"{data_root}/odd"
    return folder, duckdb_connection(folder)


@pytest.fixture(scope="module")
def sf001(data_root):
    folder = f"{data_root}/sf0.01"
    return folder, duckdb_connection(folder)


@pytest.mark.parametrize("name", ALL)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    folder, con = odd
    assert differences(getattr(jobs, name)(spark, folder), con, reference_sql.QUERIES[name]) is None


@pytest.mark.parametrize("name", MAIN_STEPS)
def test_matches_reference_sql_at_scale(spark, sf001, name):
    folder, con = sf001
    assert differences(getattr(jobs, name)(spark, folder), con, reference_sql.QUERIES[name]) is None
