"""Tests that Spark queries return the same results as their DuckDB SQL equivalents."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loanloom.catalog import all_queries
from loanloom.runtime.session import session_settings
from loanloom.statements import has_statement
from tests.comparison import assert_matches_sql_result

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


def check(spark, data_dir, name):
    assert_matches_sql_result(QUERIES[name](spark, data_dir), data_dir, name)


@pytest.fixture(scope="module")
def odd_table_checks(spark, odd_dir, request):
    """Run the selected checks concurrently, since each one leaves most cores idle."""
    tests = (
        test
        for test in request.session.items
        if test.originalname == "test_on_odd_tables"
    )
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, spark, odd_dir, name) for name in query_names}


@pytest.mark.parametrize(
    "name",
    [
        "loan_reporting_job",
        "legacy_reporting_job",
        "text_extract_job",
        "lookup_header_check",
        "lookup_file_load",
        "lookup_release_impact",
        "lookup_release_backfill",
        "report_retention_purge",
        "account_snapshots",
        "account_lineage",
    ],
)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    check(spark, small_dir, name)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "reporting_flow",
        "master_asof_join",
        "portfolio_cube",
        "restated_records",
        "audit_sample",
        "exposure_deciles",
        "repeat_loans",
    ],
)
def test_matches_sql_with_shuffle_joins_and_skewed_keys(spark, odd_dir, name):
    check(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name", ["staging_export", "text_extract_job", "restated_records"]
)
def test_matches_sql_in_non_default_time_zone_with_ansi_disabled(spark, odd_dir, name):
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, settings):
        check(spark, odd_dir, name)
