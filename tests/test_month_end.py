"""Tests for month-end views built from stored snapshots."""

import re

import pytest

from loanloom.commands import month_end
from loanloom.plans.month_end import VIEWS
from tests.comparison import assert_matches_sql_result

TABLE = "month_end_snapshots"


@pytest.fixture(scope="module")
def pack(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("pack"))
    month_end(spark, f"{odd_dir}/loan_extract.parquet", output_dir, name=TABLE)
    return output_dir


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_sql_result_from_extract(spark, odd_dir, pack, name):
    assert_matches_sql_result(spark.read.parquet(f"{pack}/{name}"), odd_dir, name)


@pytest.mark.usefixtures("pack")
@pytest.mark.parametrize("name", VIEWS)
def test_view_uses_bucketing_to_avoid_account_number_shuffle(spark, capsys, name):
    VIEWS[name](spark.table(TABLE)).explain("formatted")
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan
    assert not re.search(r"hashpartitioning\(.*ACCOUNT_NUMBER", plan)
