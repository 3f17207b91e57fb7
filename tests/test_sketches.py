"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanloom.sketches import membership, queries
from tests.comparison import fetch
from tests.rows import to_sorted_tuples


@pytest.fixture(params=["odd_dir", "large_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_holders_are_within_five_percent(spark, data_dir):
    exact_counts = fetch(
        data_dir,
        "accepted_records",
        """SELECT ['date_site', 'date', 'site', 'all'][1 + grouping(INFORMATION_DATE, SITE_CODE)],
                  INFORMATION_DATE, SITE_CODE, count(*),
                  count(DISTINCT ACCOUNT_NUMBER), count(DISTINCT CIF_CUSTOMER_KEY)
           FROM result GROUP BY CUBE (INFORMATION_DATE, SITE_CODE) HAVING count(*) > 0""",
    )
    estimates = to_sorted_tuples(queries.approx_distinct_holders(spark, data_dir))
    expected = {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in exact_counts
    }
    assert {row[:4]: row[4:] for row in estimates} == expected


def test_approx_quantiles_are_observed_balances_within_rank_tolerance(spark, data_dir):
    balances = defaultdict(list)
    for *group, balance in fetch(
        data_dir,
        "accepted_records",
        """SELECT INFORMATION_DATE, FINANCE_TYPE, ACCOUNT_BALANCE FROM result
           WHERE ACCOUNT_BALANCE IS NOT NULL ORDER BY ACCOUNT_BALANCE""",
    ):
        balances[tuple(group)].append(balance)
    result = to_sorted_tuples(queries.approx_balance_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(v) for key, v in balances.items()
    }
    for batch, finance_type, row_count, *estimates in result:
        sorted_balances = balances[batch, finance_type]
        tolerance = 0.002 * row_count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(sorted_balances, estimate) + 1
            max_rank = bisect_right(sorted_balances, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row_count <= max_rank + tolerance


def test_approx_frequent_keys_includes_heavy_hitters_and_excludes_rare_keys(
    spark, data_dir
):
    key_columns = ("ACCOUNT_NUMBER", "CIF_CUSTOMER_KEY")
    rows = fetch(
        data_dir, "conform_loans", f"SELECT {', '.join(key_columns)} FROM result"
    )
    exact_counts = Counter(
        key for row in rows for key in zip(key_columns, row) if key[1] is not None
    )
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(queries.approx_frequent_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert total == len(rows)
        assert exact_counts[key] >= 0.005 * total
        assert abs(estimate - exact_counts[key]) <= 0.005 * total


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    exact_rows = fetch(
        data_dir,
        "conform_loans",
        """SELECT ACCOUNT_NUMBER, count(*),
                  EXISTS (FROM account_master WHERE dm9_account_number = ACCOUNT_NUMBER)
           FROM result WHERE ACCOUNT_NUMBER IS NOT NULL GROUP BY ACCOUNT_NUMBER""",
    )
    in_master = {row[:2]: row[2] for row in exact_rows}
    in_filter = {
        row[:2]: row[2]
        for row in to_sorted_tuples(queries.master_membership_screen(spark, data_dir))
    }
    assert in_filter.keys() == in_master.keys()
    assert all(in_filter[account] for account in in_master if in_master[account])
    false_positive_flags = [
        in_filter[account] for account in in_master if not in_master[account]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_uses_under_two_bytes_per_account(spark):
    accounts_df = spark.range(20_000).select(
        F.col("id").cast("string").alias("ACCOUNT_NUMBER")
    )
    bytes_per_block = 64
    assert (
        membership.build_account_bloom_filter(accounts_df).count() * bytes_per_block
        < 2 * 20_000
    )
