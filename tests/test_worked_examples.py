"""Tests for portfolio, history, quality and forecast queries against hand-calculated results.

The synthetic portfolio has four loans. Ann's loan A goes into arrears in February and then cures.
Her loan D is restated in January and missing in February. Bob prepays loan B, and his application C
becomes a loan in March.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from math import log

import pytest

from loanloom.catalog import all_queries
from loanloom.history.trusted_report import build_loan_report
from loanloom.operators.lookups import MASTER
from loanloom.portfolio.repayments import scheduled_repayments
from tests.rows import (
    APR,
    FEB,
    JAN,
    MAR,
    FAR_FUTURE_TIMESTAMP,
    to_text_row,
    midnight,
    padded,
    record,
    records,
    table,
    to_sorted_tuples,
    write_tables,
)

A, B, C, D = map(padded, "1234")
ANN, BOB = "ANN    001", "BOB    001"
OPENED = date(2023, 5, 17)
C_OPENED = date(2024, 3, 10)
EXPIRY = date(2027, 5, 17)
A_EXPIRY = date(2024, 6, 15)
STATUS_COLUMN = "SOURCE_ACCOUNT_STATUS_CODE"


def loan(record_id, account, batch, capital, due=0, **overrides):
    account_defaults = {
        "1": {"clcad121": "ANN", "dtlid121": midnight(A_EXPIRY)},
        "4": {"clcad121": "ANN", "siald121": 8},
    }.get(account[-1], {"clcad121": "BOB"})
    amounts = {"capod121": Decimal(capital), "baldd121": Decimal(due)}
    return record(
        account, batch, record_id=record_id, **amounts | account_defaults | overrides
    )


INPUT_TABLES = {
    "loan_extract": [
        loan(1, "1", JAN, 300),
        loan(2, "1", FEB, 200, due=10, acstd121=9),
        loan(3, "1", MAR, 100),
        loan(4, "2", JAN, 100),
        loan(5, "2", FEB, 0, acstd121=99),
        loan(6, "3", JAN, 100, acstd121=2, efdcd121=FAR_FUTURE_TIMESTAMP),
        loan(7, "3", MAR, 500, due=20, actpd121=2, efdcd121=midnight(C_OPENED)),
        loan(8, "4", JAN, 50, dtlid121=datetime(2020, 1, 1)),
        *[loan(9, "4", JAN, 60, published_at=datetime(2024, 2, 11))] * 2,
        loan(10, "04", MAR, 40, actpd121=2),
    ],
    "loan_extract_text": [
        to_text_row(record(record_id=20, capod121="1,5", dtlid121=" "))
    ],
    "account_master": [
        (A, "OK", date(2024, 1, 1)),
        (A, "HOLD", date(2024, 3, 1)),
        ("2", "OK"),
    ],
    "account_status_lookup": [("1", "ACT"), ("99", "CLS"), ("42", "ODD")],
    "source_account_type_lookup": [("1", "01", "Car")],
    "source_account_status_lookup": [("1", "Fine"), ("9", "Late"), ("99", "Paid")],
    "product_code_lookup": [("1", "1", "LOAN", "P1"), ("2", "1", "LOAN", "P2")],
    "legacy_product_lookup": [("1", "1", "N", "OLD")],
    "lookup_files": [
        (
            1,
            "account_status_lookup",
            APR,
            "source_account_status_code,source,account_status_code\n1,x,ACT\n1,x,NEW\n9,x,ARR",
        )
    ],
}
# For large results, compare only a subset of rows or columns.
RESULT_FILTERS = {
    "portfolio_cube": lambda df: df.where(
        f"INFORMATION_DATE = '{FEB}' AND rolled_up % 7 = 0"
    ),
    "account_snapshots": lambda df: df.select("record_id", "versions", "loan_state"),
    "trusted_report": lambda df: df.select(
        "ACCOUNT_BALANCE", "dm9_status", "product_sub_code"
    ),
    "extract_column_profile": lambda df: df.where("field IN ('capod121', 'clcad121')"),
    "batch_drift": lambda df: df.where("field = 'SITE_CODE'"),
    "batch_quality_gate": lambda df: df.where("NOT passed").drop("passed"),
    "batch_hash_totals": lambda df: df.drop("hash_total"),
    "status_projection": lambda df: df.where("step <= 2 AND expected_accounts > 0"),
}
EXPECTED = {
    "portfolio_cube": [
        (FEB, 0, "7", None, "P1", 2, 1, 420, 20),
        (FEB, 0, "7", "CLS", "P1", 1, 1, 0, 0),
        (FEB, 7, None, None, None, 3, 2, 420, 20),
    ],
    "customer_exposure": [
        (JAN, ANN, 2, 2, 360, 0, A, OPENED, A_EXPIRY),
        (JAN, BOB, 1, 1, 100, 0, B, OPENED, EXPIRY),
        (FEB, ANN, 1, 1, 210, 10, A, OPENED, A_EXPIRY),
        (MAR, ANN, 2, 2, 140, 0, A, OPENED, A_EXPIRY),
        (MAR, BOB, 1, 1, 520, 20, C, C_OPENED, EXPIRY),
    ],
    "top_customers_by_site": [
        (JAN, "7", 1, ANN, 300, 400),
        (JAN, "7", 2, BOB, 100, 400),
        (JAN, "8", 1, ANN, 60, 60),
        (FEB, "7", 1, ANN, 210, 210),
        (MAR, "7", 1, BOB, 520, 620),
        (MAR, "7", 2, ANN, 100, 620),
        (MAR, "8", 1, ANN, 40, 40),
    ],
    "exposure_deciles": [
        (JAN, 1, 1, 360, 360, 360, 360 / 460),
        (JAN, 6, 1, 100, 100, 100, 1.0),
        (FEB, 1, 1, 210, 210, 210, 1.0),
        (MAR, 1, 1, 520, 520, 520, 520 / 660),
        (MAR, 6, 1, 140, 140, 140, 1.0),
    ],
    "balance_roll_forward": [
        (FEB, JAN, 460, 0, 0, 90, 160, 210),
        (MAR, FEB, 210, 560, 0, 110, 0, 660),
    ],
    "status_transitions": [
        (JAN, "1", "9", 1, 300, 1 / 3),
        (JAN, "1", "99", 1, 100, 1 / 3),
        (JAN, "1", "gone", 1, 60, 1 / 3),
        (JAN, "2", "gone", 1, 100, 1.0),
        (FEB, "9", "1", 1, 210, 1.0),
        (FEB, "99", "gone", 1, 0, 1.0),
    ],
    "arrears_spells": [(A, FEB, FEB, 1, 10, "cured"), (C, MAR, MAR, 1, 20, "ongoing")],
    "arrears_ageing": [
        (JAN, 1, 0, 3, 460, 0),
        (FEB, 1, 1, 1, 210, 10),
        (MAR, 1, 0, 2, 140, 0),
        (MAR, 1, 1, 1, 520, 20),
    ],
    "prepayment_rates": [(JAN, 1, 2, 400, 1, 100, 0.25), (FEB, 1, 1, 200, 0, 0, 0.0)],
    "maturity_ladder": [
        (JAN, 1, 3, 0, 0, 300, 160, 0, 0),
        (FEB, 1, 1, 0, 0, 210, 0, 0, 0),
        (MAR, 1, 3, 0, 100, 0, 560, 0, 0),
    ],
    "vintage_performance": [
        (date(2023, 4, 1), JAN, 3, 0, 460, 0),
        (date(2023, 4, 1), FEB, 1, 1, 210, 1),
        (date(2023, 4, 1), MAR, 2, 0, 140, 1),
        (date(2024, 1, 1), MAR, 1, 1, 520, 0),
    ],
    "repeat_loans": [(B, BOB, FEB, 1, C, 10)],
    "customer_retention": [
        (JAN, 2, 2, 0, 0, 0),
        (FEB, 1, 0, 1, 0, 1),
        (MAR, 2, 0, 1, 1, 0),
    ],
    "product_affinity": [("P1", "P2", 2, 2, 2, 1.0)],
    "account_snapshots": [
        *((record_id, 1, "live") for record_id in (1, 2, 3, 4)),
        (5, 1, "closed"),
        (6, 1, "other"),
        (7, 1, "live"),
        (9, 2, "live"),
        (10, 1, "live"),
    ],
    "trusted_report": [
        (0, None, "P1"),
        (40, None, "P2"),
        (60, None, "P1"),
        (100, None, "P1"),
        (100, "HOLD", "P1"),
        (210, "OK", "P1"),
        (300, "OK", "P1"),
        (520, None, "P2"),
    ],
    "batch_change_feed": [
        (
            FEB,
            A,
            "update",
            f"ACCOUNT_BALANCE,BALANCE_DUE,CAPITAL_OUSTANDING,{STATUS_COLUMN}",
            1,
            2,
        ),
        (
            FEB,
            B,
            "update",
            f"ACCOUNT_BALANCE,CAPITAL_OUSTANDING,CLOSED_DATE,{STATUS_COLUMN}",
            4,
            5,
        ),
        (FEB, C, "delete", None, 6, None),
        (FEB, D, "delete", None, 9, None),
        (
            MAR,
            A,
            "update",
            f"ACCOUNT_BALANCE,BALANCE_DUE,CAPITAL_OUSTANDING,{STATUS_COLUMN}",
            2,
            3,
        ),
        (MAR, B, "delete", None, 5, None),
        (MAR, C, "insert", None, None, 7),
        (MAR, D, "insert", None, None, 10),
    ],
    "restated_records": [(9, 8, D, JAN, 10, 10, False)],
    "missing_snapshots": [(D, JAN, MAR, 1, 60)],
    "exception_ageing": [(C, JAN, JAN, 1, "2", MAR, "resolved")],
    "publication_timeliness": [
        (JAN, 1, 4, 4 / 6),
        (JAN, 11, 2, 1),
        (FEB, 1, 2, 1),
        (MAR, 1, 3, 1),
    ],
    "late_record_impact": [
        (JAN, 4, 0, 1, 0, 450, 460),
        (FEB, 2, 0, 0, 0, 210, 210),
        (MAR, 3, 0, 0, 0, 660, 660),
    ],
    "batch_reconciliation": [
        (JAN, 6, 1, 5, 0, 6, 670, 100, 570, 0, 870, 0),
        (FEB, 2, 0, 2, 0, 3, 210, 0, 210, 0, 420, 0),
        (MAR, 3, 0, 3, 0, 4, 660, 0, 660, 0, 760, 0),
    ],
    "master_reconciliation": [
        (B, "extract", 2, True),
        (C, "extract", 2, False),
        (D, "extract", 4, False),
        ("2", "master", 1, True),
    ],
    "profile_migration_diff": [
        (JAN, "1", 5, 0, 0, 0, 0, 0, 0),
        (JAN, "2", 1, 1, 0, 1, 0, 0, 0),
        (FEB, "9", 1, 0, 0, 0, 0, 0, 0),
        (FEB, "99", 1, 0, 0, 1, 0, 0, 0),
        (MAR, "1", 3, 0, 0, 0, 0, 0, 0),
    ],
    "audit_sample": [
        (JAN, A, 1, 300, 300, 65),
        (JAN, B, 4, 100, 400, 22),
        (JAN, D, 9, 60, 460, 13),
        (FEB, A, 2, 210, 210, 100),
        (MAR, A, 3, 100, 100, 15),
        (MAR, C, 7, 520, 620, 79),
        (MAR, D, 10, 40, 660, 6),
    ],
    "report_fanout": [
        (1, A, JAN, 2, 1, 1, 1, 1, 2, 300),
        (2, A, FEB, 2, 0, 1, 1, 1, 2, 210),
        (3, A, MAR, 2, 1, 1, 1, 1, 2, 100),
    ],
    "enrichment_coverage": [
        (JAN, "7", 2, 1, 2, 2, 2, 2, 1),
        (JAN, "8", 3, 0, 3, 3, 3, 3, 0),
        (FEB, "7", 2, 1, 1, 2, 2, 2, 0),
        (MAR, "7", 2, 1, 2, 1, 2, 2, 1),
        (MAR, "8", 1, 0, 1, 0, 1, 1, 0),
    ],
    "unmapped_codes": [
        ("account_status_lookup", "9", None, 1, 1, FEB, FEB, 210),
        ("source_account_type_lookup", "2", 1, 2, 2, MAR, MAR, 560),
    ],
    "unused_lookup_entries": [
        ("account_status_lookup", "42", None, None, "no_loans", 1)
    ],
    "duplicate_join_keys": [("account_master", A, None, None, 2, 2)],
    "lookup_release_impact": [(1, "account_status_lookup", 1, 1, 8, 10, 18)],
    "extract_column_profile": [
        (JAN, "capod121", 6, 0, 4, None, None),
        (JAN, "clcad121", 6, 0, 2, 0, 3),
        (FEB, "capod121", 2, 0, 2, None, None),
        (FEB, "clcad121", 2, 0, 2, 0, 3),
        (MAR, "capod121", 3, 0, 3, None, None),
        (MAR, "clcad121", 3, 0, 2, 0, 3),
    ],
    "batch_drift": [
        (FEB, "SITE_CODE", 2, 0, log(3) / 4),
        (MAR, "SITE_CODE", 2, 1, 0.15 * log(2)),
    ],
    "text_cast_failures": [
        (20, "capod121", "1,5", "unreadable"),
        (20, "dtlid121", " ", "blank"),
    ],
    "record_rule_violations": [(8, "expires_before_open", D, JAN)],
    "key_collisions": [
        ("account", D, 2, 4, False),
        ("legacy_account", D[-16:], 2, 4, False),
    ],
    "fixed_field_changes": [(D, MAR, 10, "SOURCE_ACCOUNT_TYPE_CODE", "1", "2")],
    "product_crosswalk": [(None, "P2", 2, 1.0), ("OLD", "P1", 9, 1.0)],
    "batch_quality_gate": [
        (JAN, "exception_share", 1 / 6, 0.15),
        (JAN, "late_share", 2 / 6, 0.1),
        (FEB, "balance_change", 360 / 570, 0.1),
        (FEB, "row_change", 4 / 6, 0.1),
        (MAR, "balance_change", 450 / 210, 0.1),
        (MAR, "row_change", 1 / 2, 0.1),
    ],
    "batch_hash_totals": [(JAN, 6, 670), (FEB, 2, 210), (MAR, 3, 660)],
    "status_projection": [
        *((1, state, 1.0) for state in ("9", "99", "gone")),
        (2, "1", 1.0),
        (2, "gone", 2.0),
    ],
    "capital_runoff_fit": [(1, 3, 1.0, -100.0, 1.0)],
    "closure_survival": [(1, 8, 2, 1, 0.5), (1, 9, 1, 0, 0.5)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries in ``EXPECTED`` concurrently, since each one leaves most cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("book"), **INPUT_TABLES)
    queries = all_queries()

    def run_query(name):
        return to_sorted_tuples(
            RESULT_FILTERS.get(name, lambda df: df)(queries[name](spark, data_dir))
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert results[name].result() == [
        tuple(map(approx_if_float, row)) for row in EXPECTED[name]
    ]


def test_loan_report_includes_unidentified_loans(spark):
    suspense_records = [
        record("99999999999", capod121=Decimal(amount)) for amount in (1, 2, 4)
    ]
    loans_df = records(
        spark,
        *suspense_records,
        suspense_records[0],
        record(None, capod121=Decimal(8)),
        record("99999999999", acstd121=2),
        record("1", capod121=Decimal(999)),
        record("1", capod121=Decimal(16)),
    )
    master_rows = [(padded(account), "OK", JAN) for account in ("1", "99999999999")]
    report_df = build_loan_report(
        loans_df, {MASTER: MASTER.bind(table(spark, "account_master", master_rows))}
    )
    assert to_sorted_tuples(
        report_df, "ACCOUNT_BALANCE", "unidentified", "dm9_status"
    ) == [
        *((amount, True, None) for amount in (1, 2, 4, 8)),
        (16, False, "OK"),
    ]


def test_repayments_sum_to_capital_and_sentinel_expiries_have_null_month_end(spark):
    expiry_by_capital = {
        "100.00": APR,
        "0.05": MAR,
        "7": date(2020, 1, 1),
        "30": date(1900, 1, 1),
    }
    loans = [
        record(capital, capod121=Decimal(capital), dtlid121=midnight(expiry))
        for capital, expiry in (expiry_by_capital | {"40": date(9999, 9, 9)}).items()
    ]
    schedule_df = scheduled_repayments(records(spark, *loans))
    assert to_sorted_tuples(schedule_df, "month_end", "loans", "repayment") == [
        (None, 2, Decimal("70.00")),
        (FEB, 3, Decimal("40.35")),
        (MAR, 2, Decimal("33.36")),
        (APR, 1, Decimal("33.34")),
    ]
