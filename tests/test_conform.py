"""Tests for field conformance and row routing. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from loanloom.columns import CONFORMED_SCHEMA
from loanloom.errors import InputError
from loanloom.functions.status import loan_state, route
from loanloom.operators.conform import conform, conform_legacy
from loanloom.operators.routing import accepted_loans, exception_loans
from tests.rows import (
    JAN,
    FAR_FUTURE_TIMESTAMP,
    to_text_row,
    extract,
    padded,
    record,
    table,
    to_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("any_ansi_mode")

FILLER_AMOUNT = Decimal("9999999999999.99")

# Conformed column -> (source text field, {raw value: expected value}).
TEXT_CASES = {
    "FINANCE_TYPE": (
        "fintd121",
        {
            " 7\t": 7,
            "01": 1,
            "-2": -2,
            "": 0,
            "1.5": 0,
            "٧": 0,
            "\x001": 0,
            "9" * 11: 0,
            None: 0,
        },
    ),
    "ACCOUNT_NUMBER": (
        "acnod121",
        {
            "12": padded("12"),
            "-1 ": padded("-1 "),
            "": "0" * 25,
            "1" * 27: "1" * 25,
            None: None,
        },
    ),
    "CIF_CUSTOMER_KEY": (
        "clcad121",
        {
            "abcdefghij": "abcdefg001",
            "  ab": "ab     001",
            "\t𠮷": "\t𠮷     001",
            None: None,
        },
    ),
    "ACCOUNT_BALANCE": (
        "capod121",
        {
            " +1.005 ": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "9999999999999.994": FILLER_AMOUNT,
            **dict.fromkeys(
                ["9999999999999.995", "1e3", ".5", "5.", "12,50", "5.00-", "", None]
            ),
        },
    ),
    "OPEN_DATE": (
        "efdcd121",
        {
            **dict.fromkeys(
                ["2024-2-3", "\x0b2024-02-03T23:59:59\f"], date(2024, 2, 3)
            ),
            **dict.fromkeys(
                ["20240203", "2024-02-30", "2024", "0000-01-01", "2024-2-3 24:00:00"]
            ),
        },
    ),
    "CLOSED_DATE": (
        "acstd121",
        {"97": JAN, "10": JAN, "097": None, "2": None, "A": None},
    ),
    "SOURCE_ACCOUNT_TYPE_CODE": ("actpd121", {"03": "03", "": "", None: None}),
}


@pytest.mark.parametrize("column", TEXT_CASES)
def test_text_fields_are_parsed_strictly(spark, column):
    field, expected = TEXT_CASES[column]
    extract_df = table(
        spark,
        "loan_extract_text",
        (to_text_row(record(**{field: text})) for text in expected),
    )
    assert (
        dict(to_sorted_tuples(conform(extract_df, [field]), field, column)) == expected
    )


def test_conform_matches_declared_schema_regardless_of_column_case(spark):
    extract_df = extract(spark, record())
    conformed_df = conform(extract_df.toDF(*map(str.upper, extract_df.columns)))
    assert (
        conformed_df.schema.simpleString()
        == StructType.fromDDL(CONFORMED_SCHEMA).simpleString()
    )


def test_conform_error_lists_missing_columns(spark):
    with pytest.raises(InputError, match="acnod121, capod121"):
        conform(extract(spark).drop("capod121", "acnod121"))


def test_conform_legacy_preserves_strings_and_nulls_balance_on_overflow(spark):
    extract_df = extract(
        spark,
        record("1" * 19, fintd121="01", acstd121=2, intod121=Decimal(5)),
        record(
            "2", fintd121=None, acstd121=99, capod121=FILLER_AMOUNT, scpod121=Decimal(1)
        ),
    )
    columns = ("ACCOUNT_NUMBER", "FINANCE_TYPE", "ACCOUNT_BALANCE", "CLOSED_DATE")
    assert to_sorted_tuples(conform_legacy(extract_df), *columns) == [
        ("0000000000000002", None, None, None),
        ("1" * 16, "01", Decimal(100), JAN),
    ]


def test_exceptions_and_accepted_loans_leave_some_rows_unrouted(spark):
    extract_df = extract(
        spark,
        record(record_id=1),
        record(record_id=2, acstd121=99, efdcd121=datetime(9999, 9, 9)),
        record(record_id=3, acstd121=8, efdcd121=FAR_FUTURE_TIMESTAMP.replace(hour=23)),
        record(record_id=4, acstd121=0),
        record(record_id=5, efdcd121=FAR_FUTURE_TIMESTAMP),
        record(record_id=6, acstd121=None, efdcd121=FAR_FUTURE_TIMESTAMP),
        record(record_id=7, efdcd121=None),
    )
    assert to_sorted_tuples(
        conform(extract_df, ["record_id"]).select("record_id", route(), loan_state())
    ) == [
        (1, "accepted", "live"),
        (2, "accepted", "closed"),
        (3, "exception", "other"),
        (4, "excluded_status", "other"),
        (5, "unopened", "other"),
        (6, "null_field", "other"),
        (7, "null_field", "other"),
    ]
    assert to_sorted_tuples(accepted_loans(extract_df, ["record_id"]), "record_id") == [
        (1,),
        (2,),
    ]
    assert to_sorted_tuples(
        exception_loans(extract_df, ["record_id"]), "record_id"
    ) == [(3,)]
