"""Generators for small input tables with many edge-case values, ties and duplicates.

All data here, including the corrupted text, is synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from loanloom.operators.conform import BALANCE_FIELDS, DATE_FIELDS
from tests.rows import FAR_FUTURE_TIMESTAMP, to_text_row, midnight, padded, record

BATCH_DATES = [date(2024, month, 28) for month in (1, 2, 3, 5, 6, 7, 9, 11, 12)]
ACCOUNTS = [
    *map(str, range(1, 41)),
    "",
    "0",
    "007",
    "-7",
    "7 ",
    "é7",
    "9" * 26,
    "9" * 27,
    None,
]
NAMES = [
    *(f"NAME{letter}" for letter in "ABCDEFGHIJKL"),
    *["FLEET"] * 6,
    *["  NAMEA", "namea", "\tNAMEB", "NAMEC  X", "", "       ", None],
    *[
        'A",\\B',
        "END\\",
        "𠮷ÖSS",
        "\N{HALFWIDTH KATAKANA LETTER A}",
        "TWO\nROW",
        "CR\r\n",
    ],
]
AMOUNTS = [*map(Decimal, ["0", "0", "0", "10", "10", "-25.5", "0.01", "1234.56"])]
FILLER_AMOUNT = Decimal("9999999999999.99")
STATUSES = [*[1] * 9, 9, 9, 10, 97, 98, 99, 0, 2, 8, -1, 42, None]
FINANCE_TYPES = [
    "1",
    "1",
    "2",
    "01",
    " 2\t",
    "+1",
    "-0",
    "1.5",
    "1e1",
    "X",
    "",
    "9" * 11,
    None,
]
DELAYS = [
    *(timedelta(days=1, minutes=minutes) for minutes in (0, 0, 30, 60, 91)),
    timedelta(days=1, minutes=90, microseconds=1),
    timedelta(days=2, hours=23),
    *(timedelta(days=days) for days in (-1, 3, 17, 18, 200)),
]
TEXT_AMOUNTS = [
    *[
        "",
        " ",
        " 1.005\n",
        "-1.005",
        "+7",
        "1.",
        ".5",
        "1e3",
        "12,50",
        "5.00-",
        "***",
        "١٢",
    ],
    *["9999999999999.994", "9999999999999.995", "9" * 45, "0" * 45 + "1", "NaN", "1 2"],
]
TEXT_DATES = [
    *[
        "",
        "\t",
        "2024-2-3",
        " 2024-02-29T23:59:59\t",
        "2023-02-29",
        "20240203",
        "2024",
        "2024-02",
    ],
    *[
        "0000-01-01",
        "0001-01-01",
        "2024-02-03 24:00:00",
        "2024-02-03 1:00:00",
        "9999-1-1",
    ],
]
STATUS_HEADER = "source_account_status_code,source,account_status_code"
LOOKUP_FILES = [
    ("account_status_lookup", ""),
    ("account_status_lookup", "\N{ZERO WIDTH NO-BREAK SPACE}\r\n\n"),
    ("account_status_lookup", STATUS_HEADER),
    (
        "account_status_lookup",
        f'\n{STATUS_HEADER},,\r\n1,,ACT\n1,x,\n \n9,,"a, \\"b\\"",c,d,e\n10',
    ),
    ("account_status_lookup", "SOURCE,Source_Account_Status_Code\nx,1\nx,42\nx,42"),
    ("account_status_lookup", f"{STATUS_HEADER},Source,site_code,SITE_CODE\n1,x,ACT"),
    ("account_status_lookup", STATUS_HEADER.replace(",", ";")),
    ("account_status_lookup", STATUS_HEADER.replace(",", ", ")),
    ("Account_Status_Lookup", STATUS_HEADER),
    ("source_account_status_lookup", '"source_account_status_code"\n"1"\n""\n 9\na\\b'),
    (
        "source_account_type_lookup",
        "\N{ZERO WIDTH NO-BREAK SPACE}FINANCE_TYPE,source_account_type,source_account_type_code\n"
        " 01,Car,1\n1,Car,1\n+2,Van,1\nX,Boat,2\n,Boat,2\n0, Bike ,2\n1,Truck",
    ),
    (
        "product_code_lookup",
        "product_code,fintd121,source_account_type_code,product_sub_code\n"
        "LOAN,1,1,A\nLOAN,01,1,B\nCARD,2,1,C\nloan,2,2,D\nLOAN,0,3,",
    ),
]


def _random_timestamp(rng: Random, base_date: date) -> datetime | None:
    if rng.random() < 0.12:
        return rng.choice(
            [
                None,
                FAR_FUTURE_TIMESTAMP,
                FAR_FUTURE_TIMESTAMP.replace(hour=23),
                datetime(1900, 1, 1),
            ]
        )
    offset_days = rng.choice(
        [-400, -91, -90, -30, -30, -1, 0, 0, 1, 90, 91, 365, 366, 1825, 1826]
    )
    return midnight(base_date) + timedelta(days=offset_days, hours=rng.choice([0, 23]))


def _generate_extract_rows(rng: Random) -> list[dict]:
    choice = rng.choice
    rows = []
    for account in [*ACCOUNTS, *["1"] * 12]:
        fields = {}
        for batch_date in BATCH_DATES:
            if not fields or rng.random() < 0.4:
                if not fields or rng.random() < 0.2:
                    fields["clcad121"] = choice(NAMES)
                    fields["clcnd121"] = choice(
                        ["1", "1", "1", " 1", "0014", "2", "", None]
                    )
                fields |= {
                    name: choice([*AMOUNTS * 6, None]) for name in BALANCE_FIELDS
                }
                fields |= {
                    name: _random_timestamp(rng, BATCH_DATES[2])
                    for name in DATE_FIELDS[:3]
                }
                fields["acstd121"] = choice(STATUSES)
                fields["fintd121"] = choice(FINANCE_TYPES)
                fields["actpd121"] = choice([1, 1, 2, 3, None])
                fields["siald121"] = choice([7, 7, 7, 8, None])
                fields["flind121"] = choice(["Y", "N", "N", "n", "", None])
                if fields["acstd121"] in (0, 2):
                    fields |= {
                        "efdcd121": FAR_FUTURE_TIMESTAMP,
                        "capod121": FILLER_AMOUNT,
                    }
            for version in range(choice([0, 1, 1, 1, 1, 2, 3])):
                row = record(
                    account, batch_date, **fields, record_id=rng.getrandbits(40) - 2**39
                )
                row["enceladus_info_date"] += timedelta(hours=choice([0, 0, 23]))
                row["published_at"] = midnight(batch_date) + choice(DELAYS)
                if version:
                    row |= {"acstd121": choice(STATUSES), "baldd121": choice(AMOUNTS)}
                rows += [row] * choice([1, 1, 1, 1, 2, 7])
    # Add one batch date with only a null account number and one with no active loans.
    rows.append(record(None, date(2024, 4, 28), record_id=2**40))
    rows.append(
        record(
            "2",
            date(2024, 8, 28),
            record_id=2**41,
            acstd121=2,
            efdcd121=FAR_FUTURE_TIMESTAMP,
        )
    )
    rng.shuffle(rows)
    return rows


def _generate_text_rows(rng: Random, typed_rows: list[dict]) -> list[dict]:
    edge_cases_by_column = {
        "acstd121": ["02", " 2", "097", "A", ""],
        **dict.fromkeys(BALANCE_FIELDS, TEXT_AMOUNTS),
        **dict.fromkeys(DATE_FIELDS, TEXT_DATES),
    }
    text_rows_by_id = {
        row["record_id"]: to_text_row(row)
        | {
            name: rng.choice(values)
            for name, values in edge_cases_by_column.items()
            if rng.random() < 0.1
        }
        for row in typed_rows
    }
    return [text_rows_by_id[row["record_id"]] for row in typed_rows]


def _generate_master_rows(rng: Random) -> list[tuple]:
    account_numbers = [
        *(padded(str(n)) for n in range(60)),
        *[padded("1")] * 4,
        "7",
        " 0038 ",
        "",
        None,
    ]
    return [
        (
            rng.choice(account_numbers),
            rng.choice(["OK", "OK ", "ok", "", None]),
            rng.choice([*BATCH_DATES[:4], date(2020, 1, 1), date(2030, 1, 1), None]),
            rng.choice([rng.choice(account_numbers), None]),
            rng.choice([None, None, "", 'line one\n"line two"']),
        )
        for _ in range(90)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    loans = _generate_extract_rows(rng)
    statuses = [
        *[
            ("1", "ACT", "x"),
            ("01", "PAD"),
            ("9", "ARR"),
            ("9", "ARR", "y"),
            ("10", ""),
        ],
        *[
            ("10", None),
            ("99", ' two\r\n"lines", \\'),
            ("", "NONE"),
            ("", "NONE"),
            (None, "NONE"),
        ],
    ]
    account_types = [
        ("1", " 01", "Car"),
        ("1", "1", "Van"),
        ("2", "0", None),
        ("2", "X", "Boat"),
    ]
    products = [
        *[("1", "1", "LOAN", "A"), ("1", "+1", "LOAN", "a"), ("1", "2", "LOAN", "B")],
        *[("2", "0", "LOAN", "C"), ("2", "1", "CARD", "D"), ("3", "1", "LOAN", "")],
    ]
    return {
        "loan_extract": loans,
        "loan_extract_text": _generate_text_rows(rng, loans),
        "account_master": _generate_master_rows(rng),
        "account_status_lookup": statuses,
        "source_account_status_lookup": statuses[2:],
        "source_account_type_lookup": [
            *account_types,
            account_types[-1],
            (None, "1", "None"),
        ],
        "product_code_lookup": products,
        "legacy_account_status_lookup": statuses,
        "legacy_type_lookup": [("1", "Car"), ("2", "Van"), ("2", "Van"), ("03", "Bus")],
        "legacy_source_status_lookup": [
            ("ACT", "Active"),
            ("ACT", "On"),
            ("1", "Old"),
            ("", "?"),
        ],
        "legacy_product_lookup": [
            ("1", "1", "N", "A"),
            ("1", "01", "N", "B"),
            ("1", "", "N", "C"),
        ],
        "lookup_files": [
            (file_id, name, BATCH_DATES[0], content)
            for file_id, (name, content) in enumerate(LOOKUP_FILES)
        ],
    }
