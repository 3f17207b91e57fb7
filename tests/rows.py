"""Helpers for building small test input tables. All names, numbers and amounts are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanloom.columns import EXTRACT_TYPES, build_schema_ddl
from loanloom.operators.conform import PUBLICATION_COLUMNS, conform_records
from loanloom.operators.lookups import CODE_LOOKUPS, LEGACY_LOOKUPS

JAN = date(2024, 1, 31)
FEB = date(2024, 2, 29)
MAR = date(2024, 3, 31)
APR = date(2024, 4, 30)
FAR_FUTURE_TIMESTAMP = datetime(9999, 1, 1)

TABLE_TYPES = {
    "loan_extract": EXTRACT_TYPES,
    "loan_extract_text": {
        name: data_type if name in PUBLICATION_COLUMNS else "string"
        for name, data_type in EXTRACT_TYPES.items()
    },
    "account_master": {
        "dm9_account_number": "string",
        "dm9_status": "string",
        "dm9_status_date": "date",
        "dm9_prior_account": "string",
        "dm9_note": "string",
    },
    "lookup_files": {
        "file_id": "bigint",
        "lookup_name": "string",
        "received_on": "date",
        "content": "string",
    },
    **{
        lookup.name: dict.fromkeys([*lookup.keys, *lookup.payload, "source"], "string")
        for lookup in (*CODE_LOOKUPS, *LEGACY_LOOKUPS)
    },
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(15,2)": pa.decimal128(15, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_record_ids = count(1_000)


def midnight(day: date) -> datetime:
    return datetime.combine(day, time())


def padded(account: str) -> str:
    return account.rjust(25, "0")


def record(account: str | None = "1", batch: date = JAN, **overrides: object) -> dict:
    """Build an extract row for an active loan of 100.00, published on time, then apply ``overrides``."""
    return {
        "record_id": next(_record_ids),
        "acnod121": account,
        "fintd121": "1",
        "acstd121": 1,
        "actpd121": 1,
        "clcad121": "ABCDEFG",
        "clcnd121": "1",
        "capod121": Decimal(100),
        **dict.fromkeys(["scpod121", "baldd121", "intod121", "sinod121"], Decimal(0)),
        "siald121": 7,
        "dtscd121": midnight(batch),
        "efdcd121": datetime(2023, 5, 17),
        "dtlid121": datetime(2027, 5, 17),
        "flind121": "N",
        "enceladus_info_date": midnight(batch),
        "published_at": midnight(batch) + timedelta(days=1),
        **overrides,
    }


def to_text_row(row: dict) -> dict:
    """Convert an extract row to the text feed format, preserving nulls and publication columns."""
    return {
        name: value if value is None or name in PUBLICATION_COLUMNS else str(value)
        for name, value in row.items()
    }


def _to_arrow(column_types: dict[str, str], rows: Iterable[dict | tuple]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in column_types.items()}
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build the named input table in Arrow. Tuples fill the leading columns; the rest are null."""
    return _to_arrow(TABLE_TYPES[table_name], rows)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of integer and string columns via Arrow so Spark has size statistics."""
    column_types = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(_to_arrow(column_types, rows), schema)


def table(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows),
        build_schema_ddl(**TABLE_TYPES[table_name]),
    )


def extract(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "loan_extract", rows)


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    return conform_records(extract(spark, *rows))


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_TYPES:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
