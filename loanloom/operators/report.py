"""Builders for the current and legacy reports."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.columns import SOURCE_CODE, quoted, find_duplicate_names
from loanloom.errors import InputError
from loanloom.operators.conform import batch_date, widen_amounts
from loanloom.operators.lookups import Tables, enrich
from loanloom.operators.routing import accepted_loans

DEFAULT_SOURCE_CODE = "SRC"


def report_rows(
    loans: DataFrame, tables: Tables, source_code: str = DEFAULT_SOURCE_CODE
) -> DataFrame:
    """Append each table's payload, then the source tag, to conformed ``loans`` of either schema."""
    for table in tables.values():
        if find_duplicate_names([*table.payload, SOURCE_CODE]):
            raise InputError(
                f"{table.lookup.name} would repeat the column {SOURCE_CODE}"
            )
    return enrich(loans, tables).withColumn(SOURCE_CODE, F.lit(source_code))


def loan_report(
    extract: DataFrame,
    tables: Tables,
    source_code: str = DEFAULT_SOURCE_CODE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the current report by enriching the accepted loans of a raw extract.

    The extract columns in ``keep`` come first. Amounts are widened after the master join's shuffle.
    """
    loans = accepted_loans(extract, keep, narrow=True)
    return widen_amounts(report_rows(loans, tables, source_code))


def build_batch_report(
    extract: DataFrame,
    batch: date,
    tables: Tables,
    source_code: str = DEFAULT_SOURCE_CODE,
) -> DataFrame:
    """Build the current report for one batch date. Hot key sampling also reads only that batch."""
    return loan_report(extract.where(batch_date(extract) == batch), tables, source_code)


def build_combined_report(feeds: Mapping[str, DataFrame], tables: Tables) -> DataFrame:
    """Build one report from several raw extracts, typed or text, keyed by source tag.

    The feeds are unioned before enrichment, so the master is read and shuffled once.
    """
    tagged = (
        accepted_loans(df).withColumn(SOURCE_CODE, F.lit(tag))
        for tag, df in feeds.items()
    )
    report = enrich(reduce(DataFrame.unionByName, tagged), tables)
    other_columns = (quoted(name) for name in report.columns if name != SOURCE_CODE)
    return report.select(*other_columns, SOURCE_CODE)
