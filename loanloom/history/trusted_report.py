"""Deduplicated loan report whose balances can be summed without double counting.

The delivered report includes re-sent and restated records, and its joins fan out on duplicate keys
in the master or a lookup. This report has exactly one row per opened loan and batch date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, CONFORMED_COLUMNS, PUBLISHED_AT, RECORD_ID
from loanloom.functions.keys import is_valid_account_number
from loanloom.functions.status import CLOSED, LIVE, Routing, in_state
from loanloom.operators.grouping import last_in_group
from loanloom.operators.lookups import MASTER, Tables
from loanloom.operators.master import with_master_state
from loanloom.operators.report import DEFAULT_SOURCE_CODE, report_rows
from loanloom.operators.snapshots import LOAN_COLUMNS, snapshots


def build_loan_report(
    records: DataFrame, tables: Tables, source_code: str = DEFAULT_SOURCE_CODE
) -> DataFrame:
    """Enrich each live or closed snapshot with its point-in-time master state and decoded codes.

    Records with a missing or placeholder account number are treated as separate loans. Accepted
    ones are deduplicated by record id, flagged as ``unidentified`` and given no master state.
    Codes with conflicting lookup entries are left undecoded rather than resolved arbitrarily.
    """
    has_account = is_valid_account_number(F.col(ACCOUNT))
    opened = snapshots(records.where(has_account), *LOAN_COLUMNS).where(
        in_state(LIVE, CLOSED)
    )
    identified = with_master_state(
        opened.select(*CONFORMED_COLUMNS), tables[MASTER], one_row_per_day=True
    )
    unnumbered = records.where(~has_account & Routing.of_conformed().accepted)
    unidentified = last_in_group(unnumbered, [RECORD_ID], [PUBLISHED_AT]).select(
        *CONFORMED_COLUMNS
    )
    loans = identified.unionByName(unidentified, allowMissingColumns=True)
    lookups = {
        lookup: table.unambiguous()
        for lookup, table in tables.items()
        if lookup != MASTER
    }
    return report_rows(
        loans.withColumn("unidentified", ~has_account), lookups, source_code
    )
