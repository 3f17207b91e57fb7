"""Temporary views that expose each stage of the reporting pipeline to Spark SQL."""

from pyspark.sql import DataFrame

from loanloom.functions.status import ROUTE, route
from loanloom.history.changes import build_full_snapshots
from loanloom.operators.conform import conform_records
from loanloom.operators.lookups import Tables
from loanloom.operators.report import loan_report
from loanloom.operators.routing import accepted_loans, exception_loans


def register_views(extract: DataFrame, tables: Tables) -> None:
    """Register each pipeline stage as a temporary view. Views are evaluated lazily when queried."""
    records = conform_records(extract)
    stages = {
        "loan_extract": extract,
        "loan_records": records.withColumn(ROUTE, route()),
        "exception_loans": exception_loans(extract),
        "accepted_loans": accepted_loans(extract),
        "loan_report": loan_report(extract, tables),
        "account_snapshots": build_full_snapshots(records),
    }
    for name, df in stages.items():
        df.createOrReplaceTempView(name)
