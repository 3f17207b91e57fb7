"""Exactly-once incremental loads into a report table, tracked in a ledger of completed loads.

Each load is written to its own partition directory and then committed to the ledger. A load that
fails before the commit is invisible to readers and overwrites its own directory on retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.lookups import Tables
from loanloom.operators.report import DEFAULT_SOURCE_CODE, loan_report
from loanloom.operators.routing import extract_routing
from loanloom.sinks.files import write_parquet
from loanloom.sinks.versioned_table import VersionedTable

LEDGER_SCHEMA = "load_no int, source_rows bigint, exception_rows bigint, report_rows bigint, table_rows bigint"


class IncrementalReport:
    """A report table and its load ledger, stored under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Tables,
        source_code: str = DEFAULT_SOURCE_CODE,
    ) -> None:
        self._spark = spark
        self._rows_path = f"{path}/report"
        self._tables = tables
        self._source_code = source_code
        self._ledger = VersionedTable(
            spark, f"{path}/ledger", LEDGER_SCHEMA, key=["load_no"]
        )

    def _folder(self, load_no: int) -> str:
        return f"{self._rows_path}/load_no={load_no}"

    def _rows_of(self, load_numbers: list[int]) -> DataFrame:
        return self._spark.read.parquet(*map(self._folder, load_numbers))

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row per completed load."""
        return self._ledger.read()

    def completed_loads(self) -> list[int]:
        """Return the load numbers in the ledger, in ascending order."""
        return sorted(
            row["load_no"] for row in self.ledger().select("load_no").collect()
        )

    def read(self) -> DataFrame:
        """Read the report rows of all completed loads. Requires at least one completed load."""
        return self._rows_of(self.completed_loads())

    def write_rows(self, load_no: int, extract: DataFrame) -> int:
        """Write a load's report rows without committing them (the first step of ``append``)."""
        report = loan_report(extract, self._tables, self._source_code)
        return write_parquet(report, self._folder(load_no))

    def append(self, load_no: int, extract: DataFrame) -> bool:
        """Append a load unless it is already in the ledger. Return whether it was appended."""
        completed = self.completed_loads()
        if load_no in completed:
            return False
        report_count = self.write_rows(load_no, extract)
        table_count = self._rows_of([*completed, load_no]).count()
        ledger_entry = extract.agg(
            F.lit(load_no).alias("load_no"),
            F.count("*").alias("source_rows"),
            F.count_if(extract_routing(extract).exception).alias("exception_rows"),
            F.lit(report_count).cast("bigint").alias("report_rows"),
            F.lit(table_count).cast("bigint").alias("table_rows"),
        )
        self._ledger.write_full(
            self._ledger.next_version(), self.ledger().unionByName(ledger_entry)
        )
        return True
