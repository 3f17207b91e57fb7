"""Run the reporting job on each incoming micro-batch."""

import uuid
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.columns import ACCOUNT
from loanloom.operators.conform import conform, source_fields
from loanloom.operators.lookups import MASTER, Tables
from loanloom.operators.report import DEFAULT_SOURCE_CODE, loan_report
from loanloom.operators.routing import accepted_loans, exception_loans
from loanloom.runtime.session import run_together
from loanloom.runtime.sizes import fits_broadcast
from loanloom.sinks.buckets import BucketedCopy
from loanloom.sinks.control_files import (
    EXCEPTION_COUNT,
    REPORT_COUNT,
    SOURCE_COUNT,
    ControlFiles,
)
from loanloom.sinks.files import write_csv, write_parquet
from loanloom.streaming.runner import DELIVERY, StreamJob


def _persist(df: DataFrame, stack: ExitStack) -> DataFrame:
    """Eagerly cache ``df``, which also gives its actual size. Lost partitions are recomputed."""
    stack.callback(df.unpersist)
    df.persist().count()
    return df


class ReportingStream(StreamJob):
    """Streaming job that appends to ``staging``, ``exceptions`` and ``report`` under ``path``.

    Each micro-batch overwrites its own ``delivery=n`` partition in all three outputs, so replays
    are idempotent. Its three row counts go in its exceptions partition, with the report count
    written last.

    A master table that is too large to broadcast is bucketed once, when the job first starts. Each
    micro-batch then reads only the buckets for its accounts and never shuffles the master table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Tables,
        source_code: str = DEFAULT_SOURCE_CODE,
    ) -> None:
        super().__init__(spark, path)
        self._tables = tables
        self._source_code = source_code
        self._master: BucketedCopy | None = None

    def _folder(self, output: str, batch_id: int) -> str:
        return f"{self.path}/{output}/{DELIVERY}={batch_id}"

    def controls(self, batch_id: int) -> ControlFiles:
        """Return the control files that hold a micro-batch's row counts."""
        return ControlFiles(self.spark, self._folder("exceptions", batch_id))

    @property
    def fields(self) -> list[str]:
        return source_fields(self.columns)

    def start(self, extract_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        master = self._tables.get(MASTER)
        if master and not self._master and not fits_broadcast(master.entries):
            table_name = (
                f"stream_master_{uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex}"
            )
            self._master = BucketedCopy(master.entries, ACCOUNT, table_name)
        return super().start(extract_df, **trigger)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            # Materialize the whole micro-batch first so a bad file fails it before any write.
            batch_df, tables = _persist(batch_df, stack), dict(self._tables)
            if self._master:
                master_df = _persist(
                    self._master.matching(accepted_loans(batch_df)), stack
                )
                tables[MASTER] = replace(tables[MASTER], entries=master_df)
            self._write(batch_df, tables, batch_id)

    def _write(self, batch_df: DataFrame, tables: Tables, batch_id: int) -> None:
        exceptions_path, staging_path, report_path = (
            self._folder(output, batch_id)
            for output in ("exceptions", "staging", "report")
        )
        report_df = loan_report(batch_df, tables, self._source_code)
        writers = {
            EXCEPTION_COUNT: lambda: write_csv(
                exception_loans(batch_df), exceptions_path
            ),
            SOURCE_COUNT: lambda: write_csv(conform(batch_df), staging_path),
            REPORT_COUNT: lambda: write_parquet(report_df, report_path),
        }
        counts = run_together(batch_df.sparkSession, writers.values())
        for name, count in zip(writers, counts, strict=True):
            self.controls(batch_id).write_count(name, count)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/report").drop(DELIVERY)
