"""Parquet sink for the report, partitioned by batch date."""

from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from loanloom.columns import BATCH, PUBLISHED_AT, RECORD_ID
from loanloom.functions.publication import ON_TIME_DAYS, delay_days
from loanloom.operators.skew import get_rows_per_salt
from loanloom.runtime.filesystem import flatten_subpartitions, qualify_path
from loanloom.sinks.files import observe_row_count, decimal_layout

_DAY = "_day"


class ReportTable:
    """A report table at ``path``, registered in the session catalog if ``name`` is given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        legacy_decimals: bool = False,
    ) -> None:
        self._spark = spark
        self._legacy_decimals = legacy_decimals
        # The catalog would resolve a relative path against its warehouse directory.
        self.path = qualify_path(spark, path)
        self.name = name

    @staticmethod
    def _writer(report: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = report.write.format("parquet").partitionBy(BATCH).mode("overwrite")
        return writer.option("partitionOverwriteMode", overwrite_mode)

    def publish(self, report: DataFrame) -> None:
        """Overwrite the whole table, and register it if it has a name."""
        writer = self._writer(report, "static")
        with decimal_layout(self._spark, self._legacy_decimals):
            if self.name is None:
                writer.save(self.path)
            else:
                writer.option("path", self.path).saveAsTable(self.name)

    def publish_by_day(
        self, report: DataFrame, source: DataFrame | None = None
    ) -> None:
        """Like ``publish``, but split files by publication day, as daily deliveries would.

        ``report`` must include publication timestamps. Each batch has only a few on-time days, so
        on-time rows from large days are written without a shuffle. The rest are rebalanced by day.
        Pass the report's input as ``source`` to count rows per day there and avoid running the
        report's joins twice.
        """
        day = F.unix_date(F.col(PUBLISHED_AT).cast("date"))
        daily_counts = (
            (report if source is None else source).groupBy(day).count().collect()
        )
        threshold = get_rows_per_salt(self._spark)
        is_large = day.isin(
            [epoch_day for epoch_day, count in daily_counts if count > threshold]
        )
        skip_shuffle = (is_large & delay_days().between(0, ON_TIME_DAYS)).eqNullSafe(
            True
        )
        dated_df = report.withColumn(_DAY, day)
        rebalanced_df = dated_df.where(~skip_shuffle).hint("rebalance", _DAY)
        output_df = (
            dated_df.where(skip_shuffle)
            .union(rebalanced_df)
            .drop(RECORD_ID, PUBLISHED_AT)
        )
        if self.name is not None:
            self.publish(output_df.drop(_DAY).limit(0))
        with decimal_layout(self._spark, self._legacy_decimals):
            self._writer(output_df, "static").partitionBy(BATCH, _DAY).save(self.path)
        flatten_subpartitions(self._spark, self.path)
        self.refresh()

    def replace_batch(self, report: DataFrame, batch_date: date) -> int:
        """Overwrite or add the ``batch_date`` partition from ``report`` and return its row count.

        The old partition is replaced only once the new one is complete, and other partitions are
        untouched. A new partition becomes visible through the catalog after ``refresh``.
        """
        batch_df, observation = observe_row_count(
            report.where(report[BATCH] == batch_date)
        )
        with decimal_layout(self._spark, self._legacy_decimals):
            self._writer(batch_df, "dynamic").save(self.path)
            if observation.get["rows"] == 0:
                # Dynamic overwrite skips partitions with no new rows, so clear this one explicitly.
                empty_df = report.drop(BATCH).limit(0)
                empty_df.write.parquet(
                    f"{self.path}/{BATCH}={batch_date}", mode="overwrite"
                )
        return observation.get["rows"]

    def refresh(self) -> None:
        """Sync a named table's partitions to the catalog, registering the table if needed."""
        if self.name is None:
            return
        catalog = self._spark.catalog
        if not catalog.tableExists(self.name):
            catalog.createTable(self.name, self.path, "parquet")
        catalog.recoverPartitions(self.name)
        catalog.refreshTable(self.name)
