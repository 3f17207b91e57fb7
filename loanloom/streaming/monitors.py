"""Stateful streaming aggregations over incoming records.

State size grows with the time span and number of sites, not the number of loans. Each task
partially aggregates its rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.columns import (
    BALANCE,
    BATCH,
    OPEN_DATE,
    PUBLISHED_AT,
    SITE,
    STATUS,
    build_schema_ddl,
)
from loanloom.functions.money import TOTAL_TYPE, total
from loanloom.functions.publication import delay_days, is_late
from loanloom.functions.status import ROUTE, Routing, route
from loanloom.sinks.versioned_table import VersionedTable
from loanloom.streaming.runner import StreamJob

# State partitions cannot be coalesced later and each is committed on every micro-batch, so this
# small state uses far fewer partitions than a shuffle of the extract would.
_CORES_PER_STATE_PARTITION = 16
_MIN_STATE_PARTITIONS = 4


class Monitor(StreamJob):
    """A streaming aggregation that is written to a table after every micro-batch."""

    schema: str
    key: Sequence[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = VersionedTable(spark, f"{path}/table", self.schema, self.key)

    def settings(self) -> dict[str, str]:
        num_partitions = (
            self.spark.sparkContext.defaultParallelism // _CORES_PER_STATE_PARTITION
        )
        return {
            "spark.sql.shuffle.partitions": str(
                max(num_partitions, _MIN_STATE_PARTITIONS)
            )
        }

    def store(self, df: DataFrame, delivery_id: int) -> None:
        if self.output_mode == "complete":
            self._table.write_full(delivery_id, df)
        else:
            self._table.write_changes(delivery_id, df)

    def result(self) -> DataFrame:
        return self._table.read()


class ControlTotals(Monitor):
    """Row count, total balance and latest publication time per batch date and route."""

    columns = (BATCH, STATUS, OPEN_DATE, BALANCE)
    schema = build_schema_ddl(
        BATCH,
        route="string",
        row_count="bigint",
        balance_total=TOTAL_TYPE,
        last_published="timestamp_ntz",
    )
    key = (BATCH, ROUTE)
    output_mode = "update"

    def transform(self, extract: DataFrame) -> DataFrame:
        return (
            self.records(extract)
            .groupBy(BATCH, route().alias(ROUTE))
            .agg(
                F.count("*").alias("row_count"),
                total(BALANCE).alias("balance_total"),
                F.max(PUBLISHED_AT).alias("last_published"),
            )
        )


class HourlyArrivals(Monitor):
    """Total, late and exception row counts per hourly tumbling window of publication time."""

    columns = (BATCH, STATUS, OPEN_DATE)
    schema = build_schema_ddl(
        hour_start="timestamp_ntz",
        row_count="bigint",
        late_rows="bigint",
        exception_rows="bigint",
        max_delay_days="int",
    )
    key = ("hour_start",)
    output_mode = "update"

    def transform(self, extract: DataFrame) -> DataFrame:
        return (
            self.records(extract)
            .groupBy(F.window(PUBLISHED_AT, "1 hour"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_late()).alias("late_rows"),
                F.count_if(Routing.of_conformed().exception).alias("exception_rows"),
                F.max(delay_days()).alias("max_delay_days"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )


class PublishingSessions(Monitor):
    """Session windows of publishing activity per site, with a 30-minute inactivity gap."""

    columns = (BATCH, SITE)
    schema = build_schema_ddl(
        SITE,
        first_published="timestamp_ntz",
        last_published="timestamp_ntz",
        row_count="bigint",
        oldest_batch="date",
        newest_batch="date",
    )
    key = (SITE, "first_published")
    # A late row can merge two sessions, which only complete output mode can represent.
    output_mode = "complete"

    def settings(self) -> dict[str, str]:
        """Enable local session merging to avoid shuffling all of a site's rows to one task."""
        local_merge_key = (
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
        )
        return super().settings() | {local_merge_key: "true"}

    def transform(self, extract: DataFrame) -> DataFrame:
        return (
            self.records(extract)
            .groupBy(SITE, F.session_window(PUBLISHED_AT, "30 minutes"))
            .agg(
                F.min(PUBLISHED_AT).alias("first_published"),
                F.max(PUBLISHED_AT).alias("last_published"),
                F.count("*").alias("row_count"),
                F.min(BATCH).alias("oldest_batch"),
                F.max(BATCH).alias("newest_batch"),
            )
        )
