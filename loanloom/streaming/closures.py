"""Closure events for the retention team, corrected as late and restated records arrive."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.columns import ACCOUNT, BATCH, OPEN_DATE
from loanloom.history.derived_tables import CLOSURE_EVENTS, DerivedTable
from loanloom.streaming.runner import StreamJob


class ClosureEvents(StreamJob):
    """Maintains a table of loans that transitioned from live to closed."""

    columns = (ACCOUNT, BATCH, OPEN_DATE, *CLOSURE_EVENTS.columns)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._events = DerivedTable(spark, path, CLOSURE_EVENTS)

    def transform(self, extract: DataFrame) -> DataFrame:
        return self.records(extract)

    def store(self, df: DataFrame, delivery_id: int) -> None:
        self._events.merge(df, delivery_id)

    def notices(self, delivery_id: int) -> DataFrame:
        """Return the events that a delivery inserted, updated or deleted."""
        return self._events.table.changes(delivery_id)

    def result(self) -> DataFrame:
        return self._events.table.read()
