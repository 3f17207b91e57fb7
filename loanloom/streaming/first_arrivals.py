"""Deduplicate records that the source re-sends, so each is emitted only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.columns import (
    CONFORMED_COLUMNS,
    PUBLISHED_AT,
    RECORD_ID,
    build_schema_ddl,
)
from loanloom.operators.conform import PUBLICATION_COLUMNS
from loanloom.operators.grouping import last_in_group
from loanloom.runtime import filesystem
from loanloom.streaming.runner import DELIVERY, StreamJob


class DeduplicationStream(StreamJob):
    """Appends the conformed first occurrence of each record ID to ``records`` under ``path``.

    Duplicates can arrive arbitrarily late, so streaming state would grow without bound. New rows
    are anti-joined against the existing output instead. A duplicate has the same publication
    timestamp as its original, so each delivery is checked only against IDs from the same days.
    """

    def _passed_on(self) -> DataFrame:
        schema = build_schema_ddl(
            *PUBLICATION_COLUMNS, *CONFORMED_COLUMNS, **{DELIVERY: "bigint"}
        )
        return self.spark.read.schema(schema).parquet(f"{self.path}/records")

    def _ids_to_check(self, df: DataFrame, delivery_id: int) -> DataFrame | None:
        """Return earlier IDs that ``df`` could duplicate, or None if there is nothing to check."""
        if not filesystem.exists(self.spark, f"{self.path}/records"):
            return None
        day = F.col(PUBLISHED_AT).cast("date")
        daily_id_ranges = (
            df.groupBy(day).agg(F.min(RECORD_ID), F.max(RECORD_ID)).collect()
        )
        if not daily_id_ranges:
            return None
        days, min_ids, max_ids = zip(*daily_id_ranges, strict=True)
        # The ID range skips files using Parquet statistics; the day filter narrows the rest.
        in_range = F.col(RECORD_ID).between(min(min_ids), max(max_ids)) & day.isin(
            *days
        )
        return (
            self._passed_on()
            .where((F.col(DELIVERY) < delivery_id) & in_range)
            .select(RECORD_ID)
        )

    def store(self, df: DataFrame, delivery_id: int) -> None:
        deduplicated_df = last_in_group(df, [RECORD_ID], [PUBLISHED_AT])
        if (seen_ids := self._ids_to_check(df, delivery_id)) is not None:
            deduplicated_df = deduplicated_df.join(seen_ids, RECORD_ID, "left_anti")
        partition_path = f"{self.path}/records/{DELIVERY}={delivery_id}"
        self.records(deduplicated_df).write.parquet(partition_path, mode="overwrite")

    def result(self) -> DataFrame:
        return self._passed_on().drop(DELIVERY)
