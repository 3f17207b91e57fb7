"""A keyed, merge-on-read Parquet table, updated incrementally without modifying earlier files.

Version ``n`` is either a snapshot directory ``full-n`` or a delta directory ``changes-n`` holding
inserts, updates and deletes. A version is committed once Spark writes its ``_SUCCESS`` marker, so
readers see the previous version during a write and an interrupted job can simply retry. Nothing is
cleaned up here: storage retention rules may expire directories older than the second-latest
``full-n``.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.operators.grouping import last_per_key
from loanloom.runtime import filesystem
from loanloom.sinks.buckets import (
    BucketSelector,
    bucket_folders,
    bucket_selector_for,
    writer_by_bucket,
)

CHANGE = "change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_FULL, _CHANGES = "full", "changes"
_FOLDER_NAME = re.compile(rf"({_FULL}|{_CHANGES})-([0-9]+)")
_VERSION = "_version"


class VersionedTable:
    """A table stored as versioned snapshots and deltas.

    Args:
        schema: The table schema, as a DDL string.
        key: The primary key columns.
        precedence: Ordering columns for deduplicating a key; by default the latest version wins.
        compact_after: The number of deltas above which a snapshot is also written, which bounds
            the number of directories merged on read.
        bucketed: Whether to bucket each version by the first key column. Use this for large
            tables where each load looks up only a subset of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        compact_after: int = 16,
        bucketed: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = list(key)
        self._precedence = precedence
        self._compact_after = compact_after
        self._bucketed = bucketed
        self.columns = StructType.fromDDL(schema).fieldNames()

    def _folder(self, kind: str, version: int) -> str:
        return f"{self._path}/{kind}-{version:08d}"

    def _is_complete(self, kind: str, version: int) -> bool:
        return filesystem.exists(self._spark, f"{self._folder(kind, version)}/_SUCCESS")

    def _parts(self, before: int | None) -> list[tuple[str, int]]:
        """List committed ``(kind, version)`` parts, from the newest back to the latest snapshot."""
        matches = map(
            _FOLDER_NAME.fullmatch, filesystem.child_names(self._spark, self._path)
        )
        parts = []
        for version, kind in sorted(
            ((int(m[2]), m[1]) for m in matches if m), reverse=True
        ):
            if (before is None or version < before) and self._is_complete(
                kind, version
            ):
                parts.append((kind, version))
                if kind == _FULL:
                    break
        return parts

    def _read_part(
        self, kind: str, version: int, selector: BucketSelector | None = None
    ) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, {CHANGE} string")
        return reader.parquet(
            *bucket_folders(self._spark, self._folder(kind, version), selector)
        )

    def _write_part(self, kind: str, version: int, df: DataFrame) -> None:
        writer = writer_by_bucket(df, self._key[0]) if self._bucketed else df.write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(kind, version), mode="overwrite")

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return self._is_complete(_CHANGES, version) or self._is_complete(_FULL, version)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max((version + 1 for _, version in self._parts(None)), default=0)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``only`` filters on values of the leading key columns. Buckets that cannot match are pruned,
        and the matching rows are repartitioned by those columns to avoid a later shuffle.
        """
        return self._merge(self._parts(before), only)

    def _merge(
        self, parts: list[tuple[str, int]], only: DataFrame | None = None
    ) -> DataFrame:
        if not parts:
            return self._spark.read.schema(self._schema).parquet().limit(0)
        selector = None if only is None else bucket_selector_for(only, self._key[0])
        part_dfs = (
            self._read_part(kind, version, selector).withColumn(
                _VERSION, F.lit(version)
            )
            for kind, version in parts
        )
        df = reduce(DataFrame.unionByName, part_dfs)
        if only is not None:
            df = df.join(only, only.columns, "left_semi").repartition(*only.columns)
        if len(parts) > 1:
            df = last_per_key(df, self._key, [*self._precedence, _VERSION])
        return df.where(~F.col(CHANGE).eqNullSafe(DELETE)).select(*self.columns)

    def changes(self, version: int) -> DataFrame:
        """Return the rows changed in ``version``, with the change type in ``change``."""
        return self._read_part(_CHANGES, version)

    def write_full(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot of the table."""
        self._write_part(_FULL, version, df.select(*self.columns))

    def write_changes(self, version: int, df: DataFrame) -> None:
        """Upsert ``df`` (one row per key), deleting keys whose ``change`` is ``delete``."""
        change_type = F.col(CHANGE) if CHANGE in df.columns else F.lit(UPDATE)
        self._write_part(
            _CHANGES, version, df.select(*self.columns, change_type.alias(CHANGE))
        )
        parts = [(_CHANGES, version), *self._parts(before=version)]
        if sum(kind == _CHANGES for kind, _ in parts) > self._compact_after:
            self.write_full(version, self._merge(parts))

    def replace_within(
        self, version: int, scope: DataFrame | None, df: DataFrame
    ) -> None:
        """Replace the rows matching ``scope`` (all if None) with ``df``, writing only the diff."""
        values = F.struct(*(name for name in self.columns if name not in self._key))
        existing_df = self.read(before=version, only=scope).select(
            *self._key, values.alias("old")
        )
        old, new = F.col("old"), F.col("new")
        change_type = (
            F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
        )
        changes_df = (
            df.select(*self._key, values.alias("new"))
            .join(existing_df, self._key, "full")
            .where(~old.eqNullSafe(new))
            .select(
                *self._key, F.coalesce(new, old).alias("row"), change_type.alias(CHANGE)
            )
        )
        self.write_changes(version, changes_df.select(*self._key, "row.*", CHANGE))
