"""Report table maintenance: compacting small files and purging accounts past retention.

Both rewrite date partitions in the same way. The new rows are first staged next to the table and
their counts validated. Only then is a manifest written to the table and the partitions overwritten
from staging. The next maintenance run completes any rewrite still pending in the manifest, so a
failure at any point loses no rows. The affected partitions must not be read or loaded until the
rewrite completes.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.columns import ACCOUNT, BALANCE, BATCH, CLOSED_DATE
from loanloom.errors import CheckError, InputError
from loanloom.functions.keys import is_valid_account_number
from loanloom.functions.money import total
from loanloom.functions.status import CLOSED, STATE, UNKNOWN_DATE, in_state, loan_state
from loanloom.history.current_accounts import RECENCY_ORDER
from loanloom.operators.grouping import last_per_key
from loanloom.operators.joins import left_join
from loanloom.runtime import filesystem
from loanloom.runtime.session import run_together
from loanloom.runtime.workspace import materialize
from loanloom.sinks.merging import split_row_ranges, write_merged

ROWS_PER_FILE = 1_000_000

_FILE = "_file"


def accounts_past_retention(records: DataFrame, closed_before: date) -> DataFrame:
    """Return valid accounts whose latest snapshot is closed on a known date before the cutoff."""
    states_df = records.where(is_valid_account_number(F.col(ACCOUNT))).select(
        ACCOUNT, *RECENCY_ORDER, CLOSED_DATE, loan_state().alias(STATE)
    )
    closed_date = F.col(CLOSED_DATE)
    is_expired = (
        in_state(CLOSED) & (closed_date < closed_before) & (closed_date != UNKNOWN_DATE)
    )
    return (
        last_per_key(states_df, [ACCOUNT], RECENCY_ORDER)
        .where(is_expired)
        .select(ACCOUNT)
    )


class TableMaintenance:
    """Maintenance for the report table at ``path``. ``schema`` is required if it has no files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self._spark = spark
        self._path = filesystem.qualify_path(spark, path)
        self._schema = schema
        self._note = f"{self._path}/_rewrite/note"

    def rows(self) -> DataFrame:
        """Complete any interrupted rewrite, then read the table."""
        if filesystem.exists(self._spark, self._note):
            for (manifest_json,) in self._spark.read.text(self._note).collect():
                self._overwrite(**json.loads(manifest_json))
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(self._path)

    def files(self) -> DataFrame:
        """Materialize and return the batch date and row ``count`` of each non-empty file."""
        by_file = self.rows().groupBy(BATCH, F.col("_metadata.file_path").alias(_FILE))
        return materialize(by_file.count(), "report-files")

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Compact each partition into the fewest files of at most ``rows_per_file`` rows.

        Partitions that are already compact are skipped. Returns ``files_before`` per batch date.
        """
        if rows_per_file < 1:
            raise InputError("a file must be allowed at least one row")
        files_df = self.files()
        counts_by_batch = defaultdict(dict)
        # Safe to collect: one small row per file, like the file listing any reader holds.
        for batch, file_path, count in files_df.collect():
            counts_by_batch[batch][file_path] = count
        expected_counts, plan = {}, []
        for batch, counts_by_file in counts_by_batch.items():
            total_rows = sum(counts_by_file.values())
            max_rows = max(counts_by_file.values())
            if (
                len(counts_by_file) > math.ceil(total_rows / rows_per_file)
                or max_rows > rows_per_file
            ):
                expected_counts[batch] = total_rows
                plan += [
                    (batch, split)
                    for split in split_row_ranges(counts_by_file, rows_per_file)
                ]
        if expected_counts:
            schema = self.rows().schema
            write_compacted = partial(
                write_merged, self._spark, self._path, schema, plan
            )
            self._rewrite(write_compacted, schema, expected_counts)
        return files_df.groupBy(BATCH).agg(F.count("*").alias("files_before"))

    def purge(self, accounts: DataFrame) -> DataFrame:
        """Delete all rows for ``accounts`` and return purge statistics per batch date.

        Partitions with no matching rows are not rewritten.
        """
        purge_flag = F.col("_due")
        purge_keys = materialize(
            accounts.select(ACCOUNT, F.lit(True).alias("_due")).distinct(), "due"
        )
        flagged_df = left_join(
            self.rows(), purge_keys, [ACCOUNT], unique=True, salt=[BATCH, BALANCE]
        )
        purge_stats = materialize(
            flagged_df.groupBy(BATCH).agg(
                F.count("*").alias("rows_before"),
                F.count(purge_flag).alias("rows_purged"),
                F.count_distinct(F.when(purge_flag, F.col(ACCOUNT))).alias(
                    "accounts_purged"
                ),
                total(F.when(purge_flag, F.col(BALANCE))).alias("balance_purged"),
            ),
            "purge-account",
        )
        affected = purge_stats.where(F.col("rows_purged") > 0).collect()
        if expected_counts := {
            row[BATCH]: row.rows_before - row.rows_purged for row in affected
        }:
            retained_df = flagged_df.where(
                F.col(BATCH).isin(*expected_counts) & purge_flag.isNull()
            ).drop("_due")
            self._rewrite(
                retained_df.write.partitionBy(BATCH).parquet,
                retained_df.schema,
                expected_counts,
            )
        return purge_stats

    def _rewrite(
        self,
        write_fn: Callable[[str], None],
        schema: StructType,
        expected_counts: Mapping[date, int],
    ) -> None:
        """Stage rows with ``write_fn``, validate ``expected_counts``, and replace those partitions."""
        staging_dir = f"{self._path}-rewrite-{uuid.uuid4().hex}"
        write_fn(staging_dir)
        staging_df = self._spark.read.schema(schema).parquet(staging_dir)
        actual_counts = dict(staging_df.groupBy(BATCH).count().collect())
        if mismatched := [
            str(batch)
            for batch, count in expected_counts.items()
            if actual_counts.get(batch, 0) != count
        ]:
            raise CheckError(
                f"nothing was replaced: {', '.join(mismatched)} would lose or gain rows"
            )
        manifest = {
            "folder": staging_dir,
            "schema": schema.jsonValue(),
            "batches": [*map(str, expected_counts)],
        }
        filesystem.write_text(self._spark, self._note, json.dumps(manifest))
        self._overwrite(**manifest)
        fs, hadoop_path = filesystem.get_filesystem_and_path(self._spark, staging_dir)
        fs.delete(hadoop_path, True)

    def _overwrite(self, folder: str, schema: dict, batches: Sequence[str]) -> None:
        """Overwrite each partition with its first staged file, then move in the remaining files."""
        spark = self._spark
        read_schema = StructType.fromJson(schema)

        def overwrite_partition(batch: str) -> None:
            source, target = (
                f"{root}/{BATCH}={batch}" for root in (folder, self._path)
            )
            part_files = [
                n
                for n in filesystem.child_names(spark, source)
                if n.startswith("part-")
            ]
            # The marker stops a retry from overwriting again and losing files already moved.
            marker_path = f"{folder}/_overwritten/{batch}"
            if not filesystem.exists(spark, marker_path):
                first_file_df = spark.read.schema(read_schema).parquet(
                    *(f"{source}/{n}" for n in part_files[:1])
                )
                first_file_df.drop(BATCH).coalesce(1).write.parquet(target, "overwrite")
                filesystem.write_text(spark, marker_path, "")
            for name in part_files[1:]:
                filesystem.move(spark, f"{source}/{name}", f"{target}/{name}")

        run_together(spark, (partial(overwrite_partition, batch) for batch in batches))
        filesystem.write_text(spark, self._note, "")
