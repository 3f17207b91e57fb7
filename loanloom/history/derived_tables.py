"""Persisted tables derived from account snapshots: status history and closure events.

A late-arriving or restated record can change any part of an account's history, so snapshots are
stored alongside the derived table and each load recomputes only the affected accounts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.columns import (
    ACCOUNT,
    BALANCE,
    BATCH,
    CLOSED_DATE,
    CUSTOMER,
    SITE,
    STATUS,
    build_schema_ddl,
)
from loanloom.functions.status import CLOSED, LIVE, STATE, in_state
from loanloom.operators.snapshots import (
    PUBLICATION_ORDER,
    key_by_account,
    history_window,
    snapshots,
)
from loanloom.sinks.versioned_table import VersionedTable

_VERSIONED_COLUMNS = (STATUS, CUSTOMER, SITE)
_CLOSURE_COLUMNS = (CUSTOMER, STATUS, CLOSED_DATE)


def status_versions(timeline: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows per account, adding a version when status, customer or site changes."""
    tracked_values = F.struct(*_VERSIONED_COLUMNS)
    window = history_window()
    return (
        timeline.withColumn(
            "changed", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .where("changed")
        .select(
            ACCOUNT,
            F.row_number().over(window).alias("version_no"),
            *_VERSIONED_COLUMNS,
            F.col(BATCH).alias("valid_from"),
            F.lead(BATCH).over(window).alias("valid_to"),
        )
    )


def closure_events(timeline: DataFrame) -> DataFrame:
    """Return one row per live-to-closed transition, ignoring snapshots in any other state."""
    last_live = F.lag(F.when(in_state(LIVE), F.struct(BATCH, BALANCE))).over(
        history_window()
    )
    return (
        timeline.where(in_state(LIVE, CLOSED))
        .withColumn("last_live", last_live)
        .where(in_state(CLOSED) & F.col("last_live").isNotNull())
        .select(
            ACCOUNT,
            BATCH,
            *_CLOSURE_COLUMNS,
            F.col("last_live")[BATCH].alias("last_live_date"),
            F.col("last_live")[BALANCE].alias("last_live_balance"),
        )
    )


@dataclass(frozen=True)
class Derivation:
    """Derived table definition: input snapshot columns, transformation, output schema and key."""

    columns: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]
    schema: str
    key: Sequence[str]


STATUS_HISTORY = Derivation(
    columns=_VERSIONED_COLUMNS,
    derive=status_versions,
    schema=", ".join(
        [
            build_schema_ddl(ACCOUNT, version_no="int"),
            build_schema_ddl(*_VERSIONED_COLUMNS, valid_from="date", valid_to="date"),
        ]
    ),
    key=(ACCOUNT, "version_no"),
)
CLOSURE_EVENTS = Derivation(
    columns=(*_CLOSURE_COLUMNS, BALANCE),
    derive=closure_events,
    schema=build_schema_ddl(
        ACCOUNT,
        BATCH,
        *_CLOSURE_COLUMNS,
        last_live_date="date",
        last_live_balance="decimal(19,2)",
    ),
    key=(ACCOUNT, BATCH),
)


class DerivedTable:
    """A derived ``table`` and its source snapshots, both stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, derivation: Derivation) -> None:
        self._derivation = derivation
        self._snapshots = VersionedTable(
            spark,
            f"{path}/snapshots",
            build_schema_ddl(
                ACCOUNT,
                BATCH,
                *PUBLICATION_ORDER,
                *derivation.columns,
                **{STATE: "string"},
            ),
            key=[ACCOUNT, BATCH],
            precedence=PUBLICATION_ORDER,
            bucketed=True,
        )
        self.table = VersionedTable(
            spark, f"{path}/table", derivation.schema, derivation.key, bucketed=True
        )

    def merge(self, records: DataFrame, version: int | None = None) -> None:
        """Merge a load into the table. Idempotent: merging the same load again changes no rows.

        Streaming jobs pass their micro-batch ID as ``version`` so replayed batches are skipped.
        """
        if version is None:
            version = self.table.next_version()
        if self.table.has(version):
            return
        self._snapshots.write_changes(
            version, snapshots(records, *self._derivation.columns)
        )
        affected_accounts_df = (
            self._snapshots.changes(version).select(ACCOUNT).distinct()
            if version
            else None
        )
        timeline_df = key_by_account(self._snapshots.read(only=affected_accounts_df))
        self.table.replace_within(
            version, affected_accounts_df, self._derivation.derive(timeline_df)
        )
