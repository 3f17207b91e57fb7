"""Current exposure per customer, updated incrementally as records arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.columns import (
    ACCOUNT,
    BALANCE,
    BATCH,
    CUSTOMER,
    OPEN_DATE,
    STATUS,
    build_schema_ddl,
)
from loanloom.functions.money import TOTAL_TYPE, total
from loanloom.functions.status import LIVE, loan_state
from loanloom.history.current_accounts import RECENCY_ORDER
from loanloom.operators.grouping import last_per_key
from loanloom.operators.snapshots import drop_null_accounts
from loanloom.sinks.versioned_table import (
    CHANGE,
    DELETE,
    INSERT,
    UPDATE,
    VersionedTable,
)
from loanloom.streaming.runner import StreamJob

_HOLDING_TYPE = f"struct<{build_schema_ddl(CUSTOMER, BATCH, BALANCE)}>"
_ACCOUNTS_SCHEMA = build_schema_ddl(
    ACCOUNT, *RECENCY_ORDER, holding=_HOLDING_TYPE, released=_HOLDING_TYPE
)
_CUSTOMERS_SCHEMA = build_schema_ddl(
    CUSTOMER,
    loans="bigint",
    balance_total=TOTAL_TYPE,
    as_of="date",
    by_batch=f"array<struct<{build_schema_ddl(BATCH, loans='bigint', balance=TOTAL_TYPE)}>>",
)


class CustomerExposure(StreamJob):
    """Incrementally maintains a ``customers`` table from accounts whose latest record changed.

    Each changed account adds its new ``holding`` (customer, date and balance, if live) and retracts
    the previous one. These deltas are applied without rescanning the customer's other accounts.
    Subtotals per batch date let ``as_of`` revert to an earlier date when the newest loan closes.
    """

    columns = (ACCOUNT, BATCH, STATUS, OPEN_DATE, CUSTOMER, BALANCE)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        make_table = partial(VersionedTable, spark, bucketed=True)
        self._accounts = make_table(f"{path}/accounts", _ACCOUNTS_SCHEMA, [ACCOUNT])
        self.customers = make_table(f"{path}/customers", _CUSTOMERS_SCHEMA, [CUSTOMER])

    def transform(self, extract: DataFrame) -> DataFrame:
        has_exposure = (loan_state() == LIVE) & F.col(CUSTOMER).isNotNull()
        holding = F.when(has_exposure, F.struct(CUSTOMER, BATCH, BALANCE)).alias(
            "holding"
        )
        return drop_null_accounts(self.records(extract)).select(
            ACCOUNT, *RECENCY_ORDER, holding
        )

    def store(self, df: DataFrame, delivery_id: int) -> None:
        if not self.customers.has(delivery_id):
            self._accounts.write_changes(
                delivery_id, self._changed_accounts(df, delivery_id)
            )
            self.customers.write_changes(
                delivery_id, self._changed_customers(delivery_id)
            )

    def _changed_accounts(self, df: DataFrame, delivery_id: int) -> DataFrame:
        existing = self._accounts.read(
            before=delivery_id, only=df.select(ACCOUNT).distinct()
        )
        current = existing.select(
            ACCOUNT,
            F.struct(*RECENCY_ORDER).alias("to_beat"),
            F.col("holding").alias("released"),
        )
        return (
            last_per_key(df, [ACCOUNT], RECENCY_ORDER)
            .join(current, ACCOUNT, "left")
            .where(
                F.col("to_beat").isNull()
                | (F.struct(*RECENCY_ORDER) > F.col("to_beat"))
            )
        )

    def _changed_customers(self, delivery_id: int) -> DataFrame:
        def build_delta(column_name: str, sign: int) -> Column:
            holding = F.col(column_name)
            return F.struct(
                holding[CUSTOMER].alias(CUSTOMER),
                holding[BATCH].alias(BATCH),
                F.lit(sign).alias("loans"),
                (sign * holding[BALANCE]).alias("balance"),
            )

        deltas = (
            self._accounts.changes(delivery_id)
            .select(
                F.inline(
                    F.array(build_delta("holding", 1), build_delta("released", -1))
                )
            )
            .dropna(subset=[CUSTOMER])
        )
        existing = self.customers.read(
            before=delivery_id, only=deltas.select(CUSTOMER).distinct()
        )
        subtotals = (
            existing.select(CUSTOMER, F.inline("by_batch"), F.lit(True).alias("known"))
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy(CUSTOMER, BATCH)
            .agg(
                F.sum("loans").alias("loans"),
                total("balance").alias("balance"),
                F.bool_or("known").alias("known"),
            )
        )
        has_loans = F.col("loans") > 0
        change_type = (
            F.when(~has_loans, DELETE).when(F.col("known"), UPDATE).otherwise(INSERT)
        )
        return (
            subtotals.groupBy(CUSTOMER)
            .agg(
                F.sum("loans").alias("loans"),
                total("balance").alias("balance_total"),
                F.max(F.when(has_loans, F.col(BATCH))).alias("as_of"),
                F.collect_list(
                    F.when(has_loans, F.struct(BATCH, "loans", "balance"))
                ).alias("by_batch"),
                F.bool_or("known").alias("known"),
            )
            .withColumn(CHANGE, change_type)
        )

    def result(self) -> DataFrame:
        return self.customers.read().drop("by_batch")
