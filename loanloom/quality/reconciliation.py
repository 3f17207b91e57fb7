"""Reconciliation of the extract against the report and the master, plus audit sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BALANCE, BATCH, RECORD_ID
from loanloom.functions.keys import strip_leading_zeros
from loanloom.functions.money import TOTAL_TYPE, zero_if_null, total
from loanloom.functions.status import ACCEPTED, EXCEPTION, LIVE, ROUTE, in_state, route
from loanloom.operators.lookups import (
    REPORT_ROWS,
    LookupTable,
    Tables,
    with_report_row_count,
)
from loanloom.operators.ordering import GROUP_TOTAL, RUNNING_TOTAL, with_running_total
from loanloom.operators.snapshots import snapshots


def reconcile_batches(loans: DataFrame, tables: Tables) -> DataFrame:
    """Return each batch's row count and balance at the source, on each route and in the report."""
    routed = with_report_row_count(
        loans.withColumn(ROUTE, route()), tables, [BATCH, BALANCE, ROUTE]
    )
    route_col = F.col(ROUTE)
    weights = {
        "source": F.lit(1),
        "exception": F.when(route_col == EXCEPTION, 1),
        "accepted": F.when(route_col == ACCEPTED, 1),
        "unrouted": F.when(~route_col.isin(EXCEPTION, ACCEPTED), 1),
        "report": F.when(route_col == ACCEPTED, F.col(REPORT_ROWS)),
    }
    rows, balance = F.col("rows"), F.col("balance")
    return (
        routed.groupBy(BATCH, ROUTE, REPORT_ROWS)
        .agg(
            F.count("*").alias("rows"),
            F.sum(BALANCE).alias("balance"),
            F.count_if(F.col(BALANCE).isNull()).alias("null_balances"),
        )
        .groupBy(BATCH)
        .agg(
            *(
                zero_if_null(F.sum(rows * n)).alias(f"{stage}_rows")
                for stage, n in weights.items()
            ),
            *(
                total(balance * n).alias(f"{stage}_balance")
                for stage, n in weights.items()
            ),
            F.sum("null_balances").alias("null_balances"),
        )
    )


def unmatched_accounts(loans: DataFrame, master: LookupTable) -> DataFrame:
    """Return account numbers found on only one side, flagging mismatches caused by padding."""
    accounts = loans.select(ACCOUNT, F.lit(True).alias("in_extract")).unionByName(
        master.entries.select(ACCOUNT, F.lit(False).alias("in_extract"))
    )
    counts = (
        accounts.dropna(subset=[ACCOUNT])
        .groupBy(ACCOUNT)
        .agg(
            F.count("*").alias("row_count"),
            F.bool_or("in_extract").alias("in_extract"),
            F.bool_or(~F.col("in_extract")).alias("in_master"),
        )
    )
    # Each window partition has one row per padding variant, regardless of the loan count.
    window = Window.partitionBy(strip_leading_zeros(F.trim(ACCOUNT)))
    on_both_sides = F.bool_or("in_extract").over(window) & F.bool_or("in_master").over(
        window
    )
    return (
        counts.withColumn("padding_only", on_both_sides)
        .where(F.col("in_extract") != F.col("in_master"))
        .select(
            F.col(ACCOUNT).alias("account_number"),
            F.when(F.col("in_extract"), "extract").otherwise("master").alias("side"),
            "row_count",
            "padding_only",
        )
    )


def monetary_unit_sample(records: DataFrame, num_points: int = 100) -> DataFrame:
    """Sample each batch's live loans at evenly spaced points along its cumulative balance.

    Sampling point ``k`` is at ``(k - 1/2) * total / num_points``. Hits are computed with integer
    arithmetic so that auditors can reproduce the sample on any engine.
    """

    def count_points_up_to(amount: Column) -> Column:
        batch_total = F.col(GROUP_TOTAL)
        return F.call_function(
            "div", 2 * num_points * amount + batch_total, 2 * batch_total
        )

    balance = F.col(BALANCE)
    running_total = F.col(RUNNING_TOTAL)
    outstanding_loans = snapshots(records, BALANCE).where(
        in_state(LIVE) & (balance > 0)
    )
    loans = outstanding_loans.select(BATCH, ACCOUNT, RECORD_ID, BALANCE)
    hits = count_points_up_to(running_total) - count_points_up_to(
        running_total - balance
    )
    return (
        with_running_total(loans, [BATCH], [ACCOUNT], balance)
        .select(
            *loans.columns,
            running_total.cast(TOTAL_TYPE).alias(RUNNING_TOTAL),
            hits.cast("int").alias("hits"),
        )
        .where(F.col("hits") > 0)
    )
