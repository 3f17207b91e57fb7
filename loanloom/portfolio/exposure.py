"""Customer exposure and concentration by batch date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import (
    ACCOUNT,
    BALANCE,
    BATCH,
    CUSTOMER,
    DUE,
    EXPIRY_DATE,
    OPEN_DATE,
    SITE,
)
from loanloom.functions.money import total
from loanloom.functions.status import LIVE, in_state
from loanloom.operators.ordering import GROUP_SIZE, ROW_NUMBER, with_row_number
from loanloom.operators.snapshots import snapshots


def live_holdings(records: DataFrame, *columns: str) -> DataFrame:
    """Return live snapshots with a non-null customer key, including that key and ``columns``."""
    is_live_holding = in_state(LIVE) & F.col(CUSTOMER).isNotNull()
    return snapshots(records, CUSTOMER, *columns).where(is_live_holding)


def exposures(records: DataFrame) -> DataFrame:
    """Summarise live loans per batch and customer: count, totals, largest loan and next expiry."""
    balance = F.col(BALANCE)
    expiry = F.col(EXPIRY_DATE)
    balance_desc_key = F.struct(balance.isNull(), -balance, ACCOUNT)
    measures = {
        "loans": F.count("*"),
        "sites": F.size(F.collect_set(SITE)).cast("bigint"),
        "balance_total": total(BALANCE),
        "due_total": total(DUE),
        "largest_account": F.min(balance_desc_key)[ACCOUNT],
        "first_opened": F.min(OPEN_DATE),
        "next_expiry": F.min(F.when(expiry >= F.col(BATCH), expiry)),
    }
    return (
        live_holdings(records, SITE, BALANCE, DUE, OPEN_DATE, EXPIRY_DATE)
        .groupBy(CUSTOMER, BATCH)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(BATCH, CUSTOMER, *measures)
    )


def top_exposures_by_site(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customer exposures per batch and site, with the site total.

    Spark limits each task to its ``top_n`` rows per site before shuffling for the ranking.
    """
    balances = (
        live_holdings(records, SITE, BALANCE)
        .dropna(subset=[BALANCE])
        .groupBy(BATCH, SITE, CUSTOMER)
        .agg(total(BALANCE).alias("balance_total"))
        # A struct join key is null-safe, so rows with a null site still match.
        .withColumn("site_batch", F.struct(BATCH, SITE))
    )
    window = Window.partitionBy(SITE, BATCH).orderBy(F.desc("balance_total"), CUSTOMER)
    top_customers = balances.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= top_n
    )
    site_totals = balances.groupBy("site_batch").agg(
        total("balance_total").alias("site_total")
    )
    return top_customers.join(site_totals, "site_batch").select(
        BATCH, SITE, "place", CUSTOMER, "balance_total", "site_total"
    )


def deciles(records: DataFrame) -> DataFrame:
    """Split each batch's customers with positive exposure into exact deciles, largest first."""
    balances = (
        live_holdings(records, BALANCE)
        .groupBy(BATCH, CUSTOMER)
        .agg(total(BALANCE).alias("owed"))
        .where(F.col("owed") > 0)
    )
    ranked = with_row_number(balances, [BATCH], [F.desc("owed"), CUSTOMER])
    decile = F.call_function("div", 10 * (F.col(ROW_NUMBER) - 1), F.col(GROUP_SIZE)) + 1
    batch_window = Window.partitionBy(BATCH)
    running_total = F.sum("exposure").over(batch_window.orderBy("decile"))
    batch_total = F.sum("exposure").over(batch_window)
    return (
        ranked.groupBy(BATCH, decile.cast("int").alias("decile"))
        .agg(
            F.count("*").alias("customers"),
            total("owed").alias("exposure"),
            F.min("owed").alias("smallest"),
            F.max("owed").alias("largest"),
        )
        .withColumn(
            "cumulative_share",
            running_total.cast("double") / batch_total.cast("double"),
        )
    )
