"""Customer retention, repeat borrowing and product affinity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BATCH, CLOSED_DATE, CUSTOMER, OPEN_DATE
from loanloom.functions.money import zero_if_null
from loanloom.functions.status import CLOSED, LIVE, in_state
from loanloom.operators.grouping import last_per_key
from loanloom.operators.joins import left_join
from loanloom.operators.lookups import LookupTable
from loanloom.operators.snapshots import (
    build_timeline,
    batch_calendar,
    compare_consecutive_batches,
    history_window,
    snapshots,
    drop_null_accounts,
)
from loanloom.portfolio.exposure import live_holdings
from loanloom.runtime.workspace import materialize


def retention(records: DataFrame) -> DataFrame:
    """Count customers with a live loan (first-time, retained or returning) and churn per batch."""
    calendar = batch_calendar(drop_null_accounts(records))
    active = live_holdings(records).select(CUSTOMER, BATCH).distinct()
    active_count = F.row_number().over(history_window([CUSTOMER]))
    transitions = compare_consecutive_batches(
        build_timeline(active, calendar, [CUSTOMER]), active_count, [CUSTOMER]
    )
    before, after = F.col("before"), F.col("after")
    return (
        transitions.unionByName(calendar.select(BATCH), allowMissingColumns=True)
        .groupBy(BATCH)
        .agg(
            F.count(after).alias("active"),
            F.count_if(after == 1).alias("first_time"),
            F.count_if(before.isNotNull() & after.isNotNull()).alias("retained"),
            F.count_if(before.isNull() & (after > 1)).alias("returned"),
            F.count_if(before.isNotNull() & after.isNull()).alias("lost"),
        )
    )


def follow_on_loans(records: DataFrame, within_days: int = 90) -> DataFrame:
    """For each closed loan, count the customer's other loans opened up to ``within_days`` later.

    To avoid a pairwise self-join, openings are aggregated per customer and day, then joined on the
    closing date. The cost stays linear in the number of loans, even for large fleet customers.
    """
    opened = snapshots(records, CUSTOMER, OPEN_DATE, CLOSED_DATE).where(
        in_state(LIVE, CLOSED)
    )
    latest = last_per_key(
        opened.select(ACCOUNT, BATCH, CUSTOMER, OPEN_DATE, CLOSED_DATE),
        [ACCOUNT],
        [BATCH],
    )
    loans = materialize(latest.drop(BATCH).dropna(subset=[CUSTOMER]), "latest-loans")
    closed_loans = loans.dropna(subset=[CLOSED_DATE])
    openings = materialize(
        _subsequent_openings(loans, closed_loans, within_days), "openings-ahead"
    )

    is_self_match = F.datediff(OPEN_DATE, CLOSED_DATE).between(0, within_days)
    next_loan = F.get(
        F.filter("earliest", lambda loan: loan[ACCOUNT] != F.col(ACCOUNT)), 0
    )
    return left_join(
        closed_loans, openings, [CUSTOMER, CLOSED_DATE], unique=True
    ).select(
        ACCOUNT,
        CUSTOMER,
        CLOSED_DATE,
        (F.col("openings") - is_self_match.cast("int")).alias("followers"),
        next_loan[ACCOUNT].alias("next_account"),
        F.datediff(next_loan[OPEN_DATE], CLOSED_DATE).alias("gap_days"),
    )


def _subsequent_openings(
    loans: DataFrame, closed_loans: DataFrame, within_days: int
) -> DataFrame:
    """Count subsequent ``openings`` and collect the two ``earliest`` per customer and closing date.

    Two are kept because one of them may be the closed loan itself.
    """
    opening_day = F.col(OPEN_DATE).alias("day")
    row_number = F.row_number().over(
        Window.partitionBy(CUSTOMER, OPEN_DATE).orderBy(ACCOUNT)
    )
    first_two_per_day = (
        loans.withColumn("place", row_number)
        .where(F.col("place") <= 2)
        .select(CUSTOMER, opening_day, F.struct(OPEN_DATE, ACCOUNT).alias("loan"))
    )
    openings = loans.select(CUSTOMER, opening_day, F.lit(True).alias("opens"))
    closings = closed_loans.select(
        CUSTOMER, F.col(CLOSED_DATE).alias("day"), F.lit(True).alias("closes")
    )
    daily_activity = (
        first_two_per_day.unionByName(openings, allowMissingColumns=True)
        .unionByName(closings, allowMissingColumns=True)
        .groupBy(CUSTOMER, "day")
        .agg(
            F.count("opens").alias("openings"),
            F.bool_or("closes").alias("closes"),
            F.collect_list("loan").alias("earliest"),
        )
    )
    window = (
        Window.partitionBy(CUSTOMER)
        .orderBy(F.unix_date("day"))
        .rangeBetween(0, within_days)
    )
    earliest = F.slice(
        F.sort_array(F.flatten(F.collect_list("earliest").over(window))), 1, 2
    )
    return (
        daily_activity.withColumns(
            {"openings": F.sum("openings").over(window), "earliest": earliest}
        )
        .where("closes")
        .select(CUSTOMER, F.col("day").alias(CLOSED_DATE), "openings", "earliest")
    )


def product_pairs(accepted: DataFrame, products: LookupTable) -> DataFrame:
    """Compute customer counts and lift for each pair of products held by the same customer.

    Each customer is first reduced to a basket of distinct products, whose size is bounded by the
    product lookup regardless of loan count. Customers with identical baskets are then aggregated.
    """
    product_col = products.lookup.payload[0]
    baskets = materialize(
        products.attach(accepted.select(CUSTOMER, *products.lookup.loan_keys))
        .select(CUSTOMER, product_col)
        .dropna()
        .distinct()
        .groupBy(CUSTOMER)
        .agg(F.sort_array(F.collect_list(product_col)).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("customers")),
        "baskets",
    )
    total_customers = baskets.agg(zero_if_null(F.sum("customers"))).first()[0]
    basket_items = baskets.select(
        "*", F.posexplode("basket").alias("place", "product_a")
    )
    customer_counts = basket_items.groupBy("product_a").agg(
        F.sum("customers").alias("customers_a")
    )
    remaining_products = F.slice("basket", F.col("place") + 2, F.size("basket"))
    expected = F.col("customers_a").cast("double") * F.col("customers_b")
    return (
        basket_items.withColumn("product_b", F.explode(remaining_products))
        .groupBy("product_a", "product_b")
        .agg(F.sum("customers").alias("customers_both"))
        .join(customer_counts, "product_a")
        .join(customer_counts.toDF("product_b", "customers_b"), "product_b")
        .select(
            "product_a", "product_b", "customers_both", "customers_a", "customers_b"
        )
        .withColumn(
            "lift", F.col("customers_both").cast("double") * total_customers / expected
        )
    )
