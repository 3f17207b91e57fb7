"""Group customers into connected components linked by account transfers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BALANCE, CUSTOMER
from loanloom.functions.keys import KEY_HASH, is_valid_customer_key
from loanloom.functions.money import total
from loanloom.functions.status import LIVE, in_state
from loanloom.operators.graphs import connected_components, replace_by_root
from loanloom.operators.joins import left_join
from loanloom.operators.snapshots import BATCHES_LEFT, account_timeline
from loanloom.runtime.workspace import materialize


def build_customer_groups(records: DataFrame) -> DataFrame:
    """Return each customer key with its group's key, size, account count and current live balance.

    The group key is the smallest customer key in the group. Every holder of an account is linked
    to the holder with the smallest key, which avoids a pairwise join and counts the account once.
    """
    current_balance = F.when(
        in_state(LIVE) & (F.col(BATCHES_LEFT) == 0), F.col(BALANCE)
    )
    holdings = materialize(
        account_timeline(records, CUSTOMER, BALANCE)
        .where(is_valid_customer_key(F.col(CUSTOMER)))
        .withColumn(
            "least_holder", F.min(CUSTOMER).over(Window.partitionBy(KEY_HASH, ACCOUNT))
        )
        .groupBy(KEY_HASH, ACCOUNT, CUSTOMER, "least_holder")
        .agg(F.sum(current_balance).alias("balance"))
        .drop(KEY_HASH, ACCOUNT),
        "holdings",
    )
    customer_totals = holdings.groupBy(CUSTOMER).agg(
        F.count_if(F.col(CUSTOMER) == F.col("least_holder")).alias("accounts"),
        F.sum("balance").alias("balance"),
    )
    roots = connected_components(holdings.select(CUSTOMER, "least_holder"))
    members = materialize(
        replace_by_root(
            customer_totals.withColumn("group_key", F.col(CUSTOMER)), "group_key", roots
        ),
        "group-members",
    )
    group_totals = members.groupBy("group_key").agg(
        F.count("*").alias("group_size"),
        F.sum("accounts").alias("group_accounts"),
        total("balance").alias("group_balance"),
    )
    return left_join(
        members.select(CUSTOMER, "group_key"), group_totals, ["group_key"], unique=True
    )
