"""Resolve the lineage of master accounts through their predecessors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT
from loanloom.operators.graphs import resolve_roots
from loanloom.operators.lookups import LookupTable
from loanloom.runtime.workspace import materialize


def resolve_account_lineage(master: LookupTable) -> DataFrame:
    """Return each account's root account and depth, or flag ``in_loop`` if its chain has a cycle.

    If an account has multiple predecessors, the smallest account number is used.
    """
    accounts = materialize(
        master.entries.dropna(subset=[ACCOUNT])
        .groupBy(F.col(ACCOUNT).alias("node"))
        .agg(F.min("dm9_prior_account").alias("parent")),
        "predecessors",
    )
    roots = accounts.where(F.col("parent").isNull()).select(
        "node", F.col("node").alias("root"), F.lit(0).alias("depth")
    )
    return roots.unionByName(resolve_roots(accounts.dropna())).select(
        F.col("node").alias("dm9_account_number"),
        F.col("root").alias("origin_account"),
        F.col("depth").cast("int"),
        F.col("root").isNull().alias("in_loop"),
    )
