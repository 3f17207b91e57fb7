"""Account and customer linkage queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.linkage import accounts, groups, identity, unnumbered
from loanloom.operators.lookups import MASTER
from loanloom.sources.tables import read_accepted, read_lookup, read_records


def account_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each master account back to its root account, flagging cycles."""
    return accounts.resolve_account_lineage(read_lookup(spark, data_dir, MASTER))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer keys linked by account transfers and compute each group's exposure."""
    return groups.build_customer_groups(read_records(spark, data_dir))


def customer_identity_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer key variant to the customer's canonical key."""
    return identity.resolve_customer_identities(read_records(spark, data_dir))


def unnumbered_record_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest accounts for accepted records with a missing or placeholder account number."""
    return unnumbered.suggest_accounts(read_accepted(spark, data_dir))
