"""Data quality checks and reconciliations over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.lookups import (
    CODE_LOOKUPS,
    LEGACY_LOOKUPS,
    LEGACY_PRODUCT,
    MASTER,
    PRODUCT_CODES,
    REPORT_LOOKUPS,
)
from loanloom.quality import (
    comparison,
    gate,
    matching,
    migration,
    profiling,
    reconciliation,
    releases,
    rules,
)
from loanloom.runtime.workspace import materialize
from loanloom.sources.tables import (
    LOOKUP_FILES,
    TEXT_EXTRACT,
    read_accepted,
    read_extract,
    read_lookup,
    read_lookups,
    read_records,
    read_table,
)


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row count and balance from source to report, broken down by route."""
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    return reconciliation.reconcile_batches(read_records(spark, data_dir), tables)


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch against the thresholds for size, balance and bad row ratio."""
    return gate.check_batches(read_records(spark, data_dir))


def batch_hash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hash total over all values in each batch so consumers can verify their loads."""
    return comparison.hash_totals(read_records(spark, data_dir))


def master_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account numbers that appear only in the extract or only in the master."""
    master = read_lookup(spark, data_dir, MASTER)
    return reconciliation.unmatched_accounts(read_records(spark, data_dir), master)


def profile_migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what changes for consumers migrating from the legacy layout to the current one."""
    return migration.compare_layouts(read_extract(spark, data_dir))


def product_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each legacy product to the current products of its loans, for remapping old reports."""
    legacy, current = read_lookups(
        spark, data_dir, [LEGACY_PRODUCT, PRODUCT_CODES]
    ).values()
    return migration.compare_products(read_extract(spark, data_dir), legacy, current)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic monetary-unit sample of each batch's live loans."""
    return reconciliation.monetary_unit_sample(read_records(spark, data_dir))


def report_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that fan out in the report because of duplicate master or lookup keys."""
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    return matching.find_fanout_loans(read_accepted(spark, data_dir), tables)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted loans that match the master and each lookup, by batch and site."""
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    return matching.match_coverage(read_accepted(spark, data_dir), tables)


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes that appear on accepted loans but are missing from their lookup."""
    tables = read_lookups(spark, data_dir, CODE_LOOKUPS)
    return matching.missing_codes(read_accepted(spark, data_dir), tables)


def unused_lookup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lookup keys that match no loan on any route, so their owners can fix or retire them."""
    tables = read_lookups(spark, data_dir, CODE_LOOKUPS)
    return matching.find_unused_entries(read_records(spark, data_dir), tables)


def duplicate_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the master and all eight lookups, flagging conflicting values."""
    return matching.repeated_keys(
        read_lookups(spark, data_dir, REPORT_LOOKUPS + LEGACY_LOOKUPS)
    )


def lookup_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted loans that each candidate lookup file would decode differently."""
    return releases.release_impact(
        read_accepted(spark, data_dir),
        read_lookups(spark, data_dir, CODE_LOOKUPS),
        read_table(spark, data_dir, LOOKUP_FILES),
    )


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column in each batch."""
    return profiling.profile_fields(read_extract(spark, data_dir))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each batch's code distribution drifted from the previous batch."""
    return profiling.code_drift(read_records(spark, data_dir))


def text_cast_failures(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Quarantine text feed records that contain unparseable values, and list those values."""
    invalid_df = rules.records_with_unparseable_values(
        read_table(spark, data_dir, TEXT_EXTRACT)
    )
    return rules.unparseable_values(materialize(invalid_df, "quarantine", store))


def record_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted records that would reach the report with missing keys or invalid dates."""
    return rules.find_rule_violations(
        read_accepted(spark, data_dir), rules.standard_rules()
    )


def fixed_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find opened loans whose open date, finance type or account type changed between batches."""
    return rules.changed_terms(read_records(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account numbers and customer keys that collide after padding or truncation."""
    return rules.find_key_collisions(read_extract(spark, data_dir))
