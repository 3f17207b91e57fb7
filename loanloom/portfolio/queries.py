"""Portfolio queries that read their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.lookups import PRODUCT_CODES, REPORT_LOOKUPS
from loanloom.portfolio import cohorts, cube, customers, exposure, movements, repayments
from loanloom.sources.tables import (
    read_accepted,
    read_lookup,
    read_lookups,
    read_records,
)


def portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each report batch by site, canonical status and product, with all subtotals."""
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    return cube.report_cube(read_accepted(spark, data_dir), tables)


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise live loans per batch and customer: count, totals, largest loan and next expiry."""
    return exposure.exposures(read_records(spark, data_dir))


def top_customers_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest customer exposures per site and batch."""
    return exposure.top_exposures_by_site(read_records(spark, data_dir))


def exposure_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure concentration in each batch by customer exposure decile."""
    return exposure.deciles(read_records(spark, data_dir))


def balance_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch's live balance change into entries, exits, increases and repayments."""
    return movements.roll_forward(read_records(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account status transition rates between consecutive batches."""
    return movements.roll_rates(read_records(spark, data_dir))


def arrears_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period a loan spent in arrears, with its peak amount and outcome."""
    return movements.spells_in_arrears(read_records(spark, data_dir))


def arrears_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each batch's live loans by number of consecutive batches in arrears."""
    return movements.arrears_by_age(read_records(spark, data_dir))


def prepayment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of capital settled early per batch and finance type."""
    return repayments.early_settlements(read_records(spark, data_dir))


def repayment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly capital repayments for the current portfolio."""
    return repayments.scheduled_repayments(read_records(spark, data_dir))


def maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum live balances by maturity band for each batch and finance type."""
    return cohorts.ladder(read_records(spark, data_dir))


def vintage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live loans, loans in arrears and cumulative closures per opening quarter and batch."""
    return cohorts.vintages(read_records(spark, data_dir))


def repeat_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each closed loan, report whether the customer opened another within 90 days."""
    return customers.follow_on_loans(read_records(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time, retained, returning and churned customers per batch."""
    return customers.retention(read_records(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of loan products held by the same customers, to support cross-selling."""
    products = read_lookup(spark, data_dir, PRODUCT_CODES)
    return customers.product_pairs(read_accepted(spark, data_dir), products)
