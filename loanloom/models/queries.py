"""Forecasting, scoring and segmentation queries over a data directory.

Models are saved to ``store``, which must not exist yet, or to a working directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.columns import CUSTOMER
from loanloom.models import anomalies, forecasts, imputation, risk, segments
from loanloom.operators.snapshots import filter_latest_batch
from loanloom.portfolio.exposure import exposures
from loanloom.runtime.workspace import new_working_folder
from loanloom.sources.tables import read_accepted, read_records


def status_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the latest batch's accounts twelve batches ahead using the observed roll rates."""
    return forecasts.project_statuses(read_records(spark, data_dir))


def capital_runoff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the batch-to-batch run-off of outstanding capital, per finance type."""
    return forecasts.fit_runoff(read_records(spark, data_dir))


def closure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of loans still open after each month on book, per finance type."""
    return forecasts.estimate_survival_curves(read_records(spark, data_dir))


def closure_propensity(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict which live loans close within three batches, backtesting on the last three."""
    model_path = store or new_working_folder(spark, "closure-model")
    return risk.back_test(read_records(spark, data_dir), risk.CLOSURE, model_path)


def arrears_risk(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict which up-to-date loans fall into arrears, backtesting on the last three batches."""
    model_path = store or new_working_folder(spark, "arrears-model")
    return risk.back_test(read_records(spark, data_dir), risk.ARREARS, model_path)


def customer_segments(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Cluster the latest batch's customers into five segments by loans, balance and arrears."""
    latest_exposures = exposures(filter_latest_batch(read_records(spark, data_dir)))
    customers = latest_exposures.select(CUSTOMER, *segments.METRIC_COLUMNS)
    return segments.segment_customers(
        customers, store or new_working_folder(spark, "segment-model")
    )


def type_code_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's account type, training on the first batch and testing on later ones."""
    return imputation.impute_account_types(read_records(spark, data_dir))


def record_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accepted records by anomaly score, each with its most anomalous feature."""
    return anomalies.rank_anomalies(read_accepted(spark, data_dir))
