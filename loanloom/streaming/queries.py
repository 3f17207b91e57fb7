"""Backfill the streaming jobs from a data directory.

Regardless of its size or layout, the extract is replayed to each job in three micro-batches,
stopping the query after each one. Each function returns the job's stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.lookups import REPORT_LOOKUPS
from loanloom.runtime.workspace import new_working_folder
from loanloom.sources.tables import read_extract, read_lookups
from loanloom.streaming.backfill import replay_loads
from loanloom.streaming.closures import ClosureEvents
from loanloom.streaming.exposure import CustomerExposure
from loanloom.streaming.first_arrivals import DeduplicationStream
from loanloom.streaming.monitors import (
    ControlTotals,
    HourlyArrivals,
    PublishingSessions,
)
from loanloom.streaming.reporting import ReportingStream
from loanloom.streaming.runner import StreamJob


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    replay_loads(job, read_extract(job.spark, data_dir))
    return job.result()


def stream_reporting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming files to the staging, exceptions and report outputs; return the report."""
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    return _backfill(
        ReportingStream(spark, new_working_folder(spark, "reporting"), tables), data_dir
    )


def stream_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running control totals per batch and route."""
    return _backfill(
        ControlTotals(spark, new_working_folder(spark, "control-totals")), data_dir
    )


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate published records, regardless of how late a duplicate arrives."""
    return _backfill(
        DeduplicationStream(spark, new_working_folder(spark, "first-arrivals")),
        data_dir,
    )


def stream_customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's current exposure across account closures and ownership changes."""
    return _backfill(
        CustomerExposure(spark, new_working_folder(spark, "exposure")), data_dir
    )


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published, late and exception records per hour."""
    return _backfill(
        HourlyArrivals(spark, new_working_folder(spark, "arrivals")), data_dir
    )


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each site's publishing activity to show its main batch and any late arrivals."""
    return _backfill(
        PublishingSessions(spark, new_working_folder(spark, "sessions")), data_dir
    )


def stream_closure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closure events for active loans, excluding events invalidated by later records."""
    return _backfill(
        ClosureEvents(spark, new_working_folder(spark, "closures")), data_dir
    )
