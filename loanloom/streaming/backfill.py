"""Backfill a new streaming job from the historical extract, either in place or by replay."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.columns import PUBLISHED_AT, require_columns, build_schema_ddl
from loanloom.runtime import filesystem
from loanloom.runtime.session import run_together
from loanloom.runtime.workspace import new_working_folder
from loanloom.sources.loads import DEFAULT_CUTOFFS, split_into_loads
from loanloom.streaming.runner import StreamJob, read_inbox


def stream_in_place(
    job: StreamJob, source_dir: str, files_per_delivery: int | None = None
) -> None:
    """Stream from ``source_dir`` without copying. Its files must have the declared column types."""
    job.catch_up(read_inbox(job.spark, source_dir, files_per_delivery))


def replay_loads(
    job: StreamJob, extract: DataFrame, cutoffs: Sequence[date] = DEFAULT_CUTOFFS
) -> None:
    """Replay any extract in publication order, stopping and resuming the job at each cutoff.

    Only the fields that the job reads are copied into the deliveries.
    """
    fields = list(dict.fromkeys([*job.fields, PUBLISHED_AT]))
    require_columns(extract, fields, "the loan extract")
    work_dir = new_working_folder(job.spark, "replay")
    loads = split_into_loads(
        extract.to(StructType.fromDDL(build_schema_ddl(*fields))), cutoffs
    )
    writes = (
        partial(load.write.parquet, f"{work_dir}/waiting/{n}")
        for n, load in loads.items()
    )
    run_together(job.spark, writes)
    for n in loads:
        filesystem.move(job.spark, f"{work_dir}/waiting/{n}", f"{work_dir}/inbox/{n}")
        stream_in_place(job, f"{work_dir}/inbox")
