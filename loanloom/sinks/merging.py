"""Shuffle-free small-file compaction for tables partitioned by batch date."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.columns import BATCH
from loanloom.runtime import filesystem
from loanloom.runtime.session import run_together


class RowRange(NamedTuple):
    """A row range from ``start`` in the first of ``files`` to ``end`` (exclusive) in the last."""

    files: Sequence[str]
    start: int
    end: int


def split_row_ranges(
    row_counts: Mapping[str, int], rows_per_file: int
) -> Iterator[RowRange]:
    """Split files into the fewest evenly sized ranges of at most ``rows_per_file`` rows."""
    files = sorted(row_counts)
    offsets = [0, *accumulate(row_counts[file] for file in files)]
    num_ranges = math.ceil(offsets[-1] / rows_per_file)
    for start, end in pairwise(
        offsets[-1] * i // num_ranges for i in range(num_ranges + 1)
    ):
        first = bisect_right(offsets, start) - 1
        last = bisect_left(offsets, end) - 1
        yield RowRange(
            files[first : last + 1], start - offsets[first], end - offsets[last]
        )


def write_merged(
    spark: SparkSession,
    table: str,
    schema: StructType,
    plan: Sequence[tuple[date, RowRange]],
    folder: str,
) -> None:
    """Compact ``table`` into a new ``folder`` partitioned by batch date.

    Each row range in ``plan`` is written to one file by a single task.
    """
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")

    def write_range(range_id: int, batch_date: date, row_range: RowRange) -> None:
        (
            spark.read.schema(schema)
            .option("basePath", table)
            .parquet(*map(unquote, row_range.files))
            .where((file_path != row_range.files[0]) | (row_index >= row_range.start))
            .where((file_path != row_range.files[-1]) | (row_index < row_range.end))
            .drop(BATCH)
            .coalesce(1)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .parquet(f"{folder}/{BATCH}={batch_date}/stretch={range_id}")
        )

    writes = (
        partial(write_range, range_id, *entry) for range_id, entry in enumerate(plan)
    )
    run_together(spark, writes, at_once=spark.sparkContext.defaultParallelism)
    filesystem.flatten_subpartitions(spark, folder)
