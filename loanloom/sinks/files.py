"""CSV and Parquet writers that count rows as they are written."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanloom.columns import transform_string_columns, quoted
from loanloom.functions.delimiting import (
    LINE_BREAKS,
    escape_chars,
    strip_trailing_zeros,
)
from loanloom.runtime import filesystem
from loanloom.runtime.session import session_settings
from loanloom.sinks.csv_parts import can_merge_parts, write_merged_csv

_log = logging.getLogger(__name__)

_CENT_DIGITS = 2
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def repartition_evenly(df: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition ``df`` evenly, or return it unchanged if ``num_partitions`` is ``None``."""
    return df if num_partitions is None else df.repartition(num_partitions)


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` with a ``rows`` count metric attached, and the observation that reports it.

    Do not shuffle the result before writing it. Spark accumulates the final stage's metrics once
    per partition, which keeps the count exact when tasks are retried.
    """
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def _log_row_count(observation: Observation, path: str) -> int:
    count = observation.get["rows"]
    _log.info("wrote %d rows to %s", count, path)
    return count


def _format_amounts(df: DataFrame) -> DataFrame:
    """Strip trailing zeros from decimals with a scale above two. Cent amounts keep both digits."""
    decimals = (field for field in df.schema if isinstance(field.dataType, DecimalType))
    high_scale = (
        field.name for field in decimals if field.dataType.scale > _CENT_DIGITS
    )
    return df.withColumns(
        {name: strip_trailing_zeros(F.col(quoted(name))) for name in high_scale}
    )


def write_csv(
    df: DataFrame, path: str, files: int | None = None, escaping: str = LINE_BREAKS
) -> int:
    """Overwrite ``path`` with CSV, split into ``files`` files if given, and return the row count.

    Every file has a header, leading and trailing spaces are preserved, and each row is one line.
    On a shared mount or HDFS, all tasks contribute to the files in parallel; object stores such as
    S3 allow only one writer per file.
    """
    should_merge = files is not None and can_merge_parts(df.sparkSession, path)
    csv_df = _format_amounts(
        transform_string_columns(df, lambda col: escape_chars(col, escaping))
    )
    csv_df, observation = observe_row_count(
        csv_df if should_merge else repartition_evenly(csv_df, files)
    )
    if should_merge:
        write_merged_csv(csv_df, path, files, _KEEP_SPACES)
    else:
        csv_df.write.options(**_KEEP_SPACES).csv(path, mode="overwrite", header=True)
    return _log_row_count(observation, path)


def write_code_table(entries: DataFrame, path: str) -> int:
    """Overwrite ``path`` with a lookup CSV, escaping backslashes (misread before a quote)."""
    return write_csv(entries, path, escaping=f"{LINE_BREAKS}\\")


def write_parquet(
    df: DataFrame, path: str, files: int | None = None, overwrite: bool = True
) -> int:
    """Write Parquet to ``path``, split into ``files`` files if given, and return the row count."""
    df, observation = observe_row_count(repartition_evenly(df, files))
    df.write.parquet(path, mode="overwrite" if overwrite else "error")
    return _log_row_count(observation, path)


@contextmanager
def decimal_layout(spark: SparkSession, legacy: bool) -> Iterator[None]:
    """If ``legacy``, write Parquet decimals as the fixed-length byte arrays old readers expect."""
    if not legacy:
        yield
        return
    with session_settings(spark, {"spark.sql.parquet.writeLegacyFormat": "true"}):
        yield
