"""Intermediate tables materialised in the cluster's shared storage to survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.runtime import filesystem
from loanloom.runtime.session import session_settings
from loanloom.runtime.sizes import fits_broadcast
from loanloom.runtime.workspace import new_working_folder

# Upstream shuffle files are not needed once a table is written, so clean them up immediately.
_WRITE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_BROADCAST_BYTES = 16 << 20


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Materialise ``rows`` in a new Parquet directory and read them back."""
    spark = rows.sparkSession
    with session_settings(spark, _WRITE_CONF):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def keep(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise a table that an operator's result still depends on after the operator returns."""
    return write_table(rows, new_working_folder(rows.sparkSession, purpose))


def is_small(df: DataFrame) -> bool:
    """Return whether a materialised table is at most 16 MB."""
    return fits_broadcast(df, _BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialised table ``is_small``; larger ones use a shuffle join.

    Intended for joins against a full corpus, where broadcasting saves the most.
    """
    return F.broadcast(df) if is_small(df) else df


class Scratch:
    """Context manager for one operator's temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_working_folder(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, path = filesystem.get_filesystem_and_path(self._spark, self._folder)
        fs.delete(path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as a table that is valid only inside the ``with`` block."""
        return write_table(rows, f"{self._folder}/{next(self._numbers)}")
