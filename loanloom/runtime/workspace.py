"""Working folders inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import SetupError
from loanloom.runtime import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_working_folders: WeakKeyDictionary[SparkContext, list[str]] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise SetupError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="loanloom-"))
    return context.getCheckpointDir()


def new_working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working folder path and register it for cleanup."""
    folder = f"{shared_folder(spark).rstrip('/')}/loanloom/{prefix}-{uuid.uuid4().hex}"
    _working_folders.setdefault(spark.sparkContext, []).append(folder)
    return folder


def materialize(df: DataFrame, prefix: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and survives executor loss.

    Uses a new working folder unless ``folder`` is given, in which case it must not exist yet.
    """
    spark = df.sparkSession
    folder = folder or new_working_folder(spark, prefix)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def discard_working_folders(spark: SparkSession) -> None:
    """Delete this run's ``new_working_folder`` folders. Call after their results are consumed."""
    for folder in _working_folders.pop(spark.sparkContext, []):
        fs, jpath = filesystem.get_filesystem_and_path(spark, folder)
        fs.delete(jpath, True)
