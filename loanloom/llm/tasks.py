"""Running this package's Python code on Arrow batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.runtime import filesystem
from loanloom.runtime.workspace import shared_folder

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The JVM and Python each hold a batch several times over, outside the executor's heap.
_BATCH_BYTES = 8_000_000

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """The batches that ``function`` makes of each partition's batches."""
    _prepare_session(rows.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from function(batches)
        _release_memory()

    apply.__name__ = function.__name__
    return rows.mapInArrow(apply, schema)


def map_values(
    values: Column, function: Callable[[pa.Array], Iterator[pa.Array]], data_type: str
) -> Column:
    """One result for each value. ``function`` may answer a batch in several parts."""
    _prepare_session(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            yield from function(batch)
            _release_memory()

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, data_type)(values)


def _release_memory() -> None:
    """Give freed memory back, so that a reused worker does not stay as large as it ever was."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Supply the library, and bound the Arrow batches unless the session has its own bound."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Let the executors import the library, also where it is not installed on them.

    The archive stays in the shared folder, since executors that join later fetch it from there.
    """
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(__file__).parents[1]
    # A library that is itself imported from an archive came with ``--py-files``.
    if package.is_dir():
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{shared_folder(spark)}/{package.name}/library-{uuid.uuid4().hex}.zip"
        filesystem.write_bytes(spark, path, content.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)
