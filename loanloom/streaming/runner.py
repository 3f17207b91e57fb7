"""Streaming source for extract files and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanloom.columns import CONFORMED_COLUMNS, EXTRACT_SCHEMA, EXTRACT_TYPES
from loanloom.operators.conform import (
    PUBLICATION_COLUMNS,
    conform_records,
    source_fields,
)
from loanloom.runtime.session import session_settings

# Append-only outputs store each micro-batch in its own "delivery=n" partition.
DELIVERY = "delivery"

# By default, Spark ignores files modified more than a week before the latest file it has seen.
_MAX_FILE_AGE = "36500d"

# Spark reads a column missing from a file as null, unless the field's metadata sets a default.
# These per-type sentinels never occur in an extract, so they identify files with missing columns.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\uffff'",
    "int": "-2147483597",
    "bigint": "-9223372036854775783L",
    "decimal(15,2)": "-9876543210987.65BD",
    "timestamp_ntz": "TIMESTAMP_NTZ'1583-02-03 04:05:06.789012'",
}


def read_inbox(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet extract files from ``input_dir``, at most ``max_files`` per micro-batch.

    A micro-batch fails if any of its files is missing a column that the job reads.
    """
    schema = StructType.fromDDL(EXTRACT_SCHEMA)
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[EXTRACT_TYPES[field.name]]
        }
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_dir).selectExpr(
        *map(_required_column_expr, EXTRACT_TYPES)
    )


def _required_column_expr(name: str) -> str:
    error_expr = (
        f"raise_error(_metadata.file_path || ' lacks the required column {name}')"
    )
    return f"if({name} = {_MISSING_COLUMN_SENTINELS[EXTRACT_TYPES[name]]}, {error_expr}, {name}) AS {name}"


class StreamJob(ABC):
    """Base class for jobs that process each micro-batch and write the output under ``path``."""

    # The conformed columns that the job uses.
    columns: Sequence[str] = CONFORMED_COLUMNS
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @property
    def fields(self) -> list[str]:
        """The fields of the extract that the job reads."""
        return [*PUBLICATION_COLUMNS, *source_fields(self.columns)]

    def settings(self) -> dict[str, str]:
        """Return the Spark SQL settings that apply for the lifetime of the streaming query."""
        return {}

    def records(self, extract_df: DataFrame) -> DataFrame:
        """Conform raw extract rows and select the publication columns and the job's ``columns``."""
        return conform_records(extract_df).select(*PUBLICATION_COLUMNS, *self.columns)

    def transform(self, extract_df: DataFrame) -> DataFrame:
        """Build the streaming plan over the raw extract."""
        return extract_df.select(*self.fields)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Spark may replay the last micro-batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, extract_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, passing any trigger options to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(extract_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self.store)
        )
        with session_settings(self.spark, self.settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, extract_df: DataFrame) -> None:
        """Process all available files, then stop."""
        self.start(extract_df, availableNow=True).awaitTermination()
