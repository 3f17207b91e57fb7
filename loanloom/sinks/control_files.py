"""Single-line control files that downstream teams use to validate a delivery.

Each is a text output folder inside the exceptions folder. Its name starts with an underscore so
that it is skipped when the exceptions are read.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import InputError
from loanloom.functions.money import TOTAL_TYPE
from loanloom.runtime import filesystem

SOURCE_COUNT = "_sourceCount"
EXCEPTION_COUNT = "_exceptionFileCount"
REPORT_COUNT = "_ParquetCount"
CONTROL_TOTALS = "_controlFile"

_PART = "part-00000"
_COUNT_LINE = r"^\[([0-9]+)\]$"


class ControlFiles:
    """Reader and writer for the control files in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _path(self, name: str, file: str = _PART) -> str:
        return f"{self._folder}/{name}/{file}"

    def _write(self, name: str, line: str) -> None:
        filesystem.write_text(self._spark, self._path(name), f"{line}\n")
        filesystem.write_text(self._spark, self._path(name, "_SUCCESS"), "")

    def withdraw(self, name: str) -> None:
        """Truncate a control file so that an output being replaced cannot pass validation."""
        if filesystem.exists(self._spark, self._path(name)):
            filesystem.write_text(self._spark, self._path(name), "")

    def write_count(self, name: str, count: int) -> None:
        """Write a row count, e.g. ``[42]``."""
        self._write(name, f"[{count}]")

    def write_totals(self, count: int, balance: Decimal | None) -> None:
        """Write the report's row count and balance, e.g. ``[42,1050.00]`` or ``[0,null]``."""
        amount = "null" if balance is None else f"{balance:.2f}"
        self._write(CONTROL_TOTALS, f"[{count},{amount}]")

    def lines(self, *names: str) -> DataFrame:
        """Read the named control files as ``file_name`` and ``line``, skipping missing files."""
        folder_name = F.element_at(F.split("_metadata.file_path", "/"), -2)
        paths = [
            path
            for path in map(self._path, names)
            if filesystem.exists(self._spark, path)
        ]
        text_df = self._spark.read.text(paths)
        return text_df.select(
            folder_name.alias("file_name"), F.col("value").alias("line")
        )

    def counts(self, *names: str) -> DataFrame:
        """Return ``lines`` for the named count files, with the parsed ``row_count`` of each."""
        row_count = F.regexp_extract("line", _COUNT_LINE, 1).try_cast("bigint")
        return self.lines(*names).withColumn("row_count", row_count)

    def totals(self) -> DataFrame:
        """Read the control totals as ``row_count``, ``balance_total`` and the raw ``line``."""
        fields = F.split(F.btrim("line", F.lit("[]")), ",")
        return self.lines(CONTROL_TOTALS).select(
            F.get(fields, 0).try_cast("bigint").alias("row_count"),
            F.get(fields, 1).try_cast(TOTAL_TYPE).alias("balance_total"),
            "line",
        )

    def read_count(self, name: str) -> int:
        """Read a count file's value, raising ``InputError`` if the file is missing or malformed."""
        row = self.counts(name).first()
        if row is None or row["row_count"] is None:
            raise InputError(f"{self._folder} holds no valid {name}")
        return row["row_count"]
