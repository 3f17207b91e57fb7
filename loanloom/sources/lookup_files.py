"""Validate and load CSV files submitted as replacements for the current lookups.

The files arrive as a table (``file_id``, ``lookup_name``, ``content``). Each has its own header,
so they are parsed with column expressions rather than read with a single schema.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.columns import CONFORMED_COLUMNS, FINANCE_TYPE, PRODUCT, STATUS, TYPE_CODE
from loanloom.functions.delimiting import fields_of, split_lines
from loanloom.operators.lookups import CODE_LOOKUPS, Lookup

# Maps each loan column to its join key column in the loaded entries.
KEY_COLUMNS = {
    STATUS: "code",
    TYPE_CODE: "code",
    FINANCE_TYPE: "finance_type",
    PRODUCT: "product_code",
}
_LOADED_COLUMNS = (*dict.fromkeys(KEY_COLUMNS.values()), "payload")
_FOLDER_LEVELS = {"lookup_name": "string", "received_on": "date", "file_id": "bigint"}


def write_file_folder(files: DataFrame, path: str) -> None:
    """Write each file's content as CSV, partitioned as ``lookup_name=/received_on=/file_id=``."""
    files.select(*_FOLDER_LEVELS, "content").write.partitionBy(*_FOLDER_LEVELS).text(
        path
    )


def read_file_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory in the ``write_file_folder`` layout, returning one row per file."""
    partition_ddl = ", ".join(map(" ".join, _FOLDER_LEVELS.items()))
    files = spark.read.text(path, wholetext=True).withColumnRenamed("value", "content")
    return files.to(StructType.fromDDL(f"{partition_ddl}, content string"))


def per_lookup(build_expr: Callable[[Lookup], Column]) -> Column:
    """Return ``build_expr(lookup)`` for each row's ``lookup_name``, or null if it is unknown."""
    name = F.col("lookup_name")
    return F.coalesce(
        *(F.when(name == lookup.name, build_expr(lookup)) for lookup in CODE_LOOKUPS)
    )


def _parse_headers(files: DataFrame) -> DataFrame:
    """Add each file's non-empty ``lines``, lowercase header ``names`` and validation results."""
    header = F.transform(fields_of(F.get("lines", 0)), lambda name: F.lower(name))
    names = F.col("names")
    required = F.coalesce(
        per_lookup(lambda lookup: F.lit(list(lookup.required))), F.array()
    )
    duplicates = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    conformed = F.lit([name.lower() for name in CONFORMED_COLUMNS])
    reserved = F.array_except(F.array_intersect(names, conformed), required)
    is_known_lookup = F.col("lookup_name").isin(
        [lookup.name for lookup in CODE_LOOKUPS]
    )
    return (
        files.withColumn("lines", split_lines(F.col("content")))
        .withColumn("names", F.coalesce(header, F.array()))
        .withColumn("missing", F.size(F.array_except(required, names)))
        .withColumn(
            "clashing", F.size(F.array_remove(F.array_union(duplicates, reserved), ""))
        )
        .withColumn(
            "usable",
            is_known_lookup & (F.col("missing") == 0) & (F.col("clashing") == 0),
        )
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each file's header, counting missing required columns and name collisions."""
    column_count = F.size("names").alias("column_count")
    return _parse_headers(files).select(
        "file_id", "lookup_name", column_count, "missing", "clashing", "usable"
    )


def _header_name(lookup: Lookup, output_column: str) -> str | None:
    names = {KEY_COLUMNS[loan_key]: name for name, loan_key in lookup.keys.items()}
    return (names | {"payload": lookup.payload[0]}).get(output_column)


def load_entries(files: DataFrame) -> DataFrame:
    """Parse each data line into a row of strings, skipping files that fail header validation."""

    def extract_field(output_column: str) -> Column:
        name = per_lookup(lambda lookup: F.lit(_header_name(lookup, output_column)))
        index = F.array_position("names", name).cast("int") - 1
        return F.nullif(F.get("fields", index), F.lit("")).alias(output_column)

    data_lines = F.slice("lines", 2, F.size("lines"))
    return (
        _parse_headers(files)
        .where("usable")
        .withColumn("fields", F.explode(F.transform(data_lines, fields_of)))
        .select("file_id", "lookup_name", *map(extract_field, _LOADED_COLUMNS))
    )
