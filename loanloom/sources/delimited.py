"""CSV readers for manually maintained lookups (by header) and deliveries (by explicit schema)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.columns import (
    CONFORMED_SCHEMA,
    transform_string_columns,
    find_duplicate_names,
)
from loanloom.errors import InputError
from loanloom.functions.delimiting import fields_of, split_lines, unescaped

# Without a distinct nullValue, Spark reads a quoted empty string as null. Unquoted empty fields
# are still read as null. U+FFFF is reserved by Unicode as a non-character.
_NULL_SENTINEL = chr(0xFFFF)


def read_delivery(
    spark: SparkSession, path: str, schema: str = CONFORMED_SCHEMA
) -> DataFrame:
    """A staging or exceptions folder. Reading fails on a differing header or a malformed line.

    Every row is one line, so any number of tasks can share a file.
    """
    df = spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=_NULL_SENTINEL,
    )
    return transform_string_columns(df, unescaped)


def read_code_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV file or directory into string columns named by the header.

    Empty and missing fields become null; extra fields and unnamed columns are dropped.
    Malformed quoting affects only its own line. All files in a directory must have the same header.
    """
    lines = F.col("lines")
    files = spark.read.text(path, wholetext=True).select(
        split_lines(F.col("value")).alias("lines")
    )
    # Safe to collect: one short row per file of a manually maintained table.
    headers = files.where(F.size(lines) > 0).select(fields_of(lines[0])).collect()
    if not headers:
        raise InputError(f"{path} has no header")
    if len({tuple(map(str.lower, names)) for (names,) in headers}) > 1:
        raise InputError(f"the files of {path} have different headers")
    (names,) = headers[0]
    if duplicates := find_duplicate_names(filter(None, names)):
        raise InputError(
            f"the header of {path} repeats the columns: {', '.join(duplicates)}"
        )
    entries = F.explode(F.transform(F.slice(lines, 2, F.size(lines)), fields_of))
    columns = (
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(names)
        if name
    )
    return files.select(entries.alias("fields")).select(*columns)
