"""Shared column expressions and helpers for document tables.

A document is identified by its ``doc_id`` and ``text``. Rows that match on both are the same
document and get the same result; a shared or null id alone does not make rows duplicates.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.columns import quoted, require_columns
from loanloom.llm.scratch import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Document key and sort order: the id, then a hash that distinguishes texts with the same id.
DOC_KEY_COLUMNS = ["owner", "variant"]
# The ``owner`` value for documents with a null id, chosen so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1


def identity() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS``. Neither is ever null."""
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)).alias("owner"),
        F.xxhash64(doc_id, text_or_empty()).alias("variant"),
    ]


def with_doc_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``DOC_KEY_COLUMNS``, a non-null ``text`` and any ``extra_cols``."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    return docs.select(
        "doc_id", *identity(), text_or_empty().alias("text"), *extra_cols
    )


def join_result_column(
    docs: DataFrame, results: DataFrame, value_col: str
) -> tuple[DataFrame, str]:
    """Left join a result column onto ``docs``; return the DataFrame and the column's unique name.

    ``results`` must be materialized, with at most one row per ``DOC_KEY_COLUMNS``. The new column
    holds its ``value_col``, or null for unmatched documents.
    """
    join_key = unique_column_name("_document", docs.columns)
    result_col = unique_column_name("_finding", docs.columns)
    lookup = (
        broadcast_if_small(results)
        .select(F.struct(*DOC_KEY_COLUMNS), value_col)
        .toDF(join_key, result_col)
    )
    joined = docs.withColumn(join_key, F.struct(*identity())).join(
        lookup, join_key, "left"
    )
    return joined.select(*map(quoted, docs.columns), result_col), result_col


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_names``, ignoring case."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``n_folds`` hashed by ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
