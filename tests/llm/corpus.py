"""Small synthetic text datasets and reference implementations for testing the operators."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "owner variant key size score kept row host _finding _DOCUMENT a.b".split()
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text):
    return words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_words(seed, length):
    """Generate a list of random words determined by ``seed``."""
    rng = random.Random(seed)
    letters = "bcdfghkmnprstvwaeiou"
    return ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(length)]


def generate_text(seed, length):
    return " ".join(generate_words(seed, length))


def documents(spark, texts, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from plain texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def make_edge_case_rows():
    """Return (id, text) pairs with null, empty, blank and long texts, and null or duplicate ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (4, generate_text("twice", 30)),
        (4, generate_text("twice", 30)),
        (5, generate_text("one", 30)),
        (5, generate_text("other", 30)),
        (None, generate_text("no id", 30)),
        (None, None),
        (-6, "Ünï cödé\u00a0words 😀 \x00 here"),
        (2**62, generate_text("long", 40_000) + " " + "x" * 30_000),
    ]


def create_raw_text_df(spark, *contents):
    """Create a text DataFrame from raw bytes, which Spark preserves even if not valid UTF-8."""
    df = spark.createDataFrame(list(enumerate(contents)), "doc_id bigint, text binary")
    return df.selectExpr("doc_id", "string(text) AS text")


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sort_rows(rows):
    """Return the rows as sorted tuples for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=repr)
