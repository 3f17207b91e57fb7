"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is materialized as Parquet before the next stage reads it, so losing an executor recomputes only
part of one stage. Null and empty texts pass every filter and produce no tokens. Duplicate rows are
removed, and columns outside the ``documents`` schema are passed through until the last stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.bpe import encode_and_decode
from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.line_dedup import drop_repeated_lines
from loanloom.llm.minhash import LshConfig, drop_near_duplicates
from loanloom.llm.queries import load_default_tokenizer, train_toxicity_lexicon
from loanloom.llm.scratch import write_table
from loanloom.llm.toxicity import drop_toxic
from loanloom.runtime.session import build_session
from loanloom.runtime.workspace import discard_working_folders, new_working_folder
from loanloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no lines left."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs, LshConfig(percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and the SHA-256 of its decoded text."""
    return encode_and_decode(docs, load_default_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes to ``<output>/<stage name>``. ``output`` defaults to a new working directory.
    """
    output = output or new_working_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the results of the stages")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        run(spark, args.data_dir, args.output)
    finally:
        discard_working_folders(spark)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
