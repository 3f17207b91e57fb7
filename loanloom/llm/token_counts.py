"""Incrementally maintained token totals by source, language and tokenizer version.

Inserts, deletes and updates become signed deltas. Each batch of deltas is aggregated to one row per
group and added to the stored totals, so cost scales with the batch rather than the corpus. Commits
are idempotent: committing the same batch id again is a no-op.
"""

import re
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import CheckError, InputError
from loanloom.llm.bpe import BpeTokenizer, token_ids
from loanloom.llm.columns import text_or_empty, split_words
from loanloom.runtime import filesystem

TokenCounter = Callable[[Column], Column]

GROUP_COLUMNS = ["source", "lang", "tokenizer_version"]
METRIC_COLUMNS = ["n_documents", "n_bytes", "n_tokens"]

_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{n} bigint" for n in METRIC_COLUMNS),
    ]
)
_BATCH_ID_PATTERN = r"[A-Za-z0-9_.=-]{1,150}"
_COMMIT_NAME_PATTERN = re.compile(
    rf"([0-9]{{10}})-([0-9a-f]{{32}})-({_BATCH_ID_PATTERN})"
)


def count_words(text: Column) -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return F.size(split_words(text))


def make_bpe_counter(tokenizer: BpeTokenizer) -> TokenCounter:
    """Return a function that counts tokens with ``tokenizer``."""
    return lambda text: F.size(token_ids(text, tokenizer))


def count_tokens(docs: DataFrame, counters: Mapping[str, TokenCounter]) -> DataFrame:
    """Return ``GROUP_COLUMNS`` and ``METRIC_COLUMNS`` per row and tokenizer version.

    ``counters`` maps each tokenizer version to its counter. Null text counts as a document with no
    tokens, a null source or language forms its own group, and duplicate rows are each counted.
    Other columns, including ids, are ignored.
    """
    text = text_or_empty()
    counts = F.array(*(counter(text).cast("bigint") for counter in counters.values()))
    doc_metrics = docs.select(
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(1).cast("bigint").alias("n_documents"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        counts.alias("counts"),
    )
    version_counts = F.explode(F.map_from_arrays(F.lit(list(counters)), "counts"))
    exploded = doc_metrics.select(
        "*", version_counts.alias("tokenizer_version", "n_tokens")
    )
    return exploded.select(*GROUP_COLUMNS, *METRIC_COLUMNS)


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas from the counts of new documents."""
    return counts.select(*GROUP_COLUMNS, *METRIC_COLUMNS)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents from the counts they were inserted with."""
    return counts.select(
        *GROUP_COLUMNS, *((-F.col(name)).alias(name) for name in METRIC_COLUMNS)
    )


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas for documents whose text, source or language has changed."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class Commit(NamedTuple):
    """An entry in a ledger's commit log."""

    number: int
    attempt: str
    batch_id: str


class TokenLedger:
    """Versioned token totals and their commit history, stored under ``path``.

    Each attempt writes to its own directory and becomes visible only once an empty marker file in
    ``log`` references it. A job that fails at any point can therefore be retried, and nothing is
    ever overwritten. Supports concurrent readers, but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def commits(self) -> list[Commit]:
        """Return the committed batches, oldest first."""
        names = filesystem.child_names(self._spark, f"{self._path}/log")
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, names))
        commits = [Commit(int(match[1]), match[2], match[3]) for match in matches]
        if [commit.number for commit in commits] != list(range(len(commits))):
            raise CheckError(
                f"the log of {self._path} lacks an entry, or had two writers at once"
            )
        return commits

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return one row per non-empty group, as of the latest commit or the batch ``as_of``."""
        commits = [self._commit_of(as_of)] if as_of else self.commits()
        if not commits:
            return self._spark.read.schema(_SCHEMA).parquet().limit(0)
        return self._read(commits[-1].attempt, "totals")

    def changes(self, batch_id: str) -> DataFrame:
        """Return the net delta for each group that a batch changed."""
        return self._read(self._commit_of(batch_id).attempt, "changes")

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply ``deltas`` unless ``batch_id`` is already committed; return whether it was new.

        Empty batches are committed too. A batch that subtracts more than a group's total is
        rejected entirely.
        """
        if not re.fullmatch(_BATCH_ID_PATTERN, batch_id):
            raise InputError(f"a batch id must match {_BATCH_ID_PATTERN}")
        prior_commits = self.commits()
        if any(commit.batch_id == batch_id for commit in prior_commits):
            return False
        attempt_id = uuid.uuid4().hex
        changes = self._write(deltas, attempt_id, "changes")
        totals = self._write(self.totals().unionByName(changes), attempt_id, "totals")
        if bad_row := totals.where(
            (F.least(*METRIC_COLUMNS) < 0) | (F.col("n_documents") == 0)
        ).first():
            raise CheckError(
                f"batch {batch_id} removes what was never counted: {bad_row.asDict()}"
            )
        if self.commits() != prior_commits:
            raise CheckError(
                f"another writer committed meanwhile; commit {batch_id} again"
            )
        marker_name = f"{len(prior_commits):010d}-{attempt_id}-{batch_id}"
        filesystem.write_text(self._spark, f"{self._path}/log/{marker_name}", "")
        return True

    def _commit_of(self, batch_id: str) -> Commit:
        for commit in self.commits():
            if commit.batch_id == batch_id:
                return commit
        raise InputError(f"batch {batch_id} is not committed")

    def _read(self, attempt_id: str, table: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(
            f"{self._path}/{attempt_id}/{table}"
        )

    def _write(self, df: DataFrame, attempt_id: str, table: str) -> DataFrame:
        sums = (
            F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n)
            for n in METRIC_COLUMNS
        )
        aggregated = (
            df.groupBy(*GROUP_COLUMNS)
            .agg(*sums)
            .where(F.greatest(*map(F.abs, METRIC_COLUMNS)) > 0)
        )
        aggregated.write.parquet(f"{self._path}/{attempt_id}/{table}")
        return self._read(attempt_id, table)
