"""Quality filtering based on per-document metrics and per-host boilerplate removal.

Menus, footers and notices repeat across the pages of a site. Lines are normalised and hashed, their
document frequency is computed per host, and lines above a threshold are removed. Documents with too
little remaining text are rejected. Only built-in functions are used, the texts are read once, and
only hashes and counts are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.columns import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    with_doc_key,
    join_result_column,
    split_words,
)
from loanloom.llm.lines import without_lines
from loanloom.llm.scratch import keep

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_WINDOW_WORDS = 5
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document filtering and boilerplate removal.

    Attributes:
        min_words: Minimum number of words in a text.
        max_repeat_percent: Maximum percentage of words covered by repeated 5-grams.
        max_line_documents: A line is removed if it appears in more documents of its host than this.
        max_line_share: A line is also removed if it appears in more than this fraction of its
            host's documents, and in at least three.
        min_kept_share: A document is ``depleted`` if less than this fraction of its characters
            remains after boilerplate removal.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_share: float = 0.5
    min_kept_share: float = 0.25


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a verdict for every row; ``host`` names the host column.

    The output columns are ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (a per-document rule failed), ``kept``, ``depleted`` and
    ``removed_lines`` (zero-based line numbers).

    Null text is treated as empty and fails. Null hosts are grouped together. Duplicate rows count
    as one document, but each gets a verdict. Null ids are preserved. Other columns are ignored.
    """
    return _compute_verdicts(docs, host, rules).drop(*DOC_KEY_COLUMNS)


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns but no boilerplate lines."""
    verdict = F.struct("kept", "removed_lines").alias("verdict")
    affected = _compute_verdicts(docs, host, rules).where(
        ~F.col("kept") | (F.size("removed_lines") > 0)
    )
    verdicts = keep(
        affected.select(*DOC_KEY_COLUMNS, verdict).distinct(), "quality-findings"
    )
    joined, verdict_col = join_result_column(docs, verdicts, "verdict")
    return (
        joined.where(F.coalesce(F.col(verdict_col)["kept"], F.lit(True)))
        .withColumn(
            "text", without_lines(F.col("text"), F.col(verdict_col)["removed_lines"])
        )
        .drop(verdict_col)
    )


def _compute_verdicts(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    profiles = keep(
        _profile_documents(with_doc_key(docs, F.xxhash64(host).alias("host"))),
        "text-profiles",
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    remaining_chars = F.col("line_chars") - F.coalesce("removed_chars", F.lit(0))
    is_depleted = remaining_chars < rules.min_kept_share * F.col("line_chars")
    return profiles.join(
        _find_boilerplate_lines(profiles, rules), DOC_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        *DOC_KEY_COLUMNS,
    )


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``removed_lines`` and ``removed_chars`` for each document containing boilerplate."""
    unique_docs = profiles.select(*DOC_KEY_COLUMNS, "host", "lines").distinct()
    lines = unique_docs.select(*DOC_KEY_COLUMNS, "host", F.inline("lines"))
    host_doc_counts = unique_docs.groupBy("host").agg(
        F.count("*").alias("host_documents")
    )
    doc_freq = F.col("holders")
    exceeds_limit = doc_freq > rules.max_line_documents
    boilerplate = (
        unique_docs.select(
            "host", F.explode(F.array_distinct("lines.line")).alias("line")
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("holders"))
        .where(exceeds_limit | (doc_freq >= 3))
        .join(host_doc_counts, "host")
        .where(
            exceeds_limit | (doc_freq > rules.max_line_share * F.col("host_documents"))
        )
    )
    # Materialise so that Spark knows the table's size and can split skewed join keys over tasks.
    boilerplate = keep(boilerplate.select("host", "line"), "frequent-lines")
    removed = F.sort_array(F.collect_set(F.struct("number", "chars"))).alias("removed")
    return (
        lines.join(boilerplate, ["host", "line"], "left_semi")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(removed)
        .select(
            *DOC_KEY_COLUMNS,
            F.col("removed.number").alias("removed_lines"),
            _array_sum(F.col("removed.chars")).alias("removed_chars"),
        )
    )


def _profile_documents(docs: DataFrame) -> DataFrame:
    """Compute each document's metrics, plus the index, hash and length of its non-blank lines."""
    text, words, lines, ngrams = map(F.col, ["text", "words", "lines", "windows"])
    sorted_ngrams = F.col("ordered")
    repeat_starts = F.col("repeats")

    def with_line_number(line: Column, index: Column) -> Column:
        return F.struct(index.alias("number"), line.alias("line"))

    def hash_line(entry: Column) -> Column:
        return entry.withField("chars", F.length(entry["line"])).withField(
            "line", F.xxhash64(_normalise_line(entry["line"]))
        )

    def hash_ngram(word: Column, i: Column) -> Column:
        return F.xxhash64(
            word, *(words[i + offset] for offset in range(1, _WINDOW_WORDS))
        )

    def is_repeated(entry: Column, i: Column) -> Column:
        return entry["windows"].isin(
            *(F.get(sorted_ngrams, i + offset)["windows"] for offset in (-1, 1))
        )

    def count_newly_covered(start: Column, i: Column) -> Column:
        return F.least(start - F.get(repeat_starts, i - 1), F.lit(_WINDOW_WORDS))

    n_ngrams = F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    starts = F.sequence(F.lit(1), F.size(ngrams)).alias("start")
    has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
    all_lines = F.transform(F.split(text, "\n"), with_line_number)
    # Each step references an array from the previous step at least twice, to avoid recomputing it.
    steps = [
        {
            "words": split_words(text),
            "lines": F.filter(all_lines, lambda e: e["line"].rlike(WORD_PATTERN)),
        },
        {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines["line"])),
            "windows": F.transform(F.slice(words, 1, n_ngrams), hash_ngram),
            "lines": F.transform(lines, hash_line),
        },
        {"ordered": F.when(has_repeats, F.sort_array(F.arrays_zip(ngrams, starts)))},
        {"repeats": F.sort_array(F.filter(sorted_ngrams, is_repeated)["start"])},
        {
            "n_repeat_words": F.coalesce(
                _array_sum(F.transform(repeat_starts, count_newly_covered)), F.lit(0)
            )
        },
    ]
    for step in steps:
        docs = docs.withColumns(step)
    return docs.select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "host",
        *(F.col(name).cast("bigint") for name in _METRIC_COLUMNS),
        "lines",
        _array_sum(lines["chars"]).alias("line_chars"),
    )


def _normalise_line(line: Column) -> Column:
    """Lowercase a line, collapse and trim its whitespace, and replace every number with 0."""
    normalised = F.trim(
        F.regexp_replace(F.lower(line), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return F.regexp_replace(normalised, r"\d+", "0")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
